"""Size-checked broadcasting.

A side is broadcast only after a bounded count proves it small; otherwise
the join falls back to a shuffle join that Catalyst and adaptive execution
plan as usual. The count reads at most ``max_rows + 1`` rows.

Outcomes are remembered per logical plan and set of input files, so a
lookup table joined in several roles, or in query after query, is counted
once; new or replaced input files give a new key and a new count.
"""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a lookup table that is shipped to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000

# Remembered outcomes (most recent last).
_KNOWN_SMALL: OrderedDict[tuple, bool] = OrderedDict()
_KNOWN_LIMIT = 256


def _plan_key(df: DataFrame, max_rows: int) -> tuple | None:
    files = tuple(sorted(df.inputFiles()))
    if not files:
        return None
    return (df.semanticHash(), files, max_rows)


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds no more than ``max_rows`` rows (bounded scan)."""
    return df.limit(max_rows + 1).count() <= max_rows


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """:func:`has_at_most`, remembered for file-backed plans."""
    key = _plan_key(df, max_rows)
    if key is not None and key in _KNOWN_SMALL:
        _KNOWN_SMALL.move_to_end(key)
        return _KNOWN_SMALL[key]
    small = has_at_most(df, max_rows)
    if key is not None:
        _KNOWN_SMALL[key] = small
        while len(_KNOWN_SMALL) > _KNOWN_LIMIT:
            _KNOWN_SMALL.popitem(last=False)
    return small


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it is proven to hold at most ``max_rows`` rows."""
    return F.broadcast(df) if is_small(df, max_rows) else df
