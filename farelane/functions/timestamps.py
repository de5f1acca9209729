"""Parsing of trip time text.

Monthly trip files carry pickup and drop-off times as text. A value is

- *missing* when it is NULL, empty or ``NA`` after trimming surrounding spaces;
- *valid* when, trimmed, it is a real ``yyyy-MM-dd HH:mm:ss`` time;
- *invalid* otherwise (other formats, impossible dates, broken fragments).

All three helpers are plain Catalyst expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact layout of a valid time: four-digit year, two-digit fields, one space.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Tokens that stand for "no value" in the trip files (after trimming).
MISSING_TIME_TOKENS = ("", "NA")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_time_text(c: str | Column) -> Column:
    """True when the text is NULL, empty or ``NA`` once spaces are trimmed."""
    t = F.trim(_col(c))
    return t.isNull() | t.isin(*MISSING_TIME_TOKENS)


def parse_time_text(c: str | Column) -> Column:
    """Parse time text into ``timestamp_ntz``; NULL when missing or invalid.

    The layout check comes first so that the cast never accepts the looser
    forms Spark's cast would (``T`` separators, dates without a time); the
    ``try_cast`` then rejects impossible dates such as February 30th.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(TIME_TEXT_PATTERN), t.try_cast("timestamp_ntz"))


def is_invalid_time_text(c: str | Column) -> Column:
    """True when the text is present but not a valid time."""
    return ~is_missing_time_text(c) & parse_time_text(c).isNull()


def calendar_date(c: str | Column) -> Column:
    """Calendar day of a zone-less timestamp."""
    return F.to_date(_col(c))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from one zone-less timestamp to another, fractions included, as an exact decimal."""
    span = _col(end) - _col(start)
    days, hours, minutes = (F.extract(F.lit(part), span) for part in ("DAY", "HOUR", "MINUTE"))
    return days * 86_400 + hours * 3600 + minutes * 60 + F.extract(F.lit("SECOND"), span)
