"""Documents rearranged so that a model learns to fill in their middle.

A text is cut at two token boundaries into prefix, middle and suffix, and the middle
moves to the end. The boundaries of a text form a set of positions in containers of
65,536, each kept as an array, a bitmap or runs, whichever is smallest; running totals
of the containers and a search within one of them give the position of any boundary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
#: Percentage of the documents that are rearranged, and of those the percentage that starts with the suffix.
REARRANGED_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80

#: Positions per container, as a power of two.
CONTAINER_BITS = 16
#: Rearranged texts are handed back to Spark in batches of about this many bytes.
BATCH_BYTES = 8 << 20

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_OUTPUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"


class ArrayContainer:
    """Positions as they are."""

    def __init__(self, low: np.ndarray):
        self._low = low

    @staticmethod
    def size(low: np.ndarray) -> int:
        return 2 * len(low)

    def select(self, rank: int) -> int:
        return int(self._low[rank])


class BitmapContainer:
    """One bit for each possible position."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << CONTAINER_BITS, dtype=bool)
        bits[low] = True
        self._bits = np.packbits(bits).reshape(-1, 128)
        self._until = np.cumsum(bits.reshape(-1, 1024).sum(axis=1))

    @staticmethod
    def size(low: np.ndarray) -> int:
        return (1 << CONTAINER_BITS) // 8

    def select(self, rank: int) -> int:
        row = int(np.searchsorted(self._until, rank, side="right"))
        before = int(self._until[row - 1]) if row else 0
        return row * 1024 + int(np.flatnonzero(np.unpackbits(self._bits[row]))[rank - before])


class RunContainer:
    """First positions of runs, with the number of positions up to the end of each."""

    def __init__(self, low: np.ndarray):
        first = self._firsts(low)
        self._start = low[first]
        self._until = np.append(first[1:], len(low))

    @staticmethod
    def _firsts(low: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.diff(low.astype(np.int32), prepend=-2) != 1)

    @classmethod
    def size(cls, low: np.ndarray) -> int:
        return 4 * len(cls._firsts(low))

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self._until, rank, side="right"))
        return int(self._start[run]) + rank - (int(self._until[run - 1]) if run else 0)


class PositionSet:
    """A set of positions, given in ascending order, that finds its n-th member."""

    def __init__(self, positions: np.ndarray):
        high = positions >> CONTAINER_BITS
        self._high, first = np.unique(high, return_index=True)
        ends = np.append(first[1:], len(positions)).astype(np.int64)
        self._until = ends  # cumulative cardinalities
        self.containers = []
        for start, end in zip(first, ends):
            low = (positions[start:end] & ((1 << CONTAINER_BITS) - 1)).astype(np.uint16)
            kind = min((ArrayContainer, BitmapContainer, RunContainer), key=lambda k: k.size(low))
            self.containers.append(kind(low))

    def __len__(self) -> int:
        return int(self._until[-1]) if len(self._until) else 0

    def select(self, rank: int) -> int:
        """The member with ``rank`` smaller ones."""
        at = int(np.searchsorted(self._until, rank, side="right"))
        before = int(self._until[at - 1]) if at else 0
        return (int(self._high[at]) << CONTAINER_BITS) + self.containers[at].select(rank - before)


def token_ends(text: bytes) -> PositionSet:
    """Where the tokens of a text end, in bytes: a token is a word with the blanks before it, or the blanks at the end."""
    blank = _SPACE[np.frombuffer(text, dtype=np.uint8)]
    ends = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    return PositionSet(np.append(ends, len(text)) if len(text) else ends)


def _characters(text: bytes) -> int:
    return len(text) - int(np.count_nonzero((np.frombuffer(text, dtype=np.uint8) & 0xC0) == 0x80))


def rearranged(text: bytes, key: str, rearranged_percent: int, suffix_first_percent: int) -> tuple:
    """Number of tokens, form, characters of prefix and middle, and the new text; ``key`` decides on the cuts."""
    draw = hashlib.sha256(key.encode()).hexdigest()
    h1, h2, h3, h4 = (int(draw[start : start + 8], 16) for start in range(0, 32, 8))
    ends = token_ends(text)
    n = len(ends)
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    if not text or h3 % 100 >= rearranged_percent or any(mark in text for mark in marks):
        return n, "plain", None, None, text
    first, second = (ends.select(units - 1) if units else 0 for units in sorted((h1 % (n + 1), h2 % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if h4 % 100 < suffix_first_percent:
        form, parts = "spm", (marks[1], suffix, marks[0], prefix, marks[2], middle)
    else:
        form, parts = "psm", (marks[0], prefix, marks[1], suffix, marks[2], middle)
    return n, form, _characters(prefix), _characters(middle), b"".join(parts)


def fill_in_middle(
    docs: DataFrame,
    seed: int = SEED,
    rearranged_percent: int = REARRANGED_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """One row per document (``doc_id``, ``text``) with its text rearranged or left plain.

    Returns ``doc_id``, ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``. ``psm`` stands for ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, and ``spm``
    for ``<S>`` suffix ``<P>`` prefix ``<M>`` middle. ``plain`` texts are those not drawn,
    empty ones (NULL counts as empty) and those that contain one of the marks. The draw
    depends on ``seed`` and ``doc_id`` alone, so rows that repeat an id are cut at the same
    token numbers, and a missing id is an id of its own. Other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                key = f"{seed}:{'' if doc_id is None else doc_id}"
                rows.append((doc_id, *rearranged(text.as_py() or b"", key, rearranged_percent, suffix_first_percent)))
                size += len(rows[-1][-1])
                if size >= BATCH_BYTES:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(cut, _OUTPUT).withColumn("output", F.col("output").cast("string"))


def original_text(output: str | Column, form: str | Column) -> Column:
    """The text that a rearranged one was made of. No part contains a mark, so every mark occurs once."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    first_of = {"psm": (PREFIX, SUFFIX), "spm": (SUFFIX, PREFIX)}
    parts = {
        name: (F.replace(F.substring_index(head, second, 1), F.lit(first), F.lit("")), F.substring_index(head, second, -1))
        for name, (first, second) in first_of.items()
    }
    return (
        F.when(form == "psm", F.concat(parts["psm"][0], middle, parts["psm"][1]))
        .when(form == "spm", F.concat(parts["spm"][1], middle, parts["spm"][0]))
        .otherwise(output)
    )


def fill_in_middle_job(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents``, with digests of the rearranged texts and of the texts rebuilt from them."""
    out = fill_in_middle(spark.read.parquet(f"{root}/documents.parquet"))
    return out.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text("output", "form"), 256).alias("restored_sha256"),
    )
