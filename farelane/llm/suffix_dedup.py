"""Removal of long byte strings that occur more than once, by a logarithmic family of indexes.

Suffixes aren't stored. Instead, in every string of 400 bytes the 24 bytes with the
least hash mark an anchor, so equal strings have equal anchors. All strings with the
same anchor form a run, and an entry holds the anchor and a digest of the run. A batch
of documents becomes a sorted level of anchors and is compared with the levels of
earlier batches to find shared ones; levels of equal size are then merged into one, so
that there are only logarithmically many. Runs that occur again as a whole
are settled by their digest. The ends of repeated passages, where only a part of a run
occurs again, are settled in the same way by blocks of 16 strings, and what is left of
them string by string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.storage import stored
from farelane.llm.substring_dedup import window_minima
from farelane.llm.words import BLOCK_BYTES, BYTE_CODES, INVERSE_POWERS, POWERS, mix

STRING_BYTES = 400
ANCHOR_BYTES = 24
#: Strings of a run that are compared together before they are compared one by one.
BLOCK_STRINGS = 16
#: Batches in which a whole table is indexed.
BATCHES = 4

# An entry stands for neighbouring strings: what they have in common, a digest of all
# their bytes, and where they are.
_ENTRY = "anchor long, digest long, doc_id long, start long, strings long"
_NAMES = [column.split()[0] for column in _ENTRY.split(", ")]


class Prefixes:
    """Hashes of any part of some bytes, at most ``BLOCK_BYTES`` of them."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[data] * POWERS[: len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * INVERSE_POWERS[starts])


def anchored_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, digest, start and number of strings of each run in ``data``; ``bounds`` are where texts begin and end."""
    empty = np.zeros(0, dtype=np.int64)
    if len(data) < STRING_BYTES:
        return empty.view(np.uint64), empty.view(np.uint64), empty, empty
    prefixes, places = Prefixes(data), np.arange(len(data) - ANCHOR_BYTES + 1)
    grams = prefixes.hashes(places, places + ANCHOR_BYTES)
    least = window_minima(grams, STRING_BYTES - ANCHOR_BYTES + 1)
    within = np.zeros(len(data) + 1, dtype=np.int64)  # strings that don't reach into the next text
    long = np.diff(bounds) >= STRING_BYTES
    within[bounds[:-1][long]] += 1
    np.subtract.at(within, bounds[1:][long] - STRING_BYTES + 1, 1)
    within = np.cumsum(within)[: len(least)] > 0
    first = within.copy()
    # The anchor changes when a lesser one comes in or the old one, the leftmost, drops out.
    first[1:] &= ~within[:-1] | (least[1:] != least[:-1]) | (grams[: len(least) - 1] == least[:-1])
    starts = np.flatnonzero(first)
    text_end = (bounds[np.searchsorted(bounds, starts, side="right")] - STRING_BYTES + 1) if len(starts) else starts
    strings = np.minimum(np.append(starts[1:], len(least)), text_end) - starts
    digests = mix(prefixes.hashes(starts, starts + strings + STRING_BYTES - 1) + strings.astype(np.uint64))
    return least[starts], digests, starts, strings


def _blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Number of the first text, offset in it, bytes and text bounds of blocks that can be hashed at once.

    A text that is longer than a block comes in several, which overlap by one byte less than a string.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, side="right")) - 1
        if last > first:
            yield first, 0, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        else:
            last = first + 1
            for start in range(0, int(ends[last] - ends[first]), BLOCK_BYTES - STRING_BYTES + 1):
                part = data[ends[first] + start : min(ends[last], ends[first] + start + BLOCK_BYTES)]
                yield first, start, part, np.array([0, len(part)])
        first = last


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entries of all texts, each with the ``batch`` of its document."""
    for batch in batches:
        for first, offset, data, bounds in _blocks(batch["text"]):
            anchors, digests, starts, strings = anchored_runs(data, bounds)
            text = np.searchsorted(bounds, starts, side="right") - 1
            ids, numbers = (batch[c].take(pa.array(text + first)) for c in ("doc_id", "batch"))
            columns = [pa.array(anchors.view(np.int64)), pa.array(digests.view(np.int64)), ids, pa.array(starts - bounds[text] + offset), pa.array(strings), numbers]
            yield pa.RecordBatch.from_arrays(columns, [*_NAMES, "batch"])


class AnchorIndex:
    """Sorted anchors of the batches so far, in levels of which each is at least twice as large as the next."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, entries: DataFrame) -> DataFrame:
        """Index a batch of entries; returns the anchors that it shares with an earlier batch or holds twice."""
        counts = entries.groupBy("anchor").agg((F.count("*") > 1).alias("twice"))
        array, size = stored(counts.sortWithinPartitions("anchor"), "anchor-level"), 1
        shared = array.filter("twice").select("anchor")
        array = array.select("anchor")
        for _, level in self.levels:
            shared = shared.union(array.join(level, "anchor", "left_semi"))
        shared = stored(shared.distinct(), "shared-anchors")
        while self.levels and self.levels[-1][0] == size:
            array, size = array.union(self.levels.pop()[1]), size * 2
        if size > 1:
            array = stored(array.distinct().sortWithinPartitions("anchor"), "anchor-level")
        self.levels.append((size, array))
        return shared


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        texts = [compressor.compress(text.as_buffer() or b"") for text in batch["text"]]
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))


def compressed(docs: DataFrame) -> DataFrame:
    """``docs`` (text and others) with each text as a Zstandard frame, for joins that have to move all texts."""
    return docs.mapInArrow(_compress, docs.withColumn("text", F.lit(b"")).schema)


def _opened(texts: pa.Array) -> Iterator[bytes]:
    opener = zstandard.ZstdDecompressor()
    return (opener.decompress(text.as_buffer()) for text in texts)


def _parts(size: int):
    """Entries for the parts, of at most ``size`` strings, of the runs listed for each text.

    Parts begin at multiples of ``size`` from the anchor, so that they agree wherever the
    run occurs. Their new anchor is what all strings of a full part would share: without
    it in common, none of their strings are equal.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, runs in zip(batch["doc_id"].to_pylist(), _opened(batch["text"]), batch["runs"].to_pylist()):
                data, found = np.frombuffer(text, np.uint8), []
                for run in runs:
                    part = data[run["start"] : run["start"] + run["strings"] + STRING_BYTES - 1]
                    prefixes, places = Prefixes(part), np.arange(STRING_BYTES - ANCHOR_BYTES + 1)
                    anchor = int(prefixes.hashes(places, places + ANCHOR_BYTES).argmin())
                    starts = np.arange(anchor % size - size, run["strings"], size)
                    starts = starts[starts + size > 0]
                    first, last = np.maximum(starts, 0), np.minimum(starts + size, run["strings"])
                    core = prefixes.hashes(starts + size - 1, starts + STRING_BYTES)
                    digest = prefixes.hashes(first, last + STRING_BYTES - 1) + (last - first).astype(np.uint64)
                    found.append(np.stack([core.view(np.int64), digest.view(np.int64), np.full(len(first), doc_id), first + run["start"], last - first]))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], _NAMES)

    return parts


def _settle(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entries that occur again as a whole, and one of each kind where only the anchor is shared.

    A kind is an anchor with a digest. What a mixed entry shares with another lies in
    parts of them, and so one entry stands for all of its kind.
    """
    kinds = entries.groupBy("anchor", "digest").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "strings")).alias("one"))
    kinds = stored(kinds, "run-kinds")
    repeated = kinds.filter("n > 1").select("anchor", "digest")
    whole = entries.join(repeated, ["anchor", "digest"], "left_semi").select("doc_id", "start", "strings")
    mixed = kinds.groupBy("anchor").count().filter("count > 1").select("anchor")
    return whole, kinds.join(mixed, "anchor", "left_semi").select("one.*")


def repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``strings``: runs of neighbouring starts in ``docs`` (doc_id, text) whose 400 bytes occur again."""
    dealt = stored(docs.withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)).cast("int")).select("doc_id", "text", "batch").mapInArrow(_entries, f"{_ENTRY}, batch int"), "anchors")
    index, shared = AnchorIndex(), None
    for number in range(BATCHES):
        found = index.add(dealt.filter(F.col("batch") == number).drop("batch"))
        shared = found if shared is None else shared.union(found)
    shared = stored(shared.distinct(), "shared-anchors")
    runs = stored(dealt.drop("batch").join(shared, "anchor", "left_semi"), "shared-runs")
    found, mixed = _settle(runs)
    packed = compressed(docs)
    for size in (BLOCK_STRINGS, 1):
        listed = mixed.groupBy(F.col("doc_id").alias("run_id")).agg(F.collect_list(F.struct("start", "strings")).alias("runs"))
        texts = packed.join(listed, packed["doc_id"] == listed["run_id"]).select("doc_id", "text", "runs")
        whole, mixed = _settle(stored(texts.mapInArrow(_parts(size), _ENTRY), "run-parts"))
        found = found.union(whole)
    return found


def covered(starts: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """``(start, end)`` of the maximal byte ranges covered by the given runs of strings."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate((starts + strings + STRING_BYTES - 1)[order])
    breaks = np.flatnonzero(starts[1:] > ends[:-1]) + 1
    firsts = np.concatenate([[0], breaks])
    return np.stack([starts[firsts], ends[np.append(breaks, len(ends)) - 1]], axis=1)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, runs in zip(_opened(batch["text"]), batch["runs"]):
            data = memoryview(text)
            ranges = np.zeros((0, 2), dtype=np.int64)
            if runs.is_valid:
                ranges = covered(*(runs.values.field(name).to_numpy() for name in ("start", "strings")))
            digest, done = hashlib.sha256(), 0
            for start, end in ranges.tolist():
                digest.update(data[done:start])
                done = end
            digest.update(data[done:])
            rows.append((len(data), int((ranges[:, 1] - ranges[:, 0]).sum()), len(ranges), digest.hexdigest()))
        columns = [pa.array(x) for x in zip(*rows)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """What is left of each text of ``docs`` (doc_id, text, ...) without strings of 400 bytes that occur again.

    Every byte in a string that also starts anywhere else, in the same text or another,
    is removed, the first occurrence too. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed ranges) and ``kept_sha256`` of the other bytes together.
    NULL counts as empty. Every row is a document of its own, also if it repeats another's
    doc_id or has none. An empty table gives no rows; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Rows are known by id and text. Equal rows lose the same bytes.
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    runs = repeated_strings(docs.select(F.col("row").alias("doc_id"), "text"))
    runs = runs.groupBy(F.col("doc_id").alias("run_id")).agg(F.collect_list(F.struct("start", "strings")).alias("runs"))
    found = compressed(docs).join(runs, F.col("row") == F.col("run_id"), "left").select("doc_id", "text", "runs")
    return found.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def suffix_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` without the long strings that occur again."""
    return without_repeated_strings(spark.read.parquet(f"{root}/documents.parquet"))
