"""Near-duplicate passages inside documents, found by compact windows.

A passage is a run of 50 words. Several hash functions order the five-word
shingles of a text, and a Cartesian tree over each order groups all passages whose
least shingle is the same into one compact window, about 2 per 46 words. Passages
that nearly agree have, for most hash functions, the same least shingle: documents
whose windows share one are aligned there, the windows that lie on one diagonal are
joined to an interval, and the shingles inside are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from farelane.llm.storage import stored
from farelane.llm.words import SHINGLE_WORDS, mix, shingle_hashes, word_groups, word_spans

PASSAGE_WORDS = 50
SIMILARITY = 0.8
#: Passages at the least similarity share a window for one of them with a chance of 0.992.
HASH_FUNCTIONS = 3
#: Insertions and deletions may shift a passage by so many words within one interval.
DIAGONAL_WORDS = 64

#: Windows with the same value are compared with each other if there are at most so many.
CROWD = 16

#: Bytes kept of a shingle's hash. Passages are compared by dozens of shingles, so a chance match doesn't matter.
SHINGLE_BYTES = 3

_REACH_BITS = 15


def window_minima(order: np.ndarray, width: int) -> np.ndarray:
    """The least value of every ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        order = np.minimum(order[:-reach], order[reach:])
        reach *= 2
    return np.minimum(order[: len(order) - (width - reach)], order[width - reach :]) if width > reach else order


def compact_windows(order: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """``(left, centre, right)`` of every maximal range of at least ``width`` values whose leftmost least is ``centre``.

    A value of 0 ends a text and lies in no range.
    """
    if len(order) < width:
        return []
    minima = window_minima(order, width)
    # Only values that are least among some ``width`` neighbours can be a centre, and
    # the next smaller value on either side of a centre is one of them or a 0.
    padded = np.concatenate([np.zeros(width - 1, np.uint64), minima, np.zeros(width - 1, np.uint64)])
    highest = ~window_minima(~padded, width)
    places = np.flatnonzero((highest == order) | (order == 0))
    values = order[places].tolist()
    windows, stack = [], []
    for place, value in zip([*places.tolist(), len(order)], [*values, 0]):
        while stack and stack[-1][1] > value:
            centre = stack.pop()[0]
            left = stack[-1][0] + 1 if stack else 0
            if place - left >= width:
                windows.append((left, centre, place - 1))
        stack.append((place, value))
        if not value:
            stack = [(place, value)]
    return windows


def _windows(with_places: bool):
    """Rows of the compact windows of each text: the shared value, the document and where it lies.

    ``place`` packs the centre with its reach to the left and right (cut at 32,767 words).
    Without places, each value comes once per document.
    """
    width, reach = PASSAGE_WORDS - SHINGLE_WORDS + 1, (1 << _REACH_BITS) - 1

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in word_groups(batch["text"]):
                shingles = shingle_hashes(group)
                found, values = [], []
                for number in range(HASH_FUNCTIONS):
                    order = np.where(shingles == 0, np.uint64(0), mix(shingles + np.uint64(number)) | np.uint64(1))
                    own = np.array(compact_windows(order, width), dtype=np.int64).reshape(-1, 3)
                    found.append(own)
                    values.append(order[own[:, 1]])
                found, values = np.concatenate(found), np.concatenate(values).view(np.int64)
                text = np.searchsorted(group.offsets, found[:, 1], side="right") - 1
                ids = batch["doc_id"].take(pa.array(text + group.first))
                if with_places:
                    centre = found[:, 1] - group.offsets[text]
                    left, right = (np.minimum(np.abs(found[:, k] - found[:, 1]), reach) for k in (0, 2))
                    place = (centre << (2 * _REACH_BITS)) | (left << _REACH_BITS) | right
                    yield pa.RecordBatch.from_arrays([pa.array(values), ids, pa.array(place)], ["value", "doc_id", "place"])
                else:
                    order = np.lexsort((text, values))
                    once = order[(np.diff(values[order], prepend=0) != 0) | (np.diff(text[order], prepend=-1) != 0)]
                    yield pa.RecordBatch.from_arrays([pa.array(values[once])], ["value"])

    return windows


def _shingle_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's shingles in order."""
    for batch in batches:
        for group in word_groups(batch["text"]):
            short = (shingle_hashes(group) >> np.uint64(64 - 8 * SHINGLE_BYTES)).astype("<u4")
            parts = np.split(short.view(np.uint8).reshape(-1, 4)[:, :SHINGLE_BYTES], group.offsets[1:-1])
            ids = batch["doc_id"].slice(group.first, len(parts))
            yield pa.RecordBatch.from_arrays([ids, pa.array([x.tobytes() for x in parts])], ["doc_id", "shingles"])


def _shingles(column: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all rows of a column of :func:`_shingle_bytes` as numbers, and where each row begins and ends."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    short = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].reshape(-1, SHINGLE_BYTES)
    numbers = np.zeros((len(short), 4), np.uint8)
    numbers[:, :SHINGLE_BYTES] = short
    return numbers.view("<u4").ravel(), (bounds - bounds[0]) // SHINGLE_BYTES


def least_in_common(similarity: float = SIMILARITY) -> int:
    """How many shingles of a passage another one holds that is so similar: m of n in both give m / (2n - m)."""
    return math.ceil(2 * similarity / (1 + similarity) * (PASSAGE_WORDS - SHINGLE_WORDS + 1) - 1e-9)


def repeated_words(own: np.ndarray, other: np.ndarray, similarity: float = SIMILARITY) -> np.ndarray:
    """``(start, end)`` word ranges of ``own`` covered by passages that ``other`` holds as well.

    A passage counts when so many of its shingles occur in ``other`` that the two
    passages have the wanted Jaccard similarity.
    """
    width = PASSAGE_WORDS - SHINGLE_WORDS + 1
    if len(own) < width:
        return np.zeros((0, 2), dtype=np.int64)
    known = np.concatenate([[0], np.cumsum(np.isin(own, other) & (own != 0))])
    starts = np.flatnonzero(known[width:] - known[:-width] >= least_in_common(similarity))
    breaks = np.flatnonzero(np.diff(starts) > PASSAGE_WORDS)
    firsts = starts[np.concatenate([[0], breaks + 1])] if len(starts) else starts
    lasts = starts[np.concatenate([breaks, [len(starts) - 1]])] if len(starts) else starts
    return np.stack([firsts, lasts + PASSAGE_WORDS], axis=1)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sources, ranges = [], [], [np.zeros((0, 2), dtype=np.int64)]
        columns = (batch[x].to_pylist() for x in ("doc_id", "source_id", "from_word"))
        (own, here), (other, there) = _shingles(batch["own"]), _shingles(batch["other"])
        for row, (doc_id, source_id, start) in enumerate(zip(*columns)):
            found = repeated_words(own[here[row] : here[row + 1]], other[there[row] : there[row + 1]]) + start
            ids += [doc_id] * len(found)
            sources += [source_id] * len(found)
            ranges.append(found)
        words = np.concatenate(ranges)
        columns = [pa.array(x, pa.int64()) for x in (ids, words[:, 0], words[:, 1], sources)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start_word", "end_word", "source_id"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window once for every shingle that a passage around its centre can hold; ``value`` then stands for both.

    ``needed`` is how many of these a window has in common with any that shares a passage there.
    It is half of what a passage shares, as the centre may also lie beside the passage.
    """
    for batch in batches:
        around, bounds = _shingles(batch["around"])
        window = np.repeat(np.arange(batch.num_rows, dtype=np.uint64), np.diff(bounds))
        once = np.unique(window << np.uint64(32) | around)
        window, around = (once >> np.uint64(32)).astype(np.int64), once & np.uint64(0xFFFFFFFF)
        repeats = np.diff(bounds) - np.bincount(window, minlength=batch.num_rows)
        values = mix(around + batch["value"].to_numpy().view(np.uint64)[window]).view(np.int64)
        rows = [pa.array(values), *(batch[c].take(pa.array(window)) for c in ("doc_id", "place"))]
        needed = pa.array((least_in_common() // 2 - repeats)[window], pa.int32())
        yield pa.RecordBatch.from_arrays([*rows, needed], ["value", "doc_id", "place", "needed"])


def _telling(around: DataFrame) -> DataFrame:
    """The rows of :func:`_surroundings` by which windows that share a passage still meet, the rarest of each window.

    Two windows with ``needed`` shingles in common have the rarest of those among all but
    the last ``needed - 1`` of their own, so a short phrase that very many documents have
    brings none of them together.
    """
    window = Window.partitionBy("doc_id", "place")
    place = F.row_number().over(window.orderBy("n", "value"))
    ranked = around.select("*", place.alias("rank"), F.count("*").over(window).alias("all"))
    return ranked.filter(F.col("rank") <= F.col("all") - F.col("needed") + 1).drop("rank", "all")


def _with_size(windows: DataFrame) -> DataFrame:
    """The windows that share their value with others, and how many (``n``) have it."""
    sizes = stored(windows.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1"), "window-sizes")
    return stored(windows.join(sizes, "value"), "open-windows")


def _with_first(windows: DataFrame) -> DataFrame:
    """Each window beside the first document's with the same value."""
    first = windows.groupBy("value").agg(F.min(F.struct("doc_id", "place")).alias("first"))
    return windows.join(first, "value").filter("doc_id > first.doc_id").select("value", "doc_id", "place", "first")


def _outside(windows: DataFrame, passages: DataFrame) -> DataFrame:
    """The windows whose centre lies in none of the passages found in their document."""
    centre = F.shiftright("place", 2 * _REACH_BITS)
    covered = passages.select(F.col("doc_id").alias("found_id"), "start_word", "end_word")
    inside = (F.col("doc_id") == F.col("found_id")) & (centre >= F.col("start_word")) & (centre < F.col("end_word"))
    return windows.select("value", "doc_id", "place").join(covered, inside, "left_anti")


def _pairs(windows: DataFrame) -> DataFrame:
    """Each of the windows beside an earlier document's (``first``) with the same value."""
    earlier = windows.select("value", F.struct("doc_id", "place").alias("first"))
    return windows.join(earlier, "value").filter("doc_id > first.doc_id").select("doc_id", "place", "first")


def _words(column: str, start: Column, end: Column) -> Column:
    return F.substring(column, (start * SHINGLE_BYTES + 1).cast("int"), ((end - start) * SHINGLE_BYTES).cast("int"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``docs`` (doc_id, text, ...) that an earlier document has as well.

    Returns ``doc_id``, ``start_word`` and ``end_word`` (exclusive; words as in
    :mod:`farelane.llm.words`) and ``source_id``, a document with a smaller doc_id
    that nearly repeats the passage. Ranges from different sources may overlap. The
    first document with a passage and all other documents have no rows. Texts of
    fewer than 50 words (NULL and empty ones too) and rows without a doc_id take no
    part; repetition within one document doesn't count; rows that repeat a doc_id are
    one document. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL")
    values = docs.select("text", F.lit(None).cast("long").alias("doc_id")).mapInArrow(_windows(False), "value long")
    shared = stored(values.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1").select("value"), "shared-windows")
    windows = docs.mapInArrow(_windows(True), "value long, doc_id long, place long")
    members = stored(windows.join(shared, "value"), "windows")
    # Stored, so that Spark can split a value that very many documents share over several tasks.
    first = stored(members.groupBy("value").agg(F.min(F.struct("doc_id", "place")).alias("first")), "first-windows")
    reach = (1 << _REACH_BITS) - 1

    def unpacked(place: str, name: str) -> list[Column]:
        centre = F.shiftright(place, 2 * _REACH_BITS)
        left, right = F.shiftright(place, _REACH_BITS).bitwiseAND(reach), F.col(place).bitwiseAND(reach)
        return [centre.alias(name), left.alias(f"{name}_left"), right.alias(f"{name}_right")]

    texts = docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    shingles = stored(texts.mapInArrow(_shingle_bytes, "doc_id long, shingles binary"), "passage-shingles")
    sources = shingles.select(F.col("doc_id").alias("source_id"), "shingles")

    def compared(pairs: DataFrame) -> DataFrame:
        aligned = pairs.select(
            "doc_id", F.col("first.doc_id").alias("source_id"), *unpacked("place", "here"), *unpacked("first.place", "there")
        ).select(
            "doc_id", "source_id", "here", (F.col("there") - F.col("here")).alias("shift"),
            F.least("here_left", "there_left").alias("left"), F.least("here_right", "there_right").alias("right"),
        )
        intervals = stored(
            aligned.groupBy("doc_id", "source_id", F.round(F.col("shift") / DIAGONAL_WORDS).alias("diagonal"))
            .agg(
                F.min(F.col("here") - F.col("left")).alias("from_word"),
                F.max(F.col("here") + F.col("right") + 1).alias("to_word"),
            ),
            "intervals",
        )
        start = F.greatest(F.lit(0), F.col("from_word") + (F.col("diagonal") - 0.5) * DIAGONAL_WORDS)
        end = F.col("to_word") + (F.col("diagonal") + 0.5) * DIAGONAL_WORDS
        others = intervals.join(sources, "source_id").select("doc_id", "source_id", "from_word", "to_word", _words("shingles", start, end).alias("other"))
        own = _words("shingles", F.col("from_word"), F.col("to_word")).alias("own")
        both = others.join(shingles, "doc_id").select("doc_id", "source_id", "from_word", own, "other")
        return stored(both.mapInArrow(_verify, "doc_id long, start_word long, end_word long, source_id long"), "passages")

    later = members.join(first, "value").filter("doc_id > first.doc_id")
    found = compared(later.select("doc_id", "place", "first"))
    # The first document may have the value without the passage, as in a common phrase; later ones can still share it.
    left = _with_size(_outside(later, found))
    # Of a phrase that many documents have, those are compared that share something rarer around it.
    centre, reach_around = F.shiftright("place", 2 * _REACH_BITS), PASSAGE_WORDS - SHINGLE_WORDS
    near = _words("shingles", F.greatest(F.lit(0), centre - reach_around), centre + reach_around + 1).alias("around")
    crowded = left.filter(F.col("n") > CROWD).join(shingles, "doc_id").select("value", "doc_id", "place", near)
    surroundings = stored(crowded, "crowded-windows").mapInArrow(_surroundings, "value long, doc_id long, place long, needed int")
    around = _with_size(surroundings)
    few = F.col("n") <= CROWD
    beside_first = stored(_with_first(_telling(around).filter(~few)), "crowded-firsts")
    more = compared(_pairs(left.filter(few)).union(_pairs(around.filter(few))).union(beside_first.drop("value")))
    # What many share without having it from the first of them is compared pair by pair.
    rest = compared(_pairs(stored(_outside(beside_first, more), "crowded-rest")))
    return found.union(more).union(rest)


def without_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    """``text`` without the given word ranges; the white space and punctuation behind a removed word goes too."""
    spans, parts, done = word_spans(text), [], 0
    for start, end in sorted(ranges):
        cut = spans[start][0] if start < len(spans) else len(text)
        if cut > done:
            parts.append(text[done:cut])
        done = max(done, spans[end][0] if end < len(spans) else len(text))
    return "".join([*parts, text[done:]])


# Beside the columns of documents, which can have any other name.
_RANGES = "_repeated_ranges"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the ranges listed in the last column out of each text; the column then says whether there were any."""
    for batch in batches:
        texts, changed = batch["text"].to_pylist(), pc.is_valid(batch[_RANGES])
        for row in np.flatnonzero(changed.to_numpy(zero_copy_only=False)):
            texts[row] = without_ranges(texts[row], [(x["start_word"], x["end_word"]) for x in batch[_RANGES][int(row)].as_py()])
        place, last = batch.schema.get_field_index("text"), batch.num_columns - 1
        yield batch.set_column(place, "text", pa.array(texts, pa.string())).set_column(last, _RANGES, changed)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that an earlier document has as well; each stays where it comes first.

    Documents of which nothing but white space and punctuation is left are dropped.
    Every other row and all columns stay; ``n_chars``, where there is one, follows the text.
    """
    ranges = repeated_passages(docs).groupBy(F.col("doc_id").alias("found_id")).agg(F.collect_set(F.struct("start_word", "end_word")).alias(_RANGES))
    found = docs.join(ranges, docs["doc_id"] == ranges["found_id"], "left").select(*(docs[x] for x in docs.columns), ranges[_RANGES])
    changed = found.mapInArrow(_cut, StructType([*docs.schema.fields, StructField(_RANGES, BooleanType())]))
    kept = changed.filter(~F.col(_RANGES) | F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        kept = kept.withColumn("n_chars", F.when(F.col(_RANGES), length).otherwise(F.col("n_chars")))
    return kept.select(*docs.columns)


def substring_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Passages of all ``documents`` that nearly repeat one of an earlier document."""
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
