"""Near-duplicate documents by weighted min-hashing of their word shingles.

Each document is a weighted set: its five-word shingles, counted and weighted by
how rare they are in the corpus. Improved consistent weighted sampling (Ioffe,
2010) draws samples from it so that two documents draw the same one with a
probability equal to their weighted Jaccard similarity. Documents that agree on a
pair of samples share a bucket. In each bucket every document is compared with one
leader, and links of at least the wanted similarity join documents to groups.

Documents that met another group than their own in a bucket may still belong to it,
as those that share a template do. Two such documents can only be similar if they share
one of their rarest shingles, so all pairs that do are compared, except those that
are in one group already.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.llm.components import components
from farelane.llm.storage import stored
from farelane.llm.words import WordGroup, mix, shingle_hashes, word_groups

SIMILARITY = 0.8
#: Pairs of samples; a pair of documents at the least similarity shares one with a chance of 0.998.
BANDS = 6
BAND_SAMPLES = 2
#: Document frequencies are kept for hashed shingles in this many counters.
COUNTER_BITS = 16
#: Shingles in at most this share of documents count as equally rare; well above what other shingles add to a counter.
RARE_SHARE = 0.02
HASH_BITS = 32
#: A bucket is compared pair by pair from so many open pairs per document down; before that, leaders join its documents.
CROWD = 16
#: Leaders that a crowded bucket gets one after another before its open pairs are compared, however many.
LEADER_ROUNDS = 2
LEADER_COLUMNS = ("doc_id", "component", "total", "before")
#: Sums of weights in another order may differ by this share.
ROUNDING = 1e-6


def shingle_sets(group: WordGroup) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle hash and count of each distinct shingle of each text, in this order.

    A text of one to four words has one shingle that holds them all.
    """
    hashes = shingle_hashes(group) >> np.uint64(64 - HASH_BITS)
    sizes = np.diff(group.offsets)
    text = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    place = np.arange(len(hashes)) - np.repeat(group.offsets[:-1], sizes)
    whole = place <= np.repeat(sizes, sizes) - 5
    keys = [(text[whole] << np.uint64(HASH_BITS)) | hashes[whole]]
    for number in np.flatnonzero((sizes > 0) & (sizes < 5)):
        words = group.hashes[group.offsets[number] : group.offsets[number + 1]]
        few = mix(np.sum(mix(words + np.arange(1, len(words) + 1, dtype=np.uint64)), keepdims=True))
        keys.append((np.uint64(number) << np.uint64(HASH_BITS)) | (few >> np.uint64(64 - HASH_BITS)))
    keys = np.sort(np.concatenate(keys))
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    counts = np.diff(np.append(first, len(keys)))
    distinct = keys[first]
    return (distinct >> np.uint64(HASH_BITS)).astype(np.int64), distinct & np.uint64((1 << HASH_BITS) - 1), counts


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counters = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    for batch in batches:
        for group in word_groups(batch["text"]):
            _, hashes, _ = shingle_sets(group)
            counters += np.bincount((hashes >> np.uint64(HASH_BITS - COUNTER_BITS)).astype(np.int64), minlength=len(counters))
    slots = np.flatnonzero(counters)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counters[slots])], ["slot", "n"])


def rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency by shingle counter, over all documents: ``-ln`` of the share of documents.

    The table has a fixed size (65,536 numbers), whatever the corpus.
    """
    counts = docs.select("text").mapInArrow(_count_documents, "slot long, n long").groupBy("slot").agg(F.sum("n"))
    documents = max(1, docs.count())
    weights = np.full(1 << COUNTER_BITS, -np.log(RARE_SHARE), dtype=np.float32)
    for slot, n in counts.collect():
        weights[slot] = max(0.05, -np.log(max(RARE_SHARE, min(1.0, n / documents))))
    return weights


def _uniform(bits: np.ndarray) -> np.ndarray:
    return (bits.astype(np.uint32) >> np.uint32(8)).astype(np.float32) * np.float32(2**-24) + np.float32(2**-25)


def weighted_samples(hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """``count`` consistent samples of each weighted set; ``starts`` holds where each set begins."""
    log_weights, sizes = np.log(weights), np.diff(np.append(starts, len(hashes)))
    samples = np.empty((len(starts), count), dtype=np.uint64)
    for number in range(count):
        one = mix(hashes + np.uint64((2 * number + 1) << 40))
        two = mix(one + np.uint64(1))
        shift = _uniform(mix(two))
        half = np.uint64(32)
        step = -np.log(_uniform(one) * _uniform(one >> half))
        level = np.floor(log_weights / step + shift)
        rank = np.log(-np.log(_uniform(two) * _uniform(two >> half))) - step * (level - shift + 1)
        least = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, starts), sizes))
        drawn = least[np.searchsorted(least, starts)]
        samples[:, number] = mix(hashes[drawn] + (level[drawn].astype(np.int64).astype(np.uint64) << half))
    return samples


def _sign(idf: np.ndarray):
    """Per document: a digest of its weighted set and its bucket keys. Texts without a word have none."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in word_groups(batch["text"]):
                texts, hashes, counts = shingle_sets(group)
                if not len(texts):
                    continue
                starts = np.flatnonzero(np.diff(texts, prepend=-1))
                weights = idf[hashes >> np.uint64(HASH_BITS - COUNTER_BITS)] * counts.astype(np.float32)
                samples = weighted_samples(hashes, weights, starts, BANDS * BAND_SAMPLES)
                bands = samples.reshape(len(starts), BANDS, BAND_SAMPLES) * np.array([1, 0x9E3779B97F4A7C15], dtype=np.uint64)
                keys = mix(bands.sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                content = mix(hashes + (counts.astype(np.uint64) << np.uint64(HASH_BITS)))
                digest = np.stack([np.add.reduceat(x, starts) for x in (content, mix(content))], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(texts[starts] + group.first)),
                        pa.array([row.tobytes() for row in digest]),
                        pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), BANDS).cast(pa.list_(pa.int64())),
                    ],
                    ["doc_id", "content", "keys"],
                )

    return sign


def _shingle_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in word_groups(batch["text"]):
            texts, hashes, counts = shingle_sets(group)
            if len(texts):
                starts = np.flatnonzero(np.diff(texts, prepend=-1))
                each = zip(np.split(hashes.astype("<u4"), starts[1:]), np.split(counts.astype("<u4"), starts[1:]))
                rows = [np.concatenate(x).tobytes() for x in each]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(texts[starts] + group.first)), pa.array(rows)], ["doc_id", "shingles"])


def weighted_jaccard(one: bytes, two: bytes, idf: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle sets as stored by this module."""
    sums = []
    (a, a_counts), (b, b_counts) = (np.frombuffer(x, "<u4").reshape(2, -1) for x in (one, two))
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shift = np.uint32(HASH_BITS - COUNTER_BITS)
    for hashes, counts in ((a, a_counts), (b, b_counts), (a[in_a], np.minimum(a_counts[in_a], b_counts[in_b]))):
        sums.append(float(idf[hashes >> shift] @ counts.astype(np.float64)))
    return sums[2] / (sums[0] + sums[1] - sums[2])


def _similar(idf: np.ndarray, similarity: float):
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["shingles"], batch["leader_shingles"])
            close = pa.array([weighted_jaccard(a.as_py(), b.as_py(), idf) >= similarity for a, b in pairs], pa.bool_())
            yield batch.select(["doc_id", "leader"]).filter(close)

    return similar


def _leaders(members: DataFrame) -> DataFrame:
    """``doc_id`` and ``leader`` for each document of each bucket of ``members`` (key, doc_id).

    The leader is the document whose buckets hold the most documents, so that an
    original leads its altered copies rather than one of them the others.
    """
    # Small tables are stored before a join, so that Spark can split a bucket that very many documents share.
    sizes = stored(members.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "bucket-sizes")
    shared = stored(members.join(sizes, "key"), "buckets")
    weight = shared.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    best = shared.join(weight, "doc_id").groupBy("key").agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("id"))).alias("best"))
    leaders = stored(best.select("key", (-F.col("best.id")).alias("leader")), "leaders")
    return shared.join(leaders, "key").select("key", "doc_id", "leader")


def _weighted_shingles(idf: np.ndarray):
    """A row for each shingle of each document, with its weight and that of the whole document."""

    def weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, row in zip(batch["doc_id"], batch["shingles"]):
                hashes, counts = np.frombuffer(row.as_py(), "<u4").reshape(2, -1)
                weights = idf[hashes >> np.uint32(HASH_BITS - COUNTER_BITS)] * counts.astype(np.float64)
                columns = [pa.array(np.full(len(hashes), x)) for x in (doc_id.as_py(), weights.sum())]
                yield pa.RecordBatch.from_arrays([pa.array(hashes.astype(np.int64)), columns[0], pa.array(weights), columns[1]], ["key", "doc_id", "weight", "total"])

    return weighted


def _rare_shingles(sets: DataFrame, idf: np.ndarray, similarity: float) -> DataFrame:
    """The rarest shingles (``key``) of each document, of which similar documents share at least one.

    What a document has alone weighs at most ``1 - similarity`` of it. So, in one order
    for all documents, at most so much stands ``before`` its first shingle in common with a
    similar one. For the lighter document of a pair it is even less; such rows are ``front``.
    """
    shingles = sets.mapInArrow(_weighted_shingles(idf), "key long, doc_id long, weight double, total double")
    common = stored(shingles.groupBy("key").agg(F.count("*").alias("documents")).filter("documents > 1"), "common-shingles")
    shared = stored(shingles.join(common, "key"), "shared-shingles")
    own = Window.partitionBy("doc_id")
    before = F.sum("weight").over(own.orderBy("documents", "key").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("weight")
    rows = shared.withColumn("before", before + F.col("total") - F.sum("weight").over(own))
    front = F.col("before") <= ((1 - similarity) / (1 + similarity) + ROUNDING) * F.col("total")
    return rows.filter(F.col("before") <= (1 - similarity + ROUNDING) * F.col("total")).select("key", "doc_id", "total", "before", front.alias("front"))


def _with_component(members: DataFrame, links: DataFrame) -> DataFrame:
    grouped = components(links).withColumnRenamed("id", "doc_id")
    return stored(members.join(grouped, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")), "members")


def _open_buckets(members: DataFrame, links: DataFrame) -> DataFrame:
    """Those of ``members`` whose bucket still holds pairs to compare, from several groups of ``links``.

    Adds the document's ``component``, the ``largest`` one of the bucket, its
    documents ``n`` and about how many ``pairs`` are open.
    """
    members = _with_component(members, links)
    parts = members.groupBy("key", "component").agg(F.count("*").alias("n"), F.count_if("front").alias("fronts"))
    sizes = parts.groupBy("key").agg(F.sum("n").alias("n"), F.sum("fronts").alias("fronts"), F.max(F.struct("n", "fronts", "component")).alias("most"))
    small = F.col("fronts") - F.col("most.fronts")
    pairs = small * F.col("n") + (F.col("n") - F.col("most.n") - small) * F.col("most.fronts")
    sizes = sizes.select("key", "n", pairs.alias("pairs"), F.col("most.component").alias("largest")).filter("pairs > 0")
    return stored(members.join(stored(sizes, "open-sizes"), "key"), "open-buckets")


def _open_pairs(members: DataFrame) -> DataFrame:
    """Pairs of rows of a bucket of which one is ``front`` and one isn't in the largest group."""

    def others(condition: str) -> DataFrame:
        return members.filter(condition).select("key", *(F.col(x).alias(f"other_{x}") for x in LEADER_COLUMNS))

    return members.join(others("front AND component <> largest"), "key").union(
        members.filter("NOT front AND component <> largest").join(others("front AND component = largest"), "key")
    )


def _compare_groups(members: DataFrame, links: DataFrame, similarity: float, verified: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``links`` and those between its groups that the buckets of ``members`` hold."""
    # What follows the first common shingle has to suffice for the overlap of a similar pair.
    rest = F.least(F.col("total") - F.col("before"), F.col("other_total") - F.col("other_before"))
    possible = rest >= (similarity / (1 + similarity) - ROUNDING) * (F.col("total") + F.col("other_total"))
    for number in range(LEADER_ROUNDS + 1):
        rows = _open_buckets(members, links)
        if rows.isEmpty():
            break
        few = F.col("pairs") <= (CROWD * F.col("n") if number < LEADER_ROUNDS else F.col("pairs"))
        crowded = rows.filter(~few)
        chosen = crowded.filter("front").groupBy("key").agg(F.min(F.struct(F.xxhash64("doc_id", F.lit(number)), *LEADER_COLUMNS)).alias("chosen"))
        led = crowded.join(stored(chosen.select("key", *(F.col(f"chosen.{x}").alias(f"other_{x}") for x in LEADER_COLUMNS)), "leaders"), "key")
        pairs = _open_pairs(rows.filter(few)).union(led).filter(possible & (F.col("component") != F.col("other_component")))
        links = links.union(verified(pairs.select(F.greatest("doc_id", "other_doc_id").alias("doc_id"), F.least("doc_id", "other_doc_id").alias("leader")).distinct()))
        # A leader has been compared with its whole bucket.
        members = led.filter("doc_id <> other_doc_id").select(*members.columns)
    return links


def near_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, ...): ``doc_id``, ``group_id`` and ``kept``.

    ``group_id`` is the smallest doc_id of the group of near copies and ``kept``
    tells whether it is the document's own. Texts without any word (NULL, empty,
    punctuation only) and rows without a doc_id are groups of their own. Rows that
    repeat a doc_id get the same group. An empty table gives no rows; other columns
    are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    idf = rarity(docs)
    signed = stored(docs.filter("doc_id IS NOT NULL").mapInArrow(_sign(idf), "doc_id long, content binary, keys array<long>"), "signatures")
    # Stored, so that Spark can split a text that very many documents have when it joins the groups back.
    alike = stored(signed.groupBy("content").agg(F.min("doc_id").alias("first_id"), F.first("keys").alias("keys")), "equal-texts")
    members = alike.select(F.explode("keys").alias("key"), F.col("first_id").alias("doc_id"))
    candidates = stored(_leaders(members), "candidates")
    pairs = candidates.filter("doc_id <> leader").select("doc_id", "leader").distinct()
    wanted = pairs.select("doc_id").union(pairs.select("leader")).distinct()
    texts = docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = stored(texts.mapInArrow(_shingle_bytes, "doc_id long, shingles binary"), "shingles")
    others = sets.select(F.col("doc_id").alias("leader"), F.col("shingles").alias("leader_shingles"))

    def verified(pairs: DataFrame) -> DataFrame:
        return stored(pairs.join(sets, "doc_id").join(others, "leader").mapInArrow(_similar(idf, similarity), "doc_id long, leader long"), "near-links")

    links = verified(pairs)
    met = _with_component(candidates.select("key", "doc_id"), links)
    several = met.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least <> most")
    unsure = met.join(stored(several.select("key"), "open-keys"), "key").select("doc_id").distinct()
    rare = _rare_shingles(sets.join(unsure, "doc_id", "left_semi"), idf, similarity)
    links = _compare_groups(rare, links, similarity, verified)
    grouped = components(links).withColumnsRenamed({"id": "first_id", "component": "group_id"})
    same = signed.select("doc_id", "content").join(alike.select("content", "first_id"), "content")
    found = same.join(grouped, "first_id", "left").select("doc_id", F.coalesce("group_id", "first_id").alias("group_id")).filter("doc_id <> group_id").distinct()
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"), F.col("group_id").isNull().alias("kept")
    )


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, left of each group of near copies."""
    copies = near_groups(docs, similarity).filter("NOT kept").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")


def near_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all ``documents``."""
    return near_groups(spark.read.parquet(f"{root}/documents.parquet"))
