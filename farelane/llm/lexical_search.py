"""Exact ranked search for whole passages by the words they share with documents.

A document is a sparse vector with a saturated count for each word, and a passage one with
the rarity of each of its words; the score is their inner product, in whole numbers.
Documents of similar length are put together, and every batch of them grows a ball tree:
halves of halves, each with its centroid and the greatest distance from it. For a passage
these bound the score of all documents below a node, and nodes are opened best bound first
until none can reach the worst of the best documents so far.

A single radius says little in thousands of dimensions. So words are put into bands of
similar rarity, and a node keeps a radius for each band; the bound adds up the bands, and
leaves out words that no document below the node has.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.llm.storage import stored

RESULTS = 10
#: Passages searched for in one pass over the documents.
BLOCK_ITEMS = 1000
#: Documents below a node that is not split again.
LEAF_DOCUMENTS = 64
#: Times that a split into halves is improved.
SPLIT_ROUNDS = 4
#: Share of a document's length in how much its counts are damped, in percent.
LENGTH_PERCENT = 90

#: Relative allowance for rounding. It exceeds the error of sums of millions of doubles.
ROUNDING = 1e-9
#: Stands for a missing doc_id, which is smaller than any other.
_NO_ID = -(1 << 63)
#: Separators become blanks and A-Z lower case; bytes of non-ASCII characters stay.
_TERM_BYTES = bytes((b if b >= 0x80 or chr(b).isalnum() else 0x20) for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or b"").translate(_TERM_BYTES).split()


class Vectors(NamedTuple):
    """Sparse vectors; number i has ``values[starts[i]:starts[i + 1]]`` in the dimensions ``terms[...]``. None is empty."""

    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        lengths = np.diff(self.starts)[rows]
        starts = np.append(0, np.cumsum(lengths))
        places = np.repeat(self.starts[rows] - starts[:-1], lengths) + np.arange(starts[-1])
        return Vectors(starts, self.terms[places], self.values[places])

    def part(self, first: int, last: int) -> Vectors:
        inside = slice(self.starts[first], self.starts[last])
        return Vectors(self.starts[first : last + 1] - self.starts[first], self.terms[inside], self.values[inside])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * dense[self.terms], self.starts[:-1])


class BallTree:
    """Documents with their ids, arranged for searches; ``weights`` holds the weight of every term."""

    def __init__(self, ids: np.ndarray, vectors: Vectors, weights: np.ndarray):
        self._known, local = np.unique(vectors.terms, return_inverse=True)
        weights = weights[self._known]
        # With the root of its weight on both sides, a term counts as much in distances as in scores.
        self._roots = np.sqrt(weights)
        bands, self._band = np.unique(weights // 1000, return_inverse=True)
        self._bands = len(bands)
        self._children: list[tuple[int, int] | None] = []
        self._spans: list[tuple[int, int]] = []
        self._radii: list[np.ndarray] = []
        self._centroids: list[tuple[np.ndarray, np.ndarray]] = []
        self._order: list[np.ndarray] = []
        self._grow(np.arange(len(ids)), Vectors(vectors.starts, local, vectors.values * self._roots[local]), 0)
        order = np.concatenate(self._order)
        self._ids = ids[order]
        self._vectors = Vectors(vectors.starts, local, vectors.values).take(order)
        self._radii = np.array(self._radii)
        # Centroids by term, so that a passage reads only those of its own terms.
        node = np.repeat(np.arange(len(self._centroids)), [len(t) for t, _ in self._centroids])
        term, value = (np.concatenate(part) for part in zip(*self._centroids))
        by_term = np.argsort(term, kind="stable")
        self._node, self._value = node[by_term], value[by_term]
        self._term_starts = np.searchsorted(term[by_term], np.arange(len(weights) + 1))

    def _grow(self, rows: np.ndarray, vectors: Vectors, first: int) -> int:
        """Add the node of the documents ``rows`` and all below it; its documents are placed from ``first`` on."""
        node, count, bands = len(self._spans), len(rows), self._bands
        centroid = np.bincount(vectors.terms, weights=vectors.values, minlength=len(self._roots)) / count
        cell = np.repeat(np.arange(count) * bands, np.diff(vectors.starts)) + self._band[vectors.terms]
        square = np.bincount(cell, weights=vectors.values**2, minlength=count * bands).reshape(count, bands)
        product = np.bincount(cell, weights=vectors.values * centroid[vectors.terms], minlength=count * bands)
        own = np.bincount(self._band, weights=centroid**2, minlength=bands)
        distance = np.maximum(square + own - 2 * product.reshape(count, bands), 0)
        self._radii.append(np.sqrt(distance + ROUNDING * (square + own)).max(axis=0))
        present = np.flatnonzero(centroid)
        self._centroids.append((present, centroid[present]))
        self._spans.append((first, first + count))
        self._children.append(None)
        if count <= LEAF_DOCUMENTS:
            self._order.append(rows)
            return node
        one = self._dense(vectors, int(distance.sum(axis=1).argmax()))
        other = self._dense(vectors, int((square.sum(axis=1) - 2 * vectors.dot(one)).argmax()))
        direction = one - other
        for _ in range(SPLIT_ROUNDS):
            along = np.argsort(vectors.dot(direction), kind="stable")
            halves = along[: count // 2], along[count // 2 :]
            # From one half's centroid to the other's; similar documents gather on one side.
            side = np.ones(count)
            side[halves[0]] = -1
            direction = np.bincount(vectors.terms, weights=vectors.values * np.repeat(side, np.diff(vectors.starts)), minlength=len(self._roots))
        left = self._grow(rows[halves[0]], vectors.take(halves[0]), first)
        self._children[node] = left, self._grow(rows[halves[1]], vectors.take(halves[1]), first + count // 2)
        return node

    def _dense(self, vectors: Vectors, row: int) -> np.ndarray:
        dense = np.zeros(len(self._roots))
        inside = slice(vectors.starts[row], vectors.starts[row + 1])
        dense[vectors.terms[inside]] = vectors.values[inside]
        return dense

    def _bounds(self, wanted: np.ndarray) -> np.ndarray:
        """For every node, a number that no document below it exceeds in score."""
        spans = [slice(self._term_starts[t], self._term_starts[t + 1]) for t in wanted]
        term = np.repeat(wanted, [s.stop - s.start for s in spans])
        node, value = (np.concatenate([part[s] for s in spans]) for part in (self._node, self._value))
        centre = np.bincount(node, weights=value * self._roots[term], minlength=len(self._spans))
        # Only terms that some document of the node has can add to its score.
        cell = node * self._bands + self._band[term]
        reach = np.bincount(cell, weights=self._roots[term] ** 2, minlength=self._radii.size).reshape(self._radii.shape)
        return (centre + (self._radii * np.sqrt(reach)).sum(axis=1)) * (1 + ROUNDING) + 1

    def improve(self, best: tuple[np.ndarray, np.ndarray], wanted: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of ``best`` (ids and scores) and all documents here, for the terms ``wanted``."""
        place = np.minimum(np.searchsorted(self._known, wanted), len(self._known) - 1)
        place = place[self._known[place] == wanted]
        if not len(place):
            return best
        passage = np.zeros(len(self._known), dtype=np.int64)
        passage[place] = weights[self._known[place]]
        bounds = self._bounds(place)
        open_nodes = [(-bounds[0], 0)]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            if len(best[0]) == k and -bound < best[1][-1]:  # all others can only lose
                break
            if self._children[node]:
                for child in self._children[node]:
                    heapq.heappush(open_nodes, (-bounds[child], child))
                continue
            first, last = self._spans[node]
            scores = self._vectors.part(first, last).dot(passage)
            good = np.flatnonzero(scores >= (best[1][-1] if len(best[0]) == k else 1))
            if len(good):
                ids, scores = np.append(best[0], self._ids[first + good]), np.append(best[1], scores[good])
                order = np.lexsort((ids, -scores))[:k]
                best = ids[order], scores[order]
        return best


def _count_terms(vocabulary: dict[bytes, int]):
    """Length of every document, and how often it has each term of ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers, counts = [], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                found = {vocabulary[word]: often for word, often in Counter(words).items() if word in vocabulary}
                lengths.append(len(words))
                numbers.append(np.fromiter(found, dtype="<i4").tobytes())
                counts.append(np.fromiter(found.values(), dtype="<i4").tobytes())
            columns = [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(numbers, pa.binary()), pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    return count


def _holders(size: int):
    """How many documents of a task have each of ``size`` terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["terms"].to_pylist()), dtype="<i4"), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["term", "documents"])

    return count


def _search(items: list[tuple[int | None, np.ndarray]], weights: np.ndarray, documents: int, length: int, k: int):
    def vectors_of(batch: pa.RecordBatch) -> tuple[np.ndarray, Vectors]:
        sizes = np.array([len(x) // 4 for x in batch["terms"].to_pylist()])
        numbers, counts = (np.frombuffer(b"".join(batch[c].to_pylist()), dtype="<i4").astype(np.int64) for c in ("terms", "counts"))
        damping = 100 - LENGTH_PERCENT + LENGTH_PERCENT * batch["n"].to_numpy() * documents // length
        values = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(damping, sizes))
        return batch["doc_id"].to_numpy(), Vectors(np.append(0, np.cumsum(sizes)), numbers, values)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, dtype=np.int64)
        best = [(nothing, nothing)] * len(items)
        for batch in batches:
            if batch.num_rows:
                tree = BallTree(*vectors_of(batch), weights)
                best = [tree.improve(found, wanted, weights, k) for found, (_, wanted) in zip(best, items)]
        owners = [item_id for (item_id, _), (ids, _) in zip(items, best) for _ in ids]
        columns = [pa.array(owners, pa.int64()), *(pa.array(np.concatenate([b[part] for b in best])) for part in (0, 1))]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return search


def _search_block(docs: DataFrame, items: list[tuple[int | None, bytes | None]], k: int) -> DataFrame | None:
    """The best documents of a bounded list of passages, or None if there are none."""
    found = {word for _, text in items for word in terms(text)}
    vocabulary = {word: number for number, word in enumerate(sorted(found))}
    if not vocabulary:
        return None
    vectors = stored(docs.mapInArrow(_count_terms(vocabulary), "doc_id long, n long, terms binary, counts binary"), "term-counts")
    documents, length = vectors.filter("n > 0").agg(F.count("*"), F.sum("n")).first()
    if not documents:
        return None
    holders = vectors.mapInArrow(_holders(len(vocabulary)), "term long, documents long").groupBy("term").agg(F.sum("documents"))
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for term, held in holders.collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))
    wanted = [(item_id, np.array(sorted({vocabulary[word] for word in terms(text)}), dtype=np.int64)) for item_id, text in items]
    related = vectors.filter(F.length("terms") > 0).repartitionByRange("n", "doc_id").sortWithinPartitions("n", "doc_id")
    best = related.mapInArrow(_search(wanted, weights, documents, length, k), "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) that score highest for each item (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, only scores above 0;
    equal ones by ascending ``doc_id``. A missing text has no words, and an item without
    words no rows. Every row of ``docs`` is a document; a missing doc_id is the smallest.
    Of items that repeat an id the smallest text counts. Other columns are ignored.

    Items are taken in blocks of about a thousand, and each block reads all documents once.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text")
    )
    passages = items.select(F.col("item_id").cast("long").alias("item_id"), "text").groupBy("item_id").agg(F.min("text").cast("binary").alias("text"))
    blocks = max(1, -(-passages.count() // BLOCK_ITEMS))
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        chosen = passages.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        found = _search_block(texts, [(item_id, text) for item_id, text in chosen.collect()], k)
        if found is not None:
            result = result.unionByName(found.select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"))
    return result


def lexical_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten best of all ``documents`` for every ``benchmark`` passage."""
    return ranked_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
