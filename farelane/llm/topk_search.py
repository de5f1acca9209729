"""Exact nearest vectors by inner product, with Fagin's threshold algorithm.

The vectors are dealt into blocks, and a block sorts its vectors along every dimension.
For a query the lists are read together from their favourable ends; the values at the
reading position bound the score of every vector not seen yet, and reading stops when
that bound can't reach the k-th best score. The best of all blocks are ranked last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.llm.storage import stored

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 512
NEIGHBOURS = 10
#: Every so many-th vec_id is a query of the registered search.
QUERY_STEP = 100
SCALE = 1024


class SortedBlock:
    """Vectors with their order along each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but the query's own; equal scores by id."""
        used = np.flatnonzero(query)
        count, depth, step = len(self.ids), 0, 16
        seen = np.zeros(count, dtype=bool)
        places, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=self.vectors.dtype)
        falling = query[used] > 0
        while depth < count:
            until = min(count, depth + step)
            if len(used):
                rows = np.where(falling, count - 1 - np.arange(depth, until)[:, None], np.arange(depth, until)[:, None])
                found = self.order[rows, used]
            else:
                found, until = np.arange(count), count
            fresh = np.zeros(count, dtype=bool)
            fresh[found] = True
            fresh &= ~seen
            seen |= fresh
            fresh = np.flatnonzero(fresh)
            fresh = fresh[self.ids[fresh] != query_id]
            places = np.concatenate([places, fresh])
            scores = np.concatenate([scores, self.vectors[fresh] @ query])
            best = np.lexsort((places, -scores))[:k]
            places, scores = places[best], scores[best]
            if len(used) and len(places) == k:
                bound = self.vectors[found[-1].ravel(), used] @ query[used]
                if bound < scores[-1]:  # a vector not seen yet could only tie or lose
                    break
            depth, step = until, step * 2
        return self.ids[places], scores


def _matrix(vectors: list[list[int]], width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return matrix


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, queries = batch["block"][row].as_py(), batch["queries"][row].as_py()
                width = max(len(x["vector"]) for x in block + queries)
                vectors, wanted = (_matrix([x["vector"] for x in part], width) for part in (block, queries))
                if width * float(np.abs(vectors).max(initial=0)) * float(np.abs(wanted).max(initial=0)) < 2**53:
                    vectors, wanted = vectors.astype(np.float64), wanted.astype(np.float64)  # exact, and faster
                lists = SortedBlock(np.array([x["vec_id"] for x in block]), vectors)
                for query, vector in zip(queries, wanted):
                    ids, scores = lists.best(query["vec_id"], vector, k)
                    columns = [pa.array(np.full(len(ids), query["vec_id"])), pa.array(ids), pa.array(scores.astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return search


def _blocks(vectors: DataFrame, size: int, block: str, column: str) -> tuple[DataFrame, int]:
    """``vectors`` dealt by a hash of their id into blocks of about ``size``, and the number of blocks."""
    count = max(1, -(-vectors.count() // size))
    number = F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(block)
    return vectors.groupBy(number).agg(F.collect_list(F.struct("vec_id", "vector")).alias(column)), count


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows of ``embeddings`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``embedding`` (numbers); each component x counts as
    floor(1024 * x), so that scores are exact. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller vec_id, and a query never finds
    its own id. Fewer rows come only where there are fewer candidates. Vectors that are
    NULL or hold a NULL or non-finite component, and rows without an id, take no part;
    a shorter vector is 0 in the components it lacks; of rows that repeat an id the
    smallest vector counts. Scores must fit 64 bits. Other columns are ignored.
    """

    def scaled(rows: DataFrame, purpose: str) -> DataFrame:
        components = F.transform("embedding", lambda x: x.cast("double"))
        usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
        whole = F.transform(components, lambda x: F.floor(x * SCALE)).alias("vector")
        return stored(rows.filter(F.col("vec_id").isNotNull() & usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole).groupBy("vec_id").agg(F.min("vector").alias("vector")), purpose)

    asked, groups = _blocks(scaled(queries, "query-vectors"), BLOCK_QUERIES, "query_block", "queries")
    blocks, _ = _blocks(scaled(embeddings, "vectors"), BLOCK_VECTORS, "vector_block", "block")
    # Every block of vectors meets every block of queries once.
    dealt = blocks.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")))
    found = dealt.join(asked, "query_block").select("block", "queries").mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def topk_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` for each whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))
