"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.storage import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """For each ``src`` its smallest neighbour or itself, beside each of its edges."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    return edges.join(least, "src").withColumn("least", F.least("src", "least"))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every id in ``links`` (two long columns).

    Alternates two steps that each tie neighbours to their smallest common
    neighbour, until every id points straight at the smallest of its component.
    The number of passes grows with the logarithm of the longest chain, and no
    step gathers the neighbours of an id.
    """
    first, second = links.columns
    edges = stored(links.select(F.greatest(first, second).alias("src"), F.least(first, second).alias("dst")).filter("src <> dst").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("dst", "src"))
        larger = _nearest(both).filter("dst > src AND dst <> least").select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()
        near = _nearest(larger)
        smaller = near.select(F.col("dst").alias("src"), "least").union(near.select("src", "least")).filter("src <> least")
        edges = stored(smaller.select("src", F.col("least").alias("dst")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("src").alias("id"), F.col("dst").alias("component")).union(edges.select("dst", "dst").distinct())
