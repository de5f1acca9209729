"""From raw documents to training sequences, as a chain of stages.

Each stage reads what the one before it kept, so that it can be run, checked and
repeated by itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from farelane.llm.exact_dedup import drop_exact_copies
from farelane.llm.minhash_dedup import drop_near_copies
from farelane.llm.packing import TOKENIZER_FILE, packed
from farelane.llm.storage import stored
from farelane.llm.substring_dedup import drop_repeated_passages
from farelane.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't predicted to be toxic, learned from ``labels``."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has as well."""
    return drop_repeated_passages(docs)


def as_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("substring dedup", without_repeated_passages),
    ("packing", as_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequences of ``documents``; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
