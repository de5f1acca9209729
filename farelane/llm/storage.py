"""Intermediate tables in the shared working folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farelane.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    Later steps then start from files that survive a lost executor, and may
    read them several times without repeating the work behind them.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
