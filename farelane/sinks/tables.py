"""Replacing catalog tables in one step.

New rows are written to a folder of their own beside the database's tables, and only
when they are complete does the catalog point the table there. Readers see the old rows
or the new ones, and a load that fails changes nothing. The folder that a table pointed
to before is left as it is, for whoever keeps or clears old versions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class OtherColumnsError(ValueError):
    """A table to be replaced has other columns than the new rows."""


def _columns(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def stage_rows(rows: DataFrame, table: str) -> str:
    """Write rows for ``table`` to a new folder, and return it; the table stays as it is."""
    catalog = rows.sparkSession.catalog
    database, _, name = table.rpartition(".")
    root = catalog.getDatabase(database or catalog.currentDatabase()).locationUri
    folder = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(folder)
    return folder


def switch_table(spark: SparkSession, table: str, folder: str, schema: T.StructType) -> None:
    """Let an unpartitioned table, created if absent, consist of the Parquet files in ``folder``."""
    if spark.catalog.tableExists(table):
        if _columns(spark.table(table).schema) != _columns(schema):
            raise OtherColumnsError(f"{table} has other columns than its new rows")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def replace_table(rows: DataFrame, table: str) -> None:
    """Replace the rows of an unpartitioned table, created if absent, in one step."""
    switch_table(rows.sparkSession, table, stage_rows(rows, table), rows.schema)
