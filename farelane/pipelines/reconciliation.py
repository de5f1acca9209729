"""Lake months against their warehouse tables: what is missing, what is surplus, and mending it."""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.pipelines.lake import month_path, read_lake
from farelane.pipelines.warehouse import month_table_name
from farelane.sinks.tables import replace_table
from farelane.sources.monthly_files import path_exists
from farelane.sources.tables import parsed_schema

LOG = logging.getLogger(__name__)

REPORT_SCHEMA = "month int, lake_rows bigint, warehouse_rows bigint, missing_rows bigint, surplus_rows bigint"


def compare_months(
    spark: SparkSession, lake_root: str, color: str, year: int, database: str | None = None
) -> DataFrame:
    """Per lake month, its rows, those of its table, and how many the table lacks or has too many.

    Whole rows are compared, and how often each occurs: a row that the month has twice and
    its table once is missing once. NULL equals NULL. A month without a table has an empty
    one. A table without one of the month's columns stops the comparison. All months are
    compared together; copies of a row are counted before anything is exchanged.
    """
    columns = [f.name for f in parsed_schema(color).fields]
    months = [m for m in range(1, 13) if path_exists(spark, month_path(lake_root, color, year, m))]
    if not months:
        return spark.createDataFrame([], REPORT_SCHEMA)
    sides = [read_lake(spark, lake_root, color, year, months).select("month", *columns, F.lit(1).alias("lake"), F.lit(0).alias("warehouse"))]
    for month in months:
        table = _table(color, year, month, database)
        if spark.catalog.tableExists(table):
            rows = spark.table(table)
            sides.append(rows.select(F.lit(month).alias("month"), *columns, F.lit(0).alias("lake"), F.lit(1).alias("warehouse")))
    counts = (
        functools.reduce(DataFrame.unionAll, sides)
        .groupBy("month", *columns)
        .agg(F.sum("lake").alias("lake"), F.sum("warehouse").alias("warehouse"))
    )
    surplus = F.greatest(F.col("warehouse") - F.col("lake"), F.lit(0))
    missing = F.greatest(F.col("lake") - F.col("warehouse"), F.lit(0))
    found = counts.groupBy("month").agg(*(F.sum(c) for c in (F.col("lake"), F.col("warehouse"), missing, surplus)))
    per_month = {row[0]: tuple(row) for row in found.collect()}
    return spark.createDataFrame([per_month.get(m, (m, 0, 0, 0, 0)) for m in months], REPORT_SCHEMA)


def _table(color: str, year: int, month: int, database: str | None) -> str:
    name = month_table_name(color, year, month)
    return f"{database}.{name}" if database else name


def reconcile_months(
    spark: SparkSession, lake_root: str, color: str, year: int, database: str | None = None
) -> DataFrame:
    """Report how the monthly tables differ from the lake, then make those that do equal to it.

    Each table that differs, or isn't there, is replaced in one step by its lake month; the
    others and the lake are only read. Returns :func:`compare_months` as found before.
    """
    columns = [f.name for f in parsed_schema(color).fields]
    report = compare_months(spark, lake_root, color, year, database)
    for row in report.collect():
        table = _table(color, year, row["month"], database)
        if row["missing_rows"] or row["surplus_rows"] or not spark.catalog.tableExists(table):
            LOG.warning("%s: %d rows missing, %d surplus; replaced", table, row["missing_rows"], row["surplus_rows"])
            replace_table(read_lake(spark, lake_root, color, year, [row["month"]]).select(*columns), table)
    return report
