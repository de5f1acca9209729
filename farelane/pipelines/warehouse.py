"""Lake months and trip files into catalog (warehouse) tables.

- :func:`lake_to_warehouse` appends one lake month to a table, setting a
  missing passenger count to 0 with a before-and-after audit.
- :func:`lake_months_to_warehouse` appends several months unchanged, each to
  its own ``{color}_trip_data_{year}_{MM}`` table, and reports rows per month
  and in total.
- :func:`create_external_csv_table` declares a table over a glob of gzip
  CSV files in place; :func:`read_external` refreshes its file listing so
  files added later are seen.
- :func:`materialize` copies a table into a managed, unpartitioned one.
- :func:`partition_by_day_clustered` stores trips partitioned by pickup day,
  with rows of one base stored together in base order inside each day.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.functions.keys import dataset_key_text
from farelane.functions.timestamps import calendar_date
from farelane.operators.filters import fill_missing_passengers
from farelane.pipelines.lake import read_lake
from farelane.sources.tables import parsed_schema

LOG = logging.getLogger(__name__)

# Rows per file written into warehouse tables.
DEFAULT_MAX_RECORDS_PER_FILE = 500_000


@dataclass
class MissingAudit:
    """Missing passenger counts before and after filling, and rows appended."""

    missing_before: int
    missing_after: int
    rows_written: int


def append_table(df: DataFrame, table: str, max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE) -> None:
    """Append rows to a catalog table, creating it when absent.

    A rerun appends again; appending is not idempotent.
    """
    (
        df.write.mode("append")
        .option("maxRecordsPerFile", max_records_per_file)
        .format("parquet")
        .saveAsTable(table)
    )


def lake_to_warehouse(
    spark: SparkSession,
    lake_root: str,
    color: str,
    year: int,
    month: int,
    table: str,
    max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
) -> MissingAudit:
    """Append one lake month to ``table`` with missing passenger counts set to 0."""
    cols = [f.name for f in parsed_schema(color).fields]
    rows = read_lake(spark, lake_root, color, year, [month]).select(*cols)
    before, after = Observation("missing_before"), Observation("missing_after")
    missing = F.count_if(F.col("passenger_count").isNull() | F.isnan("passenger_count"))
    filled = fill_missing_passengers(rows.observe(before, missing.alias("missing"))).observe(
        after, missing.alias("missing"), F.count(F.lit(1)).alias("rows")
    )
    append_table(filled, table, max_records_per_file)
    audit = MissingAudit(
        missing_before=int(before.get["missing"]),
        missing_after=int(after.get["missing"]),
        rows_written=int(after.get["rows"]),
    )
    LOG.info("%s %d-%02d -> %s: missing passengers before %d, after %d; %d rows", color, year, month,
             table, audit.missing_before, audit.missing_after, audit.rows_written)
    return audit


def month_table_name(color: str, year: int, month: int) -> str:
    return f"{color}_trip_data_{int(year)}_{int(month):02d}"


LOAD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("month", T.IntegerType(), True),
        T.StructField("dataset_key", T.StringType(), True),
        T.StructField("row_count", T.LongType(), True),
    ]
)


def lake_months_to_warehouse(
    spark: SparkSession,
    lake_root: str,
    color: str,
    year: int,
    months: Iterable[int],
    database: str | None = None,
) -> DataFrame:
    """Append each listed month, unchanged, to its own monthly table.

    Returns one row per distinct month (rows appended, 0 for an empty
    month) plus a total row whose month and key are NULL.
    """
    cols = [f.name for f in parsed_schema(color).fields]
    report = []
    for m in sorted({int(x) for x in months}):
        obs = Observation(f"rows_{m}")
        rows = read_lake(spark, lake_root, color, year, [m]).select(*cols)
        name = month_table_name(color, year, m)
        append_table(rows.observe(obs, F.count(F.lit(1)).alias("rows")), f"{database}.{name}" if database else name)
        report.append((m, dataset_key_text(color, year, m), int(obs.get.get("rows", 0))))
    total = sum(r[2] for r in report)
    return spark.createDataFrame(report + [(None, None, total)], LOAD_REPORT_SCHEMA)


# --- external, materialised and partitioned tables ------------------------------


def create_external_csv_table(
    spark: SparkSession, table: str, schema: T.StructType, path_glob: str
) -> None:
    """Create or replace a table over gzip CSV files with a header, left in place.

    A line with too few or too many values stops every query that reads its file, and a
    value that doesn't fit its column those that ask for the column.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING csv "
        f"OPTIONS (path '{path_glob}', header 'true', enforceSchema 'false', "
        "timestampNTZFormat 'yyyy-MM-dd HH:mm:ss', mode 'FAILFAST', columnPruning 'false')"
    )


def read_external(spark: SparkSession, table: str) -> DataFrame:
    """Read an external table after refreshing its cached file listing."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def materialize(spark: SparkSession, source: DataFrame, table: str) -> DataFrame:
    """Store rows as a managed, unpartitioned Parquet table, replacing any old one."""
    source.write.mode("overwrite").format("parquet").saveAsTable(table)
    return spark.table(table)


def partition_by_day_clustered(
    spark: SparkSession,
    trips: DataFrame,
    table: str,
    ts: str = "pickup_datetime",
    cluster: str = "affiliated_base_number",
    num_ranges: int | None = None,
) -> DataFrame:
    """Store trips partitioned by the day of ``ts``, clustered by ``cluster``.

    Rows are range-partitioned on (day, cluster key, time), so a busy day or
    a dominant key is split over several tasks instead of one, and each
    task's files are sorted by key: rows of a key sit together, in key order,
    and Parquet min/max statistics skip files of other keys. Each row group also
    has a Bloom filter of its keys, so that a search for one key skips row groups
    that lie around it without having it. Spark asks the filters for text keys in
    ``=`` and ``IN`` conditions.
    """
    with_day = trips.withColumn("pickup_date", calendar_date(ts))
    keys = ("pickup_date", cluster, ts)
    # Without an explicit count, adaptive execution sizes the ranges from the data.
    ranged = (
        with_day.repartitionByRange(num_ranges, *keys) if num_ranges else with_day.repartitionByRange(*keys)
    )
    laid_out = ranged.sortWithinPartitions(*keys)
    writer = laid_out.write.mode("overwrite").format("parquet").option(f"parquet.bloom.filter.enabled#{cluster}", "true")
    writer.partitionBy("pickup_date").saveAsTable(table)
    return spark.table(table)


def bases_in_day_range(
    spark: SparkSession,
    table: str,
    lo: str | dt.date,
    hi: str | dt.date,
    column: str = "affiliated_base_number",
) -> DataFrame:
    """Distinct values of ``column`` on days ``lo`` to ``hi``, reading only those day partitions."""
    lo_d = lo if isinstance(lo, dt.date) else dt.date.fromisoformat(lo)
    hi_d = hi if isinstance(hi, dt.date) else dt.date.fromisoformat(hi)
    return (
        spark.table(table)
        .filter(F.col("pickup_date").between(F.lit(lo_d), F.lit(hi_d)))
        .select(column)
        .distinct()
    )
