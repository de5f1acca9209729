"""Jobs driven by the manifest of published monthly files.

- :func:`url_manifest_ingest` fetches the files listed for a colour and
  year (latest listing of each name) on the executors and reports, per
  file, its URL, a status and the data lines read.
- :func:`manifest_to_lake` fetches them in the same way and publishes each as
  a lake month.
- :func:`latest_available_month` and :func:`scheduled_month_load` pick the
  month that most recently became available and convert it into the lake;
  run monthly by any scheduler.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.keys import file_color, file_month, file_name_for, parse_file_name
from farelane.pipelines import lake
from farelane.plans.combined import latest_listings
from farelane.sources.monthly_files import UnknownColumnError, path_exists
from farelane.sources.url_manifest import fetch_files, landed_row_counts

LOG = logging.getLogger(__name__)


def url_manifest_ingest(
    spark: SparkSession,
    trip_files: DataFrame,
    color: str,
    year: int,
    landing_dir: str,
    rewrite_from: str | None = None,
    rewrite_to: str | None = None,
) -> DataFrame:
    """Fetch the listed files of ``color`` and ``year``; one report row per file."""
    listed = latest_listings(trip_files).filter(
        (F.col("color") == color) & (F.col("year") == int(year))
    )
    # The fetch has side effects (files land), so it runs exactly once here
    # and its small report is materialised before the landed files are read.
    fetched = fetch_files(listed, landing_dir, rewrite_from, rewrite_to).checkpoint(eager=True)
    landed = [r["landed_path"] for r in fetched.filter("status = 'loaded'").select("landed_path").collect()]
    counts = landed_row_counts(spark, landed)
    return fetched.join(counts, "file_name", "left").select(
        "file_name",
        "url",
        "status",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def latest_available_month(
    trip_files: DataFrame, color: str, as_of: dt.datetime | None = None
) -> tuple[int, int] | None:
    """(year, month) of the colour's file published most recently by ``as_of``."""
    listed = trip_files.filter(F.col("color") == color)
    if as_of is not None:
        listed = listed.filter(F.col("published_at") <= F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
    row = listed.orderBy(F.desc("published_at"), F.desc("year"), F.desc("month")).select("year", "month").first()
    return (int(row["year"]), int(row["month"])) if row else None


def scheduled_month_load(
    spark: SparkSession,
    trip_files: DataFrame,
    files_dir: str,
    lake_root: str,
    quarantine_dir: str,
    color: str = "yellow",
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Convert the most recently published month into the lake and return its rows."""
    picked = latest_available_month(trip_files, color, as_of)
    if picked is None:
        return spark.createDataFrame([], lake.lake_schema(color))
    year, month = picked
    path = f"{files_dir.rstrip('/')}/{file_name_for(color, year, month)}"
    lake.csv_to_lake(spark, path, lake_root, quarantine_dir, color, year, month)
    return lake.read_lake(spark, lake_root, color, year, [month])


def _publish_readable(
    spark: SparkSession, paths: Sequence[str], lake_root: str, quarantine_dir: str, color: str, year: int
) -> list[str]:
    """Publish monthly files as lake months and return those that could be read.

    All are written by one job. If that fails, nothing of it is visible and they are
    written one by one, so that a broken file holds up no other.
    """
    if not paths:
        return []
    try:
        lake.backfill_months(spark, paths, lake_root, quarantine_dir, color, year, [parse_file_name(p)[2] for p in paths])
        return list(paths)
    except (Py4JJavaError, PySparkException, UnknownColumnError) as error:
        if len(paths) == 1:
            LOG.warning("%s can't be published: %s", paths[0], str(error)[:500])
            return []
    return [p for one in paths for p in _publish_readable(spark, [one], lake_root, quarantine_dir, color, year)]


def manifest_to_lake(
    spark: SparkSession,
    trip_files: DataFrame,
    colors: Sequence[str],
    year: int,
    landing_dir: str,
    lake_root: str,
    quarantine_dir: str,
    rewrite_from: str | None = None,
    rewrite_to: str | None = None,
) -> DataFrame:
    """Fetch the latest listed files of ``colors`` and ``year`` and publish each as a lake month.

    ``landing_dir`` must be a folder that all executors share. Returns one row per
    file: ``file_name``, ``url``, ``status`` (``loaded``, ``no_url`` or ``failed``),
    ``row_count`` (the month's lake rows) and ``quarantined_count`` (its rows with bad
    time text). A file that isn't loaded leaves its lake month as it was.
    """
    listed = latest_listings(trip_files).filter(F.col("color").isin(*colors) & (F.col("year") == int(year)))
    fetched = fetch_files(listed, landing_dir, rewrite_from, rewrite_to).checkpoint(eager=True)
    landed = sorted(r[0] for r in fetched.filter("status = 'loaded'").select("landed_path").collect())
    published = []
    for color in colors:
        paths = [p for p in landed if (parse_file_name(p) or ())[:2] == (color, int(year))]
        published += _publish_readable(spark, paths, lake_root, quarantine_dir, color, year)
    is_loaded = F.coalesce(F.col("landed_path").isin(published), F.lit(False))
    report = fetched.select(
        "file_name", "url", F.when(is_loaded, "loaded").when(F.col("status") == "no_url", "no_url").otherwise("failed").alias("status")
    )
    none = spark.createDataFrame([], "file_name string, n bigint")
    rows, bad = none, none
    if published:
        keys = spark.read.schema("color string, year int, month int").parquet(lake_root).filter(F.col("year") == int(year))
        per_month = keys.groupBy("color", "month").agg(F.count(F.lit(1)).alias("n"))
        files = report.select("file_name", file_color("file_name").alias("color"), file_month("file_name").alias("month"))
        rows = files.join(per_month, ["color", "month"]).select("file_name", "n")
    if path_exists(spark, quarantine_dir):
        values = lake.read_quarantine(spark, quarantine_dir)
        bad = values.groupBy(F.col("source_file").alias("file_name")).agg(F.count_distinct("line").alias("n"))

    def count(name: str):
        return F.when(F.col("status") == "loaded", F.coalesce(name, F.lit(0))).otherwise(0).cast("bigint").alias(name)

    counted = report.join(rows.withColumnRenamed("n", "row_count"), "file_name", "left").join(
        bad.withColumnRenamed("n", "quarantined_count"), "file_name", "left"
    )
    return counted.select("file_name", "url", "status", count("row_count"), count("quarantined_count"))
