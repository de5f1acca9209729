"""Logged load requests served end to end: from request to warehouse table."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farelane.functions.keys import dataset_key
from farelane.pipelines.lake import clear_quarantine, quarantine_times, with_parsed_times
from farelane.pipelines.warehouse import month_table_name
from farelane.plans.requests import expand_load_requests
from farelane.sinks.tables import OtherColumnsError, stage_rows, switch_table
from farelane.sources.monthly_files import UnknownColumnError, read_trip_csv
from farelane.sources.tables import parsed_schema
from farelane.sources.url_manifest import fetch_files

LOG = logging.getLogger(__name__)

# Months loaded at the same time, or as many as there are cores: a gzip file keeps one of them busy while it is read.
LEAST_PARALLEL_LOADS = 4


def load_month_table(spark: SparkSession, path: str, color: str, table: str, quarantine_dir: str) -> None:
    """Replace a monthly table by the rows of one CSV file, with parsed times.

    Rows with invalid time text go to the quarantine. The table changes in one step and
    last, so a file that can't be read to its end leaves it as it was.
    """
    bad = Observation("bad_time_rows")
    timed = with_parsed_times(read_trip_csv(spark, [path], color, spread=True), color)
    timed = timed.observe(bad, F.count_if("invalid_time").alias("rows"))
    rows = timed.filter(~F.col("invalid_time")).select(*parsed_schema(color).fieldNames())
    folder = stage_rows(rows, table)
    if bad.get.get("rows"):
        quarantine_times(spark, [path], color, quarantine_dir)
    else:
        clear_quarantine(spark, [path], quarantine_dir)
    switch_table(spark, table, folder, parsed_schema(color))


def requested_datasets(requests: DataFrame, trip_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Requested months with their newest listed file, and rejected requests with reasons.

    The first has one row per distinct valid colour, year and month: ``dataset_key``,
    ``color``, ``year``, ``month``, ``request_count`` (distinct requests), ``listed``,
    ``file_name`` and ``url``.
    """
    accepted, rejected = expand_load_requests(requests)
    month = ("color", "year", "month")
    wanted = accepted.groupBy(*month).agg(F.count_distinct("request_id").alias("request_count"))
    newest = trip_files.groupBy(*month).agg(F.max_by(F.struct("file_name", "url"), "published_at").alias("file"))
    datasets = wanted.join(newest, list(month), "left").select(
        dataset_key(*month).alias("dataset_key"),
        *month,
        "request_count",
        F.col("file").isNotNull().alias("listed"),
        "file.file_name",
        "file.url",
    )
    return datasets, rejected


def requests_to_warehouse(
    spark: SparkSession,
    requests: DataFrame,
    trip_files: DataFrame,
    landing_dir: str,
    quarantine_dir: str,
    reject_dir: str,
    database: str | None = None,
    rewrite_from: str | None = None,
    rewrite_to: str | None = None,
) -> DataFrame:
    """Fetch every validly requested month once and store it in its own table.

    Tables are named ``{color}_trip_data_{year}_{MM}``. Returns one row per requested month:
    ``dataset_key``, ``request_count``, ``status`` and ``row_count``, which is read back from
    the table. The status is ``loaded``, ``not_listed`` (no published file), ``no_url`` or
    ``failed``; unless loaded, the table stays as it was and ``row_count`` is 0. Rejected
    requests and months are written with a reason to ``reject_dir``, which must not exist yet.
    ``landing_dir`` must be a folder that all executors share.
    """
    datasets, rejected = requested_datasets(requests, trip_files)
    rejected.write.parquet(reject_dir)
    datasets = datasets.checkpoint()
    # Fetching has side effects, so it runs once and its short report is kept.
    files = datasets.filter("listed").select("file_name", "url").distinct()
    fetched = {f["file_name"]: f for f in fetch_files(files, landing_dir, rewrite_from, rewrite_to).checkpoint().collect()}

    def load(dataset) -> tuple[str, int, str, int]:
        key, count = dataset["dataset_key"], dataset["request_count"]
        if not dataset["listed"]:
            return key, count, "not_listed", 0
        file = fetched[dataset["file_name"]]
        if file["status"] != "loaded":
            return key, count, "no_url" if file["status"] == "no_url" else "failed", 0
        name = month_table_name(dataset["color"], dataset["year"], dataset["month"])
        table = f"{database}.{name}" if database else name
        try:
            load_month_table(spark, file["landed_path"], dataset["color"], table, quarantine_dir)
        except (Py4JJavaError, PySparkException, UnknownColumnError, OtherColumnsError) as error:
            LOG.warning("%s can't be loaded: %s", key, str(error)[:500])
            return key, count, "failed", 0
        return key, count, "loaded", spark.table(table).count()

    with ThreadPoolExecutor(max(LEAST_PARALLEL_LOADS, spark.sparkContext.defaultParallelism)) as pool:
        report = list(pool.map(inheritable_thread_target(spark)(load), datasets.collect()))
    return spark.createDataFrame(report, "dataset_key string, request_count bigint, status string, row_count bigint")
