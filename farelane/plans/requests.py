"""Validation of logged requests to load monthly datasets.

A request names a colour, a year and a list of months. Valid requests turn
into one dataset key per distinct valid month; malformed requests and months
are rejected with a reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.keys import TRIP_COLORS, dataset_key
from farelane.functions.timestamps import seconds_between
from farelane.session import new_work_dir
from farelane.sources.tables import LOAD_REQUESTS, LOAD_RUNS, read_table

REJECT_COLUMNS = ("request_id", "month", "reason")


def _request_reason() -> Column:
    color = F.col("color")
    return (
        F.when(color.isNull(), "color is missing")
        .when(~color.isin(*TRIP_COLORS), "unknown color")
        .when(F.col("year").isNull(), "year is missing")
        .when(F.col("months").isNull(), "month list is missing")
    )


def expand_load_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into accepted monthly keys and rejects.

    Returns ``(accepted, rejected)``. ``accepted`` has one row per request and
    distinct valid month: request_id, color, year, month, dataset_key.
    ``rejected`` has request_id, month (NULL for a whole request) and reason.
    An empty month list yields neither.
    """
    checked = requests.withColumn("_reason", _request_reason())
    bad_requests = checked.filter(F.col("_reason").isNotNull()).select(
        "request_id", F.lit(None).cast("bigint").alias("month"), F.col("_reason").alias("reason")
    )
    months = checked.filter(F.col("_reason").isNull()).select(
        "request_id", "color", "year", F.explode("months").alias("month")
    )
    month_ok = F.col("month").between(1, 12)
    bad_months = (
        months.filter(~F.coalesce(month_ok, F.lit(False)))
        .select(
            "request_id",
            "month",
            F.when(F.col("month").isNull(), "month is missing")
            .otherwise("month outside 1 to 12")
            .alias("reason"),
        )
        .distinct()
    )
    accepted = (
        months.filter(month_ok)
        .dropDuplicates(["request_id", "month"])
        .withColumn("dataset_key", dataset_key("color", "year", "month"))
        .select("request_id", "color", "year", "month", "dataset_key")
    )
    return accepted, bad_requests.unionByName(bad_months)


LOAD_REQUEST_EXPANSION_SQL = """
SELECT DISTINCT request_id, color, year, month,
       printf('%s_tripdata_%d-%02d', color, year, month) AS dataset_key
FROM (SELECT request_id, color, year, unnest(months) AS month FROM load_requests
      WHERE color IN ('yellow', 'green', 'fhv') AND year IS NOT NULL AND months IS NOT NULL) AS m
WHERE month BETWEEN 1 AND 12
"""


def load_request_expansion_job(
    spark: SparkSession, root: str, reject_dir: str | None = None
) -> DataFrame:
    """Accepted monthly keys; rejects are written as Parquet to ``reject_dir``,
    which must not exist yet (a fresh folder under the session's checkpoint
    root when not given)."""
    accepted, rejected = expand_load_requests(read_table(spark, root, LOAD_REQUESTS))
    rejected.write.parquet(reject_dir or new_work_dir(spark, "load-request-rejects"))
    return accepted


def _requested_loads(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per request and valid month, with the moment that its file was first loaded."""
    accepted, _ = expand_load_requests(requests)
    loads = runs.filter("status = 'done'").groupBy("file_name").agg(F.min("finished_at").alias("loaded_at"))
    months = accepted.withColumn("file_name", F.concat("dataset_key", F.lit(".csv.gz")))
    return months.join(loads, "file_name", "left")


def request_turnaround(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Per valid request, how many of its months are loaded and when it was complete.

    A month counts as loaded from the first finished load of its file, whoever asked for it.
    ``served_at`` is the request's own time if all was there already, and NULL while a month
    is missing. ``wait_hours`` is the time from the request until then.
    """
    served = (
        _requested_loads(requests, runs)
        .groupBy("request_id")
        .agg(F.count("*").alias("month_count"), F.count("loaded_at").alias("loaded_count"), F.max("loaded_at").alias("last_load"))
        .join(requests.select("request_id", "requested_at"), "request_id")
        .withColumn("served_at", F.when(F.col("month_count") == F.col("loaded_count"), F.greatest("requested_at", "last_load")))
    )
    wait = seconds_between("requested_at", "served_at").cast("double") / 3600
    return served.select("request_id", "month_count", "loaded_count", "served_at", wait.alias("wait_hours"))


def months_to_load(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Each requested month that isn't loaded yet, once, with the number of requests that wait for it."""
    waiting = _requested_loads(requests, runs).filter(F.col("loaded_at").isNull())
    return waiting.groupBy("dataset_key").agg(F.count_distinct("request_id").alias("waiting_requests"))


REQUEST_TURNAROUND_SQL = """
WITH months AS (
  SELECT DISTINCT request_id, requested_at, printf('%s_tripdata_%d-%02d.csv.gz', color, year, month) AS file_name
  FROM (SELECT *, unnest(months) AS month FROM load_requests WHERE color IN ('yellow', 'green', 'fhv') AND year IS NOT NULL) AS m
  WHERE month BETWEEN 1 AND 12
), loads AS (
  SELECT file_name, MIN(finished_at) AS loaded_at FROM load_runs WHERE status = 'done' GROUP BY 1
), served AS (
  SELECT request_id, requested_at, COUNT(*) AS month_count, COUNT(loaded_at) AS loaded_count,
         CASE WHEN COUNT(*) = COUNT(loaded_at) THEN GREATEST(requested_at, MAX(loaded_at)) END AS served_at
  FROM months LEFT JOIN loads USING (file_name) GROUP BY 1, 2
)
SELECT request_id, CAST(month_count AS BIGINT) AS month_count, CAST(loaded_count AS BIGINT) AS loaded_count, served_at,
       date_diff('microsecond', requested_at, served_at) / 3600000000.0 AS wait_hours
FROM served
"""


def request_turnaround_job(spark: SparkSession, root: str, pending_dir: str | None = None) -> DataFrame:
    """The turnaround of all requests; the months still to be loaded go to ``pending_dir``, a new folder."""
    requests, runs = read_table(spark, root, LOAD_REQUESTS), read_table(spark, root, LOAD_RUNS)
    months_to_load(requests, runs).write.parquet(pending_dir or new_work_dir(spark, "months-to-load"))
    return request_turnaround(requests, runs)
