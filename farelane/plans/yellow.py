"""Audits of yellow-taxi monthly files as delivered (times still text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.keys import file_month, file_year
from farelane.functions.timestamps import parse_time_text
from farelane.operators.lookups import attach_zone
from farelane.pipelines.lake import has_invalid_time
from farelane.plans import green
from farelane.sources.tables import TAXI_ZONES, YELLOW_TRIPS, read_table

PICKUP = "tpep_pickup_datetime"

DROPOFF = "tpep_dropoff_datetime"


def sql_parsed(column: str) -> str:
    """DuckDB expression: a valid time text parsed, else NULL."""
    return (
        f"CASE WHEN regexp_full_match(trim({column}), "
        "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
        f"THEN try_strptime(trim({column}), '%Y-%m-%d %H:%M:%S') END"
    )


# DuckDB condition: no yellow time text is present but invalid.
SQL_TIMES_USABLE = " AND ".join(
    f"({c} IS NULL OR trim({c}) IN ('', 'NA') OR {sql_parsed(c)} IS NOT NULL)" for c in (PICKUP, DROPOFF)
)


def passenger_audit_by_file(trips: DataFrame) -> DataFrame:
    """Per monthly file: rows, zero-passenger rows and missing passenger counts."""
    pc = F.col("passenger_count")
    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.coalesce(pc == 0, F.lit(False))).alias("zero_count"),
        F.count_if(pc.isNull()).alias("missing_count"),
    )


PASSENGER_AUDIT_BY_FILE_SQL = """
SELECT source_file, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE passenger_count = 0) AS BIGINT) AS zero_count,
       CAST(COUNT(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT) AS missing_count
FROM yellow_trips
GROUP BY source_file
"""


def duplicate_row_audit(trips: DataFrame) -> DataFrame:
    """Per monthly file: rows, distinct rows and exact repeats (NULLs equal).

    Rows are first grouped on every column (combined map-side, so a file's
    repeats collapse before the shuffle), then the groups are counted per
    file. Nothing is removed from the data.
    """
    per_row = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy("source_file")
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_count"),
        )
        .withColumn("duplicate_count", F.col("row_count") - F.col("distinct_count"))
    )


DUPLICATE_ROW_AUDIT_SQL = """
SELECT source_file, CAST(SUM(copies) AS BIGINT) AS row_count,
       CAST(COUNT(*) AS BIGINT) AS distinct_count,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS duplicate_count
FROM (SELECT *, COUNT(*) AS copies FROM yellow_trips GROUP BY ALL) AS g
GROUP BY source_file
"""


def late_row_report(trips: DataFrame) -> DataFrame:
    """Rows whose valid pickup falls outside the month named by their file,
    counted per file and pickup month.

    Rows are counted per (file, pickup month) first, parsing each time once;
    the file's own month is then read from the name on that small result,
    never per row.
    """
    per_month = (
        trips.select("source_file", parse_time_text(PICKUP).alias("_pickup"))
        .groupBy(
            "source_file",
            F.year("_pickup").cast("int").alias("pickup_year"),
            F.month("_pickup").cast("int").alias("pickup_month"),
        )
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    in_file_month = (F.col("pickup_year") == file_year("source_file")) & (
        F.col("pickup_month") == file_month("source_file")
    )
    late = F.col("pickup_year").isNotNull() & ~F.coalesce(in_file_month, F.lit(False))
    # Tied to the count so the test stays on the aggregated rows: pushed below
    # the aggregation it would parse every time text again, per row.
    return per_month.filter(F.when(F.col("trip_count") > 0, late).otherwise(F.lit(False)))


LATE_ROW_REPORT_SQL = f"""
SELECT source_file, CAST(year(pu) AS INTEGER) AS pickup_year,
       CAST(month(pu) AS INTEGER) AS pickup_month, CAST(COUNT(*) AS BIGINT) AS trip_count
FROM (
  SELECT source_file, {sql_parsed(PICKUP)} AS pu,
         CAST(regexp_extract(source_file, '_tripdata_([0-9]{{4}})-([0-9]{{2}})', 1) AS INTEGER) AS fy,
         CAST(regexp_extract(source_file, '_tripdata_([0-9]{{4}})-([0-9]{{2}})', 2) AS INTEGER) AS fm
  FROM yellow_trips
) AS p
WHERE pu IS NOT NULL AND NOT (year(pu) = fy AND month(pu) = fm)
GROUP BY 1, 2, 3
"""


def pickup_zone_trip_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup zone id (NULL included), with the zone's name.

    Counted per id first; only the small per-id result meets the lookup.
    """
    per_id = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trip_count"))
    named = attach_zone(per_id, zones, "PULocationID", "pickup", ("Zone",))
    return named.select("PULocationID", F.col("pickup_zone").alias("zone"), "trip_count")


PICKUP_ZONE_TRIP_COUNTS_SQL = """
SELECT t.PULocationID, z.Zone AS zone, CAST(COUNT(*) AS BIGINT) AS trip_count
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY 1, 2
"""


def top_tip_dropoff_zone(trips: DataFrame, zones: DataFrame, origin: str = green.DEFAULT_ORIGIN) -> DataFrame:
    """The drop-off zone name with the largest single tip on trips from ``origin``.

    Rows with invalid time text are left out, as in the lake; a tip that is not
    a number counts as missing.
    """
    kept = trips.filter(~has_invalid_time("yellow"))
    return green.top_tip_dropoff_zone(kept.withColumn("tip_amount", F.nanvl("tip_amount", F.lit(None).cast("double"))), zones, origin)


TOP_TIP_DROPOFF_ZONE_SQL = f"""
SELECT dz.Zone AS dropoff_zone, MAX(CASE WHEN NOT isnan(t.tip_amount) THEN t.tip_amount END) AS tip
FROM yellow_trips t
LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
WHERE pz.Zone = 'Skyport Terminal' AND {SQL_TIMES_USABLE}
GROUP BY dz.Zone
ORDER BY tip DESC NULLS FIRST, dropoff_zone ASC NULLS LAST
LIMIT 1
"""


# --- jobs over a root folder ------------------------------------------------


def _yellow(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, YELLOW_TRIPS)


def passenger_audit_by_file_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`passenger_audit_by_file` over the tables under ``root``."""
    return passenger_audit_by_file(_yellow(spark, root))


def duplicate_row_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`duplicate_row_audit` over the tables under ``root``."""
    return duplicate_row_audit(_yellow(spark, root))


def late_row_report_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`late_row_report` over the tables under ``root``."""
    return late_row_report(_yellow(spark, root))


def pickup_zone_trip_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`pickup_zone_trip_counts` over the tables under ``root``."""
    return pickup_zone_trip_counts(_yellow(spark, root), read_table(spark, root, TAXI_ZONES))


def yellow_top_tip_dropoff_zone_job(spark: SparkSession, root: str, origin: str = green.DEFAULT_ORIGIN) -> DataFrame:
    """:func:`top_tip_dropoff_zone` over the tables under ``root``."""
    return top_tip_dropoff_zone(_yellow(spark, root), read_table(spark, root, TAXI_ZONES), origin)
