"""Questions across the three colours and the list of published files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.functions.keys import file_color, file_month, file_year
from farelane.functions.timestamps import parse_time_text
from farelane.operators.lookups import attach_zone
from farelane.pipelines.lake import has_invalid_time
from farelane.plans.yellow import SQL_TIMES_USABLE, sql_parsed
from farelane.sources.tables import FHV_TRIPS, GREEN_TRIPS, TAXI_ZONES, TRIP_FILES, YELLOW_TRIPS, read_table

# Columns shared by every colour in the combined trip table.
UNION_COLUMNS = (
    "color",
    "pickup_datetime",
    "dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "trip_distance",
    "tip_amount",
    "affiliated_base_number",
    "source_file",
)


def all_color_trip_union(yellow: DataFrame, green: DataFrame, fhv: DataFrame) -> DataFrame:
    """Yellow, green and FHV trips in one table with common columns.

    Yellow time text is parsed (invalid or missing text gives NULL); columns
    a colour lacks are NULL. Every input row is kept.
    """
    null_double = F.lit(None).cast("double")
    y = yellow.select(
        F.lit("yellow").alias("color"),
        parse_time_text("tpep_pickup_datetime").alias("pickup_datetime"),
        parse_time_text("tpep_dropoff_datetime").alias("dropoff_datetime"),
        "PULocationID",
        "DOLocationID",
        "passenger_count",
        "trip_distance",
        "tip_amount",
        F.lit(None).cast("string").alias("affiliated_base_number"),
        "source_file",
    )
    g = green.select(
        F.lit("green").alias("color"),
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").alias("dropoff_datetime"),
        "PULocationID",
        "DOLocationID",
        "passenger_count",
        "trip_distance",
        "tip_amount",
        F.lit(None).cast("string").alias("affiliated_base_number"),
        "source_file",
    )
    f = fhv.select(
        F.lit("fhv").alias("color"),
        "pickup_datetime",
        "dropoff_datetime",
        F.col("PUlocationID").alias("PULocationID"),
        F.col("DOlocationID").alias("DOLocationID"),
        null_double.alias("passenger_count"),
        null_double.alias("trip_distance"),
        null_double.alias("tip_amount"),
        "affiliated_base_number",
        "source_file",
    )
    return y.unionByName(g).unionByName(f)


ALL_COLOR_TRIP_UNION_SQL = f"""
SELECT 'yellow' AS color, {sql_parsed('tpep_pickup_datetime')} AS pickup_datetime,
       {sql_parsed('tpep_dropoff_datetime')} AS dropoff_datetime,
       PULocationID, DOLocationID, passenger_count, trip_distance, tip_amount,
       CAST(NULL AS VARCHAR) AS affiliated_base_number, source_file
FROM yellow_trips
UNION ALL
SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
       passenger_count, trip_distance, tip_amount, NULL, source_file
FROM green_trips
UNION ALL
SELECT 'fhv', pickup_datetime, dropoff_datetime, PUlocationID, DOlocationID,
       NULL, NULL, NULL, affiliated_base_number, source_file
FROM fhv_trips
"""


def _rows_per_file(yellow: DataFrame, green: DataFrame, fhv: DataFrame) -> DataFrame:
    """Rows per (colour, source_file), each table combined before the union."""

    def per_file(df: DataFrame, color: str) -> DataFrame:
        return df.groupBy("source_file").agg(F.count(F.lit(1)).alias("trip_count")).withColumn(
            "table_color", F.lit(color)
        )

    return per_file(yellow, "yellow").unionByName(per_file(green, "green")).unionByName(
        per_file(fhv, "fhv")
    )


def monthly_trip_counts_by_color(yellow: DataFrame, green: DataFrame, fhv: DataFrame) -> DataFrame:
    """Rows per colour, year and month, taken from the monthly file names."""
    per_file = _rows_per_file(yellow, green, fhv)
    return (
        per_file.select(
            file_color("source_file").alias("color"),
            file_year("source_file").alias("year"),
            file_month("source_file").alias("month"),
            "trip_count",
        )
        .groupBy("color", "year", "month")
        .agg(F.sum("trip_count").alias("trip_count"))
    )


MONTHLY_TRIP_COUNTS_BY_COLOR_SQL = """
SELECT regexp_extract(source_file, '^([a-z]+)_tripdata_', 1) AS color,
       CAST(regexp_extract(source_file, '_tripdata_([0-9]{4})-([0-9]{2})', 1) AS INTEGER) AS year,
       CAST(regexp_extract(source_file, '_tripdata_([0-9]{4})-([0-9]{2})', 2) AS INTEGER) AS month,
       CAST(COUNT(*) AS BIGINT) AS trip_count
FROM (SELECT source_file FROM yellow_trips UNION ALL SELECT source_file FROM green_trips
      UNION ALL SELECT source_file FROM fhv_trips) AS t
GROUP BY 1, 2, 3
"""


def latest_listings(trip_files: DataFrame) -> DataFrame:
    """One row per listed file name: its most recent listing."""
    w = Window.partitionBy("file_name").orderBy(F.desc("published_at"))
    return trip_files.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def trip_file_coverage(
    trip_files: DataFrame, yellow: DataFrame, green: DataFrame, fhv: DataFrame
) -> DataFrame:
    """Every listed file with its row count in the table of its colour (0 if none)."""
    listed = latest_listings(trip_files)
    # Both sides are small after aggregation; adaptive execution sees their
    # real sizes at run time and picks the join strategy.
    counts = _rows_per_file(yellow, green, fhv)
    joined = listed.join(
        counts,
        (listed["file_name"] == counts["source_file"]) & (listed["color"] == counts["table_color"]),
        "left",
    )
    return joined.select(
        "file_name",
        "color",
        "year",
        "month",
        "published_at",
        F.coalesce(F.col("trip_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )


TRIP_FILE_COVERAGE_SQL = """
WITH listed AS (
  SELECT file_name, color, year, month, published_at FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY file_name ORDER BY published_at DESC) AS rn
    FROM trip_files) AS r
  WHERE rn = 1
), counts AS (
  SELECT 'yellow' AS color, source_file, COUNT(*) AS n FROM yellow_trips GROUP BY source_file
  UNION ALL SELECT 'green', source_file, COUNT(*) FROM green_trips GROUP BY source_file
  UNION ALL SELECT 'fhv', source_file, COUNT(*) FROM fhv_trips GROUP BY source_file
)
SELECT l.file_name, l.color, l.year, l.month, l.published_at,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS row_count
FROM listed l LEFT JOIN counts c ON l.file_name = c.source_file AND l.color = c.color
"""


AMOUNTS = ("fare_amount", "tip_amount", "tolls_amount", "total_amount")


def monthly_zone_revenue(yellow: DataFrame, green: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and amounts per colour, month (of the file's name) and pickup zone name.

    Yellow rows with invalid time text are left out, as in the lake. Amounts are
    added as decimals, so that their order doesn't matter, and rounded to cents;
    missing ones are skipped. Trips are combined per file and zone id before
    names are looked up.
    """
    columns = ["source_file", "PULocationID", *AMOUNTS]
    trips = yellow.filter(~has_invalid_time("yellow")).select(*columns).unionByName(green.select(*columns))
    per_id = trips.groupBy("source_file", "PULocationID").agg(
        F.count(F.lit(1)).alias("trip_count"), *[F.sum(F.col(c).try_cast("decimal(28,4)")).alias(c) for c in AMOUNTS]
    )
    named = attach_zone(per_id, zones, "PULocationID", "pickup", ("Zone",))
    keys = {"color": file_color("source_file"), "year": file_year("source_file"), "month": file_month("source_file")}
    return (
        named.withColumns(keys)
        .groupBy(*keys, "pickup_zone")
        .agg(F.sum("trip_count").alias("trip_count"), *[F.round(F.sum(c), 2).cast("double").alias(c) for c in AMOUNTS])
    )


MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT regexp_extract(source_file, '^([a-z]+)_tripdata_', 1) AS color,
       CAST(regexp_extract(source_file, '_tripdata_([0-9]{{4}})-([0-9]{{2}})', 1) AS INTEGER) AS year,
       CAST(regexp_extract(source_file, '_tripdata_([0-9]{{4}})-([0-9]{{2}})', 2) AS INTEGER) AS month,
       z.Zone AS pickup_zone, CAST(COUNT(*) AS BIGINT) AS trip_count,
       {", ".join(f"CAST(ROUND(SUM(TRY_CAST({c} AS DECIMAL(28, 4))), 2) AS DOUBLE) AS {c}" for c in AMOUNTS)}
FROM (SELECT source_file, PULocationID, {", ".join(AMOUNTS)} FROM yellow_trips WHERE {SQL_TIMES_USABLE}
      UNION ALL SELECT source_file, PULocationID, {", ".join(AMOUNTS)} FROM green_trips) AS t
LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY 1, 2, 3, 4
"""


# --- jobs over a root folder ------------------------------------------------


def _three(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, root, YELLOW_TRIPS),
        read_table(spark, root, GREEN_TRIPS),
        read_table(spark, root, FHV_TRIPS),
    )


def all_color_trip_union_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`all_color_trip_union` over the tables under ``root``."""
    return all_color_trip_union(*_three(spark, root))


def monthly_trip_counts_by_color_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`monthly_trip_counts_by_color` over the tables under ``root``."""
    return monthly_trip_counts_by_color(*_three(spark, root))


def trip_file_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`trip_file_coverage` over the tables under ``root``."""
    return trip_file_coverage(read_table(spark, root, TRIP_FILES), *_three(spark, root))


def monthly_zone_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`monthly_zone_revenue` over the tables under ``root``."""
    return monthly_zone_revenue(*(read_table(spark, root, t) for t in (YELLOW_TRIPS, GREEN_TRIPS, TAXI_ZONES)))
