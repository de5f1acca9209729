"""Questions about for-hire-vehicle (FHV) trips and their affiliated bases.

The "2019 FHV table" holds the rows of the monthly files named
``fhv_tripdata_2019-*.csv.gz``; :func:`fhv_2019` selects them. Base numbers
are compared exactly as stored: case and surrounding spaces make different
values, and NULL forms one group wherever values are grouped or counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.functions.timestamps import calendar_date
from farelane.operators.aggregates import (
    approx_distinct_non_null,
    approx_distinct_with_null,
    count_distinct_with_null,
    count_rows,
)
from farelane.operators.filters import either_null, name_starts_ends, on_days
from farelane.sources.tables import FHV_TRIPS, read_table

BASE = "affiliated_base_number"
PICKUP = "pickup_datetime"

# Monthly files that make up the 2019 table: fhv_tripdata_2019-*.csv.gz
FHV_2019_PREFIX = "fhv_tripdata_2019-"
FHV_2019_SUFFIX = ".csv.gz"

# Default date range of the base questions (both days included).
DEFAULT_LO = dt.date(2019, 3, 1)
DEFAULT_HI = dt.date(2019, 3, 31)


def fhv_2019(fhv: DataFrame) -> DataFrame:
    """Rows of the 2019 monthly files, repeated rows included."""
    return fhv.filter(name_starts_ends("source_file", FHV_2019_PREFIX, FHV_2019_SUFFIX))


FHV_2019_WHERE = "source_file LIKE 'fhv\\_tripdata\\_2019-%.csv.gz' ESCAPE '\\'"


# --- the 2019 table ---------------------------------------------------------


def fhv_trip_count(fhv: DataFrame) -> DataFrame:
    """Rows of the 2019 table; one row, 0 when empty."""
    return count_rows(fhv_2019(fhv))


FHV_TRIP_COUNT_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS trip_count FROM fhv_trips WHERE {FHV_2019_WHERE}
"""


def fhv_base_count(fhv: DataFrame) -> DataFrame:
    """Distinct base numbers of the 2019 table, NULL counting as one value."""
    return count_distinct_with_null(fhv_2019(fhv).select(BASE), BASE)


FHV_BASE_COUNT_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS base_count
FROM (SELECT DISTINCT affiliated_base_number FROM fhv_trips WHERE {FHV_2019_WHERE}) AS d
"""


def fhv_missing_location_count(fhv: DataFrame) -> DataFrame:
    """2019 trips lacking a pickup or a drop-off location id."""
    return count_rows(fhv_2019(fhv).filter(either_null("PUlocationID", "DOlocationID")))


FHV_MISSING_LOCATION_COUNT_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS trip_count FROM fhv_trips
WHERE {FHV_2019_WHERE} AND (PUlocationID IS NULL OR DOlocationID IS NULL)
"""


def fhv_bases_in_range(
    fhv: DataFrame, lo: str | dt.date = DEFAULT_LO, hi: str | dt.date = DEFAULT_HI
) -> DataFrame:
    """Distinct bases with a 2019 pickup on a day from ``lo`` to ``hi``."""
    return fhv_2019(fhv).filter(on_days(PICKUP, lo, hi)).select(BASE).distinct()


FHV_BASES_IN_RANGE_SQL = f"""
SELECT DISTINCT affiliated_base_number FROM fhv_trips
WHERE {FHV_2019_WHERE}
  AND CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-03-01' AND DATE '2019-03-31'
"""


def fhv_daily_trip_counts(fhv: DataFrame) -> DataFrame:
    """2019 trips per pickup day (the day of the pickup, not of the file)."""
    return (
        fhv_2019(fhv)
        .groupBy(calendar_date(PICKUP).alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


FHV_DAILY_TRIP_COUNTS_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, CAST(COUNT(*) AS BIGINT) AS trip_count
FROM fhv_trips WHERE {FHV_2019_WHERE}
GROUP BY 1
"""


def approx_fhv_base_count(fhv: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of :func:`fhv_base_count` (about 1% error)."""
    return fhv_2019(fhv).agg(approx_distinct_with_null(BASE).alias("base_count"))


# --- all files ----------------------------------------------------------------


def _pickup_month(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"pickup_year": F.year(PICKUP).cast("int"), "pickup_month": F.month(PICKUP).cast("int")}
    )


def fhv_monthly_base_counts(fhv: DataFrame) -> DataFrame:
    """Per pickup month, distinct bases (NULL once) and trips."""
    return count_distinct_with_null(
        _pickup_month(fhv), BASE, keys=("pickup_year", "pickup_month"), row_count="trip_count"
    ).select("pickup_year", "pickup_month", "base_count", "trip_count")


FHV_MONTHLY_BASE_COUNTS_SQL = """
SELECT CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(COUNT(DISTINCT affiliated_base_number)
            + MAX(CASE WHEN affiliated_base_number IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS base_count,
       CAST(COUNT(*) AS BIGINT) AS trip_count
FROM fhv_trips
GROUP BY 1, 2
"""


def approx_monthly_base_counts(fhv: DataFrame) -> DataFrame:
    """Per pickup month, exact trips and estimated distinct bases (NULL once)."""
    return (
        _pickup_month(fhv)
        .groupBy("pickup_year", "pickup_month")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            approx_distinct_with_null(BASE).alias("base_count"),
        )
    )


def approx_daily_active_bases(fhv: DataFrame) -> DataFrame:
    """Per pickup day, exact trips and estimated distinct non-NULL bases."""
    return fhv.groupBy(calendar_date(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        approx_distinct_non_null(BASE).alias("base_count"),
    )


def fhv_monthly_missing_location_counts(fhv: DataFrame) -> DataFrame:
    """Per monthly file, all trips and those missing either location id."""
    return fhv.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(either_null("PUlocationID", "DOlocationID")).alias("missing_count"),
    )


FHV_MONTHLY_MISSING_LOCATION_COUNTS_SQL = """
SELECT source_file, CAST(COUNT(*) AS BIGINT) AS trip_count,
       CAST(COUNT(*) FILTER (WHERE PUlocationID IS NULL OR DOlocationID IS NULL) AS BIGINT) AS missing_count
FROM fhv_trips
GROUP BY source_file
"""


def fhv_base_case_variants(fhv: DataFrame) -> DataFrame:
    """Base numbers stored in several spellings that differ only in case or
    surrounding spaces: one row per stored spelling of such a base.

    Trips are counted per stored value first (hot bases collapse map-side);
    the window then runs over distinct values only.
    """
    per_value = (
        fhv.filter(F.col(BASE).isNotNull())
        .groupBy(BASE)
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .withColumn("normalized_base", F.upper(F.trim(F.col(BASE))))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized_base"))
    return (
        per_value.withColumn("_spellings", spellings)
        .filter("_spellings > 1")
        .select("normalized_base", F.col(BASE).alias("variant"), "trip_count")
    )


FHV_BASE_CASE_VARIANTS_SQL = """
SELECT normalized_base, variant, trip_count FROM (
  SELECT upper(trim(affiliated_base_number)) AS normalized_base,
         affiliated_base_number AS variant, CAST(COUNT(*) AS BIGINT) AS trip_count,
         COUNT(*) OVER (PARTITION BY upper(trim(affiliated_base_number))) AS spellings
  FROM fhv_trips
  WHERE affiliated_base_number IS NOT NULL
  GROUP BY affiliated_base_number
) AS v
WHERE spellings > 1
"""


def fhv_base_daily_trip_counts(
    fhv: DataFrame, lo: str | dt.date = DEFAULT_LO, hi: str | dt.date = DEFAULT_HI
) -> DataFrame:
    """Trips per base and pickup day for days from ``lo`` to ``hi``."""
    return (
        fhv.filter(on_days(PICKUP, lo, hi))
        .groupBy(BASE, calendar_date(PICKUP).alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


FHV_BASE_DAILY_TRIP_COUNTS_SQL = """
SELECT affiliated_base_number, CAST(pickup_datetime AS DATE) AS pickup_date,
       CAST(COUNT(*) AS BIGINT) AS trip_count
FROM fhv_trips
WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-03-01' AND DATE '2019-03-31'
GROUP BY 1, 2
"""


def fhv_base_activity_span(fhv: DataFrame) -> DataFrame:
    """Per base: first and last pickup, trips and distinct active days.

    Aggregated per (base, day) first, then per base, so the distinct-day
    count needs no per-base set and a hot base is combined map-side.
    """
    per_day = fhv.groupBy(BASE, calendar_date(PICKUP).alias("_day")).agg(
        F.min(PICKUP).alias("_first"),
        F.max(PICKUP).alias("_last"),
        F.count(F.lit(1)).alias("_trips"),
    )
    return per_day.groupBy(BASE).agg(
        F.min("_first").alias("first_pickup"),
        F.max("_last").alias("last_pickup"),
        F.sum("_trips").alias("trip_count"),
        F.count("_day").alias("active_days"),
    )


FHV_BASE_ACTIVITY_SPAN_SQL = """
SELECT affiliated_base_number, MIN(pickup_datetime) AS first_pickup,
       MAX(pickup_datetime) AS last_pickup, CAST(COUNT(*) AS BIGINT) AS trip_count,
       CAST(COUNT(DISTINCT CAST(pickup_datetime AS DATE)) AS BIGINT) AS active_days
FROM fhv_trips
GROUP BY affiliated_base_number
"""


def fhv_base_hourly_peaks(fhv: DataFrame) -> DataFrame:
    """Per base and pickup day, the busiest pickup hour and its trips.

    Trips are counted per (base, day, hour) first, combined map-side, so a
    dominant base is spread over its days and hours; the ranking window
    then sees at most 24 rows per base and day. Ties go to the earliest hour.
    """
    per_hour = fhv.groupBy(
        BASE,
        calendar_date(PICKUP).alias("pickup_date"),
        F.hour(PICKUP).alias("peak_hour"),
    ).agg(F.count(F.lit(1)).alias("trip_count"))
    w = Window.partitionBy(BASE, "pickup_date").orderBy(F.desc("trip_count"), F.asc("peak_hour"))
    return (
        per_hour.withColumn("_rank", F.row_number().over(w))
        .filter("_rank = 1")
        .select(BASE, "pickup_date", "peak_hour", "trip_count")
    )


FHV_BASE_HOURLY_PEAKS_SQL = """
SELECT affiliated_base_number, pickup_date, peak_hour, trip_count FROM (
  SELECT affiliated_base_number, pickup_date, peak_hour, trip_count,
         ROW_NUMBER() OVER (PARTITION BY affiliated_base_number, pickup_date
                            ORDER BY trip_count DESC, peak_hour ASC) AS rn
  FROM (
    SELECT affiliated_base_number, CAST(pickup_datetime AS DATE) AS pickup_date,
           CAST(hour(pickup_datetime) AS INTEGER) AS peak_hour, CAST(COUNT(*) AS BIGINT) AS trip_count
    FROM fhv_trips GROUP BY 1, 2, 3
  ) AS h
) AS r
WHERE rn = 1
"""


# --- jobs over a root folder ------------------------------------------------


def _fhv(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FHV_TRIPS)


def fhv_trip_count_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`fhv_trip_count` over the tables under ``root``."""
    return fhv_trip_count(_fhv(spark, root))


def fhv_base_count_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`fhv_base_count` over the tables under ``root``."""
    return fhv_base_count(_fhv(spark, root))


def fhv_missing_location_count_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`fhv_missing_location_count` over the tables under ``root``."""
    return fhv_missing_location_count(_fhv(spark, root))


def fhv_bases_in_range_job(
    spark: SparkSession, root: str, lo: str | dt.date = DEFAULT_LO, hi: str | dt.date = DEFAULT_HI
) -> DataFrame:
    """:func:`fhv_bases_in_range` over the tables under ``root``."""
    return fhv_bases_in_range(_fhv(spark, root), lo, hi)


def fhv_daily_trip_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`fhv_daily_trip_counts` over the tables under ``root``."""
    return fhv_daily_trip_counts(_fhv(spark, root))


def approx_fhv_base_count_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`approx_fhv_base_count` over the tables under ``root``."""
    return approx_fhv_base_count(_fhv(spark, root))


def fhv_monthly_base_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`fhv_monthly_base_counts` over the tables under ``root``."""
    return fhv_monthly_base_counts(_fhv(spark, root))


def approx_monthly_base_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`approx_monthly_base_counts` over the tables under ``root``."""
    return approx_monthly_base_counts(_fhv(spark, root))


def approx_daily_active_bases_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`approx_daily_active_bases` over the tables under ``root``."""
    return approx_daily_active_bases(_fhv(spark, root))


def fhv_monthly_missing_location_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`fhv_monthly_missing_location_counts` over the tables under ``root``."""
    return fhv_monthly_missing_location_counts(_fhv(spark, root))


def fhv_base_case_variants_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`fhv_base_case_variants` over the tables under ``root``."""
    return fhv_base_case_variants(_fhv(spark, root))


def fhv_base_daily_trip_counts_job(
    spark: SparkSession, root: str, lo: str | dt.date = DEFAULT_LO, hi: str | dt.date = DEFAULT_HI
) -> DataFrame:
    """:func:`fhv_base_daily_trip_counts` over the tables under ``root``."""
    return fhv_base_daily_trip_counts(_fhv(spark, root), lo, hi)


def fhv_base_activity_span_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`fhv_base_activity_span` over the tables under ``root``."""
    return fhv_base_activity_span(_fhv(spark, root))


def fhv_base_hourly_peaks_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`fhv_base_hourly_peaks` over the tables under ``root``."""
    return fhv_base_hourly_peaks(_fhv(spark, root))
