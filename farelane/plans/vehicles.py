"""How many vehicles are needed, and where they gather: trips seen as starts and ends in time.

A running sum over the starts (+1) and ends (-1) of a base or zone says how many trips
are underway, or how many vehicles have gathered, at any moment. Changes of the same
moment are added up before anything is put in order. Where a key can have many moments,
the sum runs within each calendar day by itself, and only one row per day is carried over
to the next, so that the busiest base is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.functions.timestamps import calendar_date, parse_time_text
from farelane.plans.yellow import sql_parsed
from farelane.sources.tables import DROPOFF_COLUMN, FHV_TRIPS, GREEN_TRIPS, PICKUP_COLUMN, YELLOW_TRIPS, read_table

BASE = "affiliated_base_number"


def _changes(trips: DataFrame, keys: dict[str, tuple[Column, Column]], start: Column, end: Column) -> DataFrame:
    """Two rows per trip: its ``keys`` at the start with +1, and those at the end with -1."""

    def change(place: int, moment: Column, value: int) -> Column:
        return F.struct(*[c[place].alias(k) for k, c in keys.items()], moment.alias("moment"), F.lit(value).alias("change"))

    return trips.select(F.inline(F.array(change(0, start, 1), change(1, end, -1))))


def fhv_base_fleet_need(fhv: DataFrame) -> DataFrame:
    """Per affiliated base, the most trips it had underway at once and when that first was so.

    A trip is underway from its pickup until just before its drop-off. Rows that are equal
    in every column are one trip. Trips without a drop-off, or with one that isn't later
    than the pickup, don't count, nor do trips without a base.
    """
    pickup, dropoff = F.col(PICKUP_COLUMN["fhv"]), F.col(DROPOFF_COLUMN["fhv"])
    underway = fhv.filter(F.col(BASE).isNotNull() & (dropoff > pickup)).distinct()
    changes = _changes(underway, {BASE: (F.col(BASE), F.col(BASE))}, pickup, dropoff)
    moments = changes.groupBy(BASE, calendar_date("moment").alias("day"), "moment").agg(F.sum("change").alias("change"))
    since_midnight = Window.partitionBy(BASE, "day").orderBy("moment")
    # What is carried into a day lifts all its moments alike, so the day's own peak is known without it.
    # The least struct has the most trips, then the earliest moment.
    peak = F.min(F.struct((-F.col("level")).alias("fewer"), "moment"))
    days = (
        moments.withColumn("level", F.sum("change").over(since_midnight))
        .groupBy(BASE, "day")
        .agg(peak.alias("peak"), F.sum("change").alias("change"))
    )
    earlier_days = Window.partitionBy(BASE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier_days), F.lit(0))
    return (
        days.select(BASE, (F.col("peak.fewer") - carried).alias("fewer"), "peak.moment")
        .groupBy(BASE)
        .agg(F.min(F.struct("fewer", "moment")).alias("peak"))
        .select(BASE, (-F.col("peak.fewer")).alias("peak_trips"), F.col("peak.moment").alias("peak_at"))
    )


FHV_BASE_FLEET_NEED_SQL = """
WITH trips AS (
  SELECT DISTINCT * FROM fhv_trips WHERE affiliated_base_number IS NOT NULL AND dropoff_datetime > pickup_datetime
), changes AS (
  SELECT affiliated_base_number, pickup_datetime AS moment, 1 AS change FROM trips
  UNION ALL
  SELECT affiliated_base_number, dropoff_datetime, -1 FROM trips
), levels AS (
  SELECT affiliated_base_number, moment,
         SUM(SUM(change)) OVER (PARTITION BY affiliated_base_number ORDER BY moment) AS level
  FROM changes GROUP BY 1, 2
)
SELECT affiliated_base_number, CAST(level AS BIGINT) AS peak_trips, moment AS peak_at
FROM levels
QUALIFY ROW_NUMBER() OVER (PARTITION BY affiliated_base_number ORDER BY level DESC, moment) = 1
"""


def fhv_base_fleet_need_job(spark: SparkSession, root: str) -> DataFrame:
    """The least fleet of each base over all FHV trips."""
    return fhv_base_fleet_need(read_table(spark, root, FHV_TRIPS))


def zone_vehicle_balance(yellow: DataFrame, green: DataFrame, fhv: DataFrame) -> DataFrame:
    """Trips that started and ended per zone and hour, and the vehicles gathered there since the first hour.

    Rows of one table that are equal in every column are one trip. A start or end without
    its zone or a valid time is left out by itself. ``balance`` is the ends minus the starts
    of the zone up to and including the hour.
    """
    zones = {"yellow": ("PULocationID", "DOLocationID"), "green": ("PULocationID", "DOLocationID"), "fhv": ("PUlocationID", "DOlocationID")}

    def changes(trips: DataFrame, color: str) -> DataFrame:
        times = [PICKUP_COLUMN[color], DROPOFF_COLUMN[color]]
        start, end = (parse_time_text(t) if color == "yellow" else F.col(t) for t in times)
        found = _changes(trips.distinct(), {"zone_id": tuple(F.col(z) for z in zones[color])}, start, end)
        hourly = found.filter(F.col("zone_id").isNotNull() & F.col("moment").isNotNull())
        # Without date_trunc, which would go through the session's time zone.
        hour = calendar_date("moment").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour("moment"))
        return hourly.select("zone_id", hour.alias("hour"), "change")

    hours = (
        changes(yellow, "yellow")
        .unionByName(changes(green, "green"))
        .unionByName(changes(fhv, "fhv"))
        .groupBy("zone_id", "hour")
        .agg(F.count_if(F.col("change") == 1).alias("started"), F.count_if(F.col("change") == -1).alias("ended"))
    )
    so_far = Window.partitionBy("zone_id").orderBy("hour")
    return hours.withColumn("balance", F.sum(F.col("ended") - F.col("started")).over(so_far))


ZONE_VEHICLE_BALANCE_SQL = f"""
WITH y AS (SELECT DISTINCT * FROM yellow_trips), g AS (SELECT DISTINCT * FROM green_trips), f AS (SELECT DISTINCT * FROM fhv_trips),
changes AS (
  SELECT PULocationID AS zone_id, {sql_parsed('tpep_pickup_datetime')} AS moment, 1 AS started, 0 AS ended FROM y
  UNION ALL SELECT DOLocationID, {sql_parsed('tpep_dropoff_datetime')}, 0, 1 FROM y
  UNION ALL SELECT PULocationID, lpep_pickup_datetime, 1, 0 FROM g
  UNION ALL SELECT DOLocationID, lpep_dropoff_datetime, 0, 1 FROM g
  UNION ALL SELECT PUlocationID, pickup_datetime, 1, 0 FROM f
  UNION ALL SELECT DOlocationID, dropoff_datetime, 0, 1 FROM f
), hours AS (
  SELECT zone_id, CAST(date_trunc('hour', moment) AS TIMESTAMP) AS hour, SUM(started) AS started, SUM(ended) AS ended
  FROM changes WHERE zone_id IS NOT NULL AND moment IS NOT NULL GROUP BY 1, 2
)
SELECT zone_id, hour, CAST(started AS BIGINT) AS started, CAST(ended AS BIGINT) AS ended,
       CAST(SUM(ended - started) OVER (PARTITION BY zone_id ORDER BY hour) AS BIGINT) AS balance
FROM hours
"""


def zone_vehicle_balance_job(spark: SparkSession, root: str) -> DataFrame:
    """Where vehicles gather or run short, over all three colours."""
    return zone_vehicle_balance(*(read_table(spark, root, t) for t in (YELLOW_TRIPS, GREEN_TRIPS, FHV_TRIPS)))
