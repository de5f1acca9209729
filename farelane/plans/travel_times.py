"""Typical and slow trip durations between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.functions.timestamps import parse_time_text, seconds_between
from farelane.operators.lookups import attach_zone
from farelane.plans.yellow import sql_parsed
from farelane.sources.tables import DROPOFF_COLUMN, GREEN_TRIPS, PICKUP_COLUMN, TAXI_ZONES, YELLOW_TRIPS, read_table


def zone_travel_times(yellow: DataFrame, green: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup and drop-off zone, the trips of both colours, their median duration and the one that 90 % don't exceed.

    Trips need both zone ids, valid times and a drop-off later than the pickup. Both
    durations are exact. Trips are counted per duration before they are put in order, so a
    busy pair of zones is as long as it has different durations, not trips.
    """
    parts = []
    for color, trips in (("yellow", yellow), ("green", green)):
        pickup, dropoff = (parse_time_text(c) if color == "yellow" else F.col(c) for c in (PICKUP_COLUMN[color], DROPOFF_COLUMN[color]))
        ids = F.col("PULocationID").alias("pickup_id"), F.col("DOLocationID").alias("dropoff_id")
        parts.append(trips.select(*ids, pickup.alias("pickup"), dropoff.alias("dropoff")))
    trips = parts[0].unionByName(parts[1]).filter("pickup_id IS NOT NULL AND dropoff_id IS NOT NULL AND dropoff > pickup")
    pair = ("pickup_id", "dropoff_id")
    durations = trips.groupBy(*pair, seconds_between("pickup", "dropoff").alias("seconds")).agg(F.count("*").alias("trips"))
    counted = durations.withColumns(
        {
            "until": F.sum("trips").over(Window.partitionBy(*pair).orderBy("seconds")),
            "all": F.sum("trips").over(Window.partitionBy(*pair)),
        }
    )

    def shortest(condition: str):
        return F.min(F.when(F.expr(condition), F.col("seconds"))).cast("double")

    table = counted.groupBy(*pair).agg(
        F.max("all").alias("trip_count"),
        ((shortest("2 * until >= all") + shortest("2 * until > all")) / 120).alias("median_minutes"),
        (shortest("10 * until >= 9 * all") / 60).alias("p90_minutes"),
    )
    named = attach_zone(attach_zone(table, zones, "pickup_id", "pickup", ("Zone",)), zones, "dropoff_id", "dropoff", ("Zone",))
    return named.select(*pair, "pickup_zone", "dropoff_zone", "trip_count", "median_minutes", "p90_minutes")


ZONE_TRAVEL_TIMES_SQL = f"""
WITH trips AS (
  SELECT PULocationID AS pickup_id, DOLocationID AS dropoff_id, {sql_parsed('tpep_pickup_datetime')} AS pickup,
         {sql_parsed('tpep_dropoff_datetime')} AS dropoff FROM yellow_trips
  UNION ALL
  SELECT PULocationID, DOLocationID, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
), durations AS (
  SELECT pickup_id, dropoff_id, date_diff('microsecond', pickup, dropoff) / 60000000.0 AS minutes
  FROM trips WHERE pickup_id IS NOT NULL AND dropoff_id IS NOT NULL AND dropoff > pickup
)
SELECT pickup_id, dropoff_id, p.Zone AS pickup_zone, d.Zone AS dropoff_zone, CAST(COUNT(*) AS BIGINT) AS trip_count,
       quantile_cont(minutes, 0.5) AS median_minutes, list_sort(list(minutes))[(9 * COUNT(*) + 9) // 10] AS p90_minutes
FROM durations LEFT JOIN taxi_zones AS p ON p.LocationID = pickup_id LEFT JOIN taxi_zones AS d ON d.LocationID = dropoff_id
GROUP BY ALL
"""


def zone_travel_times_job(spark: SparkSession, root: str) -> DataFrame:
    """The travel-time table of all yellow and green trips."""
    return zone_travel_times(*(read_table(spark, root, t) for t in (YELLOW_TRIPS, GREEN_TRIPS, TAXI_ZONES)))
