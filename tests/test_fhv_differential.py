"""FHV base questions on generated tables, against their SQL in DuckDB.

The trips are made up for the test: one base dominates, spellings differ
in case and trailing spaces, locations and bases may be NULL, pickups fall
on month edges, and some rows repeat.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from farelane.plans import fhv
from tests.compare import assert_same

BASES = ["B00001", "b00001", "B00001 ", "B00002", None]
FILES = ["fhv_tripdata_2019-02.csv.gz", "fhv_tripdata_2019-03.csv.gz", "fhv_tripdata_2020-01.csv.gz"]
START = dt.datetime(2019, 2, 27, 0, 0)

trip = st.fixed_dictionaries(
    {
        "minutes": st.integers(0, 60 * 24 * 40),
        "base": st.one_of(st.just("B00001"), st.sampled_from(BASES)),
        "pu": st.one_of(st.none(), st.integers(1, 5)),
        "do": st.one_of(st.none(), st.integers(1, 5)),
        "file": st.sampled_from(FILES),
    }
)


def _write(folder, trips):
    pickups = [START + dt.timedelta(minutes=t["minutes"]) for t in trips]
    table = pa.table(
        {
            "dispatching_base_num": pa.array(["B00001"] * len(trips)),
            "pickup_datetime": pa.array(pickups, pa.timestamp("us")),
            "dropoff_datetime": pa.array([p + dt.timedelta(minutes=9) for p in pickups], pa.timestamp("us")),
            "PUlocationID": pa.array([t["pu"] for t in trips], pa.int64()),
            "DOlocationID": pa.array([t["do"] for t in trips], pa.int64()),
            "sr_flag": pa.array([None] * len(trips), pa.int64()),
            "affiliated_base_number": pa.array([t["base"] for t in trips], pa.string()),
            "source_file": pa.array([t["file"] for t in trips]),
        }
    )
    pq.write_table(table, os.path.join(folder, "fhv_trips.parquet"))


CASES = [
    (fhv.fhv_trip_count_job, fhv.FHV_TRIP_COUNT_SQL),
    (fhv.fhv_base_count_job, fhv.FHV_BASE_COUNT_SQL),
    (fhv.fhv_missing_location_count_job, fhv.FHV_MISSING_LOCATION_COUNT_SQL),
    (fhv.fhv_bases_in_range_job, fhv.FHV_BASES_IN_RANGE_SQL),
    (fhv.fhv_daily_trip_counts_job, fhv.FHV_DAILY_TRIP_COUNTS_SQL),
    (fhv.fhv_monthly_base_counts_job, fhv.FHV_MONTHLY_BASE_COUNTS_SQL),
    (fhv.fhv_monthly_missing_location_counts_job, fhv.FHV_MONTHLY_MISSING_LOCATION_COUNTS_SQL),
    (fhv.fhv_base_case_variants_job, fhv.FHV_BASE_CASE_VARIANTS_SQL),
    (fhv.fhv_base_daily_trip_counts_job, fhv.FHV_BASE_DAILY_TRIP_COUNTS_SQL),
    (fhv.fhv_base_activity_span_job, fhv.FHV_BASE_ACTIVITY_SPAN_SQL),
    (fhv.fhv_base_hourly_peaks_job, fhv.FHV_BASE_HOURLY_PEAKS_SQL),
]


@settings(max_examples=3, deadline=None)
@given(st.lists(trip, min_size=1, max_size=80).flatmap(lambda ts: st.just(ts + ts[: len(ts) // 3])))
def test_fhv_questions_match_sql_on_generated_tables(spark, scratch, trips):
    folder = os.path.join(scratch, f"fhv-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    _write(folder, trips)
    for job, sql in CASES:
        assert_same(job(spark, folder), folder, sql)


def test_estimates_stay_within_five_percent_at_larger_cardinality(spark):
    from pyspark.sql import functions as F

    # Made-up trips: 40,000 distinct base numbers over 60 days, one base hot.
    trips = spark.range(400_000).select(
        (F.lit("2019-01-01 00:00:00").cast("timestamp_ntz") + F.make_interval(days=(F.col("id") % 60).cast("int"))).alias("pickup_datetime"),
        F.when(F.col("id") % 3 == 0, F.lit("B-HOT")).otherwise(F.format_string("B%05d", (F.col("id") * 7919) % 40_000)).alias("affiliated_base_number"),
        F.lit("fhv_tripdata_2019-01.csv.gz").alias("source_file"),
    )
    exact = trips.select("affiliated_base_number").distinct().count()
    estimate = fhv.approx_fhv_base_count(trips).first()["base_count"]
    assert abs(estimate - exact) <= 0.05 * exact
    exact_daily = {
        r["d"]: r["n"]
        for r in trips.groupBy(F.to_date("pickup_datetime").alias("d")).agg(F.count_distinct("affiliated_base_number").alias("n")).collect()
    }
    for r in fhv.approx_daily_active_bases(trips).collect():
        assert abs(r["base_count"] - exact_daily[r["pickup_date"]]) <= 0.05 * exact_daily[r["pickup_date"]]
