"""Hand-made rows with the traps of each query: NULLs, zeros, unknown ids,
trips across midnight, case-variant names and the last second of a range.
All rows are invented for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelane.functions.timestamps import is_invalid_time_text, is_missing_time_text, parse_time_text
from farelane.plans import fhv, requests

TRIPS = [
    (1, "2019-01-01 00:00:00", "2019-01-01 00:10:00", 2.0, 1.5, 1.0, 7, 10),
    (2, "2019-01-01 08:00:00", "2019-01-01 08:30:00", 2.0, 3.0, 9.0, 7, 20),
    (3, "2019-01-01 23:59:59", "2019-01-02 00:20:00", 3.0, 2.0, 4.0, 7, 999),
    (4, "2019-01-15 10:00:00", "2019-01-15 11:00:00", 0.0, 40.0, 50.0, 10, 7),
    (5, "2019-01-15 23:50:00", "2019-01-16 00:05:00", None, 5.0, 2.0, None, 10),
    (6, "2019-01-14 23:55:00", "2019-01-15 00:10:00", 1.0, 6.0, None, 7, 10),
    (7, "2019-01-20 12:00:00", "2019-01-20 12:05:00", 3.0, None, 0.0, 999, 20),
]

FHV = [
    ("2019-02-28 23:59:59", 1, 2, "B001"),
    ("2019-03-01 00:00:00", None, 2, "B002"),
    ("2019-03-15 12:00:00", 1, None, "b002"),
    ("2019-03-15 13:00:00", 1, 2, "B002"),
    ("2019-03-31 23:59:59", None, None, None),
    ("2019-04-01 00:00:00", 3, 4, "B003"),
]


@pytest.fixture(scope="module")
def trips(spark):
    df = spark.createDataFrame(
        TRIPS,
        "trip_id bigint, pu string, do string, passenger_count double, trip_distance double, "
        "tip_amount double, PULocationID bigint, DOLocationID bigint",
    )
    return df.select(
        "trip_id",
        F.col("pu").cast("timestamp_ntz").alias("lpep_pickup_datetime"),
        F.col("do").cast("timestamp_ntz").alias("lpep_dropoff_datetime"),
        "passenger_count",
        "trip_distance",
        "tip_amount",
        "PULocationID",
        "DOLocationID",
        F.lit("green_tripdata_2019-01.csv.gz").alias("source_file"),
    )


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame(
        [(7, "Queens", "Astoria"), (10, "Queens", "Bayside"), (20, "Queens", "Corona")],
        "LocationID bigint, Borough string, Zone string",
    )


@pytest.fixture(scope="module")
def fhv_rows(spark):
    df = spark.createDataFrame(
        FHV, "pu string, PUlocationID bigint, DOlocationID bigint, affiliated_base_number string"
    )
    return df.select(
        F.col("pu").cast("timestamp_ntz").alias("pickup_datetime"),
        "PUlocationID",
        "DOlocationID",
        "affiliated_base_number",
        F.concat(F.lit("fhv_tripdata_"), F.date_format(F.col("pu").cast("timestamp"), "yyyy-MM"), F.lit(".csv.gz")).alias("source_file"),
    )


def test_fhv_counts(fhv_rows):
    assert fhv.fhv_trip_count(fhv_rows).first()["trip_count"] == 6
    assert fhv.fhv_base_count(fhv_rows).first()["base_count"] == 5
    assert fhv.fhv_missing_location_count(fhv_rows).first()["trip_count"] == 3


def test_fhv_bases_in_range_includes_last_second(fhv_rows):
    got = {r[0] for r in fhv.fhv_bases_in_range(fhv_rows, "2019-03-01", "2019-03-31").collect()}
    assert got == {"B002", "b002", None}


def test_fhv_case_variants(fhv_rows):
    got = sorted(tuple(r) for r in fhv.fhv_base_case_variants(fhv_rows).collect())
    assert got == [("B002", "B002", 2), ("B002", "b002", 1)]


TIME_TEXTS = [
    ("2019-01-01 10:00:00", "valid"),
    (" 2019-05-05 12:00:00 ", "valid"),
    (None, "missing"),
    ("", "missing"),
    ("NA", "missing"),
    ("  ", "missing"),
    ("2019-02-30 08:15:00", "invalid"),
    ("2019-13-01 10:00:00", "invalid"),
    ("2019-04-07T25:61:00", "invalid"),
    ("2019-04-07T10:00:00", "invalid"),
    ("01/15/2019 07:30:00 PM", "invalid"),
    ("2019-01-01", "invalid"),
    # A made-up broken fragment of several CSV records.
    ("2019-06-01 09:00:00,2019-06-01 09:14:00,1,2.30|truncated-record-" + "x" * 300, "invalid"),
]


def test_time_text_rules(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIME_TEXTS], "t string")
    got = df.select(
        "t",
        F.when(is_missing_time_text("t"), "missing")
        .when(is_invalid_time_text("t"), "invalid")
        .otherwise("valid")
        .alias("kind"),
        parse_time_text("t").alias("ts"),
    ).collect()
    kinds = [r["kind"] for r in got]
    assert kinds == [k for _, k in TIME_TEXTS]
    assert got[1]["ts"] == dt.datetime(2019, 5, 5, 12, 0, 0)
    assert all((r["ts"] is not None) == (r["kind"] == "valid") for r in got)


def test_load_request_expansion(spark):
    rows = [
        (1, "yellow", 2019, [1, 1, 13, None, 2]),
        (2, " green", 2019, [1]),
        (3, "fhv", None, [1]),
        (4, "green", 2019, []),
        (5, "green", 2019, None),
        (6, "yellow", 2019, [1, 1, 2]),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, color string, year bigint, months array<bigint>")
    accepted, rejected = requests.expand_load_requests(df)
    got = sorted((r["request_id"], r["month"], r["dataset_key"]) for r in accepted.collect())
    assert got == [
        (1, 1, "yellow_tripdata_2019-01"),
        (1, 2, "yellow_tripdata_2019-02"),
        (6, 1, "yellow_tripdata_2019-01"),
        (6, 2, "yellow_tripdata_2019-02"),
    ]
    rejects = {(r["request_id"], r["month"]) for r in rejected.collect()}
    assert rejects == {(1, 13), (1, None), (2, None), (3, None), (5, None)}


def test_duplicate_audit_matches_grouping_on_every_column(spark):
    from farelane.plans.yellow import duplicate_row_audit

    # Invented rows: swapped NULLs, signed zeros, NaN and exact copies.
    rows = [
        ("f1", None, "a", 0.0),
        ("f1", "a", None, 0.0),
        ("f1", "a", None, -0.0),
        ("f1", "a", None, float("nan")),
        ("f1", "a", None, float("nan")),
        ("f1", "b", "b", 1.5),
        ("f1", "b", "b", 1.5),
        ("f1", "b", "b", 1.5),
        ("f2", "b", "b", 1.5),
        ("f2", None, None, None),
        ("f2", None, None, None),
    ]
    df = spark.createDataFrame(rows, "source_file string, x string, y string, z double")
    got = {r["source_file"]: tuple(r)[1:] for r in duplicate_row_audit(df).collect()}
    brute = (
        df.groupBy(*df.columns).count()
        .groupBy("source_file")
        .agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct"))
        .collect()
    )
    expected = {r["source_file"]: (r["rows"], r["distinct"], r["rows"] - r["distinct"]) for r in brute}
    assert got == expected
    assert expected["f1"] == (8, 4, 4)
