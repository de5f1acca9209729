"""Monthly warehouse tables on small, invented files: requests served, differences found and mended."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from farelane.pipelines import lake, warehouse
from farelane.pipelines.reconciliation import compare_months, reconcile_months
from farelane.pipelines.requested_months import requests_to_warehouse
from farelane.sinks.tables import OtherColumnsError, replace_table
from farelane.sources.tables import parsed_schema
from farelane.sources.url_manifest import fetch_files
from farelane.streaming import ingest
from tests.trip_files import trip, write_month, yellow


@pytest.fixture()
def work(scratch):
    return os.path.join(scratch, f"months-{uuid.uuid4().hex[:8]}")


@pytest.fixture()
def database(spark, work):
    name = f"wh_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{work}/warehouse'")
    return name


JANUARY = [yellow("2019-01-01 00:00:00", passenger_count="1.0")] * 3 + [yellow("2019-01-02 00:00:00"), yellow("NA"), yellow("not a time")]


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_differences_are_found_and_mended(spark, work, database):
    lake_root, quarantine = f"{work}/lake", f"{work}/quarantine"
    paths = [write_month(f"{work}/files", month, JANUARY) for month in range(1, 7)]
    paths[5] = write_month(f"{work}/files", 6, [])
    lake.backfill_months(spark, paths, lake_root, quarantine, "yellow", 2019, range(1, 7))
    table = f"{database}.yellow_trip_data_2019_0"
    columns = parsed_schema("yellow").fieldNames()
    month = lake.read_lake(spark, lake_root, "yellow", 2019, [1]).select(*columns)
    month.write.saveAsTable(f"{table}1")  # equal
    month.union(month).write.saveAsTable(f"{table}2")  # appended twice
    month.fillna({"passenger_count": 0}).write.saveAsTable(f"{table}4")  # two rows altered
    month.limit(0).write.saveAsTable(f"{table}5")  # month 3 has no table
    month.write.saveAsTable(f"{table}6")  # the month is empty
    before = {path: os.path.getmtime(path) for path in (f.removeprefix("file:") for f in spark.read.parquet(lake_root).inputFiles())}
    clean_table = spark.table(f"{table}1").inputFiles()

    found = reconcile_months(spark, lake_root, "yellow", 2019, database)
    assert _rows(found) == [(1, 5, 5, 0, 0), (2, 5, 10, 0, 5), (3, 5, 0, 5, 0), (4, 5, 5, 2, 2), (5, 5, 0, 5, 0), (6, 0, 5, 0, 5)]
    again = reconcile_months(spark, lake_root, "yellow", 2019, database)
    assert _rows(again) == [(m, 5, 5, 0, 0) for m in range(1, 6)] + [(6, 0, 0, 0, 0)]
    assert before == {path: os.path.getmtime(path) for path in (f.removeprefix("file:") for f in spark.read.parquet(lake_root).inputFiles())}
    assert spark.table(f"{table}1").inputFiles() == clean_table
    assert compare_months(spark, lake_root, "yellow", 2018, database).count() == 0


def test_a_table_is_replaced_in_one_step(spark, database):
    table = f"{database}.numbers"
    replace_table(spark.range(5), table)
    failing = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("broken"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="broken"):
        replace_table(failing, table)
    with pytest.raises(OtherColumnsError):
        replace_table(spark.range(9).withColumnRenamed("id", "other"), table)
    assert spark.table(table).count() == 5
    replace_table(spark.table(table).union(spark.range(2)), table)  # from its own rows
    assert spark.table(table).count() == 7


def test_requests_are_served_once_per_month(spark, work, database):
    write_month(f"{work}/files", 1, JANUARY)
    write_month(f"{work}/files", 3, [trip("green", lpep_pickup_datetime="2019-03-01 00:00:00", trip_type="1.0")], "green")
    write_month(f"{work}/files", 4, [yellow("2019-04-01 00:00:00", trip_distance="12x5")])  # a deliberately broken number
    base = "https://example.invalid/"
    listed = [("yellow", 1, "2019-02-01"), ("yellow", 1, "2019-05-01"), ("yellow", 2, None), ("yellow", 4, "2019-05-01"), ("yellow", 5, "2019-06-01"), ("green", 3, "2019-04-01")]
    names = [f"{color}_tripdata_2019-{month:02d}.csv.gz" for color, month, _ in listed]
    files = spark.createDataFrame(
        [(name, c, 2019, m, day and f"{base}{name if day != '2019-02-01' else 'old'}", day or "2019-01-01") for name, (c, m, day) in zip(names, listed)],
        "file_name string, color string, year bigint, month bigint, url string, published_at string",
    ).withColumn("published_at", F.col("published_at").cast("timestamp_ntz"))
    requests = spark.createDataFrame(
        [(1, "yellow", 2019, [1, 2, 1, 13]), (2, "yellow", 2019, [1, 4, 5, 6]), (3, "green", 2019, [3]), (4, "Yellow", 2019, [1]), (5, "yellow", None, [1])],
        "request_id bigint, color string, year bigint, months array<bigint>",
    )
    spark.sql(f"CREATE TABLE {database}.yellow_trip_data_2019_04 USING parquet AS SELECT {', '.join(f'CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}' for f in parsed_schema('yellow').fields)}")
    for attempt in (1, 2):
        report = requests_to_warehouse(
            spark, requests, files, f"{work}/landing", f"{work}/quarantine", f"{work}/rejects{attempt}", database, base, f"file://{work}/files/"
        )
        assert _rows(report) == [
            ("green_tripdata_2019-03", 1, "loaded", 1),
            ("yellow_tripdata_2019-01", 2, "loaded", 5),
            ("yellow_tripdata_2019-02", 1, "no_url", 0),
            ("yellow_tripdata_2019-04", 1, "failed", 0),
            ("yellow_tripdata_2019-05", 1, "failed", 0),
            ("yellow_tripdata_2019-06", 1, "not_listed", 0),
        ]
        assert spark.table(f"{database}.yellow_trip_data_2019_04").count() == 1  # as it was
        assert [r["raw_text"] for r in lake.read_quarantine(spark, f"{work}/quarantine").collect()] == ["not a time"]
        rejects = spark.read.parquet(f"{work}/rejects{attempt}")
        assert {(r["request_id"], r["month"]) for r in rejects.collect()} == {(1, 13), (4, None), (5, None)}


def test_a_landing_folder_must_be_shared(spark, work, monkeypatch):
    from farelane.sources import url_manifest

    listed = spark.createDataFrame([("a.csv", "https://example.invalid/a.csv")], "file_name string, url string")
    # The driver's marker lies elsewhere, as it would if each machine had a folder of its own.
    monkeypatch.setattr(url_manifest, "_mark", lambda spark, folder: (folder, "_shared-elsewhere"))
    with pytest.raises(Exception, match="not a folder that all executors share"):
        fetch_files(listed, f"{work}/landing").collect()


def test_a_declared_table_keeps_its_months(spark, work, database):
    table, lake_root = f"{database}.trips", f"{work}/lake"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in parsed_schema("yellow").fields)
    spark.sql(f"CREATE TABLE {table} ({columns}, year int, month int) USING parquet PARTITIONED BY (year, month)")
    for month in (1, 2, 3):
        lake.csv_to_lake(spark, write_month(f"{work}/files", month, JANUARY), lake_root, f"{work}/q", "yellow", 2019, month)
        ingest.lake_to_warehouse_stream(spark, lake_root, table, f"{work}/checkpoint")
        assert _rows(spark.table(table).groupBy("month").count()) == [(m, 5) for m in range(1, month + 1)]


def test_broken_lines_stop_an_external_table(spark, work, database):
    sound = trip("fhv", dispatching_base_num="B1", pickup_datetime="2019-01-01 00:00:00", PUlocationID="4")
    # The other lines are deliberately corrupted.
    for month, broken in enumerate((sound.replace(",4,", ",12x5,"), "B1,2019-01-01 00:00:00"), 2):
        write_month(f"{work}/files", 1, [sound], "fhv")
        write_month(f"{work}/files", month, [sound, broken], "fhv")
        table = f"{database}.external_{month}"
        for pattern, fails in (("01", False), (f"0{month}", True)):
            warehouse.create_external_csv_table(spark, table, parsed_schema("fhv"), f"{work}/files/fhv_tripdata_2019-{pattern}.csv.gz")
            rows = warehouse.read_external(spark, table).select("PUlocationID" if month == 2 else "dispatching_base_num")
            if fails:
                with pytest.raises(Exception, match="MALFORMED|FAILFAST|malformed"):
                    rows.collect()
            else:
                assert rows.count() == 1
