"""Batch pipelines on small monthly files written by the tests.

All trip rows here are invented; some carry broken time text on purpose.
"""

from __future__ import annotations

import gzip
import os
import uuid

import pytest
from pyspark.sql import functions as F

from farelane.pipelines import lake, warehouse
from farelane.pipelines.manifest import manifest_to_lake, url_manifest_ingest
from farelane.plans.files import head_preview
from farelane.sources.tables import TEXT_SCHEMAS

HEADER = [f.name for f in TEXT_SCHEMAS["yellow"].fields]
DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def _row(pickup, dropoff="2019-01-01 00:30:00", passengers="1.0", distance="1.0"):
    values = {name: "" for name in HEADER}
    values.update(
        VendorID="1",
        tpep_pickup_datetime=pickup,
        tpep_dropoff_datetime=dropoff,
        passenger_count=passengers,
        trip_distance=distance,
    )
    return ",".join(values[n] for n in HEADER)


def _file(folder, month, rows):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"yellow_tripdata_2019-{month:02d}.csv.gz")
    with gzip.open(path, "wt") as f:
        f.write(",".join(HEADER) + "\n" + "".join(r + "\n" for r in rows))
    return path


@pytest.fixture()
def work(scratch):
    path = os.path.join(scratch, f"pipe-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


JANUARY = [
    _row("2019-01-01 00:00:00"),
    _row(" 2019-01-02 10:00:00 ", passengers="0.0"),
    _row("2019-02-30 08:00:00"),  # impossible date: quarantined
    _row("NA", passengers=""),  # missing time: kept
    _row("2018-12-31 23:59:59"),  # late row: kept in its file's month
    _row("2019-01-03 00:00:00", dropoff="01/03/2019 01:00:00 AM"),  # bad drop-off
]


def test_lake_replaces_only_listed_months(spark, work):
    files, lake_root, quarantine = (os.path.join(work, p) for p in ("files", "lake", "quarantine"))
    jan = _file(files, 1, JANUARY)
    feb = _file(files, 2, [_row("2019-02-01 00:00:00")] * 3)
    lake.backfill_months(spark, [jan, feb], lake_root, quarantine, "yellow", 2019, [1, 2, 2])
    lake.backfill_months(spark, [jan, feb], lake_root, quarantine, "yellow", 2019, [1, 2])
    counts = {r["month"]: r["count"] for r in lake.read_lake(spark, lake_root, "yellow", 2019).groupBy("month").count().collect()}
    assert counts == {1: 4, 2: 3}
    bad = sorted((r["line"], r["column_name"]) for r in lake.read_quarantine(spark, quarantine).collect())
    assert bad == [(2, "tpep_pickup_datetime"), (5, "tpep_dropoff_datetime")]
    # A new February file replaces February only.
    feb2 = _file(os.path.join(work, "files2"), 2, [_row("2019-02-02 00:00:00")])
    lake.csv_to_lake(spark, feb2, lake_root, quarantine, "yellow", 2019, 2)
    counts = {r["month"]: r["count"] for r in lake.read_lake(spark, lake_root, "yellow", 2019).groupBy("month").count().collect()}
    assert counts == {1: 4, 2: 1}
    # A listed month whose file has no data lines ends empty.
    empty = _file(os.path.join(work, "files3"), 2, [])
    result = lake.csv_to_lake(spark, empty, lake_root, quarantine, "yellow", 2019, 2)
    assert result.rows_per_month == {2: 0}
    assert lake.read_lake(spark, lake_root, "yellow", 2019, [2]).count() == 0
    assert lake.read_lake(spark, lake_root, "yellow", 2019, [1]).count() == 4


def test_lake_keys_come_from_file_name(spark, work):
    files, lake_root, quarantine = (os.path.join(work, p) for p in ("files", "lake", "quarantine"))
    jan = _file(files, 1, JANUARY)
    lake.csv_to_lake(spark, jan, lake_root, quarantine, "yellow", 2019, 1)
    rows = lake.read_lake(spark, lake_root, "yellow").collect()
    assert {(r["color"], r["year"], r["month"]) for r in rows} == {("yellow", 2019, 1)}
    assert sum(r["tpep_pickup_datetime"] is None for r in rows) == 1


def test_resumed_backfill_skips_committed_months(spark, work):
    files, lake_root, quarantine = (os.path.join(work, p) for p in ("files", "lake", "quarantine"))
    paths = [_file(files, m, [_row(f"2019-{m:02d}-01 00:00:00")] * m) for m in (1, 2, 3)]
    first = lake.backfill_months(spark, paths[:2], lake_root, quarantine, "yellow", 2019, [1, 2], resume=True)
    assert first.rows_per_month == {1: 1, 2: 2}
    second = lake.backfill_months(spark, paths, lake_root, quarantine, "yellow", 2019, [1, 2, 3], resume=True)
    assert second.skipped_months == [1, 2] and second.rows_per_month == {3: 3}
    counts = {r["month"]: r["count"] for r in lake.read_lake(spark, lake_root, "yellow", 2019).groupBy("month").count().collect()}
    assert counts == {1: 1, 2: 2, 3: 3}


def test_lake_months_report_counts_and_total(spark, work):
    files, lake_root, quarantine = (os.path.join(work, p) for p in ("files", "lake", "quarantine"))
    jan = _file(files, 1, JANUARY)
    lake.csv_to_lake(spark, jan, lake_root, quarantine, "yellow", 2019, 1)
    db = f"wh_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{os.path.join(work, 'wh')}'")
    report = warehouse.lake_months_to_warehouse(spark, lake_root, "yellow", 2019, [1, 4, 1], db)
    assert sorted(report.collect(), key=lambda r: (r["month"] is None, r["month"])) == [
        (1, "yellow_tripdata_2019-01", 4),
        (4, "yellow_tripdata_2019-04", 0),
        (None, None, 4),
    ]
    assert spark.table(f"{db}.yellow_trip_data_2019_01").count() == 4
    empty = warehouse.lake_months_to_warehouse(spark, lake_root, "yellow", 2019, [], db)
    assert [tuple(r) for r in empty.collect()] == [(None, None, 0)]


def test_lake_to_warehouse_fills_missing_and_appends(spark, work):
    files, lake_root, quarantine = (os.path.join(work, p) for p in ("files", "lake", "quarantine"))
    lake.csv_to_lake(spark, _file(files, 1, JANUARY), lake_root, quarantine, "yellow", 2019, 1)
    db = f"wh_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{os.path.join(work, 'wh')}'")
    audit = warehouse.lake_to_warehouse(spark, lake_root, "yellow", 2019, 1, f"{db}.trips")
    assert (audit.missing_before, audit.missing_after, audit.rows_written) == (1, 0, 4)
    warehouse.lake_to_warehouse(spark, lake_root, "yellow", 2019, 1, f"{db}.trips")
    table = spark.table(f"{db}.trips")
    assert table.count() == 8
    assert table.filter(F.col("passenger_count") == 0).count() == 4


def test_manifest_fetch_reports_each_file(spark, work):
    files = os.path.join(work, "files")
    _file(files, 1, JANUARY)
    listing = spark.createDataFrame(
        [
            ("yellow_tripdata_2019-01.csv.gz", "yellow", 2019, 1, "https://example.invalid/y/yellow_tripdata_2019-01.csv.gz"),
            ("yellow_tripdata_2019-02.csv.gz", "yellow", 2019, 2, None),
            ("yellow_tripdata_2019-03.csv.gz", "yellow", 2019, 3, "https://example.invalid/y/yellow_tripdata_2019-03.csv.gz"),
        ],
        "file_name string, color string, year bigint, month bigint, url string",
    ).withColumn("published_at", F.lit("2019-04-01 00:00:00").cast("timestamp_ntz"))
    report = url_manifest_ingest(
        spark, listing, "yellow", 2019, os.path.join(work, "landing"),
        rewrite_from="https://example.invalid/y/", rewrite_to=f"file://{files}/",
    )
    got = {r["file_name"]: (r["status"].split(":")[0], r["row_count"]) for r in report.collect()}
    assert got == {
        "yellow_tripdata_2019-01.csv.gz": ("loaded", 6),
        "yellow_tripdata_2019-02.csv.gz": ("no_url", 0),
        "yellow_tripdata_2019-03.csv.gz": ("failed", 0),
    }


def test_spread_rows_give_the_same_lake(spark, work):
    files, lake_root, quarantine = (os.path.join(work, p) for p in ("files", "lake", "quarantine"))
    jan = _file(files, 1, JANUARY * 50)
    lake.backfill_months(spark, [jan], lake_root, quarantine, "yellow", 2019, [1], spread_partitions=4)
    rows = lake.read_lake(spark, lake_root, "yellow", 2019, [1])
    assert rows.count() == 200
    assert rows.select(F.input_file_name()).distinct().count() == 4


def test_lake_files_are_gzip_parquet_in_month_folders(spark, work):
    files, lake_root, quarantine = (os.path.join(work, p) for p in ("files", "lake", "quarantine"))
    lake.csv_to_lake(spark, _file(files, 1, JANUARY), lake_root, quarantine, "yellow", 2019, 1)
    month_dir = os.path.join(lake_root, "color=yellow", "year=2019", "month=1")
    data = [f for f in os.listdir(month_dir) if f.startswith("part-")]
    assert data and all(f.endswith(".gz.parquet") for f in data)


def test_day_partitions_are_clustered_and_pruned(spark, work):
    import pyarrow.parquet as pq

    rows = [
        (f"2019-03-{d:02d} {h:02d}:00:00", base)
        for d in (1, 2, 3)
        for h in range(0, 24, 3)
        for base in ("B3", "B1", None, "B2", "B1")
    ]
    trips = spark.createDataFrame(rows, "pu string, affiliated_base_number string").select(
        F.col("pu").cast("timestamp_ntz").alias("pickup_datetime"), "affiliated_base_number"
    )
    db = f"wh_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{os.path.join(work, 'wh')}'")
    table = f"{db}.by_day"
    stored = warehouse.partition_by_day_clustered(spark, trips, table, num_ranges=4)
    assert stored.count() == len(rows)
    table_dir = os.path.join(work, "wh", "by_day")
    for day_dir in os.listdir(table_dir):
        if not day_dir.startswith("pickup_date="):
            continue
        for name in os.listdir(os.path.join(table_dir, day_dir)):
            if name.startswith("part-"):
                bases = pq.read_table(os.path.join(table_dir, day_dir, name)).column("affiliated_base_number").to_pylist()
                keyed = [(b is not None, b or "") for b in bases]
                assert keyed == sorted(keyed), name
    in_range = warehouse.bases_in_day_range(spark, table, "2019-03-02", "2019-03-02")
    assert {r[0] for r in in_range.collect()} == {"B1", "B2", "B3", None}
    read = spark.table(table).filter(F.col("pickup_date") == F.lit("2019-03-02").cast("date")).inputFiles()
    assert read and all("pickup_date=2019-03-02" in f for f in read)


def test_a_search_for_one_base_skips_row_groups_without_it(spark, work):
    # Every second of these invented numbers is missing, so min/max statistics can't tell, and
    # the column has too many values for a dictionary.
    trips = spark.range(0, 400_000, 2).select(
        F.format_string("B%07d", "id").alias("affiliated_base_number"), F.lit("2019-03-01 10:00:00").cast("timestamp_ntz").alias("pickup_datetime")
    )
    db = f"wh_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{os.path.join(work, 'wh')}'")
    stored = warehouse.partition_by_day_clustered(spark, trips, f"{db}.by_day", num_ranges=2)

    def rows_read(base):
        found = stored.filter(F.col("affiliated_base_number") == base)
        count = len(found.collect())
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
        return count, scan.metrics().apply("numOutputRows").value()

    assert rows_read("B0100000")[0] == 1 and rows_read("B0100000")[1] > 0
    assert rows_read("B0100001") == (0, 0)


def test_lake_month_profile_counts_missing_values(spark, work):
    files, lake_root, quarantine = (os.path.join(work, p) for p in ("files", "lake", "quarantine"))
    jan = _file(files, 1, JANUARY)
    feb = _file(files, 2, [_row("2019-02-01 00:00:00", passengers="")] * 2)
    lake.backfill_months(spark, [jan, feb], lake_root, quarantine, "yellow", 2019, [1, 2])
    profile = {
        (r["month"], r["column_name"]): (r["row_count"], r["missing_count"])
        for r in lake.lake_month_profile(spark, lake_root, "yellow", 2019).collect()
    }
    assert profile[(1, "passenger_count")] == (4, 1)
    assert profile[(1, "tpep_pickup_datetime")] == (4, 1)
    assert profile[(2, "passenger_count")] == (2, 2)
    assert profile[(2, "VendorID")] == (2, 0)
    assert profile[(1, "fare_amount")] == (4, 4)


def test_months_without_a_file_leave_the_lake_alone(spark, work):
    files, lake_root, quarantine = (os.path.join(work, p) for p in ("files", "lake", "quarantine"))
    jan = _file(files, 1, JANUARY)
    lake.csv_to_lake(spark, jan, lake_root, quarantine, "yellow", 2019, 1)
    before = lake.read_lake(spark, lake_root, "yellow").count()
    for paths, months in (([], [1]), ([jan], [1, 2]), ([jan, os.path.join(files, "january.csv.gz")], [1])):
        with pytest.raises(lake.MissingMonthError):
            lake.backfill_months(spark, paths, lake_root, quarantine, "yellow", 2019, months, resume=True)
    assert lake.read_lake(spark, lake_root, "yellow").count() == before > 0
    feb = _file(files, 2, JANUARY)
    lake.backfill_months(spark, [jan, feb], lake_root, quarantine, "yellow", 2019, [1, 2], resume=True)
    assert lake.read_lake(spark, lake_root, "yellow", 2019, [2]).count() == before


def test_bad_numbers_and_broken_lines_fail_with_the_file_name(spark, work):
    lake_root, quarantine = (os.path.join(work, p) for p in ("lake", "quarantine"))
    # Deliberately corrupted rows, made up for the test.
    for number, broken in enumerate((_row("2019-01-01 00:00:00", distance="12x5"), "1,2019-01-01 00:00:00")):
        path = _file(os.path.join(work, f"files{number}"), 1, [*JANUARY, broken])
        with pytest.raises(Exception, match="yellow_tripdata_2019-01"):
            lake.csv_to_lake(spark, path, lake_root, quarantine, "yellow", 2019, 1)
    path = _file(os.path.join(work, "files"), 1, [_row("2019-01-01 00:00:00", distance="NA")])
    lake.csv_to_lake(spark, path, lake_root, quarantine, "yellow", 2019, 1)
    assert [r["trip_distance"] for r in lake.read_lake(spark, lake_root, "yellow").collect()] == [None]


def test_preview_shows_the_same_lines_of_plain_and_gzip_files(spark, work):
    rows = ["", *[_row("2019-01-01 00:00:00", distance=str(n)) for n in range(5)]]
    rows.insert(2, "")
    packed = _file(work, 1, rows)
    plain = packed.removesuffix(".gz")
    with gzip.open(packed) as source, open(plain, "wb") as target:
        target.write(source.read())
    shown = head_preview(spark, [packed, plain], "yellow", 3).collect()
    assert sorted((r["source_file"].endswith(".gz"), r["line"], r["trip_distance"]) for r in shown) == [
        (gz, n, float(n)) for gz in (False, True) for n in range(3)
    ]


def test_manifest_files_become_lake_months(spark, work):
    files, landing, lake_root, quarantine = (os.path.join(work, p) for p in ("files", "landing", "lake", "quarantine"))
    _file(files, 1, JANUARY)
    _file(files, 2, [])
    _file(files, 4, [_row("2019-04-01 00:00:00", distance="12x5")])  # a deliberately broken number
    with open(_file(files, 5, JANUARY * 100), "r+b") as cut_off:
        cut_off.truncate(60)
    base = "https://example.invalid/y/"
    names = [f"yellow_tripdata_2019-{m:02d}.csv.gz" for m in range(1, 7)]
    listing = spark.createDataFrame(
        [(n, "yellow", 2019, m, None if m == 3 else base + n) for m, n in enumerate(names, 1)],
        "file_name string, color string, year bigint, month bigint, url string",
    ).withColumn("published_at", F.lit("2019-04-01 00:00:00").cast("timestamp_ntz"))
    for _ in range(2):
        report = manifest_to_lake(
            spark, listing, ["yellow", "green"], 2019, landing, lake_root, quarantine, base, f"file://{files}/"
        )
        assert sorted(tuple(r)[2:] for r in report.collect() if r["file_name"] == names[0]) == [("loaded", 4, 2)]
        assert {r["file_name"]: r["status"] for r in report.collect()} == dict(
            zip(names, ["loaded", "loaded", "no_url", "failed", "failed", "failed"])
        )
    assert lake.read_lake(spark, lake_root, "yellow").count() == 4
