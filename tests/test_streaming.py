"""Streaming jobs over a folder where small, invented monthly files arrive."""

from __future__ import annotations

import gzip
import os
import shutil
import uuid

import pytest

from farelane.pipelines import lake
from farelane.sources.tables import TEXT_SCHEMAS
from farelane.streaming import ingest

HEADER = [f.name for f in TEXT_SCHEMAS["yellow"].fields]
FHV_HEADER = [f.name for f in TEXT_SCHEMAS["fhv"].fields]


def _row(pickup, passengers="1.0"):
    values = {name: "" for name in HEADER}
    values.update(VendorID="2", tpep_pickup_datetime=pickup, tpep_dropoff_datetime=pickup, passenger_count=passengers)
    return ",".join(values[n] for n in HEADER)


def _file(folder, name, header, rows):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with gzip.open(path, "wt") as f:
        f.write(",".join(header) + "\n" + "".join(r + "\n" for r in rows))
    return path


MONTHS = {
    1: [_row("2019-01-01 10:00:00"), _row("2019-01-01 11:00:00", "0.0"), _row("2018-12-31 23:00:00", "")],
    2: [_row("2019-02-01 10:00:00"), _row("bad time"), _row("2019-01-31 23:59:59")],
    3: [_row("2019-03-05 10:00:00"), _row("NA")],
}


@pytest.fixture()
def dirs(scratch):
    base = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    staged = os.path.join(base, "staged")
    for m, rows in MONTHS.items():
        _file(staged, f"yellow_tripdata_2019-{m:02d}.csv.gz", HEADER, rows)
    return base, staged


def _arrive(staged, watch, months):
    os.makedirs(watch, exist_ok=True)
    for m in months:
        name = f"yellow_tripdata_2019-{m:02d}.csv.gz"
        shutil.copy(os.path.join(staged, name), os.path.join(watch, name))


def test_incremental_ingest_each_file_once(spark, dirs):
    base, staged = dirs
    watch, sink, ck = (os.path.join(base, p) for p in ("watch", "sink", "ck"))
    _arrive(staged, watch, [1, 2])
    query = ingest.incremental_ingest(spark, watch, sink, ck, max_files_per_trigger=1)
    assert sum(p.numInputRows for p in query.recentProgress) == 6  # every line is read once
    assert ingest.read_ingested(spark, sink).count() == 5
    ingest.incremental_ingest(spark, watch, sink, ck)
    assert ingest.read_ingested(spark, sink).count() == 5
    _arrive(staged, watch, [3])
    ingest.incremental_ingest(spark, watch, sink, ck)
    rows = ingest.read_ingested(spark, sink).collect()
    assert len(rows) == 7
    assert {r["source_file"] for r in rows} == {f"yellow_tripdata_2019-0{m}.csv.gz" for m in (1, 2, 3)}
    quarantined = ingest.read_quarantined(spark, sink).collect()
    assert [(r["source_file"][-9:-7], r["pickup_text"], r["dropoff_text"], r["VendorID"]) for r in quarantined] == [("02", "bad time", "bad time", 2)]


def test_running_daily_counts_and_audit(spark, dirs):
    base, staged = dirs
    watch = os.path.join(base, "watch")
    daily, audit = os.path.join(base, "daily"), os.path.join(base, "audit")
    for months in ([1], [2, 3]):
        _arrive(staged, watch, months)
        ingest.daily_trip_counts(spark, watch, daily, os.path.join(base, "ck1"))
        ingest.zero_passenger_audit(spark, watch, audit, os.path.join(base, "ck2"))
    counts = {str(r["pickup_date"]): r["trip_count"] for r in ingest.read_latest(spark, daily, ingest.DAILY_SCHEMA).collect()}
    assert counts == {"2019-01-01": 2, "2018-12-31": 1, "2019-02-01": 1, "2019-01-31": 1, "2019-03-05": 1}
    got = {r["source_file"][16:23]: (r["row_count"], r["zero_count"], r["missing_count"]) for r in ingest.read_audit(spark, audit).collect()}
    assert got == {"2019-01": (3, 1, 1), "2019-02": (3, 0, 0), "2019-03": (2, 0, 0)}


def test_late_rows_are_kept_apart(spark, dirs):
    base, staged = dirs
    watch, sink = os.path.join(base, "watch"), os.path.join(base, "sink")
    _arrive(staged, watch, [1, 2, 3])
    ingest.late_row_split(spark, watch, sink, os.path.join(base, "ck"))
    late_rows = ingest.read_late_split(spark, sink, late=True).collect()
    assert sorted(str(r["tpep_pickup_datetime"]) for r in late_rows) == ["2018-12-31 23:00:00", "2019-01-31 23:59:59"]
    assert ingest.read_late_split(spark, sink, late=False).count() == 6


def test_first_seen_bases(spark, scratch):
    base = os.path.join(scratch, f"fhv-{uuid.uuid4().hex[:8]}")
    watch, out, ck = (os.path.join(base, p) for p in ("watch", "out", "ck"))

    def run():
        ingest.first_seen_bases(spark, watch, out, ck, max_files_per_trigger=1)
        changes = ingest.read_output(spark, out, ingest.FIRST_SEEN_SCHEMA).count()
        return changes, {r[0]: (r[1][13:20], str(r[2])) for r in ingest.read_first_seen(spark, out).collect()}

    _file(watch, "fhv_tripdata_2019-02.csv.gz", FHV_HEADER, ["B1,2019-02-05 10:00:00,,,,,B9"] * 3 + ["B1,2019-02-01 10:00:00,,,,,", "B1,,,,,,B8"])
    assert run() == (2, {"B9": ("2019-02", "2019-02-05 10:00:00"), "B8": ("2019-02", "None")})
    # Known bases, later pickups: nothing is written.
    _file(watch, "fhv_tripdata_2019-03.csv.gz", FHV_HEADER, ["B1,2019-03-01 09:00:00,,,,,B9"])
    assert run()[0] == 2
    # An earlier pickup in a later file, and a file that comes late.
    _file(watch, "fhv_tripdata_2019-04.csv.gz", FHV_HEADER, ["B1,2019-01-01 09:00:00,,,,,B9", "B2,2019-04-06 10:00:00,,,,,b9 "])
    _file(watch, "fhv_tripdata_2019-01.csv.gz", FHV_HEADER, ["B1,2019-01-20 09:00:00,,,,,B8"])
    changes, found = run()
    assert changes == 5
    assert found == {"B9": ("2019-02", "2019-01-01 09:00:00"), "b9 ": ("2019-04", "2019-04-06 10:00:00"), "B8": ("2019-01", "2019-01-20 09:00:00")}


def test_lake_months_stream_into_warehouse_once(spark, dirs):
    base, staged = dirs
    lake_root, q = os.path.join(base, "lake"), os.path.join(base, "q")
    db = f"wh_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{os.path.join(base, 'wh')}'")
    ck = os.path.join(base, "ck")
    for m in (1, 2):
        lake.csv_to_lake(spark, os.path.join(staged, f"yellow_tripdata_2019-{m:02d}.csv.gz"), lake_root, q, "yellow", 2019, m)
        ingest.lake_to_warehouse_stream(spark, lake_root, f"{db}.trips", ck)
    # A month that is written again counts once.
    lake.csv_to_lake(spark, os.path.join(staged, "yellow_tripdata_2019-01.csv.gz"), lake_root, q, "yellow", 2019, 1)
    ingest.lake_to_warehouse_stream(spark, lake_root, f"{db}.trips", ck)
    table = spark.table(f"{db}.trips")
    assert table.count() == 5
    assert table.filter("passenger_count IS NULL").count() == 0


def test_a_landed_month_is_loaded_without_reading_the_others(spark, dirs):
    base, staged = dirs
    lake_root, q, ck = (os.path.join(base, p) for p in ("lake", "q", "ck"))
    db = f"wh_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{os.path.join(base, 'wh')}'")
    for m in (1, 2):
        lake.csv_to_lake(spark, os.path.join(staged, f"yellow_tripdata_2019-{m:02d}.csv.gz"), lake_root, q, "yellow", 2019, m)
        ingest.lake_to_warehouse_stream(spark, lake_root, f"{db}.trips", ck)
        # The month's files are made unreadable for this test, so that reading them again would fail.
        folder = lake.month_path(lake_root, "yellow", 2019, m)
        for name in os.listdir(folder):
            with open(os.path.join(folder, name), "wb") as file:
                file.write(b"not parquet")
    assert sorted(row[0] for row in spark.table(f"{db}.trips").select("month").collect()) == [1, 1, 1, 2, 2]


def test_stopped_ingest_resumes_without_loss_or_repeats(spark, dirs):
    base, staged = dirs
    watch, sink, ck = (os.path.join(base, p) for p in ("watch", "sink", "ck"))
    _arrive(staged, watch, [1, 2])
    query = ingest.incremental_ingest(spark, watch, sink, ck, max_files_per_trigger=1, wait=False)
    while query.isActive and query.lastProgress is None:
        query.awaitTermination(0.05)
    query.stop()
    _arrive(staged, watch, [3])
    ingest.incremental_ingest(spark, watch, sink, ck)
    rows = ingest.read_ingested(spark, sink).collect()
    per_file = {}
    for r in rows:
        per_file[r["source_file"]] = per_file.get(r["source_file"], 0) + 1
    assert per_file == {
        "yellow_tripdata_2019-01.csv.gz": 3,
        "yellow_tripdata_2019-02.csv.gz": 2,
        "yellow_tripdata_2019-03.csv.gz": 2,
    }


def test_a_file_with_another_header_stops_the_stream(spark, scratch):
    base = os.path.join(scratch, f"headers-{uuid.uuid4().hex[:8]}")
    _file(f"{base}/watch", "yellow_tripdata_2019-01.csv.gz", list(reversed(HEADER)), [_row("2019-01-01 10:00:00")])
    with pytest.raises(Exception, match="yellow_tripdata_2019-01"):
        ingest.incremental_ingest(spark, f"{base}/watch", f"{base}/sink", f"{base}/checkpoint")
