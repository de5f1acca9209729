"""Line positions of CSV rows, checked against the order the rows were written.

Plain files are cut into several splits (a tiny split size), gzip files
are read whole; both must number every data line exactly once. The rows are
generated for the test.
"""

from __future__ import annotations

import gzip
import os

import pytest

from farelane.pipelines import lake
from farelane.sources.monthly_files import read_header, read_trip_csv
from farelane.sources.tables import TEXT_SCHEMAS

HEADER = [f.name for f in TEXT_SCHEMAS["yellow"].fields]


def _line(i: int) -> str:
    values = [""] * len(HEADER)
    values[0] = str(i % 3)
    values[1] = f"2019-01-01 00:{i % 60:02d}:00"
    values[3] = "1.0" if i % 5 else ""
    values[4] = str(i)
    return ",".join(values)


def _write(folder: str, name: str, n: int, header=HEADER) -> str:
    path = os.path.join(folder, name)
    body = ",".join(header) + "\n" + "".join(_line(i) + "\n" for i in range(n))
    if name.endswith(".gz"):
        with gzip.open(path, "wt") as f:
            f.write(body)
    else:
        with open(path, "w") as f:
            f.write(body)
    return path


@pytest.fixture()
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_lines_across_splits_and_files(spark, scratch, small_splits):
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder, exist_ok=True)
    paths = [
        _write(folder, "yellow_tripdata_2019-01.csv", 3000),
        _write(folder, "yellow_tripdata_2019-02.csv.gz", 1200),
        _write(folder, "yellow_tripdata_2019-03.csv", 0),
    ]
    df = read_trip_csv(spark, paths, "yellow", with_lines=True)
    rows = df.select("source_file", "line", "trip_distance").collect()
    by_file: dict[str, list[tuple[int, int]]] = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append((r["line"], int(r["trip_distance"])))
    for name, n in (("yellow_tripdata_2019-01.csv", 3000), ("yellow_tripdata_2019-02.csv.gz", 1200)):
        got = sorted(by_file[name])
        assert got == [(i, i) for i in range(n)], name
    assert "yellow_tripdata_2019-03.csv" not in by_file


def test_columns_matched_by_header_name(spark, scratch):
    folder = os.path.join(scratch, "reordered")
    os.makedirs(folder, exist_ok=True)
    forward = _write(folder, "yellow_tripdata_2019-01.csv.gz", 10)
    path = os.path.join(folder, "yellow_tripdata_2019-02.csv.gz")
    with gzip.open(path, "wt") as f:
        f.write(",".join(reversed(HEADER)) + "\n")
        for i in range(10):
            f.write(",".join(reversed(_line(i).split(","))) + "\n")
    assert read_header(spark, path) == list(reversed(HEADER))
    df = read_trip_csv(spark, [forward, path], "yellow")
    got = sorted((r["source_file"], r["trip_distance"], r["VendorID"]) for r in df.collect())
    expected = sorted(
        (f"yellow_tripdata_2019-0{m}.csv.gz", float(i), i % 3) for m in (1, 2) for i in range(10)
    )
    assert got == expected


def test_unknown_header_fails(spark, scratch):
    folder = os.path.join(scratch, "unknown")
    os.makedirs(folder, exist_ok=True)
    path = _write(folder, "yellow_tripdata_2019-01.csv.gz", 3, header=HEADER[:-1] + ["surprise"])
    with pytest.raises(ValueError):
        read_trip_csv(spark, [path], "yellow").collect()


def test_parquet_months_cast_by_name(spark, scratch):
    from pyspark.sql import functions as F

    from farelane.plans.files import read_months_by_name

    folder = os.path.join(scratch, f"parquet-{os.getpid()}")
    os.makedirs(folder, exist_ok=True)
    csv_path = _write(folder, "yellow_tripdata_2019-01.csv.gz", 5)
    rows = spark.read.option("header", True).schema(",".join(f"`{h}` string" for h in HEADER)).csv(csv_path)
    as_long = rows.select(
        *[F.col(c).cast("double").cast("bigint").alias(c) if c == "passenger_count" else F.col(c) for c in reversed(HEADER)]
    )
    as_long.coalesce(1).write.parquet(os.path.join(folder, "yellow_tripdata_2019-02.parquet"))
    out = read_months_by_name(spark, [csv_path, os.path.join(folder, "yellow_tripdata_2019-02.parquet")], "yellow")
    assert dict(out.dtypes)["passenger_count"] == "double"
    got = sorted((r["month"], r["trip_distance"], r["passenger_count"]) for r in out.collect())
    expected = sorted(
        (m, float(i), (1.0 if i % 5 else None)) for m in (1, 2) for i in range(5)
    )
    assert got == expected


def test_preview_reads_the_first_lines_of_each_file(spark, scratch):
    from farelane.plans.files import head_preview

    folder = os.path.join(scratch, f"preview-{os.getpid()}")
    os.makedirs(folder, exist_ok=True)
    long_file = _write(folder, "yellow_tripdata_2019-01.csv.gz", 500)
    short_file = _write(folder, "yellow_tripdata_2019-02.csv", 1)
    reordered = os.path.join(folder, "yellow_tripdata_2019-03.csv.gz")
    with gzip.open(reordered, "wt") as f:
        f.write(",".join(reversed(HEADER)) + "\n")
        for i in range(4):
            f.write(",".join(reversed(_line(i).split(","))) + "\n")
    out = head_preview(spark, [long_file, short_file, reordered], "yellow", 2)
    got = sorted((r["source_file"], r["line"], r["trip_distance"], r["VendorID"]) for r in out.collect())
    assert got == [
        ("yellow_tripdata_2019-01.csv.gz", 0, 0.0, 0),
        ("yellow_tripdata_2019-01.csv.gz", 1, 1.0, 1),
        ("yellow_tripdata_2019-02.csv", 0, 0.0, 0),
        ("yellow_tripdata_2019-03.csv.gz", 0, 0.0, 0),
        ("yellow_tripdata_2019-03.csv.gz", 1, 1.0, 1),
    ]
    assert dict(out.dtypes)["tpep_pickup_datetime"] == "timestamp_ntz"


def test_prefix_of_whole_and_split_files(spark, scratch, small_splits):
    from farelane.sources.monthly_files import read_trip_csv_prefix

    folder = os.path.join(scratch, f"prefix-{os.getpid()}")
    os.makedirs(folder, exist_ok=True)
    whole = _write(folder, "yellow_tripdata_2019-01.csv.gz", 3000)
    split = _write(folder, "yellow_tripdata_2019-02.csv", 3000)
    for path in (whole, split):
        rows = read_trip_csv_prefix(spark, path, "yellow", 1000).select("line", "trip_distance").collect()
        assert sorted((r["line"], int(r["trip_distance"])) for r in rows) == [(i, i) for i in range(1000)]


def test_lines_hold_when_the_number_of_splits_changes(spark, scratch):
    folder = os.path.join(scratch, f"resplit-{os.getpid()}")
    os.makedirs(folder, exist_ok=True)
    path = _write(folder, "yellow_tripdata_2019-02.csv", 5000)
    try:
        spark.conf.set("spark.sql.files.minPartitionNum", "7")
        numbered = read_trip_csv(spark, [path], "yellow", with_lines=True)
        spark.conf.set("spark.sql.files.minPartitionNum", "2")
        rows = numbered.select("line", "trip_distance").collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sorted((r["line"], int(r["trip_distance"])) for r in rows) == [(i, i) for i in range(5000)]


def test_rows_of_a_gzip_file_are_shared_by_tasks(spark, scratch):
    count, base = 60_000, os.path.join(scratch, "shared")
    os.makedirs(base)
    path = _write(base, "yellow_tripdata_2019-01.csv.gz", count)
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    try:
        lake.csv_to_lake(spark, path, f"{base}/lake", f"{base}/quarantine", "yellow", 2019, 1)
        numbered = read_trip_csv(spark, [path], "yellow", with_lines=True)
    finally:
        spark.conf.unset(merge)
    stored = [x for x in os.listdir(lake.month_path(f"{base}/lake", "yellow", 2019, 1)) if x.endswith(".parquet")]
    assert len(stored) > 1
    assert numbered.filter("line = trip_distance").count() == count


def test_lines_are_handed_on_before_they_are_split(spark, scratch, capsys):
    folder = os.path.join(scratch, "whole-lines")
    os.makedirs(folder)
    path = os.path.join(folder, "yellow_tripdata_2019-01.csv.gz")
    # Odd flags, made up for the test: quotes, commas and spaces within values.
    flags = ['"a, b"', ' "c" ', 'd"e', '"f ""g"""', '""', "\0h", "NA"]
    with gzip.open(path, "wt") as f:
        f.write("VendorID,store_and_fwd_flag,trip_distance\n" + "".join(f"{n},{flag},{n}.5\n" for n, flag in enumerate(flags)))
    spread = read_trip_csv(spark, [path], "yellow", spread=True)
    assert spread.select("store_and_fwd_flag", "trip_distance").exceptAll(
        read_trip_csv(spark, [path], "yellow").select("store_and_fwd_flag", "trip_distance")
    ).isEmpty()
    assert spread.filter("trip_distance = VendorID + 0.5").count() == len(flags)
    spread.explain()
    assert "ReadSchema: struct<_text:string>" in capsys.readouterr().out


def test_numbering_stores_only_the_columns_asked_for(spark, scratch):
    folder = os.path.join(scratch, "few-columns")
    os.makedirs(folder)
    path = _write(folder, "yellow_tripdata_2019-02.csv.gz", 100)
    numbered = read_trip_csv(spark, [path], "yellow", with_lines=True, numbered_columns=["tpep_pickup_datetime"])
    stored = spark.read.parquet(*numbered.inputFiles()).columns
    assert "tpep_pickup_datetime" in stored and "trip_distance" not in stored
    rows = numbered.select("line", "tpep_pickup_datetime", "trip_distance").collect()
    assert sorted(map(tuple, rows)) == [(i, f"2019-01-01 00:{i % 60:02d}:00", None) for i in range(100)]


def test_a_backfill_counts_each_month_and_quarantines_its_bad_times(spark, scratch):
    base = os.path.join(scratch, "counted")
    os.makedirs(base)
    sizes = {month: 10 * month for month in range(1, 13)}
    paths = [_write(base, f"yellow_tripdata_2019-{month:02d}.csv.gz", n) for month, n in sizes.items()]
    for month in (3, 11):  # a time that no clock shows, made up for the test
        with gzip.open(paths[month - 1], "at") as f:
            f.write(_line(1).replace("00:01:00", "25:61:00") + "\n")
    written = lake.backfill_months(spark, paths, f"{base}/lake", f"{base}/quarantine", "yellow", 2019, sizes)
    assert written.rows_per_month == sizes
    bad = lake.read_quarantine(spark, f"{base}/quarantine").select("source_file", "line").collect()
    assert sorted(map(tuple, bad)) == [("yellow_tripdata_2019-03.csv.gz", 30), ("yellow_tripdata_2019-11.csv.gz", 110)]
