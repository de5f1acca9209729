"""The command line runs a table question into a new folder."""

from __future__ import annotations

import os
import uuid

from farelane.__main__ import main
from farelane.plans import fhv
from tests.trip_files import yellow


def test_query_command_writes_the_result(spark, scratch, sf001):
    out = os.path.join(scratch, f"cli-{uuid.uuid4().hex[:8]}")
    assert main(["query", "--name", "fhv_base_count", "--tables", sf001, "--out", out]) == 0
    written = spark.read.parquet(out).collect()
    assert written == fhv.fhv_base_count_job(spark, sf001).collect()


def test_backfill_command_expands_globs(spark, scratch):
    import gzip

    from farelane.pipelines import lake
    from farelane.sources.tables import TEXT_SCHEMAS

    folder = os.path.join(scratch, f"cli-files-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    header = [f.name for f in TEXT_SCHEMAS["yellow"].fields]
    for month in (1, 2):
        # Two invented trips per month.
        line = ",".join(["1", f"2019-0{month}-01 00:00:00", f"2019-0{month}-01 00:10:00"] + [""] * (len(header) - 3))
        with gzip.open(os.path.join(folder, f"yellow_tripdata_2019-0{month}.csv.gz"), "wt") as f:
            f.write(",".join(header) + "\n" + line + "\n" + line + "\n")
    lake_root = os.path.join(folder, "lake")
    code = main([
        "backfill", "--files", os.path.join(folder, "yellow_tripdata_2019-*.csv.gz"),
        "--lake", lake_root, "--quarantine", os.path.join(folder, "q"),
        "--color", "yellow", "--year", "2019", "--months", "1", "2",
    ])
    assert code == 0
    assert lake.read_lake(spark, lake_root, "yellow", 2019).count() == 4


def test_lake_to_warehouse_command_appends_a_month(spark, scratch):
    import gzip

    from farelane.sources.tables import TEXT_SCHEMAS

    folder = os.path.join(scratch, f"cli-wh-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    header = [f.name for f in TEXT_SCHEMAS["yellow"].fields]
    # Three invented trips, one without a passenger count.
    lines = [
        ",".join(["1", "2019-03-01 00:00:00", "2019-03-01 00:10:00", passengers] + [""] * (len(header) - 4))
        for passengers in ("1.0", "", "2.0")
    ]
    path = os.path.join(folder, "yellow_tripdata_2019-03.csv.gz")
    with gzip.open(path, "wt") as f:
        f.write(",".join(header) + "\n" + "\n".join(lines) + "\n")
    lake_root = os.path.join(folder, "lake")
    assert main([
        "backfill", "--files", path, "--lake", lake_root, "--quarantine", os.path.join(folder, "q"),
        "--color", "yellow", "--year", "2019", "--months", "3",
    ]) == 0
    db = f"cli_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{os.path.join(folder, 'wh')}'")
    assert main([
        "lake-to-warehouse", "--lake", lake_root, "--color", "yellow", "--year", "2019",
        "--month", "3", "--table", f"{db}.trips",
    ]) == 0
    rows = spark.table(f"{db}.trips").collect()
    assert sorted(r["passenger_count"] for r in rows) == [0.0, 1.0, 2.0]
