"""Cross-colour questions on generated tables, against their SQL in DuckDB.

The file list and trip rows are made up for the test: files listed twice
(the later listing wins), listed files without rows, rows of unlisted
files, and a colour's rows counted only against files of that colour.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from farelane.plans import combined
from farelane.sources.tables import GREEN_TEXT_SCHEMA, YELLOW_TEXT_SCHEMA
from tests.compare import assert_same

NAMES = [f"{c}_tripdata_2019-{m:02d}.csv.gz" for c in ("yellow", "green", "fhv") for m in (1, 2, 3)]
ARROW = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}


def _table(schema_fields, files, times_as_text):
    cols = {}
    for f in schema_fields:
        kind = f.dataType.simpleString()
        if f.name.endswith("_datetime") and not times_as_text:
            cols[f.name] = pa.array([dt.datetime(2019, 1, 1)] * len(files), pa.timestamp("us"))
        elif f.name.endswith("_datetime"):
            cols[f.name] = pa.array(["2019-01-01 00:00:00"] * len(files))
        elif f.name == "ehail_fee":
            cols[f.name] = pa.array([None] * len(files), pa.float64())
        else:
            cols[f.name] = pa.array([None] * len(files), ARROW[kind])
    cols["source_file"] = pa.array(files)
    return pa.table(cols)


def _write(folder, listing, yellow, green, fhv):
    pq.write_table(_table(YELLOW_TEXT_SCHEMA.fields, yellow, True), os.path.join(folder, "yellow_trips.parquet"))
    pq.write_table(_table(GREEN_TEXT_SCHEMA.fields, green, False), os.path.join(folder, "green_trips.parquet"))
    pickups = [dt.datetime(2019, 1, 1)] * len(fhv)
    pq.write_table(
        pa.table(
            {
                "dispatching_base_num": pa.array(["B00001"] * len(fhv)),
                "pickup_datetime": pa.array(pickups, pa.timestamp("us")),
                "dropoff_datetime": pa.array(pickups, pa.timestamp("us")),
                "PUlocationID": pa.array([None] * len(fhv), pa.int64()),
                "DOlocationID": pa.array([None] * len(fhv), pa.int64()),
                "sr_flag": pa.array([None] * len(fhv), pa.int64()),
                "affiliated_base_number": pa.array([None] * len(fhv), pa.string()),
                "source_file": pa.array(fhv),
            }
        ),
        os.path.join(folder, "fhv_trips.parquet"),
    )
    pq.write_table(
        pa.table(
            {
                "file_name": pa.array([n for n, _ in listing]),
                "color": pa.array([n.split("_")[0] for n, _ in listing]),
                "year": pa.array([2019] * len(listing), pa.int64()),
                "month": pa.array([int(n[21:23]) if n.startswith("yellow") else int(n[20:22]) if n.startswith("green") else int(n[18:20]) for n, _ in listing], pa.int64()),
                "url": pa.array([f"https://example.invalid/{n}" for n, _ in listing]),
                "published_at": pa.array([dt.datetime(2019, 4, 1) + dt.timedelta(days=d) for _, d in listing], pa.timestamp("us")),
            }
        ),
        os.path.join(folder, "trip_files.parquet"),
    )


@settings(max_examples=3, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(NAMES), st.integers(0, 30)), min_size=1, max_size=12, unique_by=lambda x: x),
    st.lists(st.sampled_from(NAMES[:3] + ["yellow_tripdata_2019-09.csv.gz"]), min_size=1, max_size=30),
    st.lists(st.sampled_from(NAMES[3:6]), min_size=1, max_size=30),
    st.lists(st.sampled_from(NAMES[6:] + NAMES[:1]), min_size=1, max_size=30),
)
def test_cross_colour_questions_match_sql(spark, scratch, listing, yellow, green, fhv):
    folder = os.path.join(scratch, f"combined-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    _write(folder, listing, yellow, green, fhv)
    assert_same(combined.monthly_trip_counts_by_color_job(spark, folder), folder, combined.MONTHLY_TRIP_COUNTS_BY_COLOR_SQL)
    assert_same(combined.trip_file_coverage_job(spark, folder), folder, combined.TRIP_FILE_COVERAGE_SQL)
    assert_same(combined.all_color_trip_union_job(spark, folder), folder, combined.ALL_COLOR_TRIP_UNION_SQL)
