"""Yellow audits on generated tables, against their SQL in DuckDB.

The rows are made up for the test: time text is valid, padded, missing
(NULL, empty, NA) or broken; passenger counts are zero, missing or set;
rows repeat and some sit in the file of another month.
"""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from farelane.plans import yellow
from farelane.sources.tables import YELLOW_TEXT_SCHEMA
from tests.compare import assert_same

TIME_TEXT = st.one_of(
    st.builds(lambda m, d, h: f"2019-{m:02d}-{d:02d} {h:02d}:15:00", st.integers(1, 3), st.integers(1, 31), st.integers(0, 23)),
    st.sampled_from([None, "", "NA", " 2019-02-05 12:00:00 ", "2019-02-30 08:15:00", "01/15/2019 07:30:00 PM", "2019-04-07T25:61:00"]),
)

row = st.fixed_dictionaries(
    {
        "tpep_pickup_datetime": TIME_TEXT,
        "tpep_dropoff_datetime": TIME_TEXT,
        "passenger_count": st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.0])),
        "PULocationID": st.one_of(st.none(), st.sampled_from([1, 2, 132, 264, 999])),
        "source_file": st.sampled_from(["yellow_tripdata_2019-01.csv.gz", "yellow_tripdata_2019-02.csv.gz"]),
    }
)

ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}


def _write(folder, rows):
    columns = {}
    for f in YELLOW_TEXT_SCHEMA.fields:
        typ = ARROW_TYPES[f.dataType.simpleString()]
        columns[f.name] = pa.array([r.get(f.name) for r in rows], typ)
    columns["source_file"] = pa.array([r["source_file"] for r in rows])
    pq.write_table(pa.table(columns), os.path.join(folder, "yellow_trips.parquet"))
    zones = pa.table(
        {
            "LocationID": pa.array([1, 2, 132, 264], pa.int64()),
            "Borough": pa.array(["A", "B", "C", None]),
            "Zone": pa.array(["One", "Two", "Hub", None]),
            "service_zone": pa.array(["x", "x", "x", None]),
        }
    )
    pq.write_table(zones, os.path.join(folder, "taxi_zones.parquet"))


CASES = [
    (yellow.passenger_audit_by_file_job, yellow.PASSENGER_AUDIT_BY_FILE_SQL),
    (yellow.duplicate_row_audit_job, yellow.DUPLICATE_ROW_AUDIT_SQL),
    (yellow.late_row_report_job, yellow.LATE_ROW_REPORT_SQL),
    (yellow.pickup_zone_trip_counts_job, yellow.PICKUP_ZONE_TRIP_COUNTS_SQL),
]


@settings(max_examples=3, deadline=None)
@given(st.lists(row, min_size=1, max_size=80).flatmap(lambda rs: st.just(rs + rs[: len(rs) // 3])))
def test_yellow_audits_match_sql_on_generated_tables(spark, scratch, rows):
    folder = os.path.join(scratch, f"yellow-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    _write(folder, rows)
    for job, sql in CASES:
        assert_same(job(spark, folder), folder, sql)
