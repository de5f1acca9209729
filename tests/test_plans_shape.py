"""Plan shape: checked broadcasts, pushed filters, pruned columns, joins after aggregation."""

from __future__ import annotations

import contextlib
import io
from farelane.operators.sizing import has_at_most, is_small


def _plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_bounded_count(spark):
    df = spark.range(5)
    assert has_at_most(df, 5) and not has_at_most(df, 4)
    assert is_small(df, 5) and not is_small(df, 4)


def test_date_range_and_file_glob_reach_the_scan(spark, sf001):
    from farelane.plans import fhv

    plan = _plan(fhv.fhv_bases_in_range_job(spark, sf001), "formatted")
    pushed = next(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    assert "StringStartsWith(source_file,fhv_tripdata_2019-)" in pushed
    assert "GreaterThanOrEqual(pickup_datetime,2019-03-01T00:00)" in pushed
    assert "LessThan(pickup_datetime,2019-04-01T00:00)" in pushed
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert schema == "ReadSchema: struct<pickup_datetime:timestamp_ntz,affiliated_base_number:string,source_file:string>"
