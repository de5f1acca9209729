"""Each table query against its SQL statement, over the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from farelane.plans import fhv
from tests.compare import duckdb_rows


def _within(estimate: float, exact: int, tolerance: float = 0.05) -> bool:
    return abs(estimate - exact) <= tolerance * max(exact, 1)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approximate_distinct_counts_within_five_percent(spark, folder_name, sf001, odd):
    folder = sf001 if folder_name == "sf0.01" else odd
    exact = fhv.fhv_base_count_job(spark, folder).first()["base_count"]
    assert _within(fhv.approx_fhv_base_count_job(spark, folder).first()["base_count"], exact)

    exact_monthly = {
        (r["pickup_year"], r["pickup_month"]): (r["base_count"], r["trip_count"])
        for r in fhv.fhv_monthly_base_counts_job(spark, folder).collect()
    }
    approx_monthly = fhv.approx_monthly_base_counts_job(spark, folder).collect()
    assert len(approx_monthly) == len(exact_monthly)
    for r in approx_monthly:
        bases, trips = exact_monthly[(r["pickup_year"], r["pickup_month"])]
        assert r["trip_count"] == trips and _within(r["base_count"], bases)

    daily_sql = """
    SELECT CAST(pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trip_count,
           COUNT(DISTINCT affiliated_base_number) AS base_count
    FROM fhv_trips GROUP BY 1
    """
    _, expected = duckdb_rows(folder, daily_sql)
    exact_daily = {k[0]: (k[1], k[2]) for k in expected}
    approx_daily = fhv.approx_daily_active_bases_job(spark, folder).collect()
    assert len(approx_daily) == len(exact_daily)
    for r in approx_daily:
        trips, bases = exact_daily[r["pickup_date"]]
        assert r["trip_count"] == trips and _within(r["base_count"], bases)
