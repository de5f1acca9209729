"""Load-request expansion against a plain-Python statement of the rules, on
generated requests (made up for the test)."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from farelane.plans.requests import expand_load_requests

colors = st.sampled_from(["yellow", "green", "fhv", "Yellow", " green", "purple", None])
months = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.integers(-1, 14)), max_size=6))
requests = st.lists(
    st.tuples(colors, st.one_of(st.none(), st.integers(2018, 2021)), months), min_size=1, max_size=40
)


def _expected(rows):
    accepted, rejected = set(), set()
    for request_id, (color, year, month_list) in enumerate(rows):
        if color not in ("yellow", "green", "fhv") or year is None or month_list is None:
            rejected.add((request_id, None))
            continue
        for m in month_list:
            if m is not None and 1 <= m <= 12:
                accepted.add((request_id, color, year, m, f"{color}_tripdata_{year}-{m:02d}"))
            else:
                rejected.add((request_id, m))
    return accepted, rejected


@settings(max_examples=3, deadline=None)
@given(requests)
def test_expansion_follows_the_rules(spark, rows):
    df = spark.createDataFrame(
        [(i, c, y, m) for i, (c, y, m) in enumerate(rows)],
        "request_id bigint, color string, year bigint, months array<bigint>",
    )
    accepted, rejected = expand_load_requests(df)
    got_accepted = [tuple(r) for r in accepted.collect()]
    assert len(got_accepted) == len(set(got_accepted))
    want_accepted, want_rejected = _expected(rows)
    assert set(got_accepted) == want_accepted
    assert {(r["request_id"], r["month"]) for r in rejected.collect()} == want_rejected
