"""Property checks of the time-text rules against Python's own calendar."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelane.functions.timestamps import is_invalid_time_text, is_missing_time_text, parse_time_text

# Text that looks like a time: digits and separators in the expected layout,
# with fields free to be out of range (month 13, day 31 in February, hour 25).
looks_like_time = st.builds(
    lambda y, mo, d, h, mi, s, pad: f"{pad}{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}{pad}",
    st.integers(1, 9999),
    st.integers(0, 19),
    st.integers(0, 39),
    st.integers(0, 29),
    st.integers(0, 69),
    st.integers(0, 69),
    st.sampled_from(["", " ", "  "]),
)


def _expected(text: str) -> dt.datetime | None:
    try:
        return dt.datetime.strptime(text.strip(), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@settings(max_examples=1, deadline=None)
@given(st.lists(looks_like_time, min_size=200, max_size=200))
def test_parse_agrees_with_the_calendar(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        "t",
        parse_time_text("t").alias("ts"),
        is_invalid_time_text("t").alias("bad"),
        is_missing_time_text("t").alias("missing"),
    ).collect()
    for row in got:
        want = _expected(row["t"])
        assert row["ts"] == want, row["t"]
        assert row["bad"] == (want is None), row["t"]
        assert row["missing"] is False
