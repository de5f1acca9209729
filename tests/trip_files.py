"""Small monthly files with invented trips."""

from __future__ import annotations

import gzip
import os

from farelane.sources.tables import TEXT_SCHEMAS


def trip(color: str = "yellow", **values: str) -> str:
    """A line of a monthly file; columns not named are empty."""
    names = TEXT_SCHEMAS[color].fieldNames()
    assert not set(values) - set(names)
    return ",".join(values.get(name, "") for name in names)


def yellow(pickup: str, **values: str) -> str:
    return trip(VendorID="1", tpep_pickup_datetime=pickup, tpep_dropoff_datetime="2019-01-01 00:30:00", **values)


def write_month(folder: str, month: int, lines: list[str], color: str = "yellow", year: int = 2019) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{color}_tripdata_{year}-{month:02d}.csv.gz")
    with gzip.open(path, "wt") as file:
        file.write("\n".join([",".join(TEXT_SCHEMAS[color].fieldNames()), *lines]) + "\n")
    return path
