"""Monthly dataset keys and the names of monthly trip files.

A monthly dataset is identified by ``(color, year, month)``. Its file is
``{color}_tripdata_{YYYY}-{MM}.csv.gz`` and its key ``{color}_tripdata_{YYYY}-{MM}``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colours of the published trip files.
TRIP_COLORS = ("yellow", "green", "fhv")

# Name of a monthly trip file: colour, four-digit year, two-digit month, then
# the format suffix (``.csv.gz``, ``.csv`` or ``.parquet``).
FILE_NAME_PATTERN = r"^([a-z]+)_tripdata_([0-9]{4})-([0-9]{2})(\.[A-Za-z0-9.]+)?$"


def dataset_key(color: str | Column, year: str | Column, month: str | Column) -> Column:
    """``{color}_tripdata_{year}-{MM}`` as a column."""
    c = F.col(color) if isinstance(color, str) else color
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.format_string("%s_tripdata_%d-%02d", c, y.cast("int"), m.cast("int"))


def dataset_key_text(color: str, year: int, month: int) -> str:
    """``{color}_tripdata_{year}-{MM}`` as a Python string."""
    return f"{color}_tripdata_{int(year)}-{int(month):02d}"


def file_name_for(color: str, year: int, month: int) -> str:
    """Monthly file name for a dataset."""
    return dataset_key_text(color, year, month) + ".csv.gz"


def file_color(file_name: str | Column) -> Column:
    """Colour taken from a monthly file name (NULL when it does not match)."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.nullif(F.regexp_extract(c, FILE_NAME_PATTERN, 1), F.lit(""))


def file_year(file_name: str | Column) -> Column:
    """Year taken from a monthly file name, as int."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.nullif(F.regexp_extract(c, FILE_NAME_PATTERN, 2), F.lit("")).cast("int")


def file_month(file_name: str | Column) -> Column:
    """Month taken from a monthly file name, as int."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.nullif(F.regexp_extract(c, FILE_NAME_PATTERN, 3), F.lit("")).cast("int")


def base_name(path: str | Column) -> Column:
    """Last path segment of a file path or URI (a linear scan, no regex)."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)


def parse_file_name(name: str) -> tuple[str, int, int] | None:
    """(color, year, month) of a monthly file name or path, or None."""
    m = re.match(FILE_NAME_PATTERN, name.rstrip("/").rsplit("/", 1)[-1])
    return (m.group(1), int(m.group(2)), int(m.group(3))) if m else None
