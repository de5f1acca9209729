"""Questions answered straight from monthly trip files.

These read the files themselves (not a typed table), because the answer
depends on how the files are laid out: line positions, the header, the
text of each value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.functions.keys import file_month
from farelane.functions.timestamps import is_invalid_time_text, is_missing_time_text
from farelane.pipelines.lake import (
    has_invalid_time,
    invalid_time_values,
    parse_times,
    read_quarantine,
    time_columns,
    write_quarantine,
)
from farelane.sources.monthly_files import (
    read_head_rows,
    read_header,
    read_trip_csv,
    read_trip_files,
)
from farelane.sources.tables import TEXT_SCHEMAS, parsed_schema

# Rows shown per file by the preview.
DEFAULT_PREVIEW_ROWS = 2


def timestamp_parse_quarantine(
    spark: SparkSession, paths: Sequence[str], color: str, quarantine_dir: str
) -> DataFrame:
    """Write every invalid time value (file, line, column, raw text) to the
    quarantine folder and return what was written."""
    pickup, dropoff = time_columns(color)
    lines = read_trip_csv(
        spark, paths, color, with_lines=True, keep=has_invalid_time(color)
    ).select("source_file", "line", pickup, dropoff)
    write_quarantine(invalid_time_values(lines, color), quarantine_dir)
    return read_quarantine(spark, quarantine_dir)


def head_preview(
    spark: SparkSession, paths: Sequence[str], color: str, n: int = DEFAULT_PREVIEW_ROWS
) -> DataFrame:
    """The first ``n`` data lines of each file, times parsed (invalid text gives NULL).

    Each file is read by one task and no further than those lines, however large it is.
    """
    lines = read_head_rows(spark, paths, color, n)
    cols = [f.name for f in TEXT_SCHEMAS[color].fields]
    return parse_times(lines, color).select("source_file", "line", *cols)


def read_months_by_name(spark: SparkSession, paths: Sequence[str], color: str) -> DataFrame:
    """Files of mixed layouts and formats, matched by column name, times
    parsed (invalid text gives NULL) and ``month`` taken from the file name."""
    df = read_trip_files(spark, paths, color)
    cols = [f.name for f in parsed_schema(color).fields]
    return parse_times(df, color).withColumn("month", file_month("source_file")).select(*cols, "month")


class TimeParseError(ValueError):
    """A time value in a file could not be parsed."""


def dataset_size_check(spark: SparkSession, path: str, color: str) -> DataFrame:
    """Name, type and position of each column of one monthly file, with its
    row count. Nothing is written.

    Types follow the file's text in one aggregation pass: whole numbers
    become ``bigint``, or ``double`` when some values are missing; other
    numbers ``double``; the two time columns ``timestamp_ntz``; anything
    else, and a column with no value at all, ``string``. Any present time
    text that does not parse fails the check.
    """
    header = read_header(spark, path)
    text_schema = T.StructType([T.StructField(n, T.StringType(), True) for n in header])
    df = spark.read.option("header", True).option("enforceSchema", False).schema(text_schema).csv(path)
    times = set(time_columns(color))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(header):
        c = F.col(f"`{name}`")
        present = ~is_missing_time_text(c)
        aggs += [
            F.count_if(present).alias(f"p{i}"),
            F.count_if(present & F.trim(c).rlike(r"^[+-]?[0-9]+$")).alias(f"i{i}"),
            F.count_if(present & F.trim(c).try_cast("double").isNotNull()).alias(f"d{i}"),
        ]
        if name in times:
            aggs.append(F.count_if(is_invalid_time_text(c)).alias(f"bad{i}"))
    stats = df.agg(*aggs).first()
    rows = int(stats["rows"])
    out = []
    for i, name in enumerate(header):
        present, ints, nums = stats[f"p{i}"], stats[f"i{i}"], stats[f"d{i}"]
        if name in times:
            if stats[f"bad{i}"]:
                raise TimeParseError(f"{path}: {stats[f'bad{i}']} values of {name} do not parse")
            kind = "timestamp_ntz"
        elif present == 0:
            kind = "string"
        elif ints == present:
            kind = "bigint" if present == rows else "double"
        elif nums == present:
            kind = "double"
        else:
            kind = "string"
        out.append((name, kind, i + 1, rows))
    schema = T.StructType(
        [
            T.StructField("column_name", T.StringType(), True),
            T.StructField("data_type", T.StringType(), True),
            T.StructField("position", T.IntegerType(), True),
            T.StructField("row_count", T.LongType(), True),
        ]
    )
    return spark.createDataFrame(out, schema)

