"""Monthly files as raw lines: typed trips, and every broken line with its file, number and text.

The CSV readers stop at a broken line. Here a line that doesn't fit the columns is set
aside, and all others become trips. Both are the same pass over the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.functions.keys import base_name
from farelane.functions.timestamps import parse_time_text
from farelane.operators.lines import with_file_lines
from farelane.session import new_work_dir
from farelane.sources.tables import TEXT_SCHEMAS, parsed_schema, read_table

TRIP_LINES = "trip_lines"

# Takes the place of commas within quotes while a line is split. No valid text contains it.
_INNER_COMMA = "￿"
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
_WHOLE_NUMBER = r"^-?[0-9]+(\.0+)?\z"


def read_raw_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The lines of text files (plain or gzip): ``source_file``, ``line`` (from 1) and ``text``."""
    lines = with_file_lines(spark.read.text(list(paths)), path="path")
    return lines.select(base_name("path").alias("source_file"), (F.col("line") + 1).alias("line"), F.col("value").alias("text"))


def _fields(text: Column) -> Column:
    """The values between commas; commas within quotes don't separate."""
    # Every other piece between quotes is inside them. A doubled quote leaves and enters again.
    pieces = F.transform(F.split(text, '"'), lambda piece, n: F.when(n % 2 == 1, F.translate(piece, ",", _INNER_COMMA)).otherwise(piece))
    return F.split(F.when(F.contains(text, F.lit('"')), F.array_join(pieces, '"')).otherwise(text), ",")


def _unquoted(field: Column) -> Column:
    """A value without the quotes around it; any other lone quote stays."""
    inner = F.translate(F.substring(field, F.lit(2), F.length(field) - 2), _INNER_COMMA, ",")
    is_quoted = (F.length(field) >= 2) & F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"'))
    stray = F.contains(F.replace(inner, F.lit('""'), F.lit("")), F.lit('"'))
    return F.when(is_quoted & ~stray, F.trim(F.replace(inner, F.lit('""'), F.lit('"'))))


def _typed(value: Column, kind: T.DataType) -> Column:
    """The value in its column's type, or NULL if it doesn't fit."""
    if kind == T.LongType():
        return F.when(value.rlike(_WHOLE_NUMBER), F.substring_index(value, ".", 1).try_cast(kind))
    if kind == T.DoubleType():
        number = value.try_cast(kind)
        return F.when(value.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)
    return value


def trips_from_lines(lines: DataFrame, color: str = "yellow") -> DataFrame:
    """One row per data line: ``source_file``, ``line``, the colour's typed columns and ``broken_text``.

    ``lines`` has ``source_file``, ``line`` and ``text``. A carriage return at the end is
    dropped; empty lines, lines of spaces and headers are skipped. Fields lose surrounding
    spaces, and empty ones and ``NA`` are NULL. A field in double quotes may hold commas
    and doubled quotes. A line is broken if it has another number of fields, a quote
    elsewhere, or a value that doesn't fit its column. It has its whole text in
    ``broken_text`` and NULL in every typed column.
    """
    schema, raw = parsed_schema(color), TEXT_SCHEMAS[color]
    text = F.regexp_replace("text", "\r$", "")
    fields = (
        lines.select("source_file", "line", "text", text.alias("_line"))
        .filter((F.trim("_line") != "") & (F.col("_line") != ",".join(raw.fieldNames())))
        .withColumn("_fields", F.transform(_fields(F.col("_line")), lambda x: F.trim(x)))
        .withColumn("_plain", F.transform("_fields", lambda x: F.when(F.contains(x, F.lit('"')), _unquoted(x)).otherwise(x)))
    )
    whole = (F.size("_plain") == len(raw)) & ~F.exists("_plain", F.isnull)
    values = fields.select(
        "source_file", "line", "text", whole.alias("_whole"),
        *[F.nullif(F.nullif(F.get("_plain", F.lit(n)), F.lit("")), F.lit("NA")).alias(f"_{n}") for n in range(len(raw))],
    )
    typed = values.withColumns(
        {
            f.name: parse_time_text(f"_{n}") if f.dataType == T.TimestampNTZType() else _typed(F.col(f"_{n}"), f.dataType)
            for n, f in enumerate(schema.fields)
        }
    )
    fits = F.col("_whole")
    for n, f in enumerate(schema.fields):
        fits = fits & (F.col(f"_{n}").isNull() | F.col(f.name).isNotNull())
    checked = typed.withColumn("_fits", fits)
    return checked.select(
        "source_file",
        "line",
        *[F.when(F.col("_fits"), F.col(f.name)).alias(f.name) for f in schema.fields],
        F.when(~F.col("_fits"), F.col("text")).alias("broken_text"),
    )


def load_lines(lines: DataFrame, out_dir: str, color: str = "yellow") -> None:
    """Write the trips of raw lines to ``out_dir``, with broken lines in a folder of their own there.

    ``out_dir`` must not exist yet. Read it with :func:`read_loaded_lines`.
    """
    trips_from_lines(lines, color).withColumn("broken", F.col("broken_text").isNotNull()).write.partitionBy("broken").parquet(out_dir)


def read_loaded_lines(spark: SparkSession, out_dir: str, color: str = "yellow", broken: bool | None = None) -> DataFrame:
    """Rows that :func:`load_lines` wrote: trips, broken lines, or both."""
    first = [T.StructField("source_file", T.StringType()), T.StructField("line", T.LongType())]
    last = [T.StructField("broken_text", T.StringType()), T.StructField("broken", T.BooleanType())]
    rows = spark.read.schema(T.StructType(first + parsed_schema(color).fields + last)).parquet(out_dir)
    return (rows if broken is None else rows.filter(F.col("broken") == broken)).drop("broken")


def raw_lines_to_trips_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load all ``trip_lines`` into a new folder, by default in the session's working folder, and return both kinds."""
    out_dir = out_dir or new_work_dir(spark, "loaded-lines")
    load_lines(read_table(spark, root, TRIP_LINES), out_dir)
    return read_loaded_lines(spark, out_dir)
