"""Readers for monthly trip files (gzip or plain CSV with a header, or Parquet).

Columns are matched to the colour's schema **by header name**, never by
position: files whose headers order columns differently are read in groups
of equal headers and combined with ``unionByName``. A header naming a
column the schema does not know fails the read. Types are fixed by the
schema (no inference pass); time columns stay text until parsed. A number
that doesn't parse and a line with too few or too many values fail the read
with the file's name; empty text and ``NA`` are missing numbers.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.functions.keys import base_name
from farelane.operators.lines import with_file_lines
from farelane.sources.tables import TEXT_SCHEMAS


# Files asked about at once (header lines, sizes); each request is small.
HEADER_READ_THREADS = 16
# Neighbouring rows that stay together when a file's rows are spread, and the shares they are dealt to.
RUN_ROWS = 10_000
RUNS_AT_ONCE = 64


class UnknownColumnError(ValueError):
    """A file header names a column outside the expected schema."""


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_fs(spark, path)
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Fully qualified paths matching a glob, sorted by name."""
    fs, hpath = _jvm_fs(spark, pattern)
    statuses = fs.globStatus(hpath) or []
    return sorted(str(s.getPath().toString()) for s in statuses if s.isFile())


def read_first_lines(spark: SparkSession, path: str, count: int) -> list[str]:
    """The first ``count`` lines of a (possibly gzip) text file.

    Only those lines are read and decompressed, through Hadoop's codec for
    the file suffix; the rest of the file is never touched.
    """
    jvm = spark.sparkContext._jvm
    fs, hpath = _jvm_fs(spark, path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stream = fs.open(hpath)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(hpath)
    if codec is not None:
        stream = codec.createInputStream(stream)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines: list[str] = []
    try:
        while len(lines) < count:
            line = reader.readLine()
            if line is None:
                break
            lines.append(line)
    finally:
        reader.close()
    return lines


def split_header(line: str | None) -> list[str]:
    """Column names of a CSV header line."""
    if not line:
        return []
    return [name.strip().strip('"') for name in line.lstrip("\ufeff").split(",")]


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the first line of a (possibly gzip) CSV file."""
    first = read_first_lines(spark, path, 1)
    return split_header(first[0] if first else None)


def read_headers(spark: SparkSession, paths: Iterable[str]) -> list[list[str]]:
    """Headers of many files, read concurrently (only the first line of each)."""
    paths = list(paths)
    if len(paths) <= 1:
        return [read_header(spark, p) for p in paths]
    with ThreadPoolExecutor(max_workers=min(HEADER_READ_THREADS, len(paths))) as pool:
        return list(pool.map(lambda p: read_header(spark, p), paths))


def _schema_in_order(names: Sequence[str], schema: T.StructType, path: str) -> T.StructType:
    known = {f.name.lower(): f for f in schema.fields}
    unknown = [n for n in names if n.lower() not in known]
    if unknown:
        raise UnknownColumnError(f"{path}: unknown columns {unknown}")
    return T.StructType([T.StructField(known[n.lower()].name, known[n.lower()].dataType, True) for n in names])


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order, cast by name; absent ones NULL."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        if f.name.lower() in present:
            cols.append(F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    extra = [c for c in df.columns if c.startswith("_file") or c in ("line", "source_file")]
    return df.select(*cols, *extra)


def as_text(schema: T.StructType) -> T.StructType:
    """The columns of ``schema``, all as text."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def _number(name: str, kind: T.DataType) -> Column:
    text = F.col(name)
    message = F.concat(F.col("source_file"), F.lit(f": {name} is not a number: "), text)
    # Only text that isn't a number is looked at again.
    return F.coalesce(text.try_cast(kind), F.when(~F.trim(text).isin("", "NA"), F.raise_error(message)).cast(kind))


def spread_rows(rows: DataFrame) -> DataFrame:
    """Rows of a scan with ``source_file``, dealt out in runs to as many tasks as their size needs.

    One task reads a whole gzip file; what comes after the scan is then shared. Rows of a
    file stay together as far as its size allows.
    """
    run = F.floor(F.monotonically_increasing_id() / RUN_ROWS) % RUNS_AT_ONCE
    runs = rows.withColumn("_run", run)
    return rows.sparkSession.sql("SELECT /*+ REBALANCE(source_file, _run) */ * FROM {runs}", runs=runs).drop("_run")


def with_numbers(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns, from a file reader and with ``source_file``, as the numbers that ``schema`` asks for."""
    return rows.withColumns({f.name: _number(f.name, f.dataType) for f in schema.fields if f.dataType != T.StringType()})


# No line holds a line break: with breaks as separator and quote, each line is one whole value.
WHOLE_LINES = {"header": True, "sep": "\r", "quote": "\n", "columnPruning": False, "mode": "FAILFAST"}


def split_lines(lines: DataFrame, text: str, schema: T.StructType) -> DataFrame:
    """CSV lines in column ``text``, with ``source_file``, as text columns named by ``schema``; other columns stay.

    A line with too few or too many values fails with the file's name.
    """
    columns = ", ".join(f"`{name}` string" for name in [*schema.fieldNames(), "_broken"])
    values = F.from_csv(F.col(f"`{text}`"), columns, {"columnNameOfCorruptRecord": "_broken", "columnPruning": "false"})
    message = F.concat("source_file", F.lit(": malformed line: "), "_values._broken")
    whole = F.when(F.col("_values._broken").isNull(), F.col("_values")).otherwise(F.raise_error(message))
    others = [F.col(f"`{c}`") for c in lines.columns if c != text]
    checked = lines.select(*others, values.alias("_values")).select(*others, whole.alias("_values"))
    return checked.select(*(F.col(f"_values.`{name}`") for name in schema.fieldNames()), *others)


def _csv_lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """The data lines of CSV files as they are, in column ``_text``. Reading them takes far less time than their values."""
    return spark.read.options(**WHOLE_LINES).schema("_text string").csv(files).withColumn("source_file", F.col("_metadata.file_name"))


def _csv_rows(spark: SparkSession, files: list[str], schema: T.StructType, **options) -> DataFrame:
    # Without column pruning, lines of the wrong length are noticed whatever columns are asked for.
    reader = spark.read.options(header=True, enforceSchema=False, mode="FAILFAST", columnPruning=False, **options)
    return reader.schema(as_text(schema)).csv(files).withColumn("source_file", F.col("_metadata.file_name"))


def read_trip_csv(
    spark: SparkSession,
    paths: Iterable[str],
    color: str,
    schema: T.StructType | None = None,
    with_lines: bool = False,
    keep: Column | None = None,
    spread: bool = False,
    numbered_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read monthly CSV files of one colour.

    Returns the schema's columns in schema order plus ``source_file`` (the
    file's name) and, when ``with_lines`` is set, ``line``: the 0-based
    position of the row among its file's data lines. ``keep`` (with
    ``with_lines``) keeps only matching rows, filtered right after numbering.
    With ``spread``, and always with ``with_lines``, the task that reads a gzip
    file hands its lines on to others before they are parsed. ``numbered_columns``
    (with ``with_lines``) are the only ones that are stored and whose numbers are
    checked; all others are NULL.
    """
    target = schema or TEXT_SCHEMAS[color]
    paths = list(dict.fromkeys(paths))  # a file listed twice is read once
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for p, header in zip(paths, read_headers(spark, paths)):
        if header:
            groups[tuple(header)].append(p)
    parts = []
    for header, files in groups.items():
        file_schema = _schema_in_order(header, target, files[0])

        def parsed(lines: DataFrame, kinds: T.StructType = file_schema) -> DataFrame:
            return with_numbers(split_lines(spread_rows(lines), "_text", kinds), kinds)

        if with_lines:
            unused = [c for c in file_schema.fieldNames() if numbered_columns is not None and c not in numbered_columns]
            df = with_file_lines(
                _csv_lines(spark, files), path="_file_path", keep=keep, prepare=lambda lines: parsed(lines).drop(*unused)
            )
            df = df.withColumn("source_file", base_name("_file_path")).drop("_file_path")
        else:
            df = parsed(_csv_lines(spark, files)) if spread else with_numbers(_csv_rows(spark, files, file_schema), file_schema)
        parts.append(_conform(df, target))
    if not parts:
        empty_schema = T.StructType(
            target.fields
            + [T.StructField("source_file", T.StringType(), True)]
            + ([T.StructField("line", T.LongType(), True)] if with_lines else [])
        )
        return spark.createDataFrame([], empty_schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_trip_csv_prefix(spark: SparkSession, path: str, color: str, n: int) -> DataFrame:
    """The first ``n`` data lines of one CSV file with ``source_file`` and ``line``.

    One task reads the file, plain or gzip, and stops after ``n`` lines.
    """
    target = TEXT_SCHEMAS[color]
    header = read_header(spark, path)
    if not header:
        return read_trip_csv(spark, [path], color, with_lines=True)
    # A file that may hold line breaks within values is never split, so ids count its lines from 0.
    schema = _schema_in_order(header, target, path)
    scan = with_numbers(_csv_rows(spark, [path], schema, multiLine=True), schema)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    prefix = scan.select("*", F.monotonically_increasing_id().alias("line")).limit(n)
    return _conform(prefix.withColumn("source_file", F.lit(name)), target)


def read_head_rows(spark: SparkSession, paths: Iterable[str], color: str, n: int) -> DataFrame:
    """The first ``n`` data lines of each CSV file, with ``source_file`` and ``line``.

    Each file has a task of its own, which reads no further than those lines.
    """
    heads = [read_trip_csv_prefix(spark, p, color, n) for p in dict.fromkeys(paths)]
    if not heads:
        return read_trip_csv(spark, [], color, with_lines=True)
    return functools.reduce(DataFrame.unionByName, heads)


def read_trip_parquet(spark: SparkSession, paths: Sequence[str], color: str) -> DataFrame:
    """Read monthly Parquet files of one colour, cast by column name to the
    colour's text schema (for example a long passenger count becomes double).

    Files with the same stored schema are read together in one scan; files
    whose types differ are read apart and combined by name.
    """
    target = TEXT_SCHEMAS[color]
    groups: dict[str, list[str]] = defaultdict(list)
    parts = []
    for p in dict.fromkeys(paths):
        stored = spark.read.parquet(p).schema
        _schema_in_order(stored.fieldNames(), target, p)
        fs, hpath = _jvm_fs(spark, p)
        if fs.getFileStatus(hpath).isDirectory():
            # A dataset folder stands for one monthly file: its name is the key.
            name = p.rstrip("/").rsplit("/", 1)[-1]
            parts.append(_conform(spark.read.parquet(p).withColumn("source_file", F.lit(name)), target))
        else:
            groups[stored.json()].append(p)
    for files in groups.values():
        df = spark.read.parquet(*files).withColumn("source_file", F.col("_metadata.file_name"))
        parts.append(_conform(df, target))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_trip_files(spark: SparkSession, paths: Sequence[str], color: str) -> DataFrame:
    """Read monthly files of mixed formats (``.parquet`` or CSV), matched by name."""
    parquet = [p for p in paths if p.endswith(".parquet")]
    csv = [p for p in paths if not p.endswith(".parquet")]
    parts = []
    if csv:
        parts.append(read_trip_csv(spark, csv, color))
    if parquet:
        parts.append(read_trip_parquet(spark, parquet, color))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
