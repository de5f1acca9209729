"""Monthly trip files into a Parquet lake.

The lake is partitioned ``color=/year=/month=`` and stored as gzip Parquet.
Partition keys come from each file's name, never from pickup times, so a
stray row cannot land in another month. Writes overwrite only the
partitions they carry (dynamic partition overwrite); other months stay.

Time text is parsed on the way in. Rows whose time text is present but not
valid go to a quarantine folder (file, line, column, raw text) and are
left out of the lake; no other row is dropped or changed.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.functions.keys import file_color, file_month, file_year, parse_file_name
from farelane.functions.timestamps import is_invalid_time_text, is_missing_time_text, parse_time_text
from farelane.sources.monthly_files import path_exists, read_trip_csv
from farelane.sources.tables import DROPOFF_COLUMN, PICKUP_COLUMN, parsed_schema

LOG = logging.getLogger(__name__)

PARTITION_COLUMNS = ("color", "year", "month")
# Parquet codec of the lake.
LAKE_COMPRESSION = "gzip"
# Months in file names have two digits.
MONTH_BINS = 100


class MissingMonthError(ValueError):
    """A month was listed without a file, or a file's name tells no month."""


@dataclass
class LakeWrite:
    """What one lake write did."""

    rows_per_month: dict[int, int] = field(default_factory=dict)
    profile: list[tuple[str, str]] = field(default_factory=list)
    skipped_months: list[int] = field(default_factory=list)


def time_columns(color: str) -> tuple[str, str]:
    return PICKUP_COLUMN[color], DROPOFF_COLUMN[color]


def parse_times(df: DataFrame, color: str) -> DataFrame:
    """Replace both time text columns with parsed ``timestamp_ntz`` values."""
    return df.withColumns({c: parse_time_text(c) for c in time_columns(color)})


def with_parsed_times(df: DataFrame, color: str) -> DataFrame:
    """:func:`parse_times`, with ``invalid_time`` telling rows of which :func:`has_invalid_time` is true.

    Each text is parsed once for both.
    """
    parsed = {c: f"_parsed_{c}" for c in time_columns(color)}
    both = df.withColumns({p: parse_time_text(c) for c, p in parsed.items()})
    pickup, dropoff = (~is_missing_time_text(c) & F.col(p).isNull() for c, p in parsed.items())
    flagged = both.withColumn("invalid_time", pickup | dropoff)
    return flagged.withColumns({c: F.col(p) for c, p in parsed.items()}).drop(*parsed.values())


def invalid_time_values(lines: DataFrame, color: str) -> DataFrame:
    """One row per present-but-invalid time value: source_file, line,
    column_name and raw_text (exactly as stored)."""
    pickup, dropoff = time_columns(color)
    values = lines.select(
        "source_file",
        "line",
        F.inline(
            F.array(
                F.struct(F.lit(pickup).alias("column_name"), F.col(pickup).alias("raw_text")),
                F.struct(F.lit(dropoff).alias("column_name"), F.col(dropoff).alias("raw_text")),
            )
        ),
    )
    return values.filter(is_invalid_time_text("raw_text"))


def has_invalid_time(color: str) -> Column:
    pickup, dropoff = time_columns(color)
    return is_invalid_time_text(pickup) | is_invalid_time_text(dropoff)


# Layout of the quarantine folder (partitioned by source_file).
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line", T.LongType(), True),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("raw_text", T.StringType(), True),
        T.StructField("source_file", T.StringType(), True),
    ]
)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Quarantined time values: source_file, line, column_name, raw_text."""
    return (
        spark.read.schema(QUARANTINE_SCHEMA)
        .parquet(quarantine_dir)
        .select("source_file", "line", "column_name", "raw_text")
    )


def write_quarantine(bad: DataFrame, quarantine_dir: str) -> None:
    """Replace the quarantined values of the files present in ``bad``."""
    (
        bad.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .parquet(quarantine_dir)
    )


def quarantine_times(
    spark: SparkSession, paths: Sequence[str], color: str, quarantine_dir: str
) -> None:
    """Write every invalid time value of the files, with its line, to the quarantine.

    Only times are looked at: the files' numbers have been read before.
    """
    times = time_columns(color)
    lines = read_trip_csv(spark, paths, color, with_lines=True, keep=has_invalid_time(color), numbered_columns=times)
    write_quarantine(invalid_time_values(lines.select("source_file", "line", *times), color), quarantine_dir)


def clear_quarantine(spark: SparkSession, paths: Sequence[str], quarantine_dir: str) -> None:
    """Replace what earlier versions of these files left in the quarantine by nothing."""
    values = T.StructType([f for f in QUARANTINE_SCHEMA.fields if f.name != "source_file"])
    for name in {p.rstrip("/").rsplit("/", 1)[-1] for p in paths}:
        entries = f"{quarantine_dir.rstrip('/')}/source_file={name}"
        if path_exists(spark, entries):
            spark.createDataFrame([], values).write.mode("overwrite").parquet(entries)


def lake_schema(color: str) -> T.StructType:
    return T.StructType(
        parsed_schema(color).fields
        + [
            T.StructField("color", T.StringType(), True),
            T.StructField("year", T.IntegerType(), True),
            T.StructField("month", T.IntegerType(), True),
        ]
    )


def to_lake_rows(timed: DataFrame, color: str) -> DataFrame:
    """Valid-or-missing-time rows of :func:`with_parsed_times`, with file-name keys."""
    kept = timed.filter(~F.col("invalid_time"))
    keyed = kept.withColumns(
        {
            "color": file_color("source_file"),
            "year": file_year("source_file"),
            "month": file_month("source_file"),
        }
    )
    cols = [f.name for f in lake_schema(color).fields]
    return keyed.select(*cols)


def write_lake(
    rows: DataFrame,
    lake_root: str,
    color: str,
    year: int,
    months: Iterable[int],
    max_records_per_file: int = 0,
) -> LakeWrite:
    """Write lake rows, replacing exactly the listed months of one colour and year.

    Listed months that receive no rows are replaced by an empty partition so
    that no earlier rows survive.
    """
    months = sorted({int(m) for m in months})
    obs = Observation("lake_write")
    # One aggregate for all months, as each costs time on every row. With a bin for every month, counts are exact.
    observed = rows.observe(obs, F.histogram_numeric("month", F.lit(MONTH_BINS)).alias("months"))
    writer = (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", LAKE_COMPRESSION)
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.partitionBy(*PARTITION_COLUMNS).parquet(lake_root)
    bins = obs.get.get("months") or []
    counts = {m: sum(int(b["y"]) for b in bins if b["x"] == m) for m in months}
    spark = rows.sparkSession
    data_schema = parsed_schema(color)
    for m, n in counts.items():
        if n == 0:
            empty = spark.createDataFrame([], data_schema)
            (
                empty.write.mode("overwrite")
                .option("compression", LAKE_COMPRESSION)
                .parquet(month_path(lake_root, color, year, m))
            )
    result = LakeWrite(
        rows_per_month=counts,
        profile=[(f.name, f.dataType.simpleString()) for f in rows.schema.fields],
    )
    LOG.info("lake %s %s: rows per month %s; columns %s", color, year, counts, result.profile)
    return result


def month_path(lake_root: str, color: str, year: int, month: int) -> str:
    return f"{lake_root.rstrip('/')}/color={color}/year={int(year)}/month={int(month)}"


def read_lake(
    spark: SparkSession, lake_root: str, color: str, year: int | None = None, months: Iterable[int] | None = None
) -> DataFrame:
    """Lake rows of one colour (and optionally year and months), pruned by partition."""
    df = spark.read.schema(lake_schema(color)).parquet(lake_root).filter(F.col("color") == color)
    if year is not None:
        df = df.filter(F.col("year") == int(year))
    if months is not None:
        df = df.filter(F.col("month").isin([int(m) for m in months]))
    return df


def csv_to_lake(
    spark: SparkSession,
    csv_path: str,
    lake_root: str,
    quarantine_dir: str,
    color: str,
    year: int,
    month: int,
) -> LakeWrite:
    """Convert one monthly CSV file into the lake, replacing that month only."""
    return backfill_months(spark, [csv_path], lake_root, quarantine_dir, color, year, [month])


# Hidden folder in the lake root recording months whose write has committed.
COMMIT_LOG = "_committed_months"


def committed_months(spark: SparkSession, lake_root: str, color: str, year: int) -> set[int]:
    """Months of one colour and year recorded as fully written to the lake."""
    log = f"{lake_root.rstrip('/')}/{COMMIT_LOG}"
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(log)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(fs_path):
        return set()
    rows = (
        spark.read.parquet(log)
        .filter((F.col("color") == color) & (F.col("year") == int(year)))
        .select("month")
        .distinct()
        .collect()
    )
    return {int(r["month"]) for r in rows}


def record_committed(spark: SparkSession, lake_root: str, color: str, year: int, counts: dict[int, int]) -> None:
    """Append the months just committed (with their row counts) to the log."""
    schema = T.StructType(
        [
            T.StructField("color", T.StringType(), False),
            T.StructField("year", T.IntegerType(), False),
            T.StructField("month", T.IntegerType(), False),
            T.StructField("rows", T.LongType(), False),
        ]
    )
    entries = [(color, int(year), int(m), int(n)) for m, n in counts.items()]
    spark.createDataFrame(entries, schema).coalesce(1).write.mode("append").parquet(
        f"{lake_root.rstrip('/')}/{COMMIT_LOG}"
    )


def backfill_months(
    spark: SparkSession,
    csv_paths: Sequence[str],
    lake_root: str,
    quarantine_dir: str,
    color: str,
    year: int,
    months: Iterable[int],
    max_records_per_file: int = 0,
    resume: bool = False,
    spread_partitions: int | None = None,
) -> LakeWrite:
    """Convert the monthly files of the listed months in one read and one write.

    Files with bad time text are read once more, to number their lines and
    write those values to the quarantine; clean files are read once.

    Every listed month must have a file, and every file a monthly name;
    otherwise a :class:`MissingMonthError` is raised before anything is
    written. A file without data lines empties its month. Files of other
    months are left out.

    A gzip file is read by one task. Its rows are then spread over as many
    tasks as their size needs, or over ``spread_partitions`` tasks.

    With ``resume``, months the commit log already records are skipped, so a
    job restarted after a stop writes only what the stopped run did not
    commit; a stopped write leaves nothing visible, because partitions are
    swapped in only when the job commits.
    """
    months = sorted({int(m) for m in months})
    named = {p: parse_file_name(p) for p in csv_paths}
    unnamed = [p for p, key in named.items() if key is None]
    missing = [m for m in months if (color, int(year), m) not in named.values()]
    if unnamed or missing:
        raise MissingMonthError(f"{color} {year}: no file for months {missing}; names without a month: {unnamed}")
    skipped: list[int] = []
    if resume:
        done = committed_months(spark, lake_root, color, year)
        skipped = [m for m in months if m in done]
        months = [m for m in months if m not in done]
        if not months:
            return LakeWrite(skipped_months=skipped)
    # Keys are per file: files of other months are left out by name before
    # anything is read, instead of testing every row.
    csv_paths = [p for p, key in named.items() if key in {(color, int(year), m) for m in months}]
    raw = read_trip_csv(spark, csv_paths, color, spread=not spread_partitions)
    if spread_partitions:
        raw = raw.repartition(spread_partitions)
    # The lake write also notes the files with bad time text; only they are
    # read again to number and quarantine those rows.
    bad_rows = Observation("bad_time_rows")
    names = [p.rstrip("/").rsplit("/", 1)[-1] for p in csv_paths]
    timed = with_parsed_times(raw, color)
    if names:
        timed = timed.observe(bad_rows, F.collect_set(F.when(F.col("invalid_time"), F.col("source_file"))).alias("files"))
    rows = to_lake_rows(timed, color)
    result = write_lake(rows, lake_root, color, year, months, max_records_per_file)
    if names:
        bad_files = bad_rows.get.get("files") or []
        dirty = [p for p, name in zip(csv_paths, names) if name in bad_files]
        if dirty:
            quarantine_times(spark, dirty, color, quarantine_dir)
        clear_quarantine(spark, [p for p in csv_paths if p not in dirty], quarantine_dir)
    result.skipped_months = skipped
    if resume:
        record_committed(spark, lake_root, color, year, result.rows_per_month)
    return result


def lake_month_profile(
    spark: SparkSession, lake_root: str, color: str, year: int | None = None
) -> DataFrame:
    """Per lake month and column: the month's rows and the column's missing values.

    A publication check after a backfill: one aggregation pass over the
    lake (per month, one missing count per column), unpivoted into one row
    per month and column on the small result.
    """
    data_cols = [f.name for f in parsed_schema(color).fields]
    counts = read_lake(spark, lake_root, color, year).groupBy("color", "year", "month").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in data_cols],
    )
    return counts.unpivot(
        ["color", "year", "month", "row_count"], data_cols, "column_name", "missing_count"
    )
