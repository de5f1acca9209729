"""Structured Streaming over folders where monthly files arrive.

Every job reads its folder as a file stream with a fixed schema (no
inference), at most ``max_files_per_trigger`` files per micro-batch, and
keeps its progress in a checkpoint folder: a file is processed once, and a
stopped job restarted with the same checkpoint resumes where it stopped.
Jobs run with ``availableNow``: they process what has arrived, in bounded
batches, and stop; run them again (for example on a schedule) when new
files arrive.

Sinks are either Structured Streaming's Parquet file sink, whose commit log
makes appends exactly-once and hides files of unfinished batches from
readers, or ``foreachBatch`` writers that replace only the batch's own
output, so a replayed batch cannot duplicate rows. Where rows part ways, as with
quarantined or late ones, both kinds go to one such sink in folders of their own:
each file is read once, and both kinds of a batch appear together.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from farelane.functions.keys import file_month, file_year
from farelane.functions.timestamps import parse_time_text
from farelane.pipelines.lake import has_invalid_time, lake_schema, parse_times, read_lake, time_columns
from farelane.sources.monthly_files import WHOLE_LINES, split_lines, with_numbers
from farelane.sources.tables import TEXT_SCHEMAS, parsed_schema

# Files count however old they are: the default leaves out those a week older than the newest.
MAX_FILE_AGE = "36500d"
# Files read per micro-batch unless a job says otherwise.
DEFAULT_FILES_PER_TRIGGER = 2


def file_stream(
    spark: SparkSession,
    folder: str,
    color: str,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """Monthly gzip CSV files arriving in ``folder``, with ``source_file``.

    A file whose first line isn't the columns' names in their order stops the stream, as do
    numbers that don't parse and lines of the wrong length. One task reads the lines of a
    whole gzip file; others share the rest of the work.
    """
    schema = TEXT_SCHEMAS[color]
    # The lines are one column, whose name is the header.
    header = ",".join(schema.fieldNames())
    lines = (
        spark.readStream.schema(T.StructType([T.StructField(header, T.StringType(), True)]))
        .options(**WHOLE_LINES)
        .option("enforceSchema", False)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .csv(folder)
        .withColumn("source_file", F.col("_metadata.file_name"))
    )
    return with_numbers(split_lines(lines.hint("rebalance"), header, schema), schema)


def sink_schema(color: str) -> T.StructType:
    """Rows appended by :func:`incremental_ingest`: parsed columns and source_file."""
    return T.StructType(parsed_schema(color).fields + [T.StructField("source_file", T.StringType(), True)])


# Raw time text of quarantined rows, beside their parsed columns.
TIME_TEXTS = [T.StructField("pickup_text", T.StringType(), True), T.StructField("dropoff_text", T.StringType(), True)]


DAILY_SCHEMA = T.StructType(
    [T.StructField("pickup_date", T.DateType(), True), T.StructField("trip_count", T.LongType(), True)]
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("zero_count", T.LongType(), True),
        T.StructField("missing_count", T.LongType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)

FIRST_SEEN_SCHEMA = T.StructType(
    [
        T.StructField("affiliated_base_number", T.StringType(), True),
        T.StructField("first_file", T.StringType(), True),
        T.StructField("first_pickup", T.TimestampNTZType(), True),
    ]
)


def read_output(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a job's output folder with its known schema (empty outputs included)."""
    return spark.read.schema(schema).parquet(folder)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


def append_parquet(df: DataFrame, sink_dir: str, checkpoint_dir: str, *partitions: str) -> StreamingQuery:
    """Append a stream to a Parquet folder, exactly once, until the input is drained."""
    return (
        df.writeStream.format("parquet")
        .partitionBy(*partitions)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(sink_dir)
    )


def _read_part(spark: SparkSession, sink_dir: str, schema: T.StructType, flag: str, value: bool) -> DataFrame:
    """The rows of a sink whose partition column ``flag`` has the value; only these are read."""
    with_flag = T.StructType(schema.fields + [T.StructField(flag, T.BooleanType(), True)])
    return read_output(spark, sink_dir, with_flag).filter(F.col(flag) == value).drop(flag)


def incremental_ingest(
    spark: SparkSession,
    watch_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    color: str = "yellow",
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    wait: bool = True,
) -> StreamingQuery:
    """Parse and append newly arrived files, each read once.

    Rows with invalid time text are quarantined. They go to the same sink in a folder of
    their own. Read the sink with :func:`read_ingested` and :func:`read_quarantined`.
    """
    raw = file_stream(spark, watch_dir, color, max_files_per_trigger)
    bad = has_invalid_time(color)
    texts = {field.name: F.when(bad, F.col(column)) for field, column in zip(TIME_TEXTS, time_columns(color))}
    rows = parse_times(raw.withColumns({**texts, "quarantined": bad}), color)
    columns = [*sink_schema(color).fieldNames(), *texts, "quarantined"]
    query = append_parquet(rows.select(*columns), sink_dir, checkpoint_dir, "quarantined")
    return _run(query) if wait else query


def read_ingested(spark: SparkSession, sink_dir: str, color: str = "yellow") -> DataFrame:
    """Rows that :func:`incremental_ingest` appended, without quarantined ones."""
    return _read_part(spark, sink_dir, sink_schema(color), "quarantined", False)


def read_quarantined(spark: SparkSession, sink_dir: str, color: str = "yellow") -> DataFrame:
    """Rows with invalid time text, with both texts as they were in ``pickup_text`` and ``dropoff_text``."""
    return _read_part(spark, sink_dir, T.StructType(sink_schema(color).fields + TIME_TEXTS), "quarantined", True)


def late_row_split(
    spark: SparkSession,
    watch_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    color: str = "yellow",
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> None:
    """Keep rows whose valid pickup lies outside their file's month apart from all others.

    Both kinds go to one sink; read them with :func:`read_late_split`.
    """
    raw = file_stream(spark, watch_dir, color, max_files_per_trigger)
    pickup, _ = time_columns(color)
    parsed = parse_times(raw, color).select(*sink_schema(color).fieldNames())
    outside = parsed[pickup].isNotNull() & ~(
        (F.year(pickup) == file_year("source_file")) & (F.month(pickup) == file_month("source_file"))
    )
    late = parsed.withColumn("late", F.coalesce(outside, F.lit(False)))
    _run(append_parquet(late, sink_dir, checkpoint_dir, "late"))


def read_late_split(spark: SparkSession, sink_dir: str, late: bool, color: str = "yellow") -> DataFrame:
    """The late rows of :func:`late_row_split`, or all others."""
    columns = parsed_schema(color).fieldNames()
    return _read_part(spark, sink_dir, sink_schema(color), "late", late).select("source_file", *columns)


def daily_trip_counts(
    spark: SparkSession,
    watch_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    color: str = "yellow",
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> None:
    """Running trips per pickup day; rows without a valid pickup are ignored.

    The counts are state kept in the checkpoint. Each batch writes the
    complete, current counts (one row per day) into its own ``batch_id=``
    folder; a replayed batch rewrites only that folder, and
    :func:`read_latest` returns the newest complete result.
    """
    pickup, _ = time_columns(color)
    days = (
        file_stream(spark, watch_dir, color, max_files_per_trigger)
        .select(F.to_date(parse_time_text(pickup)).alias("pickup_date"))
        .filter(F.col("pickup_date").isNotNull())
        .groupBy("pickup_date")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )

    _run(
        days.writeStream.outputMode("complete")
        .foreachBatch(_publish_complete(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def _publish_complete(out_dir: str):
    """foreachBatch writer of a complete result into the batch's own folder."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}")

    return publish


def read_latest(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """The newest complete result written by a ``complete``-mode job."""
    with_batch = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType(), True)])
    df = spark.read.schema(with_batch).parquet(out_dir)
    # Only the partition column is read to find the newest batch; the
    # result is then read from that one folder.
    latest = df.agg(F.max("batch_id")).first()[0]
    if latest is None:
        return df.drop("batch_id")
    return df.filter(F.col("batch_id") == latest).drop("batch_id")


def zero_passenger_audit(
    spark: SparkSession,
    watch_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    color: str = "yellow",
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> None:
    """Per arrived file: rows, zero-passenger rows and missing passenger counts.

    A file is never split across micro-batches, so each batch's per-file
    counts are final. They are written to the batch's own partition,
    replaced if the batch is replayed; no state is kept across batches.
    """
    stream = file_stream(spark, watch_dir, color, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        pc = F.col("passenger_count")
        audit = batch.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.coalesce(pc == 0, F.lit(False))).alias("zero_count"),
            F.count_if(pc.isNull()).alias("missing_count"),
        )
        (
            audit.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out_dir)
        )

    _run(
        stream.writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-file audit written by :func:`zero_passenger_audit`."""
    return read_output(spark, out_dir, AUDIT_SCHEMA).drop("batch_id")


# Stands for a missing pickup while times are compared as text.
_NO_TIME = "9999-12-31 23:59:59"
_FIRST_TEXT = "affiliated_base_number string, first_file string, first_pickup string"


def _earliest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per base and task, so that a busy base reaches its state as a few rows."""
    known = None
    for frame in frames:
        known = pd.concat([known, frame]).groupby("affiliated_base_number", as_index=False).min()
    if known is not None:
        yield known


def _changed(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The base's first file and pickup if they are new or earlier than before, else nothing."""
    before = state.get if state.exists else None
    found = [(frame["first_file"].min(), frame["first_pickup"].min()) for frame in frames]
    first = tuple(min(values) for values in zip(*found, *([before] if before else [])))
    if first != before:
        state.update(first)
        yield pd.DataFrame([(*key, *first)], columns=["affiliated_base_number", "first_file", "first_pickup"])


def first_seen_bases(
    spark: SparkSession,
    watch_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> None:
    """For each non-NULL affiliated base: the smallest file name holding it and its earliest pickup.

    Both are kept as state for each base. A batch appends only the bases for which one of
    them changed, so a batch without news writes no rows. :func:`read_first_seen` gives the
    present values.
    """
    stream = file_stream(spark, watch_dir, "fhv", max_files_per_trigger)
    pickup = F.date_format(parse_time_text("pickup_datetime"), "yyyy-MM-dd HH:mm:ss")
    seen = stream.filter(F.col("affiliated_base_number").isNotNull()).select(
        "affiliated_base_number", F.col("source_file").alias("first_file"), F.coalesce(pickup, F.lit(_NO_TIME)).alias("first_pickup")
    )
    changes = (
        seen.mapInPandas(_earliest, _FIRST_TEXT)
        .groupBy("affiliated_base_number")
        .applyInPandasWithState(_changed, _FIRST_TEXT, "first_file string, first_pickup string", "append", GroupStateTimeout.NoTimeout)
    )
    time = F.nullif("first_pickup", F.lit(_NO_TIME)).cast("timestamp_ntz")
    _run(append_parquet(changes.withColumn("first_pickup", time), out_dir, checkpoint_dir))


def read_first_seen(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per base with its first file and earliest pickup, from all changes so far."""
    changes = read_output(spark, out_dir, FIRST_SEEN_SCHEMA)
    return changes.groupBy("affiliated_base_number").agg(
        F.min("first_file").alias("first_file"), F.min("first_pickup").alias("first_pickup")
    )


def lake_to_warehouse_stream(
    spark: SparkSession,
    lake_root: str,
    table: str,
    checkpoint_dir: str,
    color: str = "yellow",
    max_files_per_trigger: int = 100,
) -> None:
    """Load lake months into a warehouse table as their files land, with a
    missing passenger count set to 0 and the month's year and month kept.

    The stream follows the lake's files and tells which months changed. Each
    of them replaces its partition of the table with what the lake holds, so a
    month that is rewritten, or a batch that is repeated, counts once. The table
    is created if absent; one declared beforehand must be partitioned by year and month.
    """
    cols = [f.name for f in parsed_schema(color).fields]

    def replace_months(batch: DataFrame, _: int) -> None:
        session = batch.sparkSession
        changed = [tuple(row) for row in batch.select("year", "month").distinct().collect()]
        # Named in the filter, so that the files of other months aren't read.
        wanted = functools.reduce(Column.__or__, ((F.col("year") == y) & (F.col("month") == m) for y, m in changed), F.lit(False))
        rows = read_lake(session, lake_root, color).filter(wanted)
        rows = rows.fillna({"passenger_count": 0}).select(*cols, "year", "month")
        if session.catalog.tableExists(table):
            # The stream has a session of its own. Only months that the rows belong to are replaced.
            session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
            rows.select(*session.table(table).columns).write.mode("overwrite").insertInto(table)
        else:
            rows.write.partitionBy("year", "month").saveAsTable(table)

    months = (
        spark.readStream.schema(lake_schema(color))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(lake_root)
        .filter(F.col("color") == color)
    )
    _run(
        months.writeStream.foreachBatch(replace_months)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
