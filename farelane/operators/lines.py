"""Line positions of rows read from text files.

A CSV scan hands out each file split as one task, reading its lines in
order. ``monotonically_increasing_id`` taken right above the scan is
therefore consecutive within a task. The position of a line in its file is
its id minus the first id of its split, plus the number of data lines in
the file's earlier splits. Only a small table with one row per split is
aggregated and joined back; the rows themselves are never sorted or
shuffled, and a huge file costs no more than its own splits.

The rows are stored with their ids and splits first, in the session's shared
working folder, and both the offsets and the result come from there. Spark cuts
files into splits by the cores it has at that moment, so two scans of the same
file need not agree; one stored scan always agrees with itself. The table of
splits is broadcast only when its exact count is small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.operators.sizing import broadcast_if_small
from farelane.session import new_work_dir

# Splits (not rows) whose offsets are shipped to every task.
MAX_BROADCAST_SPLITS = 1_000_000


def with_file_lines(
    scan: DataFrame,
    line: str = "line",
    path: str = "_file_path",
    keep: Column | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add the 0-based data-line position of each row within its file.

    ``scan`` must come straight from a file reader, with no filter or
    shuffle in between, so rows are still in file order. The file path is
    kept in column ``path``. When only some rows are wanted (say, rows with
    bad values), ``keep`` filters them after they are numbered and before
    the join, so the join touches only those rows. ``prepare`` is applied before
    the rows are stored; it may shuffle them, as they have their ids by then, but
    must keep every row.
    """
    tagged = scan.select(
        "*",
        F.col("_metadata.file_path").alias(path),
        F.col("_metadata.file_block_start").alias("_split_start"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    folder = new_work_dir(scan.sparkSession, "numbered-lines")
    tagged = prepare(tagged) if prepare else tagged
    tagged.write.parquet(folder)
    tagged = scan.sparkSession.read.schema(tagged.schema).parquet(folder)
    splits = tagged.groupBy(path, "_split_start").agg(
        F.min("_row_id").alias("_split_first_id"), F.count(F.lit(1)).alias("_split_rows")
    )
    earlier = Window.partitionBy(path).orderBy("_split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.withColumn(
        "_split_offset", F.coalesce(F.sum("_split_rows").over(earlier), F.lit(0))
    ).drop("_split_rows")
    offsets = broadcast_if_small(offsets, MAX_BROADCAST_SPLITS)
    wanted = tagged if keep is None else tagged.filter(keep)
    joined = wanted.join(offsets, [path, "_split_start"], "inner")
    return joined.withColumn(
        line, F.col("_row_id") - F.col("_split_first_id") + F.col("_split_offset")
    ).drop("_split_start", "_row_id", "_split_first_id", "_split_offset")
