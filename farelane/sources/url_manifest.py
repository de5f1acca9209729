"""Fetching monthly files listed in a manifest of URLs, on the executors.

The manifest (one row per file) is spread over tasks; each task downloads
its files into a landing folder, streaming the bytes without holding a file
in memory, and reports a status per file. A gzip file counts as loaded only if
it unpacks to its end. A failed or missing URL does not
stop the other files. Re-running a task rewrites the same landing files, so
retries are harmless. Spark then reads the landed files in parallel.

The landing folder must be one that all executors and the driver share. Each fetch puts a
small file there first, and a task that doesn't see it stops the job.
"""

from __future__ import annotations

import shutil
import urllib.request
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("landed_path", T.StringType(), True),
    ]
)


class LandingFolderError(RuntimeError):
    """An executor doesn't see the landing folder that the driver sees."""


def _local_or_uri(path: str) -> str:
    """pyarrow wants ``file:///x`` or a plain path; Hadoop writes ``file:/x``."""
    if path.startswith("file:") and not path.startswith("file://"):
        return path[len("file:") :]
    return path


def _mark(spark: SparkSession, landing_dir: str) -> tuple[str, str]:
    """The full address of the landing folder, and the name of a new, empty file in it."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(landing_dir)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    marker = jvm.org.apache.hadoop.fs.Path(folder, f"_shared-{uuid.uuid4().hex[:12]}")
    fs.create(marker).close()
    fs.deleteOnExit(marker)
    return fs.makeQualified(folder).toString(), marker.getName()


def _fetcher(landing_dir: str, marker: str, rewrite_from: str | None, rewrite_to: str | None):
    # Resolved here so the task closure needs nothing from this package.
    landing = _local_or_uri(landing_dir)
    reported = landing_dir.rstrip("/")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        if "://" in landing:
            filesystem, base = pafs.FileSystem.from_uri(landing)
        else:
            filesystem, base = pafs.LocalFileSystem(), landing
        if filesystem.get_file_info(f"{base.rstrip('/')}/{marker}").type == pafs.FileType.NotFound:
            raise LandingFolderError(f"{reported} is not a folder that all executors share")
        for batch in batches:
            out = []
            for file_name, url in zip(batch["file_name"], batch["url"]):
                if url is None or (isinstance(url, float) and pd.isna(url)):
                    out.append((file_name, url, "no_url", None))
                    continue
                source = url
                if rewrite_from and rewrite_to and url.startswith(rewrite_from):
                    source = rewrite_to + url[len(rewrite_from) :]
                target = f"{base.rstrip('/')}/{file_name}"
                try:
                    with urllib.request.urlopen(source) as response, filesystem.open_output_stream(target, compression=None) as sink:
                        shutil.copyfileobj(response, sink, length=1 << 20)
                    if file_name.endswith(".gz"):
                        with filesystem.open_input_stream(target, compression="gzip") as unpacked:
                            while unpacked.read(1 << 20):
                                pass
                    out.append((file_name, url, "loaded", f"{reported}/{file_name}"))
                except Exception as exc:  # the status records why this file failed
                    out.append((file_name, url, f"failed: {type(exc).__name__}", None))
            yield pd.DataFrame(out, columns=["file_name", "url", "status", "landed_path"])

    return fetch


def fetch_files(
    manifest: DataFrame,
    landing_dir: str,
    rewrite_from: str | None = None,
    rewrite_to: str | None = None,
    parallelism: int | None = None,
) -> DataFrame:
    """Download each ``url`` of ``manifest`` (file_name, url) into ``landing_dir``.

    ``rewrite_from``/``rewrite_to`` swap a URL prefix for a mirror (for
    example a local copy) while the report keeps the URL as listed.
    """
    spark = manifest.sparkSession
    landing_dir, marker = _mark(spark, landing_dir)
    n = parallelism or spark.sparkContext.defaultParallelism
    return (
        manifest.select("file_name", "url")
        .repartition(n, "file_name")
        .mapInPandas(_fetcher(landing_dir, marker, rewrite_from, rewrite_to), FETCH_SCHEMA)
    )


def landed_row_counts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Data lines per landed CSV file (header excluded), counted by Spark."""
    if not paths:
        return spark.createDataFrame([], "file_name string, row_count bigint")
    return (
        spark.read.option("header", True)
        .schema("_first string")
        .csv(paths)
        .groupBy(F.col("_metadata.file_name").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
