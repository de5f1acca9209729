"""Exact deduplication of documents by an exchange of compressed fingerprints.

Each partition sorts the fingerprints of its texts and sends every range of them,
Golomb-coded, to the owner of that range. The owner answers with a bitmap of the
fingerprints that other partitions hold as well. Only documents marked there, or
repeated within their partition, are suspects: their texts alone are grouped and
compared in full. Most texts of a corpus therefore never take part in a grouping,
and a text with many copies is combined before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.storage import stored

FINGERPRINT_BITS = 48
#: Fingerprints that a partition sorts and sends at once.
MESSAGE_ROWS = 1 << 20

_MESSAGES = "owner int, sender long, quotients binary, remainders binary, rest_bits int, n int, ids array<long>, places array<int>"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def golomb_encode(values: np.ndarray) -> tuple[bytes, bytes, int]:
    """Ascending integers as the unary quotients and fixed-width remainders of their gaps."""
    gaps = np.diff(values.astype(np.int64), prepend=0)
    rest_bits = max(0, int(np.log2(max(1.0, gaps.mean()))))
    ones = gaps >> rest_bits
    unary = np.ones(int(ones.sum()) + len(gaps), dtype=np.uint8)
    unary[np.cumsum(ones + 1) - 1] = 0
    rest = (gaps[:, None] >> np.arange(rest_bits)) & 1
    return np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8)).tobytes(), rest_bits


def golomb_decode(quotients: bytes, remainders: bytes, rest_bits: int, count: int) -> np.ndarray:
    """The integers that :func:`golomb_encode` was given."""
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)) == 0)[:count]
    gaps = (np.diff(stops, prepend=-1) - 1).astype(np.int64) << rest_bits
    bits = np.unpackbits(np.frombuffer(remainders, np.uint8), count=count * rest_bits)
    gaps += bits.reshape(count, rest_bits).astype(np.int64) @ (1 << np.arange(rest_bits, dtype=np.int64))
    return np.cumsum(gaps)


def _send(owners: int):
    """Messages of a partition: per owner its distinct fingerprints and the documents behind them."""

    def messages(fingerprints: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(fingerprints, kind="stable")
        fingerprints, ids = fingerprints[order], ids[order]
        owner_of = (fingerprints * owners) >> FINGERPRINT_BITS
        bounds = np.searchsorted(owner_of, np.arange(owners + 1))
        rows = []
        for owner in np.flatnonzero(np.diff(bounds)):
            part = slice(bounds[owner], bounds[owner + 1])
            distinct, places = np.unique(fingerprints[part], return_inverse=True)
            quotients, remainders, rest_bits = golomb_encode(distinct)
            rows.append((int(owner), int(ids[0]), quotients, remainders, rest_bits, len(distinct), ids[part], places))
        names = [column.split()[0] for column in _MESSAGES.split(", ")]
        kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append((batch["fingerprint"].to_numpy(), batch["row_id"].to_numpy()))
            size += batch.num_rows
            if size >= MESSAGE_ROWS:
                yield from messages(*map(np.concatenate, zip(*waiting)))
                waiting, size = [], 0
        if size:
            yield from messages(*map(np.concatenate, zip(*waiting)))

    return send


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one owner: for each sender the bitmap of fingerprints that another sender has too."""
    heads, lists = [], []
    for batch in batches:
        for row in batch.to_pylist():
            heads.append((row["owner"], row["sender"]))
            lists.append(golomb_decode(row["quotients"], row["remainders"], row["rest_bits"], row["n"]))
    merged = np.sort(np.concatenate(lists))
    repeated = np.unique(merged[1:][merged[1:] == merged[:-1]])
    bitmaps = [np.packbits(np.isin(x, repeated)).tobytes() for x in lists]
    owner, sender = zip(*heads)
    yield pa.RecordBatch.from_arrays([pa.array(owner, pa.int32()), pa.array(sender), pa.array(bitmaps)], ["owner", "sender", "bitmap"])


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose fingerprint is marked in the bitmap or repeated in their own partition."""
    for batch in batches:
        for ids, places, bitmap in zip(batch["ids"], batch["places"], batch["bitmap"]):
            places = places.values.to_numpy()
            marked = np.unpackbits(np.frombuffer(bitmap.as_py(), np.uint8))[places].astype(bool)
            marked |= np.bincount(places)[places] > 1
            yield pa.RecordBatch.from_arrays([pa.array(ids.values.to_numpy()[marked])], ["row_id"])


def suspect_rows(keys: DataFrame) -> DataFrame:
    """``row_id`` of the rows of ``keys`` (row_id, fingerprint) whose fingerprint occurs more than once.

    ``row_id`` must be unique. Equal fingerprints are always found; two different
    texts share one by chance only about once in 2**48 pairs.
    """
    owners = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    messages = stored(keys.mapInArrow(_send(owners), _MESSAGES), "fingerprints")
    answers = (
        messages.drop("ids", "places")
        .groupBy("owner")
        .applyInArrow(_answer, "owner int, sender long, bitmap binary")
    )
    marked = messages.select("owner", "sender", "ids", "places").join(answers, ["owner", "sender"])
    return marked.select("ids", "places", "bitmap").mapInArrow(_suspects, "row_id long")


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, ...) with the group of equal texts it belongs to.

    Returns ``doc_id``, ``keep_id`` (the group's smallest doc_id), ``group_size``,
    ``kept`` and ``text_sha256`` of the text with white space normalised. NULL texts
    count as empty. A NULL doc_id is kept only where its whole group has none; rows
    that repeat a doc_id are counted one by one and share its verdict. An empty table
    gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised(F.col("text")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    keys = stored(texts.select("doc_id", digest, F.monotonically_increasing_id().alias("row_id")), "digests")
    fingerprint = F.conv(F.hex(F.substring("digest", 1, FINGERPRINT_BITS // 8)), 16, 10).cast("long")
    suspects = suspect_rows(keys.select("row_id", fingerprint.alias("fingerprint")))
    suspect_ids = stored(keys.join(suspects, "row_id", "left_semi").select("doc_id").distinct(), "suspects")
    groups = (
        texts.join(suspect_ids, texts["doc_id"].eqNullSafe(suspect_ids["doc_id"]), "left_semi")
        .groupBy("text")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
        .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size")
    )
    return keys.join(groups, "digest", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text an earlier doc_id has as well."""
    copies = exact_groups(docs).filter("NOT kept").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["copy_id"]), "left_anti")


def exact_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts among all ``documents``."""
    return exact_groups(spark.read.parquet(f"{root}/documents.parquet"))
