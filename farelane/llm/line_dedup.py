"""Lines that many documents repeat, such as menus and notices, kept in one document only.

Documents are read in blocks, and a block knows its lines by 128-bit hashes. Every hash
belongs to a shard. A shard numbers its distinct lines with a minimal perfect hash, and
under these numbers it keeps short fingerprints, document counts and the last document
of each line as plain arrays. The blocks then probe the arrays: a line that a third of all
documents share is asked for once per block, and answered once per block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.perfect_hash import PerfectHash
from farelane.llm.storage import stored

#: Shorter lines are never dropped; length in characters, without the blanks at both ends.
LEAST_CHARACTERS = 40
#: Lines in fewer documents are never dropped.
LEAST_DOCUMENTS = 5
#: Lines per shard of the index, on average.
SHARD_LINES = 1 << 17
#: Texts are handed back to Spark in batches of about this many bytes.
BATCH_BYTES = 8 << 20

_BLANKS = b" \t\n\v\f\r"
#: Stands for a missing doc_id, which is smaller than any other.
_NO_ID = -(1 << 63)

_BLOCK = "block long, ids binary, text_keys binary, holder binary, held binary, keys binary, entries long"
_QUESTION = "shard long, block long, places binary, keys binary, documents binary, last binary"
_SHARD = "shard long, sizes binary, bits binary, fingerprints binary, documents binary, last binary"


def line_key(line: bytes, least_characters: int) -> bytes | None:
    """Hash of a line without outer blanks and ASCII capitals; None for short lines."""
    line = line.strip(_BLANKS).lower()
    if len(line) < least_characters:
        return None
    if len(line) < 4 * least_characters and len(line.decode("utf-8", "replace")) < least_characters:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


def _array(value: pa.Scalar | bytes, kind: str) -> np.ndarray:
    return np.frombuffer(value if isinstance(value, bytes) else value.as_py(), dtype=kind)


def _keys(value: pa.Scalar) -> np.ndarray:
    return _array(value, "<u8").reshape(-1, 2)


def _read_lines(least_characters: int):
    """One row per block of documents: its documents, its distinct lines, and who holds which."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches):
            known: dict[bytes, int] = {}
            holder, held = [], []
            for document, text in enumerate(batch["text"]):
                lines = {line_key(line, least_characters) for line in (text.as_py() or b"").split(b"\n")} - {None}
                holder += [document] * len(lines)
                held += [known.setdefault(line, len(known)) for line in lines]
            columns = [
                batch["id"].to_numpy().astype("<i8").tobytes(),
                batch["text_key"].to_numpy().astype("<i8").tobytes(),
                np.array(holder, dtype="<i4").tobytes(),
                np.array(held, dtype="<i4").tobytes(),
                b"".join(known),
            ]
            row = [pa.array([first + number]), *(pa.array([c], pa.binary()) for c in columns), pa.array([len(held)])]
            yield pa.RecordBatch.from_arrays(row, ["block", "ids", "text_keys", "holder", "held", "keys", "entries"])

    return read


def _ask(shards: int):
    """For every block and shard: the block's lines there, their documents in the block and the last of these."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, holder, held = (_array(batch[c][row], t) for c, t in (("ids", "<i8"), ("holder", "<i4"), ("held", "<i4")))
                keys = _keys(batch["keys"][row])
                documents = np.bincount(held, minlength=len(keys))
                last = np.full(len(keys), _NO_ID)
                np.maximum.at(last, held, ids[holder])
                shard = (keys[:, 0] % np.uint64(shards)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                owners, starts = np.unique(shard[order], return_index=True)
                parts = np.split(order, starts[1:]) if len(owners) else []
                columns = [
                    pa.array(owners),
                    pa.array(np.full(len(owners), batch["block"][row].as_py())),
                    pa.array([p.astype("<i4").tobytes() for p in parts], pa.binary()),
                    pa.array([keys[p].tobytes() for p in parts], pa.binary()),
                    pa.array([documents[p].astype("<i8").tobytes() for p in parts], pa.binary()),
                    pa.array([last[p].astype("<i8").tobytes() for p in parts], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "block", "places", "keys", "documents", "last"])

    return ask


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return _array(b"".join(column.to_pylist()), kind)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (keys[:, 1] >> np.uint64(32)).astype("<u4")


def _build_shard(key: tuple, questions: pa.Table) -> pa.Table:
    """The arrays of one shard, from what all blocks hold of it."""
    keys, documents, last = _joined(questions["keys"], "<u8").reshape(-1, 2), _joined(questions["documents"], "<i8"), _joined(questions["last"], "<i8")
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    keys, documents, last = keys[order], documents[order], last[order]
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
    keys, documents, last = keys[first], np.add.reduceat(documents, first), np.maximum.reduceat(last, first)
    function = PerfectHash.build(keys)
    place = np.argsort(function.numbers(keys))
    arrays = [function.sizes.astype("<i8"), function.bits, _fingerprints(keys[place]), documents[place], last[place]]
    columns = [pa.array([key[0].as_py()]), *(pa.array([a.tobytes()], pa.binary()) for a in arrays)]
    return pa.Table.from_arrays(columns, ["shard", "sizes", "bits", "fingerprints", "documents", "last"])


def _answer(least_documents: int):
    """For every block that asks a shard: its frequent lines there, with the document that keeps each."""

    def answer(_: tuple, questions: pa.Table, shard: pa.Table) -> pa.Table:
        function = PerfectHash(_array(shard["sizes"][0], "<i8"), _array(shard["bits"][0], "u1"))
        fingerprints, documents, last = (_array(shard[c][0], t) for c, t in (("fingerprints", "<u4"), ("documents", "<i8"), ("last", "<i8")))
        blocks, places, keepers = [], [], []
        for row in range(questions.num_rows):
            keys = _keys(questions["keys"][row])
            number = function.numbers(keys)
            frequent = (number >= 0) & (fingerprints[number] == _fingerprints(keys)) & (documents[number] >= least_documents)
            if frequent.any():
                blocks.append(questions["block"][row].as_py())
                places.append(_array(questions["places"][row], "<i4")[frequent].tobytes())
                keepers.append(last[number[frequent]].tobytes())
        columns = [pa.array(blocks, pa.int64()), pa.array(places, pa.binary()), pa.array(keepers, pa.binary())]
        return pa.Table.from_arrays(columns, ["block", "places", "keepers"])

    return answer


def _losses(_: tuple, blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """The documents of one block that lose lines, with the hashes of these."""
    ids, text_keys = (_array(blocks[c][0], "<i8") for c in ("ids", "text_keys"))
    holder, held = (_array(blocks[c][0], "<i4") for c in ("holder", "held"))
    keys = _keys(blocks["keys"][0])
    keeper = np.full(len(keys), _NO_ID)
    keeper[_joined(answers["places"], "<i4")] = _joined(answers["keepers"], "<i8")
    lost = np.flatnonzero(ids[holder] < keeper[held])
    losers, starts = np.unique(holder[lost], return_index=True)
    lines = [keys[held[part]].tobytes() for part in np.split(lost, starts[1:])] if len(losers) else []
    columns = [pa.array(ids[losers], pa.int64()), pa.array(text_keys[losers], pa.int64()), pa.array(lines, pa.binary())]
    return pa.Table.from_arrays(columns, ["id", "text_key", "lost"])


def _without_lines(least_characters: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "n_lines", "n_dropped", "kept"])

        for batch in batches:
            rows, size = [], 0
            for doc_id, text, lost in zip(batch["doc_id"].to_pylist(), batch["text"], batch["lost"].to_pylist()):
                text = text.as_py() or b""
                count = kept_count = text.count(b"\n") + 1
                if lost:
                    gone = {lost[start : start + 16] for start in range(0, len(lost), 16)}
                    kept = [line for line in text.split(b"\n") if line_key(line, least_characters) not in gone]
                    text, kept_count = b"\n".join(kept), len(kept)
                rows.append((doc_id, count, count - kept_count, text))
                size += len(text)
                if size >= BATCH_BYTES:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)

    return cut


def drop_repeated_lines(
    docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_characters: int = LEAST_CHARACTERS
) -> DataFrame:
    """Every document (``doc_id``, ``text``) without the lines that another one keeps.

    Lines are equal when they differ only in blanks at both ends and in ASCII capitals. A
    line of at least ``least_characters`` found in ``least_documents`` documents or more
    stays, as often as it occurs, in the one with the largest ``doc_id``. Returns ``doc_id``,
    ``n_lines`` (before), ``n_dropped`` and ``kept``, the other lines joined again.

    A missing text is one empty line. Every row counts as a document, so rows that repeat
    the largest id all keep a line; a missing id is the smallest. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"),
        F.xxhash64("text").alias("text_key"),
        F.col("text").cast("binary").alias("text"),
    )
    blocks = stored(texts.select("id", "text_key", "text").mapInArrow(_read_lines(least_characters), _BLOCK), "line-blocks")
    entries = blocks.agg(F.sum("entries")).first()[0] or 0
    questions = blocks.mapInArrow(_ask(max(1, -(-entries // SHARD_LINES))), _QUESTION)
    index = stored(questions.groupBy("shard").applyInArrow(_build_shard, _SHARD), "line-index")
    answers = (
        questions.select("shard", "block", "places", "keys")
        .groupBy("shard")
        .cogroup(index.groupBy("shard"))
        .applyInArrow(_answer(least_documents), "block long, places binary, keepers binary")
    )
    losses = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_losses, "id long, text_key long, lost binary")
    # Equal rows lose the same lines.
    losses = stored(losses, "lost-lines").groupBy("id", "text_key").agg(F.first("lost").alias("lost"))
    joined = texts.join(losses, ["id", "text_key"], "left").select("doc_id", "text", "lost")
    kept = joined.mapInArrow(_without_lines(least_characters), "doc_id long, n_lines long, n_dropped long, kept binary")
    return kept.withColumn("kept", F.col("kept").cast("string"))


def line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents``, with a digest of the lines that stay."""
    out = drop_repeated_lines(spark.read.parquet(f"{root}/documents.parquet"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
