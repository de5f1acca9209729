"""Packing of tokenised documents into training sequences without padding.

Every document is cut into pieces whose lengths are powers of two, longest first,
and each piece is a sequence of its own. So no sequence holds two documents, none
needs padding, and sequences of equal length, which lie together in the result, form
full batches (dataset decomposition, Pouransari et al., 2024).
"""

from __future__ import annotations

import functools
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.storage import stored
from farelane.llm.subwords import Subwords

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Distinct words whose ids a worker keeps.
CACHED_WORDS = 250_000
#: Documents that a worker encodes together.
BATCH_DOCUMENTS = 64


class WordTokenizer:
    """Ids of texts under a tokenizer whose tokens never reach over white space.

    White-space-separated words are encoded once and remembered; the ids of a text are
    those of its words in order, exactly as if it had been encoded whole.
    """

    def __init__(self, path: str):
        self._subwords = Subwords(path)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Unsigned 32-bit ids of each text; NULL counts as empty."""
        split = [(text or "").encode().split() for text in texts]
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        known = self._known
        new = list({word for words in split for word in words if word not in known})
        ids = self._subwords.encode_words([word.decode() for word in new], lower=True)
        known.update((word, array("I", x).tobytes()) for word, x in zip(new, ids))
        return [np.frombuffer(b"".join([known[word] for word in words]), "<u4") for words in split]


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker, kept from task to task."""
    return WordTokenizer(path)


def binary_lengths(count: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """``count`` as a sum of powers of two, each at most ``longest``, in descending order."""
    whole, rest = divmod(count, longest)
    return [longest] * whole + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"


def _pieces(path: str, longest: int, with_ids: bool):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        for whole in batches:
            for batch in (whole.slice(start, BATCH_DOCUMENTS) for start in range(0, whole.num_rows, BATCH_DOCUMENTS)):
                rows = []
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), tokenizer.encode(batch["text"].to_pylist())):
                    ids, start = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4"), 0
                    for length in binary_lengths(len(ids), longest):
                        piece = ids[start : start + length]
                        rows.append((doc_id, start, length, zlib.crc32(piece), len(ids), piece.view("<i4") if with_ids else None))
                        start += length
                kinds = [pa.int64()] * 5 + [pa.list_(pa.int32())]
                names = [column.split()[0] for column in _PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

    return pieces


def packed(docs: DataFrame, tokenizer_path: str, longest: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Sequences of the tokens of ``docs`` (doc_id, text, ...), one piece of one document in each.

    ``longest`` must be a power of two. Returns ``doc_id``, ``start`` (tokens of the
    document before the piece), ``length``, ``ids_crc32``, ``doc_tokens`` (with the
    closing token), ``sequence_id``, ``offset`` (always 0) and, unless ``with_ids`` is
    off, the ``ids``. Rows are ordered by length, the shortest first. A NULL or empty
    text gives one piece, the closing token. Each row is packed by itself, whatever its
    doc_id (NULL and repeated ones too); an empty table gives no rows; other columns
    are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = stored(rows.mapInArrow(_pieces(tokenizer_path, longest, with_ids), _PIECES), "pieces")
    order = ["length", "doc_id", "start", "ids_crc32"]
    sequences = pieces.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("sequence_id", F.monotonically_increasing_id())
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset")]
    return sequences.select(*columns, *["ids"] * with_ids)


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of at most 2048 tokens of all ``documents``; the tokenizer lies in ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packed(spark.read.parquet(f"{root}/documents.parquet"), path, with_ids=False)
