"""Byte-level BPE encoding and decoding of whole texts.

A text falls apart at single spaces between visible characters, where no token can
reach across; the parts repeat, so each is encoded once per task. A part that the
tokenizer can't split, such as a long run of letters, is encoded as a tree: its two
halves by themselves, then growing windows around the join until the tokens at both
ends of the window are those of the halves.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.subwords import Subwords, byte_of_character

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Runs of one kind of character longer than this are encoded as a tree.
LEAF_CHARACTERS = 512
#: Distinct parts whose tokens a worker keeps.
CACHED_PARTS = 300_000

_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
_ODD_SPACE = re.compile(r"\s\s|^\s|\s$")
_LONG_RUN = re.compile(rf"[^\W\d_]{{{LEAF_CHARACTERS},}}")


class ByteTokenizer:
    """Encodes and decodes texts with a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        self._subwords = Subwords(path)
        tokenizer = self._subwords.tokenizer
        special = {x: token.content for x, token in tokenizer.get_added_tokens_decoder().items()}
        code = byte_of_character()
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self._bytes = {x: special[x].encode() if x in special else bytes(map(code.get, token)) for token, x in vocabulary.items()}
        self._special = list(special.values())
        self._plain = self._subwords.encode_batch
        self._known: dict[str, tuple[int, bytes, bytes]] = {}

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The tokens of an unsplit text from those of its two halves.

        The last tokens of one half and the first of the other are encoded anew
        together. Once the result starts and ends with the tokens that were there
        before, every pair of neighbours is one that the merges leave apart, and so the
        whole is what encoding the text at once would give.
        """
        reach = 4
        while True:
            tail, head = left[-reach:], right[:reach]
            window = b"".join(self._bytes[x] for x in tail + head)
            try:
                middle = self._plain([window.decode()])[0]
            except UnicodeDecodeError:  # the window cuts a character
                middle = []
            starts_alike = len(tail) == len(left) or middle[:1] == tail[:1]
            ends_alike = len(head) == len(right) or middle[-1:] == head[-1:]
            if middle and starts_alike and ends_alike:
                return left[: len(left) - len(tail)] + middle + right[len(head) :]
            reach *= 2

    def encode_unsplit(self, text: str) -> list[int]:
        """The tokens of a run of letters: its leaves encoded together, then joined in pairs, level by level."""
        leaves = self._plain([text[start : start + LEAF_CHARACTERS] for start in range(0, len(text), LEAF_CHARACTERS)])
        while len(leaves) > 1:
            pairs = [self.join(*leaves[k : k + 2]) for k in range(0, len(leaves) - 1, 2)]
            leaves = pairs + leaves[len(leaves) & ~1 :]
        return leaves[0]

    def _encode_part(self, text: str) -> list[int]:
        """The tokens of a text with long runs of letters, which are encoded as trees."""
        ids, done = [], 0
        for run in _LONG_RUN.finditer(text):
            # A space before the run belongs to its first token, a short ending after an apostrophe may begin one.
            start = run.start() - (text[run.start() - 1 : run.start()] == " ")
            if text[start - 1 : start] == "'":
                return self._plain([text])[0]
            ids += self._plain([text[done:start]])[0] if start > done else []
            ids += self.encode_unsplit(text[start : run.end()])
            done = run.end()
        return ids + (self._plain([text[done:]])[0] if done < len(text) else [])

    def parts(self, text: str) -> list[str]:
        """``text`` cut before spaces that start a token; joined again, the parts are the text."""
        if any(x in text for x in self._special):
            return [text]
        words = _BOUNDARY.split(text) if _ODD_SPACE.search(text) else text.split(" ")
        return [words[0], *[" " + word for word in words[1:]]] if text else []

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``, as encoding it whole gives them."""
        return [x for part in self.parts(text) for x in (self._encode_part(part) if len(part) > LEAF_CHARACTERS else self._plain([part])[0])]

    def decode(self, ids: list[int]) -> str:
        """The text behind ``ids``; bytes that aren't valid UTF-8 become U+FFFD."""
        return b"".join([self._bytes[x] for x in ids]).decode(errors="replace")

    def round_trips(self, texts: list[str | None]) -> Iterator[tuple[int, str, str]]:
        """Per text the number of its tokens, and digests of its ids (decimal, with commas) and of the text decoded from them."""
        known = self._known
        if len(known) > CACHED_PARTS:
            known.clear()
        split = [self.parts(text or "") for text in texts]
        new = list({part for parts in split for part in parts if part not in known})
        short = [part for part in new if len(part) <= LEAF_CHARACTERS]
        known.update(zip(short, map(self._facts, self._subwords.encode_words(short))))
        known.update((part, self._facts(self._encode_part(part))) for part in new if len(part) > LEAF_CHARACTERS)
        for parts in split:
            facts = [known[part] for part in parts]
            ids = hashlib.sha256(b",".join([x[1] for x in facts])).hexdigest()
            decoded = b"".join([x[2] for x in facts]).decode(errors="replace").encode()
            yield sum([x[0] for x in facts]), ids, hashlib.sha256(decoded).hexdigest()
        for part in new:
            if len(part) > LEAF_CHARACTERS:
                del known[part]

    def _facts(self, ids: list[int]) -> tuple[int, bytes, bytes]:
        return len(ids), ",".join(map(str, ids)).encode(), b"".join([self._bytes[x] for x in ids])


@functools.lru_cache(maxsize=1)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of this worker, kept from task to task."""
    return ByteTokenizer(path)


def _round_trips(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(path)
        for whole in batches:
            for batch in (whole.slice(start, 256) for start in range(0, whole.num_rows, 256)):
                counts, ids, decoded = zip(*tokenizer.round_trips(batch["text"].to_pylist()))
                columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def encoded(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of each row of ``docs`` (doc_id, text, ...); a NULL text has no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_path)
        for whole in batches:
            for batch in (whole.slice(start, 256) for start in range(0, whole.num_rows, 256)):
                ids = pa.array([tokenizer.encode(x or "") for x in batch["text"].to_pylist()], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decoded(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``text`` of each row of ``rows`` (doc_id, ids, ...); NULL ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([tokenizer.decode(x or []) for x in batch["ids"].to_pylist()], pa.string())], ["doc_id", "text"])

    return rows.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encodes each text of ``docs`` (doc_id, text, ...) and decodes the ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256``. A NULL text counts as empty: no tokens. Rows are
    independent, so NULL and repeated doc_ids need no rule; an empty table gives no
    rows; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_round_trips(tokenizer_path), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def byte_bpe_job(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and round-trip digests of all ``documents``; the tokenizer lies in ``$TOKENIZER_DIR``."""
    return round_trip_digests(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
