"""Language of texts by one bit-sliced Bloom filter of the n-grams of all languages.

Each slot of the filter holds a bit mask with one bit per language, in words of 64. The masks behind
the hashes of an n-gram, combined by AND, give at once every language that has it.
A text belongs to the language with the most of its n-grams, after taking off those
that the filter reports by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.llm.toxicity import held_out
from farelane.llm.words import GROUP_BYTES, mix

#: At most about so many documents are learned from, evenly divided among the languages.
TRAINING_DOCUMENTS = 20_000
#: The most frequent n-grams of a language that the filter takes in.
LANGUAGE_NGRAMS = 30_000
#: A language has an n-gram if it is at least this share as frequent there as where it is most frequent.
TYPICAL_SHARE = 0.3
SLOT_BITS = 20
HASHES = 3
UNKNOWN = "und"

_LETTER = np.array([chr(x).isalpha() or x >= 128 for x in range(256)])


class LanguageFilter(NamedTuple):
    """``languages`` by bit number, the slots' ``masks`` (a row for every 64 languages) and each language's rate of chance hits."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray


def _ngrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of the first text, four-byte n-grams and the number of the text of each.

    N-grams lie within a word or reach one character beyond it, in lower case.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first, edge = 0, pa.scalar("", pa.large_string())
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + GROUP_BYTES, side="right")))
        part = pc.utf8_lower(pc.fill_null(texts[first:last], "").cast(pa.large_string()))
        part = pc.binary_join_element_wise(edge, part, edge, pa.scalar("\n", pa.large_string()))
        _, offsets, data = part.buffers()
        bounds = np.frombuffer(offsets, np.int64)[part.offset : part.offset + len(part) + 1]
        raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
        letter = _LETTER[raw]
        clean = np.where(letter, raw, np.uint8(32)).astype(np.uint32)
        places = np.flatnonzero(letter[1:-2] & letter[2:-1])
        grams = clean[places] | clean[places + 1] << 8 | clean[places + 2] << 16 | clean[places + 3] << 24
        yield first, grams, np.searchsorted(bounds[1:] - bounds[0], places, side="right")
        first = last


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    hashes = mix(grams.astype(np.uint64) + np.uint64(1))
    for number in range(HASHES):
        yield (hashes >> np.uint64(number * SLOT_BITS)).astype(np.int64) & ((1 << SLOT_BITS) - 1)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang = batch["lang"].dictionary_encode()
        codes = lang.indices.to_numpy().astype(np.uint64)
        for first, grams, text in _ngrams(batch["text"]):
            keys, counts = np.unique(codes[text + first] << np.uint64(32) | grams, return_counts=True)
            languages = lang.dictionary.take(pa.array(keys >> np.uint64(32)))
            grams = pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([languages, grams, pa.array(counts)], ["lang", "gram", "n"])


def learn_languages(docs: DataFrame) -> LanguageFilter:
    """The filter for the languages of ``docs`` (text, lang), from a bounded sample."""
    counts = docs.select("text", "lang").mapInArrow(_count_ngrams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    highest = F.max("share").over(Window.partitionBy("gram"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    typical = counts.withColumn("share", share).withColumn("highest", highest).filter(F.col("share") >= TYPICAL_SHARE * F.col("highest"))
    rows = typical.withColumn("place", order).filter(F.col("place") <= LANGUAGE_NGRAMS).select("lang", "gram").collect()
    languages = sorted({row["lang"] for row in rows})
    masks, filled = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), dtype=np.uint64), []
    for bit, language in enumerate(languages):
        own = np.zeros(1 << SLOT_BITS, dtype=bool)
        for slots in _slots(np.array([row["gram"] for row in rows if row["lang"] == language])):
            own[slots] = True
        masks[bit // 64] |= own.astype(np.uint64) << np.uint64(bit % 64)
        filled.append(own.mean())
    return LanguageFilter(languages, masks, np.array(filled) ** HASHES)


def _predict(known: LanguageFilter):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*known.languages, UNKNOWN])
        for batch in batches:
            spelled = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False).to_numpy(zero_copy_only=False)
            hits, total = np.zeros((batch.num_rows, len(known.languages))), np.zeros(batch.num_rows)
            for first, grams, text in _ngrams(batch["text"]):
                found = np.full((len(known.masks), len(grams)), ~np.uint64(0))
                for slots in _slots(grams):
                    found &= known.masks[:, slots]
                count = int(text[-1]) + 1 if len(text) else 0
                total[first : first + count] = np.bincount(text, minlength=count)
                for bit in range(len(known.languages)):
                    own = (found[bit // 64] >> np.uint64(bit % 64)) & np.uint64(1)
                    hits[first : first + count, bit] = np.bincount(text, weights=own, minlength=count)
            if known.languages:
                hits = np.clip((hits - known.chance * total[:, None]) / (1 - known.chance), 0, None)
                best = hits.argmax(axis=1)
                score = hits.max(axis=1) / np.maximum(1, total)
            else:
                best, score = np.zeros(batch.num_rows, dtype=np.int64), np.zeros(batch.num_rows)
            language = names.take(pa.array(np.where(spelled, best, len(known.languages))))
            score = pa.array(np.where(spelled, np.minimum(1.0, score), 0.0))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], language, score], ["doc_id", "lang_pred", "score"])

    return predict


def languages(docs: DataFrame) -> DataFrame:
    """Predicts the language of each row of ``docs`` (doc_id, text, lang, ...) from its text.

    Learns from the known ``lang`` of documents that aren't held out. Returns ``doc_id``,
    ``held_out``, ``lang_pred`` and ``score``, the share of the text's n-grams that the
    language has. NULL texts and texts without a letter are ``und`` with score 0; a text
    with no known n-gram gets the first language with score 0; ties go to the first in
    alphabetical order; if nothing can be learned, all texts are ``und``. Rows with a
    NULL or repeated doc_id are judged one by one; an empty table gives no rows; other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    usable = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n"))
    # A rare language is learned from all its documents, however large the table is.
    share = F.lit(TRAINING_DOCUMENTS / max(1, sizes.count())) / F.col("n")
    known = learn_languages(usable.join(F.broadcast(sizes), "lang").filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)))
    found = docs.select("doc_id", "text").mapInArrow(_predict(known), "doc_id long, lang_pred string, score double")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def language_id_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of all ``documents``."""
    return languages(spark.read.parquet(f"{root}/documents.parquet"))
