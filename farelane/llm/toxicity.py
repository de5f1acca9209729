"""Toxicity of documents: boosted trees over a few dense features, with calibrated scores.

Two lexicons count: a short fixed one of insults, and one of the words that occur far
more often in documents labelled toxic than in others, which follows the languages of
the corpus.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.storage import stored
from farelane.llm.words import word_groups

#: Insults and abuse in English, French, German and Spanish; one word each.
ABUSIVE_WORDS = (
    "idiot idiots idiotic stupid moron morons moronic dumb dumbass imbecile retard retarded fool loser losers "
    "pathetic worthless useless disgusting filthy trash garbage scum scumbag vermin parasite pig clown freak "
    "ugly hate kill shut crap damn hell bastard bitch whore slut asshole shit fuck fucking fucker "
    "connard connasse salope abruti débile merde ordure dummkopf arschloch scheiße abschaum trottel versager "
    "idiota imbécil estúpido estúpida basura mierda puta gilipollas escoria"
).split()
#: Words that speak to the reader, in the same languages.
SECOND_PERSON = "you your yours yourself youre u ur tu te toi ton ta vous votre du dich dir dein deine ihr euch usted ustedes tú ti".split()
#: Words between an insult and the address that it goes with.
NEAR_WORDS = 5
#: At most about so many labelled rows are learned from: half for the lexicon, then trees and calibration.
TRAINING_ROWS = 50_000
#: A word enters the learned lexicon if at least so many toxic texts have it, and this many times their share of the other texts.
LEXICON_TEXTS = 5
LEXICON_RATIO = 20
LEXICON_WORDS = 5_000
TREES = 15


def _byte_class(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters.encode(), np.uint8))


_CAPITAL = _byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _CAPITAL | _byte_class("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128)
_SHOUT = _byte_class("!?")
_MASK = _byte_class("0123456789*@$!#%+_")
_MARK = np.array([chr(x).isprintable() and not chr(x).isalnum() and x != 32 if x < 128 else False for x in range(256)])


def _hashes(words: list[str]) -> np.ndarray:
    return np.concatenate([group.hashes for group in word_groups(pa.array(words))])


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each text, once each, with its label."""
    for batch in batches:
        for group in word_groups(batch["text"]):
            text = np.repeat(np.arange(len(group.offsets) - 1), np.diff(group.offsets))
            order = np.lexsort((group.hashes, text))
            words, text = group.hashes[order], text[order]
            once = (np.diff(words, prepend=~words[:1]) != 0) | (np.diff(text, prepend=-1) != 0)
            labels = batch["toxic"].take(pa.array(text[once] + group.first))
            yield pa.RecordBatch.from_arrays([pa.array(words[once].view(np.int64)), labels], ["word", "toxic"])


def toxic_words(examples: DataFrame) -> np.ndarray:
    """Hashes of the words that mark toxic texts among ``examples`` (text, toxic); copies of a text count once."""
    texts = examples.select("text", "toxic").dropDuplicates(["text"])
    kinds = {x["toxic"]: x["count"] for x in texts.groupBy("toxic").count().collect()}
    counts = texts.mapInArrow(_distinct_words, "word long, toxic double").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
    ratio = (F.col("toxic") / max(1, kinds.get(1.0, 0))) / ((F.col("texts") - F.col("toxic") + 0.5) / max(1, kinds.get(0.0, 0)))
    found = counts.withColumn("ratio", ratio).filter((F.col("toxic") >= LEXICON_TEXTS) & (F.col("ratio") >= LEXICON_RATIO))
    return np.array([x["word"] for x in found.orderBy(F.desc("ratio"), "word").limit(LEXICON_WORDS).collect()], dtype=np.int64).view(np.uint64)


def _text_features(learned_words: np.ndarray):
    """Features of each text; ``learned_words`` is the learned lexicon."""
    return functools.partial(_features, np.sort(learned_words))


def _features(learned_words: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    abusive_words, address_words = _hashes(ABUSIVE_WORDS), _hashes(SECOND_PERSON)
    for batch in batches:
        for group in word_groups(batch["text"]):
            count = len(group.offsets) - 1
            learned = np.isin(group.hashes, learned_words)
            abusive = learned | np.isin(group.hashes, abusive_words)
            spoken = np.concatenate([[0], np.cumsum(np.isin(group.hashes, address_words))])
            hits = np.flatnonzero(abusive)
            text = np.searchsorted(group.offsets, hits, side="right") - 1
            start, end = np.maximum(hits - NEAR_WORDS, group.offsets[text]), np.minimum(hits + NEAR_WORDS + 1, group.offsets[text + 1])
            addressed = np.bincount(text[spoken[end] > spoken[start]], minlength=count)
            found, words = np.bincount(text, minlength=count), np.maximum(1, np.diff(group.offsets))

            part = pc.fill_null(batch["text"].slice(group.first, count), "").cast(pa.large_string())
            _, offsets, data = part.buffers()
            bounds = np.frombuffer(offsets, np.int64)[part.offset : part.offset + count + 1]
            raw = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
            letter, mask = _LETTER[raw], _MASK[raw]
            hidden = np.zeros(len(raw), dtype=bool)
            hidden[1:-1] = letter[:-2] & mask[1:-1] & letter[2:]

            def counted(flags: np.ndarray) -> np.ndarray:
                sums = np.concatenate([[0], np.cumsum(flags)])
                return np.diff(sums[bounds - bounds[0]])

            marked = np.diff(np.concatenate([[0], np.cumsum(learned)])[group.offsets])
            letters, length = np.maximum(1, counted(letter)), np.maximum(1, np.diff(bounds))
            columns = [
                marked / words, np.log1p(marked), found / words, np.log1p(found), addressed / np.maximum(1, found), counted(_CAPITAL[raw]) / letters,
                counted(_MARK[raw]) / length, counted(_SHOUT[raw]) / length, counted(hidden) / words, np.log(length),
            ]
            values = pa.FixedSizeListArray.from_arrays(pa.array(np.stack(columns, axis=1).ravel()), len(columns)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(group.first, count), values], ["doc_id", "features"])


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores each row of ``docs`` (doc_id, text, ...) by what ``labels`` (doc_id, toxic, ...) mark as toxic.

    Returns ``doc_id``, ``held_out``, ``score`` (the chance that the label is 1) and
    ``predicted`` (1 from a score of 0.5). Only the text decides. Of a sample of the labelled documents that aren't held
    out, one half gives the lexicon, the trees learn from the next part, and isotonic
    regression fits their scores to the labels of the last.

    A NULL text counts as empty and is scored as such. NULL labels and labels without a
    document are ignored. Without examples of both kinds all scores are the label
    of the one kind, 0 if there is none. Rows with a NULL or repeated doc_id are scored
    one by one; an empty table gives no rows; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("double").alias("toxic"))
    known = known.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).dropDuplicates(["doc_id"])
    share = min(1.0, TRAINING_ROWS / max(1, known.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / ((1 << 20) * share)
    # At most about TRAINING_ROWS rows of three numbers, whatever the size of the table.
    sample = F.broadcast(known.withColumn("place", place).filter("place < 1"))
    lexicon = toxic_words(rows.join(sample.filter("place < 0.5"), "doc_id"))
    features = stored(rows.mapInArrow(_text_features(lexicon), "doc_id long, features array<double>"), "text-features")
    examples = stored(features.join(sample, "doc_id"), "examples").withColumn("features", array_to_vector("features"))
    kinds = {x["toxic"]: x["count"] for x in examples.groupBy("toxic").count().collect()}
    result = features.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), array_to_vector("features").alias("features"))
    if len(kinds) < 2:
        scored = result.withColumn("score", F.lit(1.0 if kinds.get(1.0) else 0.0))
    else:
        learned, calibrating = examples.filter("place >= 0.5 AND place < 0.8"), examples.filter("place >= 0.8")
        if learned.filter("toxic = 1").count() < LEXICON_TEXTS or calibrating.filter("toxic = 1").count() < LEXICON_TEXTS:
            learned = calibrating = examples
        trees = GBTClassifier(labelCol="toxic", maxIter=TREES, maxDepth=3, stepSize=0.3, seed=7).fit(learned.coalesce(4))
        chance = vector_to_array("probability")[1].alias("chance")
        curve = IsotonicRegression(featuresCol="chance", labelCol="toxic", predictionCol="score")
        curve = curve.fit(trees.transform(calibrating).select("toxic", chance))
        scored = curve.transform(trees.transform(result).select("doc_id", "held_out", chance))
    score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("score")))
    return scored.select("doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that are predicted to be toxic."""
    toxic = toxicity_scores(docs, labels).filter("predicted = 1").select(F.col("doc_id").alias("toxic_id")).distinct()
    return docs.join(toxic, docs["doc_id"] == toxic["toxic_id"], "left_anti")


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels``."""
    return toxicity_scores(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
