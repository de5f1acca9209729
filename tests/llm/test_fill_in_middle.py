"""Fill-in-the-middle texts against a plain statement of the rules; all texts are made up."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from llm.odd_texts import ODD_TEXTS
from pyspark.sql import functions as F

from farelane.llm.fill_in_middle import ArrayContainer, BitmapContainer, PositionSet, RunContainer, fill_in_middle, original_text

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    draw = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(draw[8 * k : 8 * k + 8], 16) for k in range(4)]
    tokens = TOKEN.findall(text)
    n = len(tokens)
    if not text or h[2] % 100 >= 50 or re.search("<[PSM]>", text):
        return (doc_id, n, "plain", None, None, text, text)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:]))
    spm = h[3] % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return (doc_id, n, "spm" if spm else "psm", len(prefix), len(middle), output, text)


def test_documents_are_cut_and_rebuilt(documents, prose):
    draw = np.random.default_rng(5)
    mixed = ["".join(draw.choice(list(" \t\n\v\fabé中  <>PSM😀"), draw.integers(1, 60))) for _ in range(400)]
    marked = ["has <P> inside", "<S>", "ends with <M", "<", "<P", "P>", "a<", " <S >"] * 8
    texts = [*ODD_TEXTS, *mixed, *marked, prose(1, 40_000), "a " * 70_000, *[prose(2, 30)] * 20]
    found = fill_in_middle(documents(texts)).withColumn("original", original_text("output", "form"))
    assert {tuple(row) for row in found.collect()} == {expected(n, text) for n, text in enumerate(texts)}
    assert {"plain", "spm", "psm"} == {row["form"] for row in found.select("form").distinct().collect()}


def test_missing_ids_repeated_ids_and_empty_tables(spark, documents):
    rows = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (7, "d")], "doc_id long, text string")
    found = fill_in_middle(rows, rearranged_percent=100)
    assert found.count() == 4
    assert found.filter("doc_id = 7").select("output").distinct().count() == 2
    restored = found.select(original_text("output", "form").alias("t")).groupBy("t").agg(F.count("*")).collect()
    assert {tuple(row) for row in restored} == {("a b c", 3), ("d", 1)}
    assert fill_in_middle(documents([])).count() == 0


def test_position_sets_of_every_kind():
    draw = np.random.default_rng(1)
    few = np.sort(draw.choice(1 << 16, 300, replace=False))
    many = np.sort(draw.choice(1 << 16, 30_000, replace=False)) + (1 << 16)
    runs = np.concatenate([np.arange(5, 20_000), np.arange(30_000, 65_536)]) + (4 << 16)
    positions = np.concatenate([few, many, runs])
    members = PositionSet(positions)
    assert [type(c) for c in members.containers] == [ArrayContainer, BitmapContainer, RunContainer]
    assert len(members) == len(positions)
    ranks = np.unique(np.concatenate([draw.integers(0, len(positions), 3000), [0, 299, 300, 30_299, 30_300, len(positions) - 1]]))
    assert [members.select(int(rank)) for rank in ranks] == positions[ranks].tolist()
    assert len(PositionSet(np.zeros(0, dtype=np.int64))) == 0
