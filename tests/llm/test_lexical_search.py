"""Ranked search against brute force; all texts are made up."""

from __future__ import annotations

import collections
import math
import re

import numpy as np
import pytest
from llm.odd_texts import ODD_TEXTS

from farelane.llm import lexical_search
from farelane.llm.lexical_search import BallTree, Vectors, ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return ["".join(c.lower() if c.isascii() else c for c in word) for word in TERM.findall(text or "")]


def expected(docs, items, k=10):
    counts = [(-1 if doc_id is None else doc_id, collections.Counter(words(text))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    total, length = len(counts), sum(c.total() for _, c in counts)
    held = collections.Counter(term for _, c in counts for term in c)
    result = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 10 + (90 * c.total() * total) // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(words(text)) & set(c)
            )
            scores += [(-score, doc_id)] if score > 0 else []
        best = sorted(scores)[:k]
        result += [(item_id, rank, None if doc_id == -1 else doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)]
    return sorted(result, key=str)


@pytest.fixture(scope="module")
def corpus():
    draw = np.random.default_rng(11)
    vocabulary = [f"w{n}" for n in range(400)] + ["É", "é", "x1", "ÄB"]
    chances = 1 / np.arange(1, len(vocabulary) + 1)
    chances /= chances.sum()

    def text(size):
        return " ".join(draw.choice(vocabulary, size, p=chances))

    passages = [text(25) for _ in range(25)]
    docs = [text(int(draw.integers(1, 200))) for _ in range(900)]
    docs += [f"{text(40)}, {p.upper()}\n{text(10)}" for p in passages for _ in range(4)]
    docs += ["w1 w2 w3"] * 40 + ODD_TEXTS + ["w300 " * 60_000]
    rows = [*enumerate(docs, 100), (None, passages[0]), (5000, passages[0]), (5000, passages[0])]
    items = [*enumerate([*passages, None, "", "?!", "unheard of", "w1 w2 w3", "É w399 w399"]), (None, "w5 w6")]
    return rows, items


@pytest.mark.parametrize("block_items", [lexical_search.BLOCK_ITEMS, 9])
def test_ranks_match_brute_force(spark, corpus, monkeypatch, block_items):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block_items)
    rows, items = corpus
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, n int, score string")
    found = ranked_documents(docs, spark.createDataFrame([(*item, 2) for item in items], "item_id long, text string, rank int"))
    assert sorted((tuple(row) for row in found.collect()), key=str) == expected(rows, items)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_documents(documents([]), items).count() == 0
    assert ranked_documents(documents(["", None]), items).count() == 0
    assert ranked_documents(documents(["a b"]), items.limit(0)).count() == 0


def test_tree_skips_documents_that_can_not_win():
    draw = np.random.default_rng(2)
    topics, size = 40, 4000
    terms = np.concatenate([np.sort(draw.choice(25, 12, replace=False)) + 25 * (n % topics) for n in range(size)])
    vectors = Vectors(np.arange(size + 1) * 12, terms, draw.integers(400_000, 600_000, len(terms)))
    weights = np.full(25 * topics, 3000)
    tree, nothing, opened = BallTree(np.arange(size), vectors, weights), np.zeros(0, dtype=np.int64), []
    part = Vectors.part
    try:
        Vectors.part = lambda self, first, last: opened.append(last - first) or part(self, first, last)
        ids, scores = tree.improve((nothing, nothing), np.arange(100, 112), weights, 10)
    finally:
        Vectors.part = part
    exact = vectors.dot(np.where((np.arange(1000) >= 100) & (np.arange(1000) < 112), weights, 0))
    order = np.lexsort((np.arange(size), -exact))[:10]
    assert (ids == order).all() and (scores == exact[order]).all()
    assert sum(opened) < size / 4
