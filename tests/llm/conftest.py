"""Helpers for the tests of the text-corpus operators; all texts in these tests are made up."""

from __future__ import annotations

import os
import random

import pytest

@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def prose():
    """Made-up prose: a function of (seed, number of words)."""

    def write(seed: int, words: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choices("abdeginorstu", k=draw.randint(2, 9))) for _ in range(words))

    return write


@pytest.fixture(scope="session")
def documents(spark):
    """A table of (doc_id, text) pairs with a clashing extra column."""

    def make(texts, start: int = 0):
        rows = [(number, text, "x") for number, text in enumerate(texts, start)]
        return spark.createDataFrame(rows, "doc_id long, text string, group_id string")

    return make
