"""Line deduplication against brute force; all texts are made up."""

from __future__ import annotations

import collections

import numpy as np
import pytest
from llm.odd_texts import ODD_TEXTS

from farelane.llm import line_dedup
from farelane.llm.line_dedup import drop_repeated_lines
from farelane.llm.perfect_hash import PerfectHash

BLANKS = " \t\n\v\f\r"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))


def expected(rows):
    holders = collections.defaultdict(list)
    for doc_id, text in rows:
        for line in {key(line) for line in (text or "").split("\n")}:
            if len(line) >= 40:
                holders[line].append(-1 if doc_id is None else doc_id)
    result = collections.Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        own = -1 if doc_id is None else doc_id
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == own]
        result[(doc_id, len(lines), len(lines) - len(kept), "\n".join(kept))] += 1
    return result


@pytest.mark.parametrize("shard_lines", [line_dedup.SHARD_LINES, 7])
def test_lines_match_brute_force(spark, prose, monkeypatch, shard_lines):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", shard_lines)
    draw = np.random.default_rng(3)
    common = [*(prose(n, 9)[:60].ljust(41, "z") for n in range(30)), "É" * 39, "É" * 40, "İ" * 40, "k" * 39, "k" * 40, ""]
    odd = [lambda x: f"  {x}\t", str.upper, lambda x: x, lambda x: f"{x}\r", lambda x: x]
    texts = [
        "\n".join(odd[draw.integers(5)](common[int(draw.integers(len(common)) ** 2 / len(common))]) for _ in range(draw.integers(0, 9)))
        for _ in range(300)
    ]
    rows = list(enumerate([*ODD_TEXTS, *texts, "\n".join(f"{common[0]}\n{common[1]}" for _ in range(20_000))]))
    rows += [(None, common[2]), (None, None), (5000, common[2]), (5000, common[2]), (5000, common[2] + "\nother"), (-4, common[3])]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, kept string, id int")
    found = collections.Counter(tuple(row) for row in drop_repeated_lines(docs).collect())
    assert found == expected(rows)


def test_lines_held_only_by_documents_without_an_id_stay(spark):
    docs = spark.createDataFrame([(None, "y" * 50)] * 6, "doc_id long, text string")
    assert {row["n_dropped"] for row in drop_repeated_lines(docs).collect()} == {0}
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_perfect_hash_numbers_every_key_once():
    for count in (0, 1, 2, 70, 50_000):
        keys = np.random.default_rng(count).integers(0, 1 << 63, (count, 2)).astype(np.uint64)
        keys[: count // 10, 0] = 7  # equal first halves
        function = PerfectHash.build(keys)
        assert sorted(function.numbers(keys).tolist()) == list(range(count))
        assert len(function.bits) * 8 <= 5 * count + 640
