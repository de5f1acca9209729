"""Exact, near, passage and byte-string deduplication against brute force on made-up texts."""

from __future__ import annotations

import collections
import hashlib
import re

import numpy as np
from llm.odd_texts import ODD_TEXTS

from farelane.llm import substring_dedup
from farelane.llm.components import components
from farelane.llm.exact_dedup import drop_exact_copies, exact_groups, golomb_decode, golomb_encode
from farelane.llm.minhash_dedup import drop_near_copies, near_groups
from farelane.llm.storage import stored
from farelane.llm.substring_dedup import compact_windows, drop_repeated_passages, repeated_passages, without_ranges
from farelane.llm.suffix_dedup import STRING_BYTES, without_repeated_strings


def test_golomb_code_round_trip():
    for count, top in ((1, 10), (1000, 1 << 48), (1000, 500)):
        values = np.sort(np.random.default_rng(count).integers(0, top, count))
        assert (golomb_decode(*golomb_encode(values), count) == values).all()


def test_exact_groups_match_brute_force(spark, documents, prose):
    texts = [*ODD_TEXTS, "a  b", "a\n\tb", "a b", " a b", *[prose(1, 50)] * 40, prose(2, 50), "", None]
    groups = collections.defaultdict(list)
    for number, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(number)
    expected = {
        (number, members[0], len(members), number == members[0], hashlib.sha256(text.encode()).hexdigest())
        for text, members in groups.items()
        for number in members
    }
    assert {tuple(row) for row in exact_groups(documents(texts)).collect()} == expected
    assert drop_exact_copies(documents(texts)).count() == len(groups)
    assert exact_groups(documents([])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(1, 30)] + [(100, 50), (100, 70), (70, 71), (9, 9)]
    found = {row["id"]: row["component"] for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{n: 1 for n in range(1, 31)}, **{n: 50 for n in (50, 70, 71, 100)}}


def test_near_groups(spark, documents, prose):
    original = prose(3, 300).split()
    copies = []
    for number in range(30):
        changed = list(original)
        changed[10 * number] = f"changed{number}"
        copies.append(" ".join(changed))
    others = [prose(seed, 200) for seed in range(10, 30)]
    texts = [*ODD_TEXTS, *others, " ".join(original), *copies, " ".join(original).upper()]
    first = len(ODD_TEXTS) + len(others)
    found = {row["doc_id"]: row["group_id"] for row in near_groups(documents(texts)).collect()}
    assert found == {number: min(number, first) for number in range(len(texts))}
    assert drop_near_copies(documents(texts)).count() == first + 1
    assert near_groups(documents([])).count() == 0
    unnamed = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c")], "doc_id long, text string")
    assert {tuple(row) for row in near_groups(unnamed).collect()} == {(None, None, True), (1, 1, True)}


def test_near_copies_that_share_a_template_with_many(documents, prose):
    # Every document is three quarters template; each has one near copy among 150 others.
    template, texts = prose(40, 300), [prose(1000 + n, 6) for n in range(16_000)]
    first = len(texts)
    for number in range(150):
        own = prose(100 + number, 100).split()
        changed = [*own[:62], *prose(500 + number, 38).split()]
        texts += [f"{template} {' '.join(own)}", f"{template} {' '.join(changed)}"]
    found = {row["doc_id"]: row["group_id"] for row in near_groups(documents(texts)).collect()}
    assert found == {n: n if n < first else n - (n - first) % 2 for n in range(len(texts))}


def test_compact_windows_match_their_definition():
    draw = np.random.default_rng(0)
    for size in (3, 10, 200):
        for width in (1, 3, 5, 8):
            order = draw.integers(0, 30, size).astype(np.uint64)
            expected = set()
            for centre in np.flatnonzero(order):
                left = right = int(centre)
                while left and order[left - 1] > order[centre]:
                    left -= 1
                while right < size - 1 and order[right + 1] >= order[centre]:
                    right += 1
                if right - left + 1 >= width:
                    expected.add((left, int(centre), right))
            assert set(compact_windows(order, width)) == expected


def test_repeated_passages(documents, prose):
    passage = prose(5, 80)
    altered = passage.split()
    altered[40] = "altered"
    texts = [*ODD_TEXTS, f"{prose(6, 100)} {passage} {prose(7, 100)}", f"{prose(8, 60)}. {passage.capitalize()}! {prose(9, 30)}", " ".join(altered), prose(11, 200)]
    first = len(ODD_TEXTS)
    found = {(row["doc_id"], row["source_id"], row["start_word"], row["end_word"]) for row in repeated_passages(documents(texts)).collect()}
    assert {x[:2] for x in found} == {(first + 1, first), (first + 2, first)}
    words = {x for doc, _, start, end in found if doc == first + 1 for x in range(start, end)}
    assert set(range(60, 140)) <= words <= set(range(55, 145))
    kept = {row["doc_id"]: row["text"] for row in drop_repeated_passages(documents(texts)).collect()}
    assert first + 2 not in kept and len(kept) == len(texts) - 1
    assert all(kept[n] == texts[n] for n in kept if n != first + 1)
    assert len(kept[first + 1].split()) < 95
    assert repeated_passages(documents([])).count() == 0
    assert without_ranges("One, two. Three!", [(1, 2)]) == "One, Three!"


def test_passages_around_a_common_line(documents, prose):
    # The first document has the line alone; each later pair shares a passage that contains it.
    line, texts = prose(50, 40), []
    texts.append(f"{prose(51, 60)} {line} {prose(52, 60)}")
    for number in range(40):
        passage = f"{prose(100 + number, 8)} {line} {prose(200 + number, 7)}"
        texts += [f"{prose(300 + 2 * number + k, 60)} {passage} {prose(400 + 2 * number + k, 60)}" for k in range(2)]
    found = {(row["doc_id"], row["source_id"]) for row in repeated_passages(documents(texts)).collect()}
    assert found == {(n + 1, n) for n in range(1, 81, 2)}


def test_passage_of_many_whose_first_documents_only_resemble_it(documents, prose):
    # The first documents have the passage with two words put in, in places of their own: too far from
    # it to count, though each of its shingles is in most of them.
    passage, texts = prose(60, 50).split(), []
    for number in range(6):
        one, two = 8 + 6 * (number % 3), 26 + 6 * (number % 3)
        put_in = [*passage[:one], f"x{number}", *passage[one:two], f"y{number}", *passage[two:]]
        texts.append(f"{prose(600 + number, 60)} {' '.join(put_in)} {prose(700 + number, 60)}")
    texts += [f"{prose(800 + n, 60)} {' '.join(passage)} {prose(900 + n, 60)}" for n in range(20)]
    found = {row["doc_id"] for row in repeated_passages(documents(texts)).collect()}
    assert found == set(range(7, 26))


def test_documents_that_share_only_a_short_phrase_are_not_compared_pair_by_pair(documents, prose, monkeypatch):
    phrase, compared = prose(70, 14), []

    def counted(df, purpose):
        table = stored(df, purpose)
        if purpose == "intervals":
            compared.append(table.count())
        return table

    monkeypatch.setattr(substring_dedup, "stored", counted)
    texts = [f"{prose(2000 + n, 60)} {phrase} {prose(3000 + n, 60)}" for n in range(60)]
    assert repeated_passages(documents(texts)).count() == 0
    assert len(texts) - 1 <= sum(compared) <= 3 * len(texts)


def test_repeated_strings_match_brute_force(spark, documents, prose):
    shared, long = prose(12, 200)[:700], prose(13, 60_000)
    texts = [*ODD_TEXTS, long, shared + "1", "q" * 5 + shared[100:600], "ab" * 900 + shared[: STRING_BYTES - 1], long[250_000:263_000] + "é" * 500, shared[150:560]]
    data = [(text or "").encode() for text in texts]
    seen = collections.Counter(hash(x[p : p + STRING_BYTES]) for x in data for p in range(len(x) - STRING_BYTES + 1))
    expected = set()
    for number, x in enumerate(data):
        removed = np.zeros(len(x), dtype=bool)
        for place in range(len(x) - STRING_BYTES + 1):
            if seen[hash(x[place : place + STRING_BYTES])] > 1:
                removed[place : place + STRING_BYTES] = True
        spans = int((np.diff(removed.astype(int), prepend=0) == 1).sum())
        rest = np.frombuffer(x, np.uint8)[~removed].tobytes()
        expected.add((number, len(x), int(removed.sum()), spans, hashlib.sha256(rest).hexdigest()))
    assert {tuple(row) for row in without_repeated_strings(documents(texts)).collect()} == expected
    assert without_repeated_strings(documents([])).count() == 0


def test_documents_keep_columns_of_any_name(spark, prose):
    passage = prose(70, 80)
    rows = [(1, passage, "a", 5), (2, f"{passage} and more", "b", 6), (3, "short", "c", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ranges string, found_id int")
    kept = drop_repeated_passages(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(row) for row in kept.collect()) == [rows[0], (2, "and more", "b", 6), rows[2]]


def test_byte_strings_in_rows_that_repeat_an_id(spark, prose):
    shared, own = prose(80, 150), prose(81, 150)
    texts = [(1, shared), (1, f"{own} {shared}"), (None, shared), (2, own[:300]), (1, own[:200]), (1, own[:200])]
    found = without_repeated_strings(spark.createDataFrame(texts, "doc_id long, text string"))
    expected = [(doc_id, len(text), len(shared) if shared in text else 0) for doc_id, text in texts]
    assert sorted((tuple(row)[:3] for row in found.collect()), key=str) == sorted(expected, key=str)
