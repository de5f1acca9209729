"""Tokenisers, classifiers, URL rules and vector search on made-up rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from farelane.llm.byte_bpe import ByteTokenizer, decoded, encoded, round_trip_digests
from farelane.llm.language_id import languages
from farelane.llm.packing import END_OF_DOCUMENT, binary_lengths, packed
from farelane.llm.topk_search import nearest
from farelane.llm.toxicity import toxicity_scores
from farelane.llm.url_filter import judged_urls
from llm.odd_texts import ODD_TEXTS

HARD_TEXTS = ["a  b ", "\n a", "don't 's  't", "<|endoftext|> hi<|endoftext|>x", "a ́b Σας", "12345 ,,, ..'s", "x\u3000y\x1cz", "😀 👩‍👩‍👧", "the" * 900, "é" * 2000, "x'" + "s" * 700]


def noise(count: int) -> list[str]:
    draw = random.Random(3)
    return ["".join(draw.choices(" \n\tab'sé1.<|> ", k=40)) for _ in range(count)]


def test_pieces_rebuild_every_document(spark, documents, tokenizer_dir):
    texts = [*ODD_TEXTS, *HARD_TEXTS, *noise(300), "word " * 5000]
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    plain = [x.ids for x in Tokenizer.from_file(path).encode_batch([x or "" for x in texts], add_special_tokens=False)]
    rows = packed(documents(texts), path).collect()
    assert len({row["sequence_id"] for row in rows}) == len(rows)
    found = {number: [] for number in range(len(texts))}
    for row in sorted(rows, key=lambda x: x["start"]):
        assert row["start"] == len(found[row["doc_id"]]) and row["length"] == len(row["ids"]) <= 2048
        assert row["length"] & (row["length"] - 1) == 0
        assert row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4"))
        found[row["doc_id"]] += row["ids"]
    assert found == {number: [*ids, END_OF_DOCUMENT] for number, ids in enumerate(plain)}
    assert binary_lengths(4101) == [2048, 2048, 4, 1]
    assert packed(documents([]), path).count() == 0


def test_byte_tokens_match_the_tokenizer(spark, documents, tokenizer_dir):
    texts = [*ODD_TEXTS[:5], "x" * 9_000, *ODD_TEXTS[6:], *HARD_TEXTS, *noise(300)]
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    plain = [x.ids for x in Tokenizer.from_file(path).encode_batch([x or "" for x in texts], add_special_tokens=False)]
    ids = encoded(documents(texts), path)
    assert {row["doc_id"]: row["ids"] for row in ids.collect()} == dict(enumerate(plain))
    assert {row["doc_id"]: row["text"] for row in decoded(ids, path).collect()} == {n: x or "" for n, x in enumerate(texts)}
    assert {row["doc_id"]: row["n_tokens"] for row in round_trip_digests(documents(texts), path).collect()} == {n: len(x) for n, x in enumerate(plain)}


def test_unsplit_text_is_joined_exactly(tokenizer_dir):
    path, draw = os.path.join(tokenizer_dir, "byte_bpe_50k.json"), random.Random(4)
    own, plain = ByteTokenizer(path), Tokenizer.from_file(path)
    for size in (511, 513, 1500, 5000):
        text = "".join(draw.choices("etaoinshrdlu", k=size))
        assert own.encode_unsplit(text) == plain.encode(text, add_special_tokens=False).ids


def test_toxicity_follows_the_labels(spark, documents, prose):
    # Made-up documents; every fourth holds an insult and is labelled toxic.
    texts = [prose(n, 60) + (" you are a stupid moron" if n % 4 == 0 else "") for n in range(400)] + ODD_TEXTS
    labels = spark.createDataFrame([(n, None if n == 7 else int(n % 4 == 0)) for n in range(400)], "doc_id long, toxic int")
    rows = toxicity_scores(documents(texts), labels).collect()
    assert len(rows) == len(texts) and all(0 <= row["score"] <= 1 for row in rows)
    tested = [row for row in rows if row["held_out"] and row["doc_id"] < 400]
    assert tested and all(row["predicted"] == (row["doc_id"] % 4 == 0) for row in tested)
    assert {row["score"] for row in toxicity_scores(documents(texts[:3]), labels.limit(0)).collect()} == {0.0}


def test_languages(spark):
    words = {"aa": "the that with from this", "bb": "der und nicht über sich", "cc": "что это как для они"}
    draw = random.Random(5)
    rows = [(n, " ".join(draw.choices(words[lang].split(), k=30)), lang) for n, lang in enumerate(["aa", "bb", "cc"] * 60)]
    odd = [(1000 + n, text, None) for n, text in enumerate(ODD_TEXTS)]
    found = {row["doc_id"]: row for row in languages(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")).collect()}
    assert all(found[n]["lang_pred"] == lang for n, _, lang in rows)
    assert [found[1000 + n]["lang_pred"] == "und" for n in range(len(ODD_TEXTS))] == [True] * 4 + [False] * 4


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr("farelane.llm.language_id.TRAINING_DOCUMENTS", 40)
    rows = [(n, "что это как для они" if n % 500 == 0 else "the that with from this", "cc" if n % 500 == 0 else "aa") for n in range(4000)]
    found = languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).filter("doc_id % 500 = 0").collect()
    assert {row["lang_pred"] for row in found} == {"cc"}


def test_url_verdicts(spark):
    urls = [None, "", "no scheme", "http://A.Example.ORG/en/12?x", "http://b.com", "x://notexample.org/es/1#a", "http://example.org/es/1", "https://a.com/de/5", "https://a.com/fr/5"]
    urls += [f"https://spam.com/de/{n}" for n in range(60)] + [f"https://spam.net/de/{n}" for n in range(60)] + [f"https://fine.net/fr/{n}" for n in range(60)]
    urls += [f"https://fine.com/fr/{n}" for n in range(60)]
    found = {row["page_id"]: tuple(row)[1:] for row in judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert found[0] == found[1] == found[2] == ("", "", None, "allow")
    assert found[3] == ("a.example.org", "/en/12", "example.org/en/1", "block")
    assert found[4][:3] == ("b.com", "", None)
    assert found[5] == ("notexample.org", "/es/1", "org/", "allow")
    assert [found[n][2:] for n in (6, 7, 8)] == [("example.org/es/", "block"), ("com/de/", "block"), ("com/fr/", "allow")]
    learned = {(row[0], row[3]) for row in found.values() if row[0].endswith(".net")}
    assert learned == {("spam.net", "block"), ("fine.net", "allow")}


def test_url_verdicts_do_not_depend_on_the_size_of_a_host(spark):
    urls = [f"https://site{n % 40}.com/{'de' if n % 2 else 'fr'}/{n}" for n in range(400)]
    small = [f"https://small{n}.net/{section}/{n}{k}" for n in range(10) for section in ("de", "fr") for k in range(2)]
    for pages in (small, small * 30):
        rows = judged_urls(spark.createDataFrame(list(enumerate(urls + pages)), "page_id long, url string")).filter("host LIKE 'small%'").collect()
        assert len(rows) == len(pages) and all(row["verdict"] == ("block" if row["path"].startswith("/de/") else "allow") for row in rows)


def test_url_templates_reach_as_deep_as_paths(spark):
    # Made-up URLs whose kind shows only at the sixth level, below changing ones.
    urls = [f"https://site{n % 2}.{zone}/a/b/{n}/{n + 1}/c/{kind}/{n}" for n in range(300) for zone, kind in (("com", "x"), ("com", "y"), ("net", "x"), ("net", "y"))]
    deepest = "https://one.net/" + "/".join("z" * 300)
    rules = tuple((verdict, f"site{n}.com/a/b/{k}/{k + 1}/c/{kind}") for n in range(2) for k in range(n, 90, 2) for verdict, kind in (("block", "x"), ("allow", "y")))
    rows = judged_urls(spark.createDataFrame(list(enumerate([*urls, deepest])), "page_id long, url string"), rules).collect()
    undecided = [row for row in rows if row["rule"] is None and "/c/" in row["path"]]
    assert len(undecided) >= 600 and all((row["verdict"] == "block") == ("/c/x/" in row["path"]) for row in undecided)
    assert judged_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_nearest_matches_brute_force(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(300, 8)).round(2)
    vectors[50:80] = vectors[0]  # ties
    rows = [(n, x.tolist()) for n, x in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = np.floor(1024 * vectors).astype(int)
    expected = set()
    for query in range(0, 300, 20):
        scores = whole @ whole[query]
        best = [n for n in np.lexsort((np.arange(300), -scores)) if n != query][:10]
        expected |= {(query, rank, int(n), int(scores[n])) for rank, n in enumerate(best, 1)}
    assert {tuple(row) for row in nearest(table, table.filter("vec_id % 20 = 0")).collect()} == expected


def test_many_languages_are_told_apart(spark):
    # Seventy made-up languages, each with three letters of its own.
    def text(language, number):
        draw = random.Random(f"{language} {number}")
        letters = [chr(0x4E00 + 3 * language + k) for k in range(3)]
        return " ".join("".join(draw.choices(letters, k=4)) for _ in range(30))

    rows = [(70 * number + language, text(language, number), f"l{language:02d}") for number in range(12) for language in range(70)]
    found = languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {row["doc_id"]: row["lang_pred"] for row in found} == {doc_id: lang for doc_id, _, lang in rows}
