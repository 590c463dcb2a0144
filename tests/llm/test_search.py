"""Searches over documents, against plain implementations on small rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import lexical_search, license_notices, phrases
from tessera.llm.license_notices import Notice


def _terms(text, pattern):
    lower = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    return re.findall(pattern, lower)


def _ranking(documents, query, top):
    """Every document scored against the query, with Python's integers."""
    counts = {i: Counter(_terms(t, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")) for i, t in documents}
    counts = {i: c for i, c in counts.items() if c}
    total = sum(sum(c.values()) for c in counts.values())
    scores = []
    for i, c in counts.items():
        m = 50 + 50 * sum(c.values()) * len(counts) // total
        score = 0
        for term in set(_terms(query, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
            df = sum(term in other for other in counts.values())
            weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df + 1)))
            score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 20 * m)) if term in c else 0
        if score:
            scores.append((-score, i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]


@pytest.mark.parametrize("block_queries", [2048, 3])
def test_search_matches_scoring_every_document(spark, block_queries):
    rng = np.random.default_rng(11)
    words = np.array([f"w{i}" for i in range(300)] + ["Über", "ñ"])
    text = lambda n: " ".join(words[np.minimum(rng.zipf(1.3, n) - 1, len(words) - 1)])
    documents = [(i, text(rng.integers(1, 80))) for i in range(700)]
    documents += [(i + 700, documents[3][1]) for i in range(90)] + [(790, None), (791, ""), (792, "!!"), (793, "w1 " * 5000)]
    queries = [(i, text(n)) for i, n in enumerate([1, 5, 30, 60])] + [(4, documents[3][1]), (5, "nowhere"), (6, None), (7, "..")]
    docs = spark.createDataFrame(documents, "doc_id bigint, text string").selectExpr("*", "'mine' rank", "1 score", "2 query")
    items = spark.createDataFrame(queries + queries[:1], "item_id int, text string")
    rows = lexical_search.search(docs, items, top=20, block_queries=block_queries, block_entries=2000).orderBy(
        "item_id", "rank").collect()
    found = {item: [tuple(r)[1:] for r in rows if r["item_id"] == item] for item, _ in queries}
    assert found == {item: _ranking(documents, query, 20) for item, query in queries}


def test_search_without_documents_or_queries(spark):
    rows = spark.createDataFrame([(1, "some words")], "doc_id bigint, text string")
    items = rows.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search(rows.where("false"), items).count() == 0
    assert lexical_search.search(rows, items.where("false")).count() == 0


def _distance(a, b):
    """Least number of bytes to add, remove or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        old, row = row, [i] * (len(b) + 1)
        for j, y in enumerate(b, 1):
            row[j] = min(old[j] + 1, row[j - 1] + 1, old[j - 1] + (x != y))
    return row[-1]


def _places(text, notice):
    """First word, end and edits of every run of words that is close enough to the notice."""
    words = _terms(text, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    sizes = range(1, len(notice.text.split()) + notice.edits + 1)
    runs = [(i, i + n) for n in sizes for i in range(len(words) - n + 1)]
    near = {(i, j, _distance(b" ".join(words[i:j]), notice.text.encode())) for i, j in runs}
    return len(words), {m for m in near if m[2] <= notice.edits}


def test_notices_match_the_edit_distance_of_every_run_of_words(spark):
    notices = [Notice("mit", "mit license", 1), Notice("gpl", "gnu general public license", 3), Notice("cc", "cc by")]
    texts = ["Released under the MIT License. MIT  licence! (mit-lisence)", "mit", "license", "GNU General\nPublc Licenses, v3",
             "gnu generel puplic licens", "CC BY-NC cc by by cc bye", "", None, "!?", "mít license", "mit license mit license",
             "gnugeneral public license gnu general public", "x mi t license", "permit license", "mit license" * 3,
             "word " * 3000 + "MIT LICENSE", "the gnu, general; public: licence" * 2, "m it license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 notices", "2 label")
    rows = license_notices.find_notices(docs, notices).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        for notice in notices:
            n_words, places = _places(text, notice)
            found = {(m["first_word"], m["end_word"], m["edits"]) for m in row["notices"] if m["notice"] == notice.text}
            assert row["n_words"] == n_words and row["label"] == 2 and found <= places
            assert {m for m in places if not m[2]} <= found
            for first, end, edits in places:
                assert any(a < end and first < b and n <= edits for a, b, n in found), (text, notice)


def _collocations(documents, least, top):
    """All phrases counted and compared one by one."""
    counts, result = {}, []
    for lang, text in documents:
        lower = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(rb"[^\x20\x09]+", piece)
            for n in (1, 2, 3):
                counts.setdefault("und" if lang is None else lang, Counter()).update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {p[i:i + 2]: 0 for p in often if len(p) == 3 for i in (0, 1)}
        for p, a in often.items():
            for i in (0, 1) if len(p) == 3 else ():
                inside[p[i:i + 2]] = max(inside[p[i:i + 2]], a)
        rows = []
        for p, a in often.items():
            if 100 * inside.get(p, 0) >= 50 * a:
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, b" ".join(p), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        result += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(result)


def test_collocations_match_counting_every_phrase(spark):
    rng = np.random.default_rng(7)
    words = np.array(["the", "New  York", "a\tb", "über", "San", "Francisco", "c,", "d\n", "É", "x"] + [f"w{i}" for i in range(40)])
    text = lambda: " ".join(words[np.minimum(rng.zipf(1.4, 60) - 1, len(words) - 1)])
    documents = [(lang, text()) for lang in ["en", "en", "de", None, ""] for _ in range(40)]
    documents += [("en", None), ("fr", ""), ("fr", " .,"), ("es", "solo una vez"), *[("en", "same text in many copies here")] * 60]
    docs = spark.createDataFrame(documents, "lang string, text string").selectExpr("*", "1 key", "2 n").repartition(7)
    for top in (2000, 5):
        rows = phrases.collocations(docs, least=6, top=top).collect()
        assert sorted(map(tuple, rows)) == _collocations(documents, 6, top)
    assert phrases.collocations(docs.where("false")).count() == 0
