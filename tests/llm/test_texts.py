"""Operators with exact results, against plain implementations on small rows."""

from __future__ import annotations

import os
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import decontamination, jobs, line_dedup, near_duplicates, packing, token_counts, url_rules
from tessera.llm import words as w
from tessera.llm.graphs import components
from tessera.llm.near_duplicates import forest
from tessera.llm.pieces import WORD_BPE, WordPieces, vocabulary_path
from tessera.llm.selection import where_id
from tests.conftest import data_dir

ODD = ["", None, "one", "Ünï çödé ΑΣ ΟΔΟΣ", "a b c d\x1fe", "x<|endoftext|>y <|endoftext|>", "don't WE'LL 12345 !!??",
       "é e ́", "long" * 20000, " \n\t ", "日本語 テキスト 🎉🎉"]


def _docs(spark, texts, first=0):
    return spark.createDataFrame([(i + first, t) for i, t in enumerate(texts)], "doc_id bigint, text string")


def _ids(texts):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(vocabulary_path(WORD_BPE)).encode_batch(
        [t or "" for t in texts], add_special_tokens=False)]


def test_token_counts_match_the_library(spark):
    rows = token_counts.token_counts(_docs(spark, ODD)).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in rows] == list(map(len, _ids(ODD)))
    assert [r["n_bytes"] for r in rows] == [len((t or "").encode()) for t in ODD]


def test_packing_is_a_round_trip(spark):
    texts = ODD + ["same words here"] * 900
    pieces = packing.pack(_docs(spark, texts)).toPandas()
    want = [np.array([*ids, 1], "<u4") for ids in _ids(texts)]
    for doc, rows in pieces.sort_values("start").groupby("doc_id"):
        assert rows.start.tolist() == [0, *rows.length.cumsum()[:-1]] and rows.length.sum() == len(want[doc])
        for r in rows.itertuples():
            assert zlib.crc32(want[doc][r.start:r.start + r.length].tobytes()) == r.ids_crc32
    assert set(pieces.doc_id) == set(range(len(texts)))
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *rows.length.cumsum()[:-1]] and rows.length.sum() <= 2048
    assert pieces.sequence_id.nunique() <= pieces.length.sum() / 2048 + 2


def test_packing_takes_texts_in_small_batches(spark, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    docs, seen, store = _docs(spark, ["word " * 2000] * 2000).coalesce(1), [], packing.stored

    def watched(table, label):
        seen.extend(r["size"] for r in docs.mapInArrow(sizes, "size bigint").collect())
        return store(table, label)

    monkeypatch.setattr(packing, "stored", watched)
    assert packing.pack(docs).count() == 2000
    assert sum(seen) > 20_000_000 and max(seen) < 3_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_new_words_do_not_copy_the_remembered_ids():
    pieces = WordPieces(lambda texts: [[len(t), 7] for t in texts])
    pieces.used = pieces.POOL - 100
    texts = next(w.chunks(pa.array(["some new words"])))
    tracemalloc.start()
    ids = pieces(texts)[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids.tolist() == [4, 7, 3, 7, 5, 7] and peak < 1_000_000


def _words(text):
    lower = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("block_words", [1 << 22, 40])
def test_shared_passages_match_every_window(spark, block_words):
    rng = np.random.default_rng(3)
    word = lambda n: " ".join(rng.choice(["a", "b", "c7", "ä"], n))
    items = [word(n) for n in (0, 1, 4, 9, 10, 11, 25, 60)] + [None, "!!", "x y x y x y x y x y x y x y"]
    texts = [word(200), "", None, items[6], f"{word(5)}, {items[7].upper()}", items[3], "x y " * 30, "Nothing shared", items[5][:-2]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = decontamination.contaminated(_docs(spark, texts), benchmark, block_words=block_words).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        words, hit, of = _words(text), set(), set()
        for i, item in enumerate(items):
            item = _words(item)
            n = min(10, len(item))
            windows = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    of.add(str(i))
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(of))


def test_repetitive_passages_take_linear_time(spark):
    docs = _docs(spark, ["same " * 300_000, "same " * 9, "same " * 10])
    benchmark = spark.createDataFrame([(1, "same " * 50_000), (2, "same " * 20)], "item_id int, text string")
    found = decontamination.contaminated(docs, benchmark).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_hit"], r["items"]) for r in found] == [(300_000, 300_000, ["1", "2"]), (9, 0, []), (10, 10, ["1", "2"])]


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = [" ".join(rng.choice(np.array([f"w{i}" for i in range(500)]), 120)) for _ in range(6)]
    texts = ["", None, " ", "one two", "ONE  two", "one", *base, *base]
    for text in base[:3]:
        for _ in range(60):
            words = text.split()
            for at in rng.integers(0, len(words), rng.integers(1, 6)):
                words[at] = f"new{rng.integers(1000)}"
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        n = min(5, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    rows = near_duplicates.near_duplicates(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in rows] == [(len(s), g) for s, g in zip(sets, group)]
    assert near_duplicates.near_duplicates(_docs(spark, ["x"]).where("false")).count() == 0


def test_small_sets_share_a_band():
    """Of pairs that share 3 of 4 shingles, fewer than 1 in 10,000 may have no band in common."""
    shingles = np.random.default_rng(2).integers(0, 1 << 63, (30_000, 4), np.int64).astype(np.uint64)
    missed = sum(not (near_duplicates.min_max_bands(s) == near_duplicates.min_max_bands(s[:3])).any() for s in shingles)
    assert missed <= 1


def test_forest_joins_chains():
    sets = [np.arange(i, i + 20, dtype=np.uint64) for i in (0, 4, 2, 90)]
    assert sorted(tuple(sorted(link)) for link in forest(sets, 0.75)) == [(0, 2), (1, 2)]


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(5, 5), (100, 7), (7, 100), (None, 3)]
    rows = components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in rows} == {**{i: 10 for i in range(10, 41)}, 7: 7, 100: 7}


def test_boilerplate_lines_go_where_a_site_repeats_them(spark):
    rows = [(i, "a" if i < 20 else None, f"Menu \nstory {i}\n\nend") for i in range(40)]
    rows += [(40, "b", "Menu\nstory"), (41, "a", "Menu\nend"), (42, "a", None)]
    pages = spark.createDataFrame(rows, "doc_id int, source string, text string")
    left = {r["doc_id"]: (r["text"], r["n_lines_dropped"]) for r in line_dedup.drop_boilerplate(pages).collect()}
    assert left[3] == ("story 3\n", 2) and left[30] == ("story 30\n", 2)
    assert left[40] == ("Menu\nstory", 0) and left[41] == ("", 2) and left[42] == (None, 0)


def test_small_sites_lose_their_footer(spark):
    rows = [(i, "small", f"story {i}\nshared {i // 2}\n" + ("\tFooter " if i % 2 else "Footer")) for i in range(5)]
    pages = spark.createDataFrame(rows, "doc_id int, source string, text string").selectExpr("*", "1 n_lines_dropped", "2 drop_line")
    left = {r["doc_id"]: (r["text"], r["n_lines_dropped"]) for r in line_dedup.drop_boilerplate(pages).collect()}
    assert left == {i: (f"story {i}\nshared {i // 2}", 1) for i in range(5)}


def test_boilerplate_moves_no_texts(spark, capsys):
    pages = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    line_dedup.drop_boilerplate(pages).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_documents_that_share_an_id_stay_apart(spark):
    """Made-up texts; two of the rows are the same."""
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, passage), (1, "clean"), (1, "clean"), (None, "clean"), (None, passage)], "doc_id int, text string")
    benchmark = spark.createDataFrame([(i, f"{passage} {i}") for i in range(9)], "item_id int, text string")
    for words in (1 << 22, 20):
        found = decontamination.contaminated(docs, benchmark, block_words=words).collect()
        assert sorted((r["doc_id"] or 0, r["contaminated"], r["n_items"]) for r in found) == [
            (0, False, 0), (0, True, 9), (1, False, 0), (1, False, 0), (1, True, 9)]


def test_urls(spark):
    urls = ["http://a.com/x", "https://Example.COM/en/1?q=://b", "https://www.example.com/en/", "ftp://x.example.net/es/#f",
            "http://example.net/es", "http://com", "no scheme.com/", None, "http://m.adult-x.example.org/", "http://adults.org/pills"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rows = url_rules.judge(pages, [*jobs.SITE_RULES, *url_rules.UNWANTED]).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == [
        ("a.com", "/x", "com/", "allow"), ("example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/", "www.example.com/en/", "allow"), ("x.example.net", "/es/", "net/es/", "block"),
        ("example.net", "/es", None, "allow"), ("com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("m.adult-x.example.org", "/", "^adult^", "block"), ("adults.org", "/pills", "^pills^", "block")]


def test_url_rules_keep_other_columns(spark):
    pages = spark.createDataFrame([("http://a.com/x", "Main Street 5", 7, "mine"), (None, None, None, None)],
                                  "url string, address string, `a.match` int, verdict string")
    judged = url_rules.judge(pages, url_rules.UNWANTED)
    assert judged.columns == ["url", "address", "a.match", "host", "path", "rule", "verdict"]
    assert [tuple(r) for r in judged.collect()] == [
        ("http://a.com/x", "Main Street 5", 7, "a.com", "/x", None, "allow"), (None, None, None, "", "", None, "allow")]
    assert url_rules.judge(pages.limit(0), []).count() == 0


def test_filter_lists(spark):
    """Lines made up for the test, in the syntax of public filter lists."""
    rules = list(url_rules.filter_list([
        "! a comment", "[Adblock Plus 2.0]", "", "||ads.example.com^", "@@||ads.example.com/help/", "/banner/*/img^", "|https://start.org/",
        "end.swf|", "a.com##.box", "||b.com^$third-party", "*"]))
    assert len(rules) == 5
    urls = {"http://ads.example.com/x": "block", "http://x.ADS.example.com": "block", "http://ads.example.com.evil.org/": "allow",
            "http://bads.example.com/": "allow", "https://ads.example.com/help/1": "allow", "http://q.de/banner/7/img": "block",
            "http://q.de/banner/7/img.png": "allow", "http://start.org/a": "block", "http://q.de/start.org/": "allow",
            "http://q.de/end.swf": "block", "http://q.de/end.swf/2": "allow", "http://b.com/": "allow"}
    got = url_rules.judge(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert {r["url"]: r["verdict"] for r in got} == urls


def test_many_url_rules_equal_trying_each(spark):
    """The index finds the same first rule as running every rule on every URL."""
    pages = spark.read.parquet(data_dir("sf0.001") + "/pages.parquet").select("url").distinct()
    words = sorted({w for r in pages.collect() for w in url_rules.WORD.findall(r["url"] or "")})
    lines = [form % w for i, w in enumerate(words) for form in [("||%s^", "/%s/", "^%s*", "@@/%s|", "%s")[i % 5]]]
    rules = [*url_rules.filter_list(lines), *jobs.SITE_RULES, *url_rules.UNWANTED]
    ranked = [(r, r.regex()) for r in sorted(set(rules), key=url_rules.Rule.rank)]
    judged = url_rules.judge(pages, rules).collect()
    assert len({r["rule"] for r in judged}) > 5
    for row in judged[:300]:
        first = next((r for r, regex in ranked if regex.match(f"//{row['host']}{row['path']}")), None)
        assert (row["rule"], row["verdict"]) == ((first.text, first.verdict) if first else (None, "allow"))


def test_pipeline_keeps_what_is_clean(spark):
    import corpus_pipeline

    folder = data_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    pieces = corpus_pipeline.run(spark, folder)
    kept = pieces.select("doc_id").distinct().count()
    assert 0.7 * docs.count() < kept < docs.count()


def test_pipeline_drops_pages_of_boilerplate_alone(spark):
    import corpus_pipeline

    texts = [*(f"story {i}\nMenu" for i in range(5)), "Menu\n", "Menu", None]
    docs = _docs(spark, texts).selectExpr("*", "'a' source", "cast(length(text) as bigint) n_chars")
    left = corpus_pipeline.drop_boilerplate_lines(spark, docs, "").orderBy("doc_id").collect()
    assert [(r["doc_id"], r["text"], r["n_chars"]) for r in left] == [*((i, f"story {i}", 7) for i in range(5)), (7, None, None)]


def test_pipeline_keeps_documents_without_id_once(spark):
    import corpus_pipeline

    rows = [(1, "one text of its own"), (1, "one text of its own"), (None, "no id here"), (None, "no id here"),
            (None, "another without id"), (None, "a copy of two"), (2, "a copy of two")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(r["text"] for r in left) == sorted({text for _, text in rows})
    assert {r["doc_id"] for r in left} > {1, 2} and len({r["doc_id"] for r in left}) == 4


def test_benchmark_items_without_id_are_found(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(None, passage)], "item_id bigint, text string")
    found = decontamination.contaminated(_docs(spark, [f"So {passage}.", "clean"]), benchmark).orderBy("doc_id").collect()
    assert [(r["contaminated"], r["n_items"], r["items"]) for r in found] == [(True, 1, [None]), (False, 0, [])]


@pytest.mark.parametrize("present", [True, False])
def test_rows_by_id(spark, present):
    rows = spark.createDataFrame([(i,) for i in [1, 1, -5, 7, None, 0]], "id bigint")
    ids = spark.createDataFrame([(1,), (-5,), (9,), (None,)], "x bigint")
    want = [-5, 1, 1] if present else [None, 0, 7]
    assert [r["id"] for r in where_id(rows, ids, "id", present).orderBy("id").collect()] == want
    assert where_id(rows, ids.where("false"), "id", present).count() == (0 if present else 6)
