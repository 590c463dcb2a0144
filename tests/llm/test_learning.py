"""Operators that learn from the corpus: language model, language, quality and fertility."""

from __future__ import annotations

import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import fertility, jobs, language_id, language_model, quality_classifier
from tests.conftest import data_dir


def _texts(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("score", F.lit("mine"))


def test_language_model_by_hand(spark):
    """Probabilities after a word add up to 1, and pairs that were seen gain."""
    docs = _texts(spark, "a b a b c", "a b", None, "", "b c a")
    model = language_model.train(docs)
    assert (model.words, model.train_tokens) == (4, 15)
    numbers = np.arange(model.words + 1)
    for before in range(model.words + 1):
        pairs = np.stack((np.full_like(numbers, before), numbers), 1).ravel()
        log = model.log10(pairs, np.arange(0, len(pairs) + 1, 2))
        assert np.isclose((10 ** log[1::2]).sum(), 1)
    rows = language_model.score(_texts(spark, "A B", "b a", "zzz", None), model).orderBy("doc_id").collect()
    assert rows[0]["score"] > rows[1]["score"]
    assert [(r["n_tokens"], r["n_known"]) for r in rows] == [(3, 3), (3, 3), (2, 1), (1, 1)]
    c, n, v = {"a": 4, "b": 4, "end": 5}, 15, 4
    assert np.isclose(rows[0]["base_score"], sum(np.log10((k + 0.5) / (n + 0.5 * (v + 1))) for k in c.values()))


def test_language_model_beats_word_counts_on_unseen_documents(spark):
    scored = jobs.score_documents(spark, data_dir("sf0.01")).where("held_out")
    assert scored.agg(F.sum("score") > F.sum("base_score")).first()[0]


def test_nothing_to_learn_from(spark):
    empty = _texts(spark, "x").where("false")
    docs = _texts(spark, "some words", None)
    assert language_model.score(docs, language_model.train(empty)).count() == 2
    known = language_id.train(empty.withColumn("lang", F.lit("en")))
    assert {r["lang_pred"] for r in language_id.identify(docs, known).collect()} == {"und"}
    assert quality_classifier.score(docs, quality_classifier.train(docs, empty.withColumn("quality", F.lit(1)))).count() == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_languages_of_unseen_documents(spark, folder):
    truth = spark.read.parquet(data_dir(folder) + "/documents.parquet").where("lang is not null and n_chars > 30")
    found = jobs.identify_languages(spark, data_dir(folder)).where("held_out").dropDuplicates(["doc_id"])
    right = found.join(truth.dropDuplicates(["doc_id"]), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_texts_without_letters_have_no_language(spark):
    without = ["12 34 !? — …", "", None, "🎉🎉", "！？", "٣٤٥", "×÷", "\u0301"]
    docs = _texts(spark, "the cat", "el gato", *without, "ª", "𝒜").withColumn("lang", F.when(F.col("doc_id") == 1, "es").otherwise("en"))
    rows = language_id.identify(docs, language_id.train(docs)).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["en", "es", *["und"] * len(without), "en", "en"]


def test_letters_are_those_of_unicode():
    text = "aZ9 é×ß٣ह्न e\u0301🎉𝒜漢！".lower()
    data = np.frombuffer(text.encode(), np.uint8)
    inside, begins = language_id.letters(data)
    kinds = [unicodedata.category(c)[0] for c in text]
    assert inside.tolist() == [k in "LM" for c, k in zip(text, kinds) for _ in c.encode()]
    assert begins.tolist() == [k == "L" and i == 0 for c, k in zip(text, kinds) for i in range(len(c.encode()))]


def test_quality_of_unseen_documents(spark):
    """On labelled documents that training left out, the bad ones get lower scores."""
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    rows = jobs.classify_quality(spark, data_dir("sf0.1")).where("held_out").join(labels, "doc_id").toPandas()
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    assert (good.predicted == 1).mean() > 0.98 and (bad.predicted == 0).mean() > 0.88


def test_quality_is_learnt_from_whole_texts(spark):
    """Made-up texts: the bad ones start like the good ones and turn into noise after 5,000 characters."""
    rng = np.random.default_rng(1)
    prose, noise = ([("".join(rng.choice(list(letters), 6))) for _ in range(300)] for letters in ("abcdefgh", "#$%&XYZ0"))
    texts = [" ".join([*rng.choice(prose, 750), *rng.choice(noise if i % 2 else prose, 750)]) for i in range(80)]
    docs = _texts(spark, *texts)
    labels = docs.selectExpr("doc_id", "cast(1 - doc_id % 2 as int) quality").where("doc_id < 60")
    scores = [r[0] for r in quality_classifier.score(docs, quality_classifier.train(docs, labels)).where("doc_id >= 60")
              .orderBy("doc_id").select("quality_score").collect()]
    assert min(scores[::2]) > 0.8 and max(scores[1::2]) < 0.2


def _counted(text):
    """The word and repeat counts of a text, step by step."""
    import re
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_counts_match_a_plain_count(spark):
    texts = ["a b c a b c", "é ü\n\n é ü\né ü\n \né ü", "x" * 70000 + " # <b>|", "", None, "\n\n", "one", "a a a a a"]
    rows = fertility.measure(_texts(spark, *texts)).orderBy("doc_id").collect()
    assert [tuple(r[c] for c in fertility.COUNTS) for r in rows] == [_counted(t) for t in texts]


def test_noise_leaves_the_bands(spark):
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet")
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    judged = fertility.quality_rules(docs).where("not base_failed").join(labels, "doc_id")
    share = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.97 and share[0] < 0.1


def test_long_and_rare_texts_are_judged_by_their_own_language(spark):
    """Few texts of a language, or of its longest lengths, aren't measured against other languages."""
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet").join(labels, "doc_id", "left")
    rare = (F.col("quality") == 1) & (F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
    judged = fertility.quality_rules(docs.where((F.col("lang") != "es") | rare)).where("quality = 1 and not base_failed").toPandas()
    spanish, long = judged[judged.lang == "es"], judged[judged.n_tokens >= 4096]
    assert 20 < len(spanish) < 100 and spanish.kept.mean() > 0.95
    assert len(long) > 50 and long.kept.mean() > 0.95


def test_verdicts_change_smoothly_with_the_size_of_a_language(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    english = [r[0] for r in docs.where("lang = 'en'").select("doc_id").orderBy("doc_id").limit(110).collect()]
    kept = []
    for n in (90, 99, 101, 110):
        rows = docs.where((F.col("lang") != "en") | F.col("doc_id").isin(english[:n]))
        judged = fertility.quality_rules(rows).where("lang = 'en'").select("doc_id", "kept").collect()
        assert len(judged) == n
        kept.append(dict(map(tuple, judged)))
    for fewer, more in zip(kept, kept[1:]):
        assert sum(more[i] != verdict for i, verdict in fewer.items()) <= 1


def test_fertility_keeps_other_columns(spark):
    text = "Some plain words that make up a text of its own, number %d, and go on for a while. "
    rows = [(i, " ".join(text % (i * 100 + j) for j in range(5)), "en", "mine", i, None, "x") for i in range(5)]
    docs = spark.createDataFrame([*rows, (None, None, None, None, None, None, None), rows[0]],
                                 "doc_id bigint, text string, lang string, log string, octave int, document string, kept string")
    judged = fertility.quality_rules(docs)
    assert judged.columns[:5] == ["doc_id", "lang", "log", "octave", "document"] and judged.columns.count("kept") == 1
    got = sorted(((r["doc_id"], r["log"], r["octave"], r["document"]) for r in judged.collect()), key=str)
    assert got == sorted([*((i, "mine", i, None) for i in (0, 0, 1, 2, 3, 4)), (None, None, None, None)], key=str)
    assert {r["kept"] for r in judged.where("doc_id is null").collect()} == {False}
    assert fertility.quality_rules(docs.limit(0)).count() == 0
