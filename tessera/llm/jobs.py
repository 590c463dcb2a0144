"""Complete jobs over a folder of tables: each takes (spark, data_dir) and applies one operator to a whole table.

Jobs that learn keep a fifth of the documents, chosen by id, out of training, and mark them as ``held_out``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (decontamination, fertility, language_id, language_model, lexical_search, license_notices,
                         line_dedup, near_duplicates, packing, phrases, quality_classifier, token_counts, url_rules)
from tessera.llm.url_rules import ALLOW, BLOCK, Rule

#: Token count above which a document doesn't fit the context of the models to be trained.
CONTEXT_TOKENS = 2048
#: A document counts as good from this score on: dropping good text costs more than keeping bad.
GOOD_FROM = 0.3
#: Hosts and sections with a fixed decision.
SITE_RULES = [Rule("com/", ALLOW, True), Rule("example.com/en/", BLOCK, True), Rule("www.example.com/en/", ALLOW, True),
              Rule("net/es/", BLOCK, True), Rule("net/fr/", BLOCK, True)]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(remainder: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == remainder


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a Kneser-Ney model of the others, beside one by word counts."""
    docs = _table(spark, data_dir, "documents").select("doc_id", _fold(1).alias("held_out"), "text")
    return language_model.score(docs, language_model.train(docs.where("not held_out")))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that a benchmark item shares, and a digest of those items."""
    found = decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.token_counts(docs).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def check_fertility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict on every document from word counts and how a public vocabulary cuts it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return fertility.quality_rules(docs).select("doc_id", *counts, "n_tokens", *fertility.MEASURES, "script")


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality, learnt from the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", _fold(0).alias("held_out"), "text")
    model = quality_classifier.train(docs, _table(spark, data_dir, "labels").where(~_fold(0)))
    scored = quality_classifier.score(docs, model)
    return scored.select("doc_id", "held_out", F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from those with a known one."""
    docs = _table(spark, data_dir, "documents").select("doc_id", _fold(0).alias("held_out"), "lang", "text")
    found = language_id.identify(docs.drop("lang"), language_id.train(docs.where("not held_out")))
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, named by its smallest id, which is the one to keep."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def remove_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many documents of its source carry."""
    return line_dedup.drop_boilerplate(_table(spark, data_dir, "documents").select("doc_id", "source", "text"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences."""
    return packing.pack(_table(spark, data_dir, "documents"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL. ``rule`` names the fixed decision, if one applies."""
    judged = url_rules.judge(_table(spark, data_dir, "pages").select("page_id", "url"), [*SITE_RULES, *url_rules.UNWANTED])
    fixed = F.col("rule").isin([r.text for r in SITE_RULES])
    return judged.select("page_id", "host", "path", F.when(fixed, F.col("rule")).alias("rule"), "verdict",
                         F.when(~fixed, F.col("rule")).alias("pattern"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names, where, and how closely the best notice matches.

    Labels, places and their number with the prefix ``base`` or without a prefix come from licence names that stand
    unchanged; ``labels`` also holds those of misspelt names and of longer notices.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    exact = F.filter("notices", lambda m: (m["edits"] == 0) & m["notice"].isin([n.text for n in license_notices.NAMES]))
    starts = F.transform("named", lambda m: m["first_word"])

    def labels(matches: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    closeness = F.transform("notices", lambda m: 1 - m["edits"] / F.length(m["notice"]))
    return license_notices.find_notices(docs).withColumn("named", exact).select(
        "doc_id", "n_words", F.size("named").cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("named").alias("base_labels"), labels("notices").alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share the most telling words with each benchmark item."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
