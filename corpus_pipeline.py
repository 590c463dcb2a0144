"""From raw documents to packed training sequences.

Each stage works on what the one before it kept, which is written as Parquet in between, so a stage can be run again
by itself and a lost executor costs no more than a part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.common import stored
from tessera.llm import decontamination, language_id, line_dedup, near_duplicates, packing
from tessera.llm.selection import where_id

#: A long text whose best language has a lower score than this is in none of them. Short texts say less about their language,
#: so less is asked of them: half as much at this number of characters.
LEAST_SCORE, HALF_CHARS = 0.4, 200


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and texts that are in no language the corpus is labelled with."""
    found = language_id.identify(docs, language_id.train(docs))
    asked = LEAST_SCORE * F.length("text") / (F.length("text") + HALF_CHARS)
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("lang_score") >= asked)
    return found.where(known).select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take the lines that many documents of a source share out of the texts; drop texts that held nothing else."""
    left = line_dedup.drop_boilerplate(docs).where("n_lines_dropped = 0 or text != ''")
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of rows with the same id and text.

    Documents without an id get one from their text. It is so high that documents with an id of their own are preferred.
    """
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", made))
    kept = stored(near_duplicates.near_duplicates(docs).where("kept").groupBy("doc_id").count(), "kept-ids")
    once, often = (where_id(docs, kept.where(rows).select("doc_id"), "doc_id") for rows in ("count = 1", "count > 1"))
    return once.union(often.dropDuplicates(["doc_id", "text"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    # Documents may share an id, so a row is known by its text too.
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    leaks = decontamination.contaminated(rows, benchmark, id_col="_row").where("contaminated").select("_row")
    return where_id(rows, leaks, "_row", present=False).drop("_row")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("boilerplate lines", drop_boilerplate_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
