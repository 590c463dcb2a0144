"""Flatten every JSON-lines file of a folder tree into one headed CSV per input file.

Spark flattens the lines into paths and values and builds each CSV line as text; the lines then
stream into files that mirror the tree. A file's header is the sorted union of its records'
paths. Lines that can't become a record are counted, and never stop the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.common import stored
from tessera.operators.documents import flatten_json_paths, is_json_object
from tessera.sinks.named_files import write_named_files
from tessera.sources.files import source_path


def csv_line(values: Column) -> Column:
    """An array of texts as one CSV line: nulls are left empty, and text stands in quotes where it must."""
    def field(value: Column) -> Column:
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(value.isNull(), "").when((value == "") | value.rlike('[",\r\n]'), quoted).otherwise(value)

    line = F.array_join(F.transform(values, field), ",")
    # Readers skip empty lines, so a lone missing value is written as empty text.
    return F.when((F.size(values) == 1) & (line == ""), '""').otherwise(line)


def json_tree_to_csv(spark: SparkSession, src: str, dest: str) -> DataFrame:
    """Write ``dest/<relative path>.csv`` per ``*.json`` file under ``src``; one status row per file.

    Returns ``file_path, records`` (lines read), ``columns`` (header width), ``status`` and ``bad_records``:
    lines that are no JSON object, or in which two values flatten to the same path. They have no CSV line;
    an empty object has one without values. The files are written when the function returns. Files
    without any content are not read.
    """
    # A tree may have very many small files, so they are opened once.
    lines = stored(
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").text(src)
        .select(source_path(src).alias("file_path"), F.monotonically_increasing_id().alias("line"), "value"), "lines")
    leaves = flatten_json_paths(lines.filter(is_json_object(F.col("value"))), ["file_path", "line"], "value",
                                keep_empty=True)
    records = leaves.groupBy("file_path", "line").agg(
        F.collect_list(F.when(F.col("path").isNotNull(), F.struct("path", "value"))).alias("leaves"))
    unique = F.size(F.array_distinct("leaves.path")) == F.size("leaves")
    records = stored(records.filter(unique).withColumn("record", F.map_from_entries("leaves")).drop("leaves"), "records")

    good = records.groupBy("file_path").agg(F.count(F.lit(1)).alias("good"))
    paths = records.select("file_path", F.explode(F.map_keys("record")).alias("path")).distinct()
    headers = paths.groupBy("file_path").agg(F.sort_array(F.collect_list("path")).alias("header"))
    files = stored(
        lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("records"))
        .join(good, "file_path", "left").join(headers, "file_path", "left")
        .select("file_path", "records", F.coalesce("good", F.lit(0)).alias("good"),
                F.coalesce("header", F.array().cast("array<string>")).alias("header")), "files")

    rows = records.join(files.select("file_path", "header"), "file_path").select(
        "file_path", "line", csv_line(F.transform("header", lambda path: F.col("record")[path])).alias("text"))
    text = rows.unionByName(files.select("file_path", F.lit(-1).alias("line"), csv_line(F.col("header")).alias("text")))
    write_named_files(text.select(F.regexp_replace("file_path", r"\.json$", ".csv").alias("path"), "line", "text"),
                      dest, "line")
    bad = F.col("records") - F.col("good")
    return files.select("file_path", "records", F.size("header").alias("columns"),
                        F.when(bad == 0, "ok").otherwise("error").alias("status"), bad.alias("bad_records"))
