"""Collecting CSV exports that lie at any depth of a folder tree and don't share one layout."""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.operators.aggregates import union_mismatched
from tessera.operators.columns import add_audit_columns, standardize_names
from tessera.sinks.files import write_parquet
from tessera.sources.files import read_csv, source_path
from tessera.sources.schemas import shop_schema


def read_csv_tree(spark: SparkSession, root: str, known: StructType, **options) -> DataFrame:
    """All ``*.csv`` files under ``root`` combined by tidied header name, with their ``source_folder``.

    Headers are stripped, lower-cased and get ``_`` for spaces; two that become one name raise. Columns have
    their type in ``known``, or text. One pass over the lines finds each file's header; files with equal headers
    are then read together. A column that a file lacks is null.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(root)
             .select(source_path(root).alias("file"), F.monotonically_increasing_id().alias("line"), "value",
                     F.col("_metadata.file_block_start").alias("start")))
    headers = (lines.filter("start = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
               .groupBy("header").agg(F.collect_list("file").alias("files")).orderBy("header").collect())
    types = {f.name: f.dataType for f in known.fields}
    tables = [spark.createDataFrame([], StructType([*known.fields, StructField("source_folder", StringType())]))]
    for header, files in headers:
        names = standardize_names(next(csv.reader([header])))
        if len(set(names)) < len(names):
            raise ValueError(f"header names of {files[0]} collide: {names}")
        schema = StructType([StructField(n, types.get(n, StringType())) for n in names])
        table = read_csv(spark, [f"{root.rstrip('/')}/{file}" for file in files], schema=schema, **options)
        tables.append(table.withColumn("source_folder", F.regexp_replace(source_path(root), "/?[^/]*$", "")))
    return reduce(union_mismatched, tables)


def customer_file_intake(spark: SparkSession, root: str, output_path: str, **csv_options) -> DataFrame:
    """Combine the customer exports under ``root``, stamp them and store them as Parquet by country."""
    options = {"multiLine": "true", "escape": '"', **csv_options}
    customers = add_audit_columns(read_csv_tree(spark, root, shop_schema("customers"), **options))
    write_parquet(customers, output_path, partition_by="country")
    return spark.read.schema(customers.schema).parquet(output_path).select(*customers.columns)
