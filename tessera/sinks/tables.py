"""Table loading on plain files and the session catalog.

Parquet tables cannot be changed in place (no ``DELETE`` or ``MERGE``), so deletes,
upserts and incremental loads compute the new state as a DataFrame and write it to a
new location; they promise no transactions. Appends and partition overwrites use the
writer directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.common import quote
from tessera.sources.csv_records import read_quoted_csv


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS``, optionally rooted at a shared location."""
    loc = f" LOCATION {_sql_str(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{loc}")


def table_ref(name: str) -> str:
    return ".".join(quote(p) for p in name.split("."))


def create_table(spark: SparkSession, name: str, schema: StructType, mode: str = "create",
                 partition_by=None, properties: dict | None = None, comments: dict | None = None,
                 using: str = "parquet", location: str | None = None) -> None:
    """Create a catalog table with column comments, properties and partitioning.

    ``mode``: ``create`` fails if the table exists; ``if_absent`` leaves an existing table
    as it is; ``replace`` drops the earlier definition and rows first (file formats have
    no ``CREATE OR REPLACE``).
    """
    if mode not in ("create", "if_absent", "replace"):
        raise ValueError(f"unknown create mode {mode!r}")
    comments = comments or {}
    cols = ", ".join(
        f"{quote(f.name)} {f.dataType.simpleString()}"
        + (f" COMMENT {_sql_str(comments[f.name])}" if f.name in comments else "")
        for f in schema.fields)
    ref = table_ref(name)
    if mode == "replace":
        spark.sql(f"DROP TABLE IF EXISTS {ref}")
    ddl = f"CREATE TABLE {'IF NOT EXISTS ' if mode == 'if_absent' else ''}{ref} ({cols}) USING {using}"
    if partition_by:
        parts = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        ddl += " PARTITIONED BY (" + ", ".join(quote(p) for p in parts) + ")"
    if location:
        ddl += f" LOCATION {_sql_str(location)}"
    if properties:
        ddl += " TBLPROPERTIES (" + ", ".join(f"{_sql_str(k)} = {_sql_str(str(v))}"
                                              for k, v in properties.items()) + ")"
    spark.sql(ddl)


def insert_rows(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Append rows to a catalog table matching columns by name, never by position."""
    target = spark.table(table_ref(table)).columns
    missing = [c for c in target if c not in rows.columns]
    if missing:
        raise ValueError(f"rows lack table columns {missing}")
    rows.select(*[F.col(quote(c)) for c in target]).write.insertInto(table_ref(table))


def csv_to_table(spark: SparkSession, file_path: str, table_name: str, schema_str: str | StructType | None = None,
                 has_headers: bool = True, database_location: str | None = None,
                 format_type: str = "parquet", **csv_options) -> DataFrame:
    """Load a multi-line CSV file into a new managed table with many tasks, creating its database on demand.

    Without a schema every column is a string. ``has_headers=False`` reads the first
    line as data (columns ``_c0``...). An existing table makes the load fail.
    """
    if "." in table_name:
        create_database(spark, table_name.split(".")[0], database_location)
    if spark.catalog.tableExists(table_name):
        raise ValueError(f"table {table_name} already exists")
    schema = StructType.fromDDL(schema_str) if isinstance(schema_str, str) else schema_str
    rows = read_quoted_csv(spark, file_path, schema, has_headers, **csv_options)
    rows.write.format(format_type).mode("errorifexists").saveAsTable(table_name)
    return spark.table(table_ref(table_name))


def with_generated_columns(df: DataFrame, generated: dict) -> DataFrame:
    """Columns that always equal an expression of others.

    A supplied column is kept only where it equals the expression null-safely; any
    other value fails the query when it runs (so a write is rejected), with no extra
    pass over the data.
    """
    changes = {}
    for name, expr in generated.items():
        e = expr if isinstance(expr, Column) else F.expr(expr)
        if name in df.columns:
            supplied = F.col(quote(name))
            changes[name] = F.when(supplied.eqNullSafe(e), e).otherwise(
                F.raise_error(F.lit(f"generated column {name} does not match its expression")).cast(
                    df.schema[name].dataType))
        else:
            changes[name] = e
    return df.withColumns(changes)


def overwrite_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    Partitions absent from ``df`` are untouched; a partition that would become empty
    is not cleared, so use ``delete_rows`` for deletions.
    """
    parts = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


def delete_rows(df: DataFrame, condition: Column, output_path: str) -> DataFrame:
    """The table without rows matching ``condition``, written anew and read back.

    A null condition keeps the row.
    """
    df.filter(~F.coalesce(condition, F.lit(False))).write.mode("errorifexists").parquet(output_path)
    return df.sparkSession.read.parquet(output_path)


def upsert_rows(target: DataFrame, source: DataFrame, keys, output_path: str) -> DataFrame:
    """Source rows replace target rows with the same key and add new keys.

    Duplicate or null source keys fail the job before anything is written. The merged
    table is an anti join plus a union: one shuffle of each side by key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(quote(k)).isNull()
    bad = (source.groupBy(*[F.col(quote(k)) for k in keys])
           .agg(F.count(F.lit(1)).alias("__n"))
           .filter((F.col("__n") > 1) | null_key))
    if not bad.isEmpty():
        raise ValueError("upsert source has duplicate or null keys")
    merged = target.join(source.select(*keys), keys, "left_anti").unionByName(source.select(*target.columns))
    merged.write.mode("errorifexists").parquet(output_path)
    return target.sparkSession.read.parquet(output_path)
