"""File and catalog readers.

Each reader takes the caller's session and returns a lazy DataFrame; nothing is read
until an action runs, so filters and projections added later reach the scan.
Caller options always override the defaults.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sources.csv_records import read_quoted_csv
from tessera.sources.schemas import named_schema

log = logging.getLogger(__name__)

#: Options that change what a quote or a line end is. Files read with them are not split.
OWN_QUOTING = {"quote", "escape", "lineSep", "encoding", "charset", "comment", "mode", "multiLine"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _schema(spark: SparkSession, schema):
    if schema is None or isinstance(schema, StructType):
        return schema
    if isinstance(schema, str) and " " not in schema.strip():
        return named_schema(schema)
    return StructType.fromDDL(schema)


def read_csv(spark: SparkSession, path, header: bool = True, infer_schema: bool = True,
             schema=None, **options) -> DataFrame:
    """CSV scan. With a ``schema`` no inference pass runs (one scan instead of two)."""
    opts = {"header": str(header).lower(), "inferSchema": str(infer_schema and schema is None).lower()}
    opts.update({k: v for k, v in options.items()})
    reader = spark.read.options(**opts)
    s = _schema(spark, schema)
    if s is not None:
        reader = reader.schema(s)
    return reader.csv(path)


def read_tsv(spark: SparkSession, path, header: bool = True, infer_schema: bool = True,
             schema=None, **options) -> DataFrame:
    """Tab-separated scan with multi-line quoted fields and doubled-quote escapes.

    Whitespace outside quotes at the end of a field is dropped. With a ``schema``, large files are read by
    many tasks each (see ``csv_records``). Gzip files are read by their extension; they cannot be split.
    """
    if schema is not None and not OWN_QUOTING & set(options):
        return read_quoted_csv(spark, path, _schema(spark, schema), header, **{"sep": "\t", "ignoreTrailingWhiteSpace": "true", **options})
    opts = {
        "sep": "\t",
        "multiLine": "true",
        "quote": '"',
        "escape": '"',
        "ignoreTrailingWhiteSpace": "true",
    }
    opts.update(options)
    return read_csv(spark, path, header=header, infer_schema=infer_schema, schema=schema, **opts)


def read_parquet(spark: SparkSession, path) -> DataFrame:
    """Parquet scan."""
    return spark.read.parquet(path)


def read_json(spark: SparkSession, path, multiline: bool = False, schema=None,
              **options) -> DataFrame:
    """JSON lines, or whole-file JSON (one document or an array) with ``multiline``."""
    reader = spark.read.options(multiLine=str(multiline).lower(), **options)
    s = _schema(spark, schema)
    if s is not None:
        reader = reader.schema(s)
    return reader.json(path)


def read_text(spark: SparkSession, path) -> DataFrame:
    """One row per line, column ``value``."""
    return spark.read.text(path)


def read_with_schema(spark: SparkSession, path, schema, format_type: str = "parquet",
                     **options) -> DataFrame:
    """Scan under a given schema: a ``StructType``, a DDL string or a registered name.

    Names are matched case-insensitively and an unknown name raises ``KeyError``.
    No header option is implied; pass ``header=True`` for headed CSV.
    """
    return spark.read.schema(_schema(spark, schema)).format(format_type).options(**options).load(path)


def read_source(spark: SparkSession, source: str, select_exprs=None, limit: int | None = None,
                format_type: str = "parquet") -> DataFrame:
    """A name containing ``/`` is a file path, otherwise a catalog table.

    ``select_exprs`` are SQL expressions applied with ``selectExpr``; ``limit`` keeps
    any ``limit`` rows of the result.
    """
    df = spark.read.format(format_type).load(source) if "/" in source else spark.table(source)
    if select_exprs:
        df = df.selectExpr(*select_exprs)
    if limit is not None:
        df = df.limit(int(limit))
    return df


def relative_path(path: Column, root: str) -> Column:
    """What follows ``root`` in a file's path; Spark gives paths as URIs (file:/..., s3a://...)."""
    return F.regexp_extract(path, "^.*?" + _regex_escape(root.rstrip("/").lstrip("/") + "/") + "(.*)$", 1)


def source_path(root: str) -> Column:
    """For rows just read from files under ``root``: their file's path relative to it."""
    # The file's URI has odd characters as %XX; a plus sign stands for itself.
    return relative_path(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), root)


def read_file_tree(spark: SparkSession, root: str, extension: str | None = None,
                   mindepth: int = 1, maxdepth: int | None = None) -> DataFrame:
    """Files under a folder tree, one row each: ``path, relative_path, name, depth, size``.

    Depth counts folders from the root, files directly in it having depth 1. Only file
    metadata is read (the content column is pruned from the scan).
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if extension:
        reader = reader.option("pathGlobFilter", f"*.{extension.lstrip('.')}")
    files = reader.load(root).select("path", "length")
    rel = relative_path(F.col("path"), root)
    out = files.select(
        F.col("path"),
        rel.alias("relative_path"),
        F.element_at(F.split("path", "/"), -1).alias("name"),
        F.size(F.split(rel, "/")).alias("depth"),
        F.col("length").alias("size"),
    )
    out = out.filter(F.col("depth") >= mindepth)
    if maxdepth is not None:
        out = out.filter(F.col("depth") <= maxdepth)
    return out


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)


def read_csv_dataset(spark: SparkSession, root: str, tables: dict, **options) -> dict:
    """Related headed CSV exports under ``root``, each read under its declared schema.

    ``tables`` maps a name to ``(glob, schema)``. Headers are checked against the schema: one
    whose names or order differ fails the read instead of silently rebinding columns by position.
    Multi-line quoted text with doubled quotes is supported, and large files are read by many tasks
    each; timestamps may carry fractional seconds and are UTC. The schema of every loaded table is logged.
    """
    opts = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "dateFormat": "yyyy-MM-dd",
            "timeZone": "UTC"}
    opts.update(options)
    out = {}
    for name, (glob, schema) in tables.items():
        out[name] = read_quoted_csv(spark, f"{root.rstrip('/')}/{glob}", _schema(spark, schema), check_header=True, **opts)
        log.info("table %s: %s", name, out[name].schema.simpleString())
    return out
