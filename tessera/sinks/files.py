"""File writers. Every writer is one Spark write job; executors write their own files."""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.common import quote
from tessera.sinks.named_files import file_system, write_split_files


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Parquet, optionally in ``key=value`` partition folders."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    w.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = True, **options) -> None:
    """Headed CSV; caller options (quote, escape, compression, ...) pass through."""
    df.write.mode(mode).options(header=str(header).lower(), **options).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    """JSON lines, one object per row; null fields are omitted unless ``ignoreNullFields``
    is set to false."""
    df.write.mode(mode).options(**options).json(path)


def write_with_options(df: DataFrame, path: str, format_type: str, options=None) -> None:
    """Any format with caller options. No save mode is set, so an existing path is an error
    and is left unchanged."""
    df.write.format(format_type).options(**(options or {})).save(path)


def write_documents(df: DataFrame, path_or_collection: str, id_col: str | None = None,
                    format_type: str = "json", mode: str = "append", **options) -> None:
    """Append nested documents keyed by ``_id``.

    ``format_type='json'`` writes JSON lines files; a document-store connector on the
    classpath (for example ``mongodb``) is used the same way with its own options.
    """
    docs = df.withColumnRenamed(id_col, "_id") if id_col and id_col != "_id" else df
    w = docs.write.format(format_type).mode(mode).options(**options)
    if format_type == "json":
        w.save(path_or_collection)
    else:
        w.option("collection", path_or_collection).save()


def write_csv_split(df: DataFrame, path: str, max_file_bytes: int) -> DataFrame:
    """Headed gzip CSV files that roll over at a soft size limit; file_name, rows, bytes of each written file.

    Files are measured as they are written, so rows of any length keep to the limit (see ``write_split_files``).
    Times are written in UTC. An existing path is an error and is left unchanged.
    """
    store, folder = file_system(path)
    if store.get_file_info(folder).type.name != "NotFound":
        raise FileExistsError(path)
    header = io.StringIO()
    csv.writer(header, lineterminator="").writerow(df.columns)
    lines = df.select(F.to_csv(F.struct(*map(quote, df.columns)), {"timeZone": "UTC", "escape": '"'}).alias("line"))
    return write_split_files(lines, path, header.getvalue(), max_file_bytes)
