"""Zip archives already in storage, expanded into one row per member.

One step reads the archives' directories, a few kilobytes each; the members are then dealt to all tasks, however few
archives there are. A task reads its members in pieces, so neither an archive nor a member has to fit in memory.
"""

from __future__ import annotations

import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sinks.named_files import file_system

MEMBER_SCHEMA = "path string, member string, position bigint, bytes bigint, lines bigint, error string"
_COLUMNS = [field.split()[0] for field in MEMBER_SCHEMA.split(", ")]
#: Bytes of a member that are held at a time.
PIECE = 1 << 20


class _File:
    """An open file for ``zipfile``, which looks before the start of very small archives and expects an OSError there."""

    def __init__(self, file: pa.NativeFile):
        self.file = file

    def __getattr__(self, name: str):
        return getattr(self.file, name)

    def seek(self, offset: int, whence: int = 0) -> int:
        if whence == 2 and self.file.size() + offset < 0:
            raise OSError("before the start of the file")
        return self.file.seek(offset, whence)


def _rows(read: Callable[[zipfile.ZipFile, dict], Iterator[dict]]) -> Callable:
    """For rows with the path of an archive: what ``read`` finds in it, or one row with the error."""

    def run(batches):
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                try:
                    store, path = file_system(row["path"])
                    with store.open_input_file(path) as file, zipfile.ZipFile(_File(file)) as archive:
                        found += [row | new for new in read(archive, row)]
                except Exception as error:
                    found.append({"path": row["path"], "error": f"{type(error).__name__}: {error}"})
            yield pa.RecordBatch.from_arrays(
                [pa.array([r.get(c) for r in found], pa.int64() if c in ("position", "bytes", "lines") else pa.string())
                 for c in _COLUMNS], _COLUMNS)

    return run


def _directory(archive: zipfile.ZipFile, row: dict) -> Iterator[dict]:
    for position, info in enumerate(archive.infolist()):
        if not info.is_dir():
            yield {"member": info.filename, "position": position}


def _measure(archive: zipfile.ZipFile, row: dict) -> Iterator[dict]:
    size = lines = 0
    # A name may occur twice in an archive, so the position counts.
    with archive.open(archive.infolist()[row["position"]]) as member:
        while piece := member.read(PIECE):
            size, lines = size + len(piece), lines + piece.count(b"\n")
    yield {"bytes": size, "lines": lines}


def read_zip_members(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """One row per member of each readable archive: archive file name, member path,
    uncompressed bytes, newline-terminated lines, status 'ok'; an archive that is corrupt, be it in one
    member, gives one row with status 'error' and the message."""
    archives = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path")
    tasks = 4 * spark.sparkContext.defaultParallelism
    listed = archives.repartition(tasks, "path").mapInArrow(_rows(_directory), MEMBER_SCHEMA)
    measured = listed.where("error is null").repartition(tasks, "path", "position").mapInArrow(_rows(_measure), MEMBER_SCHEMA)
    failed = listed.where("error is not null")
    of_archive = Window.partitionBy("path")
    rows = measured.union(failed).withColumns({
        "failure": F.max("error").over(of_archive), "place": F.row_number().over(of_archive.orderBy("error", "position"))})
    kept = rows.where("failure is null or place = 1")
    ok = F.col("failure").isNull()
    return kept.select(F.element_at(F.split("path", "/"), -1).alias("archive"), *(F.when(ok, F.col(c)).alias(c)
                       for c in ("member", "bytes", "lines")), F.when(ok, "ok").otherwise("error").alias("status"),
                       F.col("failure").alias("error"))
