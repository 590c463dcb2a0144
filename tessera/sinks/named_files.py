"""Text files whose names or sizes the data decides, on any storage that pyarrow reaches."""

from __future__ import annotations

import posixpath
import uuid
import zlib
from itertools import count, groupby
from operator import itemgetter
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tessera.common import stored

#: Lines written between two looks at the size of a file.
BATCH_LINES = 1000


def file_system(uri: str):
    """File system and path behind a folder that Spark names by path or URI."""
    from pyarrow import fs

    kind = urlparse(uri).scheme
    if kind in ("", "file"):
        return fs.LocalFileSystem(), urlparse(uri).path
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_named_files(lines: DataFrame, root: str, order_by: str) -> None:
    """Write one text file ``root/<path>`` for each distinct ``path`` of ``lines`` (path, text, ``order_by``).

    A file holds its rows' ``text``, one line each, in the order of ``order_by``. Rows stream through the
    task that writes their file, so a file may be larger than memory. It gets its name when it is
    complete, and a repeated task replaces it.
    """

    def write(batches):
        store, folder = file_system(root)
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        for path, own in groupby(rows, key=itemgetter(0)):
            target = posixpath.join(folder, path)
            parent = posixpath.dirname(target)
            part = posixpath.join(parent, f".{uuid.uuid4().hex}")
            store.create_dir(parent, recursive=True)
            with store.open_output_stream(part, buffer_size=1 << 20) as out:
                for _, text in own:
                    out.write((text + "\n").encode())
            store.move(part, target)
            yield pa.RecordBatch.from_pydict({"path": [path]})

    written = (lines.repartition("path").sortWithinPartitions("path", order_by).select("path", "text")
               .mapInArrow(write, "path string"))
    written.write.format("noop").mode("overwrite").save()


def write_split_files(lines: DataFrame, root: str, header: str, max_file_bytes: int, suffix: str = ".csv") -> DataFrame:
    """Write the only column of ``lines`` to gzip files that start with ``header``; file_name, rows, bytes of each.

    A task starts another file when its last one has reached ``max_file_bytes`` as compressed, so files pass
    the limit by less than ``BATCH_LINES`` lines. The files get their names, which a repeated task uses again,
    when the task has written all of them. No lines give no file.
    """

    def write(batches):
        store, folder = file_system(root)
        store.create_dir(folder, recursive=True)
        task, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        pieces = (b.column(0).slice(at, BATCH_LINES).to_pylist() for b in batches for at in range(0, b.num_rows, BATCH_LINES))
        files = []
        for number in count():
            piece = next(pieces, None)
            if piece is None:
                break
            rows = size = 0
            packer = zlib.compressobj(wbits=31)
            with store.open_output_stream(posixpath.join(folder, f".{attempt}-{number}")) as out:
                size += out.write(packer.compress(f"{header}\n".encode()))
                while piece is not None:
                    rows += len(piece)
                    size += out.write(packer.compress("".join(f"{line}\n" for line in piece).encode()))
                    size += out.write(packer.flush(zlib.Z_SYNC_FLUSH))
                    piece = next(pieces, None) if size < max_file_bytes else None
                size += out.write(packer.flush())
            files.append((f"part-{task:05d}-{number:05d}{suffix}.gz", rows, size))
        for number, (name, _, _) in enumerate(files):
            store.move(posixpath.join(folder, f".{attempt}-{number}"), posixpath.join(folder, name))
        if files:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*files)], ["file_name", "rows", "bytes"])

    return stored(lines.mapInArrow(write, "file_name string, rows bigint, bytes bigint"), "written-files")
