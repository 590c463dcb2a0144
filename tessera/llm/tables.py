"""Sorted hash arrays on shared storage that workers memory-map.

A table maps 64-bit keys to fixed-size values. It is cut into shards by the leading bits of
the key; a shard is one raw file of sorted keys and one raw file per value column. Tasks write
shards (a retried task writes the same file again and moves it into place, so a lost executor
leaves no half-written shard), and any worker can look keys up without holding the table in
memory. On a folder that is mounted everywhere the files are mapped in place; from an object
store each worker first copies the shards it meets to its own temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tessera.llm.workers import cache
from tessera.sinks.named_files import file_system

KEY = "key"
_opened: dict[tuple, "HashTable"] = cache()


def write_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write one raw array; a reader sees the whole file or none."""
    store, root = file_system(folder)
    store.create_dir(root, recursive=True)
    part = f"{root}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values))
    store.move(part, f"{root}/{name}")


def map_array(folder: str, name: str, dtype) -> np.ndarray:
    """Memory-map one raw array read-only. A shard without keys has no file: an empty array."""
    from pyarrow.fs import FileType

    store, root = file_system(folder)
    path = f"{root}/{name}"
    if store.get_file_info(path).type == FileType.NotFound:
        return np.zeros(0, dtype)
    if urlparse(folder).scheme not in ("", "file"):
        from pyarrow import fs

        path = os.path.join(tempfile.mkdtemp(prefix="tessera-map-"), name)
        fs.copy_files(f"{root}/{name}", path, source_filesystem=store)
    if not os.path.getsize(path):
        return np.zeros(0, dtype)
    return np.memmap(path, dtype, "r")


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each key: equal ranges of the leading 32 bits, so key order is shard order."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)


def write_shard(folder: str, shard: int, keys: np.ndarray, **values: np.ndarray) -> None:
    """Write a shard; ``keys`` are sorted and distinct."""
    for name, column in values.items():
        write_array(folder, f"{shard}.{name}", column)
    write_array(folder, f"{shard}.{KEY}", keys.astype(np.uint64))


def by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """The rows that a task received, one table for each value of their column ``shard``."""
    held = list(batches)
    if held:
        table = pa.Table.from_batches(held)
        for shard in pc.unique(table["shard"]).to_pylist():
            yield shard, table.filter(pc.equal(table["shard"], shard))


class HashTable:
    """Read side of a table: looks up many keys at once."""

    def __init__(self, folder: str, shards: int, columns: dict[str, str]):
        self.folder, self.shards, self.columns = folder, shards, columns
        self.parts: dict[int, tuple[np.ndarray, dict[str, np.ndarray]]] = {}

    @classmethod
    def open(cls, folder: str, shards: int, columns: dict[str, str]) -> "HashTable":
        """The table, kept open for later tasks of the same worker."""
        key = (folder, shards)
        if key not in _opened:
            _opened[key] = cls(folder, shards, columns)
        return _opened[key]

    def _part(self, shard: int):
        if shard not in self.parts:
            self.parts[shard] = (map_array(self.folder, f"{shard}.{KEY}", np.uint64),
                                 {n: map_array(self.folder, f"{shard}.{n}", t) for n, t in self.columns.items()})
        return self.parts[shard]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """For sorted keys: which are in the table, and their values (0 where absent)."""
        found = np.zeros(len(keys), bool)
        values = {n: np.zeros(len(keys), t) for n, t in self.columns.items()}
        if not len(keys):
            return found, values
        shard = shard_of(keys, self.shards)
        cuts = np.searchsorted(shard, np.arange(shard[0], shard[-1] + 2))
        for part, lo, hi in zip(range(int(shard[0]), int(shard[-1]) + 1), cuts[:-1], cuts[1:]):
            if lo == hi:
                continue
            there, columns = self._part(part)
            if not len(there):
                continue
            at = np.minimum(np.searchsorted(there, keys[lo:hi]), len(there) - 1)
            hit = there[at] == keys[lo:hi]
            found[lo:hi] = hit
            for name, column in columns.items():
                values[name][lo:hi] = np.where(hit, column[at], 0)
        return found, values


def totals(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their weights."""
    if not len(keys):
        return keys, weights
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(weights[order], first)
