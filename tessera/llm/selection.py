"""Selecting documents by a list of ids without moving their texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.common import scratch_path
from tessera.llm.tables import HashTable, by_shard, shard_of, write_shard
from tessera.llm.words import mix
from tessera.llm.workers import tidy


class IdList:
    """A list of ids in sorted arrays on shared storage, in which any task can look ids up."""

    def __init__(self, ids: DataFrame, shards: int):
        """Write ``ids`` (one bigint column); nulls are left out."""
        self.folder, self.shards = scratch_path(ids.sparkSession, "ids"), shards
        folder = self.folder

        def add_shard(batches):
            for batch in batches:
                keys = mix(batch.column(0).to_numpy().view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(shard_of(keys, shards)), pa.array(keys.view(np.int64))],
                                                 ["shard", "key"])

        def write(batches):
            for shard, part in by_shard(batches):
                write_shard(folder, shard, np.unique(part["key"].to_numpy().view(np.uint64)))
                yield pa.RecordBatch.from_pydict({"shard": [shard]})

        ids.dropna().mapInArrow(tidy(add_shard), "shard int, key bigint").repartitionById(shards, "shard").mapInArrow(
            tidy(write), "shard bigint").collect()

    def has(self, ids: np.ndarray) -> np.ndarray:
        """Which of the ids are listed."""
        keys = mix(ids.astype(np.int64).view(np.uint64))
        order = np.argsort(keys)
        found = np.zeros(len(keys), bool)
        found[order] = HashTable.open(self.folder, self.shards, {}).find(keys[order])[0]
        return found


def where_id(rows: DataFrame, ids: DataFrame, id_col: str, present: bool = True) -> DataFrame:
    """Rows whose id is among ``ids`` (one bigint column), or those whose id isn't.

    A join would shuffle whole documents as soon as the list is too long to broadcast. Here the list is
    written as sorted arrays on shared storage, and every task looks the ids of its own rows up. A row
    without an id is in no list.
    """
    known_ids = IdList(ids, max(8, rows.rdd.getNumPartitions()))

    @F.pandas_udf("boolean")
    def listed(values: pd.Series) -> pd.Series:
        return pd.Series(known_ids.has(values.to_numpy()))

    known = F.col(id_col).isNotNull()
    hit = known & listed(F.coalesce(F.col(id_col).cast("bigint"), F.lit(0)))
    return rows.where(hit if present else ~hit)
