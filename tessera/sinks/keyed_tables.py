"""Parquet tables with one row per key, into which small batches are merged without rewriting the rest.

Rows lie in folders by the hash of their key. A batch reads the folders that its keys fall into and replaces only those
in which a row changes. There are no transactions: one writer at a time, and readers should not run during a merge.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tessera.common import quote, stored
from tessera.operators.aggregates import latest_row
from tessera.sinks.tables import overwrite_partitions


@dataclass(frozen=True)
class KeyedTable:
    """A table under ``path``; it need not exist before its first batch.

    With a ``version`` column the greatest version of a key wins, in whatever order batches come; of equal versions, the
    greatest row. Without one, a batch replaces what was there. A bucket should hold a few gigabytes at most. Their number
    is fixed once rows are written.
    """

    path: str
    schema: StructType
    keys: tuple[str, ...]
    version: str | None = None
    buckets: int = 64

    @property
    def _bucket(self) -> str:
        return f"bucket_of_{self.buckets}"

    def _stored(self, spark: SparkSession) -> DataFrame:
        layout = StructType([*self.schema.fields, StructField(self._bucket, IntegerType())])
        spark.createDataFrame([], layout).write.mode("ignore").partitionBy(self._bucket).parquet(self.path)
        rows = spark.read.schema(layout).parquet(self.path)
        if len(rows.columns) > len(layout):
            raise ValueError(f"{self.path} was written with another number of buckets than {self.buckets}")
        return rows

    def rows(self, spark: SparkSession) -> DataFrame:
        """The present state."""
        return self._stored(spark).select(*map(quote, self.schema.names))

    def _latest(self, batch: DataFrame) -> DataFrame:
        if self.version:
            return latest_row(batch, list(self.keys), self.version)
        keys = [F.col(quote(k)) for k in self.keys]
        unknown = reduce(or_, (k.isNull() for k in keys))
        bad = batch.groupBy(*keys).agg(F.count("*").alias("rows_of_key")).where((F.col("rows_of_key") > 1) | unknown)
        if not bad.isEmpty():
            raise ValueError("the batch has duplicate or null keys")
        return batch

    def _up_to_date(self) -> Column:
        """Whether the row ``old`` makes the row ``new`` of the same key superfluous."""
        others = [c for c in self.schema.names if c not in self.keys]
        first = [self.version] if self.version else []
        old, new = (F.struct(F.lit(0), *(F.col(f"{side}.{quote(c)}") for c in [*first, *others])) for side in ("old", "new"))
        return old >= new if self.version else old.eqNullSafe(new)

    def upsert(self, batch: DataFrame) -> list[int]:
        """Merge ``batch`` and return the buckets that were rewritten: none if it brings nothing new.

        Without a version column, duplicate or null keys fail before anything is written.
        """
        key = F.pmod(F.xxhash64(*map(quote, self.keys)), F.lit(self.buckets)).cast("int")
        new = stored(self._latest(batch.select(*map(quote, self.schema.names))).withColumn(self._bucket, key), "batch")
        old = self._stored(batch.sparkSession).where(F.col(self._bucket).isin(self._buckets(new)))
        same_key = reduce(and_, (F.col(f"old.{quote(k)}").eqNullSafe(F.col(f"new.{quote(k)}"))
                                 for k in (self._bucket, *self.keys)))
        changes = stored(new.alias("new").join(old.alias("old"), same_key & self._up_to_date(), "left_anti"), "changes")
        changed = self._buckets(changes)
        if changed:
            others = old.where(F.col(self._bucket).isin(changed)).alias("old").join(changes.alias("new"), same_key, "left_anti")
            # Large buckets are split over several tasks and files, small ones share a task.
            merged = others.unionByName(changes).hint("rebalance", F.col(self._bucket))
            overwrite_partitions(merged, self.path, self._bucket)
        return changed

    def _buckets(self, rows: DataFrame) -> list[int]:
        return sorted(r[0] for r in rows.select(self._bucket).distinct().collect())
