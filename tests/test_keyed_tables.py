"""Batches merged into tables by key."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.sinks.keyed_tables import KeyedTable

SCHEMA = "id bigint, at int, `the.text` string"


def _files(path):
    return {os.path.join(folder, f) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def _table(spark, path, version=None, buckets=16):
    return KeyedTable(path, spark.createDataFrame([], SCHEMA).schema, ("id",), version, buckets)


def test_a_batch_rewrites_only_its_buckets(spark, scratch):
    table = _table(spark, scratch + "/state")
    first = spark.range(1000).select("id", F.lit(1).alias("at"), F.lit("first").alias("the.text"))
    assert table.upsert(first) == list(range(16))
    before = _files(table.path)
    batch = spark.createDataFrame([(7, 2, "new"), (5000, 2, None)], SCHEMA)
    changed = table.upsert(batch)
    assert 1 <= len(changed) <= 2
    gone = before - _files(table.path)
    assert {int(f.split("bucket_of_16=")[1].split("/")[0]) for f in gone} == set(changed)
    rows = {r[0]: tuple(r) for r in table.rows(spark).collect()}
    assert len(rows) == table.rows(spark).count() == 1001
    assert rows[7] == (7, 2, "new") and rows[5000] == (5000, 2, None) and rows[8] == (8, 1, "first")
    now = _files(table.path)
    assert table.upsert(batch) == [] and _files(table.path) == now


def test_versions_win_in_any_order(spark, scratch):
    batches = [[(1, 1, "a"), (2, 5, "b"), (None, 1, "n")], [(1, 3, "c"), (1, 2, "d"), (2, 4, "e")], [(1, 3, "z"), (3, None, "f")], []]
    for i, order in enumerate((batches, batches[::-1])):
        table = _table(spark, f"{scratch}/{i}", "at")
        for batch in order:
            table.upsert(spark.createDataFrame(batch, SCHEMA))
        assert {tuple(r) for r in table.rows(spark).collect()} == {(1, 3, "z"), (2, 5, "b"), (None, 1, "n"), (3, None, "f")}


def test_bad_batches_change_nothing(spark, scratch):
    table = _table(spark, scratch + "/state")
    assert table.rows(spark).count() == 0
    table.upsert(spark.createDataFrame([(1, 1, "a")], SCHEMA))
    for bad in ([(1, 1, "x"), (1, 1, "x")], [(None, 1, "x")]):
        with pytest.raises(ValueError):
            table.upsert(spark.createDataFrame(bad, SCHEMA))
    assert [tuple(r) for r in table.rows(spark).collect()] == [(1, 1, "a")]
    with pytest.raises(ValueError):
        _table(spark, table.path, buckets=8).rows(spark)
