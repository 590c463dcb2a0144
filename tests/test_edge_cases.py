"""Cases at the edges: rejected headers, names and keys, cut-off times, hot left joins, document values."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.common import scratch_path
from tessera.operators import joins
from tessera.plans import intake, school, shop
from tessera.sinks import tables
from tessera.sources import files
from tessera.sources.schemas import shop_schema
from tests.conftest import data_dir


def write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as out:
        out.write(text)


def test_csv_dataset_rejects_reordered_header_and_logs_schemas(spark, scratch, caplog):
    write(scratch, "good.csv", "id,name\n1,a\n")
    write(scratch, "bad.csv", "name,id\na,1\n")
    with caplog.at_level("INFO"):
        loaded = files.read_csv_dataset(spark, scratch, {n: (f"{n}.csv", "id int, name string") for n in ("good", "bad")})
    assert "table good: struct<id:int,name:string>" in caplog.text
    assert [tuple(r) for r in loaded["good"].collect()] == [(1, "a")]
    with pytest.raises(Exception, match="(?i)header"):
        loaded["bad"].collect()


def test_unknown_schema_name_raises(spark, scratch):
    with pytest.raises(KeyError):
        files.read_with_schema(spark, scratch, "no_such_schema")


def test_colliding_headers_raise(spark, scratch):
    write(f"{scratch}/in", "a.csv", "First Name,first_name\nx,y\n")
    with pytest.raises(ValueError, match="collide"):
        intake.read_csv_tree(spark, f"{scratch}/in", shop_schema("customers"))


def test_upsert_rejects_repeated_and_null_keys(spark):
    target = spark.createDataFrame([(1, "a")], "id int, v string")
    for keys in ([2, 2], [None]):
        source = spark.createDataFrame([(k, "b") for k in keys], "id int, v string")
        with pytest.raises(ValueError):
            tables.upsert_rows(target, source, "id", scratch_path(spark, "upsert")).collect()


def test_incremental_load_stops_at_the_cut_off(spark):
    orders = spark.read.parquet(data_dir("sf0.01") + "/shop_orders.parquet")
    cut = orders.agg(F.percentile_approx(F.unix_micros("updated_at"), 0.5)).first()[0]
    cut = spark.range(1).select(F.timestamp_micros(F.lit(cut))).first()[0]
    got = shop.incremental_load(spark, data_dir("sf0.01"), as_of=cut)
    want = orders.filter(F.col("updated_at") <= F.lit(cut)).groupBy("order_id").agg(F.max("updated_at"))
    assert sorted(map(tuple, got.select("order_id", "updated_at").collect())) == sorted(map(tuple, want.collect()))


def test_hot_left_join_equals_plain_join(spark):
    big = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 0), (3, 0), (None, 0)], "k int, v int")
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k int, w string")
    got = joins.skew_join(big, small, "k", "left", hot=[1], salt_buckets=4)
    assert sorted(map(str, got.collect())) == sorted(map(str, big.join(small, ["k"], "left").collect()))


def test_student_documents_by_value(spark, scratch):
    students = spark.read.parquet(data_dir("sf0.001") + "/students.parquet").limit(2).withColumn(
        "student_id", F.monotonically_increasing_id() % 7 + 1).filter("student_id <= 2")
    tables_in = {
        "students": students,
        "student_phones": spark.createDataFrame([(1, "mobile", "5", None)] * 2,
                                                "student_id bigint, type string, phone_number string, email string"),
        "student_addresses": spark.createDataFrame([], spark.read.parquet(
            data_dir("sf0.001") + "/student_addresses.parquet").schema),
        "classes": spark.createDataFrame([(7, 3, "B")], "class_id bigint, standard int, section string"),
        "marks": spark.createDataFrame([(1, 7, "art", 50), (1, 7, "art", 50), (1, 7, "music", 100), (1, 999, "art", None)],
                                       "student_id bigint, class_id bigint, subject string, marks_obtained int"),
    }
    for name, table in tables_in.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    found = {r["_id"]: r.student for r in school.nested_documents(spark, scratch).collect()}
    one = found[1]
    assert [tuple(c) for c in one.contact_detail] == [("mobile", "5", None)] and one.address is None
    results = [(c.standard, c.section, c.total_marks_obtained, str(c.percent), [tuple(p) for p in c.progress_report])
               for c in one.classes]
    assert results == [(None, None, None, "None", [("art", None)]),
                       (3, "B", 200, "66.67", [("art", 50), ("music", 100)])]
    assert found[2].contact_detail is None and found[2].classes is None
