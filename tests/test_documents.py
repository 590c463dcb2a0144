"""Flattening JSON documents of any depth."""

from __future__ import annotations

from tessera.operators.documents import flatten_json_paths


def _flat(spark, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, doc string")
    return {(r["id"], r["path"]): r["value"] for r in flatten_json_paths(rows, ["id"], "doc").collect()}


def test_values_stay_as_written(spark):
    text = '{"a":1.10,"b":[1e5,-0.0,true,null],"c":{"d":"7.50 \\"x\\" 3","e":{}},"f":12345678901234567890123}'
    assert _flat(spark, text, "[1]", "5", "{bad", None) == {
        (0, "a"): "1.10", (0, "b_0"): "1e5", (0, "b_1"): "-0.0", (0, "b_2"): "true", (0, "b_3"): None,
        (0, "c_d"): '7.50 "x" 3', (0, "f"): "12345678901234567890123", (1, "0"): "1"}


def test_deep_documents(spark):
    deep = '{"k":' * 12 + "1.0" + "}" * 12
    assert _flat(spark, deep, '{"x":"[[[["}') == {(0, "_".join("k" * 12)): "1.0", (1, "x"): "[[[["}


def test_the_plan_does_not_grow_with_depth(spark):
    texts = ['{"k":' * 300 + '[[], {"": 1, "a\\u00e9\\"b\\\\": [ ]}, "\\ud800"]' + "}" * 300, '{"a":1}']
    path = "_".join("k" * 300)
    assert _flat(spark, *texts) == {(0, f"{path}_1_"): "1", (0, f"{path}_2"): "\ufffd", (1, "a"): "1"}


def test_documents_are_read_once(spark, scratch):
    spark.createDataFrame([(1, '{"a":{"b":[1,2]}}')], "id int, doc string").write.parquet(scratch + "/docs")
    flat = flatten_json_paths(spark.read.parquet(scratch + "/docs"), ["id"], "doc")
    assert flat._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
