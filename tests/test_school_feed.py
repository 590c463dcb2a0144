"""School and city-feed jobs against reference SQL, plus document shape checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import feed, school
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (school.score_totals, school.SCORE_TOTALS_SQL),
    (school.missing_profile, school.MISSING_PROFILE_SQL),
    (school.dataset_overview, school.DATASET_OVERVIEW_SQL),
    (feed.flatten_weather_payload, feed.FLATTEN_WEATHER_PAYLOAD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, fn, sql, folder):
    d = data_dir(folder)
    assert_same(fn(spark, d), duck(d), sql)


def test_flat_root_documents_shape(spark, scratch):
    d = data_dir("sf0.01")
    docs = school.flat_root_documents(spark, d, output_path=scratch + "/docs")
    students = spark.read.parquet(d + "/students.parquet")
    assert docs.count() == students.count()
    assert docs.select("_id").distinct().count() == students.count()
    # no child array repeats an element
    dup = docs.filter(
        (F.size("contact_detail") != F.size(F.array_distinct("contact_detail")))
        | (F.size("classes") != F.size(F.array_distinct("classes"))))
    assert dup.count() == 0
    # a student with no phone rows gets null, never an array with an all-null element
    assert docs.filter(F.exists("contact_detail", lambda x: x.isNull())).count() == 0
    assert spark.read.json(scratch + "/docs").count() == students.count()


def test_flatten_feedback_json_matches_python(spark):
    import json
    d = data_dir("sf0.01")
    got = {(r.seq, r.path): r.value for r in feed.flatten_feedback_json(spark, d).collect()}
    rows = spark.read.parquet(d + "/city_feed.parquet").collect()
    want = {}

    def walk(seq, path, v):
        if isinstance(v, dict):
            for k, x in v.items():
                walk(seq, f"{path}_{k}" if path else k, x)
        elif isinstance(v, list):
            for i, x in enumerate(v):
                walk(seq, f"{path}_{i}" if path else str(i), x)
        else:
            want[(seq, path)] = None if v is None else (
                v if isinstance(v, str) else json.dumps(v))

    for r in rows:
        if r.event_type is None or r.event_type.strip(" ").lower() != "feedback" or r.payload is None:
            continue
        try:
            doc = json.loads(r.payload)
        except ValueError:
            continue
        if isinstance(doc, dict):
            walk(r.seq, "", doc)
    assert got == want
