"""Operators on small hand-built rows, including nulls, padding and repeats."""

from __future__ import annotations

import math
import warnings

import pytest
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.operators import aggregates as agg
from tessera.operators import cleaning, columns, profiling, quality


@pytest.fixture()
def status_rows(spark):
    return spark.createDataFrame(
        [(1, "Alice", "active"), (2, "Bob", "inactive"), (2, "Bob", "inactive"), (3, None, "active"),
         (4, "Dana", "ACTIVE")], "id int, name string, status string")


def test_dedup_drop_fill(status_rows):
    assert cleaning.remove_duplicates(status_rows).count() == 4
    assert cleaning.remove_duplicates(status_rows, ["id"]).select("id").distinct().count() == 4
    assert cleaning.drop_nulls(status_rows).filter(F.col("name").isNull()).count() == 0
    assert cleaning.drop_nulls(status_rows).count() == 4
    filled = cleaning.fill_nulls(status_rows, "unknown", ["name"])
    assert filled.count() == 5 and filled.filter("name = 'unknown'").count() == 1
    with pytest.raises(ValueError):
        cleaning.remove_duplicates(status_rows, [])


def test_overview_and_missing(spark, status_rows):
    o = quality.dataset_overview(status_rows).first()
    assert (o.rows, o.columns, o.duplicate_rows, o.missing_columns) == (5, 3, 1, ["name"])
    m = {r.column_name: (r.missing_count, r.missing_pct) for r in quality.missing_profile(status_rows).collect()}
    assert m["name"] == (1, 20.0) and m["id"] == (0, 0.0)
    empty = spark.createDataFrame([], "id int, name string")
    e = quality.dataset_overview(empty).first()
    assert (e.rows, e.columns, e.duplicate_rows) == (0, 2, 0)
    assert all(r.missing_pct == 0.0 for r in quality.missing_profile(empty).collect())


def test_nan_counts_only_on_floating_columns(spark):
    df = spark.createDataFrame([(float("nan"), "NaN"), (1.0, None)], "x double, s string")
    m = {r.column_name: r.missing_count for r in quality.missing_profile(df).collect()}
    assert m == {"x": 1, "s": 1}


def test_clean_data_trims_lowers_then_dedups(spark):
    df = spark.createDataFrame([("  John ", "SALES", "555-123-4567"), ("John", "sales", "555-123-4567"),
                                ("Jane", "HR", "(555) 987 6543")], "name string, role string, phone string")
    out = cleaning.clean_data(df, ["name"], ["role"])
    assert out.count() == 2
    assert {r.name for r in out.collect()} == {"John", "Jane"}
    tabbed = spark.createDataFrame([("\tJo ",)], "name string")
    assert cleaning.clean_data(tabbed, ["name"], []).first().name == "\tJo"


def test_text_functions(spark):
    rows = [("  a\t\tb \n c  ",), ("x y",), (None,), ("Don't café!",)]
    df = spark.createDataFrame(rows, "t string").select(
        text.collapse_whitespace("t").alias("c"), text.normalize_text("t").alias("n"))
    got = [tuple(r) for r in df.collect()]
    assert got == [("a b c", "a b c"), ("x y", "xy"), (None, None), ("Don't café!", "dont caf")]
    phones = spark.createDataFrame([("555-0123",), ("(555) 123-4567",), ("15551234567",),
                                    ("55512345675551234567",), ("n/a",)], "p string")
    std = [r[0] for r in phones.select(text.phone_std("p")).collect()]
    assert std == ["5550123", "(555) 123-4567", "(155) 512-34567", "(555) 123-4567(555) 123-4567", ""]
    years = spark.createDataFrame([("Lamp (2021)",), ("Desk (2024 model)",), ("x (99999999999999999999)",),
                                   ("a (12) b (13)",)], "n string")
    assert [r[0] for r in years.select(text.year_in_parens("n")).collect()] == [2021, None, None, 12]


def test_rename_cascades_and_select_safe_warns(spark):
    df = spark.createDataFrame([(1, "a", "b")], "id int, customer_segment string, email string")
    out = columns.rename_columns(df, [("customer_segment", "segment"), ("segment", "tier"), ("nope", "x")])
    assert out.columns == ["id", "tier", "email"]
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        sel = columns.select_columns_safe(df, ["email", "ID", "id"])
    assert sel.columns == ["email", "id"] and "ID" in str(caught[0].message)


def test_flatten_structs_and_collisions(spark):
    df = spark.createDataFrame([((1.0, 2.0), "x")], "location struct<lat:double,lon:double>, name string")
    assert columns.flatten_structs(df).columns == ["location_lat", "location_lon", "name"]
    clash = spark.createDataFrame([((1,), 2)], "a struct<b:int>, a_b int")
    with pytest.raises(ValueError):
        columns.flatten_structs(clash)


def test_band_values_boundaries(spark):
    df = spark.createDataFrame([(29,), (30,), (49,), (50,), (None,)], "age int")
    out = [r.g for r in cleaning.band_values(df, "age", [30, 50], ["Young", "Middle", "Senior"], "g").collect()]
    assert out == ["Young", "Middle", "Middle", "Senior", None]


def test_score_distribution_matches_hand_worked_scores(spark):
    df = spark.createDataFrame([(1, s, i) for i, s in enumerate([4, 10, 6, 20])], "g int, score int, k int")
    r = agg.score_distribution(df, "score", ["g"]).first()
    assert (r["mean"], r.pct_above) == (10, 25) and r.stddev_pop == pytest.approx(math.sqrt(38))
    rm = agg.replace_min_with_mean(df, "score", "k", ["g"]).first()
    assert (rm.replaced_k, rm.range_after) == (0, 14)


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1, v) for v in [1.0, 2.0, 3.0, 10.0]] + [(2, 5.0)], "g int, v double")
    q = {r.g: (r.q0, r.q1, r.q2) for r in agg.exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"]).collect()}
    assert q[1] == (1.75, 2.5, 4.75) and q[2] == (5.0, 5.0, 5.0)


def test_quality_report_thresholds(spark):
    rows = [(i, None if i < 5 else f"e{i}") for i in range(100)]
    df = spark.createDataFrame(rows, "id int, email string")
    rep = {(r.check, r.column_name): r for r in quality.quality_report(
        df, {"required_columns": ["email", "missing_col"], "unique_columns": ["id", "email"]}).collect()}
    assert rep[("completeness", "email")].status == "PASS" and rep[("completeness", "email")].rate == 95.0
    assert rep[("completeness", "missing_col")].status == "FAIL"
    assert rep[("uniqueness", "email")].duplicate_count == 4
    assert rep[("overall", None)].status == "FAIL"
    empty = spark.createDataFrame([], "id int")
    erep = {r.check: r.status for r in quality.quality_report(empty, {"unique_columns": ["id"]}).collect()}
    assert erep == {"uniqueness": "FAIL", "overall": "FAIL"}


def test_latest_non_null_and_rows_at_max(spark):
    df = spark.createDataFrame([(1, 1, "a", None), (1, 2, None, 5), (1, 3, None, None), (2, 1, None, None)],
                               "k int, t int, s string, v int")
    got = {r.k: (r.s, r.v, r.t) for r in agg.latest_non_null(df, ["k"], "t").collect()}
    assert got == {1: ("a", 5, 3), 2: (None, None, 1)}
    lines = spark.createDataFrame([(1, 5), (1, 5), (1, 3), (2, 7)], "o int, v int")
    assert agg.rows_at_max(lines, "v", ["o"]).count() == 3


def test_infer_types_guards_patterns(spark):
    df = spark.createDataFrame([("1", "2020", "007", "true", "2024-01-02", "1.5")],
                               "a string, b string, c string, d string, e string, f string")
    got = {r.column_name: r.inferred_type for r in quality.infer_column_types(df).collect()}
    assert got == {"a": "bigint", "b": "bigint", "c": "double", "d": "boolean", "e": "date", "f": "double"}


def test_approximate_profiles_respect_rank_bound(spark):
    from tests.conftest import data_dir
    from tessera.plans import shop
    d = data_dir("sf0.01")
    items = spark.read.parquet(d + "/order_items.parquet")
    approx = {r.column_name: r for r in shop.approx_summary(spark, d).collect()}
    prof = {r.column_name: r for r in shop.approx_profile_columns(spark, d).collect()}
    for col in ["quantity", "unit_price"]:
        vals = sorted(float(r[0]) for r in items.select(col).dropna().collect())
        n = len(vals)
        for p, got in [(0.25, approx[col].q25), (0.5, approx[col].q50), (0.75, approx[col].q75),
                       (0.5, prof[col].median), (0.99, prof[col].q99)]:
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n
        exact = len(set(vals))
        assert abs(prof[col].unique - exact) <= 0.05 * exact


def test_profile_exact_matches_python(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 2.0, 3.0, 10.0, None]], "x double")
    r = profiling.profile_columns(df, ["x"]).first()
    assert (r["count"], r.missing, r.unique, r["mode"], r.median) == (5, 1, 4, 2.0, 2.0)
    assert r.q25 == 2.0 and r.q75 == 3.0 and r.iqr == 1.0 and r.mad == 1.0


def test_cast_columns_reads_times_without_a_zone_in_utc(spark):
    from tessera.operators.columns import cast_columns
    texts = ["2024-03-10 02:30:00", "2024-03-10", "2024-03-10T02:30:00+02:00", " 2024-03-10 02:30:00.5 ", "soon", None]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = cast_columns(spark.createDataFrame([(t,) for t in texts], "at string"), {"at": "timestamp"})
        micros = [r[0] for r in rows.selectExpr("unix_micros(at)").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    midnight = 1_710_028_800_000_000
    assert micros == [midnight + 9_000_000_000, midnight, midnight + 1_800_000_000, midnight + 9_000_500_000, None, None]


def test_running_count_over_buckets(spark):
    from pyspark.sql import functions as F

    from tessera.operators.aggregates import running_count
    rows = spark.range(100).select("id", (F.col("id") % 2).alias("k"), F.floor(F.col("id") / 9).alias("part"))
    out = running_count(rows, "n", F.col("id") % 3 == 0, ["k"], "part", ["id"]).collect()
    assert len(out) == 100
    assert all(r["n"] == sum(i % 3 == 0 for i in range(r["k"], r["id"] + 1, 2)) for r in out)
