"""Data quality checks returned as DataFrames, each computed in a fixed number of passes.

A report over C columns is one aggregation (one scan), not one job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from tessera.common import quote
from tessera.operators.cleaning import missing


def missing_profile(df: DataFrame, nan_is_missing: bool = True) -> DataFrame:
    """Per column: rows where the value is missing, and that as a percent of all rows.

    Missing is null, or NaN on float and double columns when ``nan_is_missing``. An empty
    table gives 0 percent. One aggregation for all columns.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(missing(df, c, nan_is_missing)).alias(f"m{i}") for i, c in enumerate(df.columns)]
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing_count"))
                     for i, c in enumerate(df.columns)])
    return df.agg(*aggs).select("__rows", F.inline(rows)).select(
        "column_name", "missing_count",
        F.when(F.col("__rows") == 0, F.lit(0.0))
        .otherwise(F.lit(100.0) * F.col("missing_count") / F.col("__rows")).alias("missing_pct"))


def dataset_overview(df: DataFrame) -> DataFrame:
    """One row: rows, columns, duplicate rows, schema and the columns holding nulls.

    Duplicates are rows minus distinct rows (nulls equal nulls). Distinct rows come from
    one grouping over all columns (map-side combined); the null checks ride on the
    grouped rows, since a column has a null exactly when some group has one.
    """
    cols = df.columns
    schema_lit = F.array(*[F.struct(F.lit(f.name).alias("name"),
                                    F.lit(f.dataType.simpleString()).alias("type"))
                           for f in df.schema.fields])
    if not cols:
        raise ValueError("dataset_overview needs at least one column")
    grouped = df.groupBy(*[F.col(quote(c)) for c in cols]).agg(F.count(F.lit(1)).alias("__n"))
    aggs = [F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("__distinct")]
    aggs += [F.max(F.col(quote(c)).isNull().cast("int")).alias(f"__null{i}") for i, c in enumerate(cols)]
    missing_cols = F.filter(
        F.array(*[F.when(F.col(f"__null{i}") == 1, F.lit(c)) for i, c in enumerate(cols)]),
        lambda x: x.isNotNull())
    return grouped.agg(*aggs).select(
        "rows", F.lit(len(cols)).alias("columns"),
        (F.col("rows") - F.col("__distinct")).alias("duplicate_rows"),
        schema_lit.alias("schema"), missing_cols.alias("missing_columns"))


def _rate(num, den):
    return F.when(den > 0, F.lit(100.0) * num / den).otherwise(F.lit(0.0))


def quality_report(df: DataFrame, validation_rules: dict, completeness_threshold: float = 95.0,
                   uniqueness_threshold: float = 99.0, skip_absent: bool = False) -> DataFrame:
    """Completeness and uniqueness checks plus an overall verdict, from one scan.

    Rules: ``required_columns`` (completeness: rate = non-null percent, PASS at the
    threshold) and ``unique_columns`` (uniqueness: distinct values as stored, null
    counting as one value; rate = distinct percent). An empty table rates 0 and fails.
    A rule on an absent column gives a FAIL row with null figures unless ``skip_absent``.
    Output: ``check, column_name, rate, null_count, duplicate_count, status``; the last
    row is ``overall``, PASS only if every other row passes.
    """
    required = list(validation_rules.get("required_columns", []))
    unique = list(validation_rules.get("unique_columns", []))
    present = set(df.columns)
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(required):
        if c in present:
            aggs.append(F.count_if(F.col(quote(c)).isNull()).alias(f"r{i}"))
    for i, c in enumerate(unique):
        if c in present:
            x = F.col(quote(c))
            aggs.append((F.count_distinct(x) + F.max(x.isNull().cast("int"))).alias(f"u{i}"))
    n = F.col("__n")
    rows = []
    for i, c in enumerate(required):
        if c in present:
            nulls = F.col(f"r{i}")
            rate = _rate(n - nulls, n)
            rows.append(F.struct(F.lit("completeness").alias("check"), F.lit(c).alias("column_name"),
                                 rate.alias("rate"), nulls.cast("bigint").alias("null_count"),
                                 F.lit(None).cast("bigint").alias("duplicate_count"),
                                 F.when((n > 0) & (rate >= completeness_threshold), "PASS")
                                 .otherwise("FAIL").alias("status")))
        elif not skip_absent:
            rows.append(_absent_row("completeness", c))
    for i, c in enumerate(unique):
        if c in present:
            distinct = F.coalesce(F.col(f"u{i}"), F.lit(0))
            rate = _rate(distinct, n)
            rows.append(F.struct(F.lit("uniqueness").alias("check"), F.lit(c).alias("column_name"),
                                 rate.alias("rate"), F.lit(None).cast("bigint").alias("null_count"),
                                 (n - distinct).cast("bigint").alias("duplicate_count"),
                                 F.when((n > 0) & (rate >= uniqueness_threshold), "PASS")
                                 .otherwise("FAIL").alias("status")))
        elif not skip_absent:
            rows.append(_absent_row("uniqueness", c))
    if not rows:
        return df.sparkSession.createDataFrame(
            [("overall", None, None, None, None, "PASS")],
            "check string, column_name string, rate double, null_count bigint, duplicate_count bigint, "
            "status string")
    checks = F.array(*rows)
    overall = F.struct(
        F.lit("overall").alias("check"), F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("double").alias("rate"), F.lit(None).cast("bigint").alias("null_count"),
        F.lit(None).cast("bigint").alias("duplicate_count"),
        F.when(F.exists(checks, lambda r: r["status"] != F.lit("PASS")), F.lit("FAIL"))
        .otherwise(F.lit("PASS")).alias("status"))
    # One aggregation produces every figure; the verdict is derived from the same row.
    return df.agg(*aggs).select(F.inline(F.concat(checks, F.array(overall))))


def _absent_row(check: str, column: str):
    return F.struct(F.lit(check).alias("check"), F.lit(column).alias("column_name"),
                    F.lit(None).cast("double").alias("rate"),
                    F.lit(None).cast("bigint").alias("null_count"),
                    F.lit(None).cast("bigint").alias("duplicate_count"),
                    F.lit("FAIL").alias("status"))


def validate_completeness(df: DataFrame, required_columns, threshold: float = 95.0) -> DataFrame:
    """Completeness rows only (see ``quality_report``)."""
    rep = quality_report(df, {"required_columns": required_columns}, completeness_threshold=threshold)
    return rep.filter(F.col("check") == "completeness")


def validate_uniqueness(df: DataFrame, unique_columns, threshold: float = 99.0) -> DataFrame:
    """Uniqueness rows only (see ``quality_report``)."""
    rep = quality_report(df, {"unique_columns": unique_columns}, uniqueness_threshold=threshold)
    return rep.filter(F.col("check") == "uniqueness")


def validate_schema(df: DataFrame, expected: StructType) -> DataFrame:
    """Compare a table with an expected schema, one row per problem.

    Issues: ``absent`` (expected, not present), ``extra`` (present, not expected),
    ``mistyped`` (present with another type; ``bad_rows`` = non-null values that do not
    convert) and ``nulls`` (declared non-null; ``bad_rows`` = null values, only when > 0).
    Columns match by exact name. One aggregation covers all row counts.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    exp = {f.name: f for f in expected.fields}
    static = []
    aggs = [F.lit(1).alias("__one")]
    checks = []
    for name, field in exp.items():
        if name not in actual:
            static.append((name, "absent"))
            continue
        c = F.col(quote(name))
        if actual[name] != field.dataType:
            aggs.append(F.count_if(c.isNotNull() & c.try_cast(field.dataType).isNull()).alias(f"t_{len(checks)}"))
            checks.append((name, "mistyped", f"t_{len(checks)}", False))
        if not field.nullable:
            aggs.append(F.count_if(c.isNull()).alias(f"t_{len(checks)}"))
            checks.append((name, "nulls", f"t_{len(checks)}", True))
    for name in actual:
        if name not in exp:
            static.append((name, "extra"))
    counted = df.agg(*aggs[1:]) if len(aggs) > 1 else None
    structs = [F.struct(F.lit(n).alias("column_name"), F.lit(i).alias("issue"),
                        F.lit(None).cast("bigint").alias("bad_rows")) for n, i in static]
    for name, issue, alias, only_positive in checks:
        keep = F.col(alias) > 0 if only_positive else F.lit(True)
        structs.append(F.when(keep, F.struct(F.lit(name).alias("column_name"), F.lit(issue).alias("issue"),
                                             F.col(alias).cast("bigint").alias("bad_rows"))))
    base = counted if counted is not None else df.sparkSession.range(1)
    if not structs:
        return df.sparkSession.createDataFrame([], "column_name string, issue string, bad_rows bigint")
    return (base.select(F.explode(F.array(*structs)).alias("p")).filter(F.col("p").isNotNull())
            .select("p.*"))


def validate_output(spark: SparkSession, path: str, format_type: str = "parquet") -> bool:
    """True when the written output at ``path`` holds at least one row (reads one row)."""
    return not spark.read.format(format_type).load(path).isEmpty()


def validate_keys(tables: dict, primary_keys: dict, foreign_keys) -> DataFrame:
    """Null, duplicate and orphan counts for primary and foreign keys.

    ``primary_keys``: {table: column}. ``foreign_keys``: [(table, column, ref_table)],
    referencing that table's primary key. Per primary key: ``null_keys`` and
    ``duplicate_keys`` (non-null rows minus distinct values). Per foreign key:
    ``null_keys`` and ``orphan_keys`` (non-null rows whose value is absent from the
    referenced key). Foreign key values are counted per value before the anti join,
    so a hot value is one row in the shuffle.
    """
    parts = []
    for table, column in primary_keys.items():
        df = tables[table]
        c = F.col(quote(column))
        parts.append(df.agg(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit("primary").alias("kind"), F.count_if(c.isNull()).alias("null_keys"),
            (F.count(c) - F.count_distinct(c)).alias("duplicate_keys"),
            F.lit(None).cast("bigint").alias("orphan_keys")))
    for table, column, ref in foreign_keys:
        df = tables[table]
        ref_keys = (tables[ref].select(F.col(quote(primary_keys[ref])).alias("k"))
                    .filter(F.col("k").isNotNull()).distinct().withColumn("__hit", F.lit(1)))
        per_value = df.groupBy(F.col(quote(column)).alias("k")).agg(F.count(F.lit(1)).alias("c"))
        matched = per_value.join(ref_keys, "k", "left")
        parts.append(matched.agg(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit("foreign").alias("kind"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("c"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.lit(None).cast("bigint").alias("duplicate_keys"),
            F.coalesce(F.sum(F.when(F.col("k").isNotNull() & F.col("__hit").isNull(), F.col("c"))),
                       F.lit(0)).cast("bigint").alias("orphan_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Candidate types tried in order; each value of a column must match the pattern and convert.
TYPE_CANDIDATES = [
    ("boolean", r"(?i)^(true|false)$", BooleanType()),
    ("bigint", r"^[+-]?(0|[1-9][0-9]*)$", LongType()),
    ("double", r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$", DoubleType()),
    ("date", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", DateType()),
    ("timestamp", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$", TimestampType()),
]


def infer_column_types(df: DataFrame, columns=None) -> DataFrame:
    """Best-fitting type per text column: the first candidate every non-null value fits.

    Candidates in order: boolean, bigint, double, date, timestamp, then string. A value
    fits when it matches the candidate's pattern and ``try_cast`` converts it; all-null
    columns get string. One aggregation counts misfits for every column and candidate.
    """
    cols = list(columns or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)])
    aggs = [F.lit(0).alias("__z")]
    for i, c in enumerate(cols):
        x = F.col(quote(c))
        aggs.append(F.count(x).alias(f"n{i}"))
        for j, (_, pattern, dtype) in enumerate(TYPE_CANDIDATES):
            fits = x.rlike(pattern) & x.try_cast(dtype).isNotNull()
            aggs.append(F.count_if(x.isNotNull() & ~fits).alias(f"b{i}_{j}"))
    rows = []
    for i, c in enumerate(cols):
        t = F.when(F.col(f"n{i}") == 0, F.lit("string"))
        for j, (name, _, _) in enumerate(TYPE_CANDIDATES):
            t = t.when(F.col(f"b{i}_{j}") == 0, F.lit(name))
        rows.append(F.struct(F.lit(c).alias("column_name"), t.otherwise(F.lit("string")).alias("inferred_type")))
    return df.agg(*aggs[1:]).select(F.inline(F.array(*rows)))


def bag_mismatch(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows in the bag difference of two same-schema tables, in either direction.

    One shuffle: both sides are tagged +1/-1, summed per distinct row, and the absolute
    remainders added up. Returns one row, ``mismatched_rows``.
    """
    cols = [F.col(quote(c)) for c in left.columns]
    tagged = left.select(*cols, F.lit(1).alias("__s")).unionByName(
        right.select(*cols, F.lit(-1).alias("__s")))
    per_row = tagged.groupBy(*cols).agg(F.sum("__s").alias("__d"))
    return per_row.agg(F.coalesce(F.sum(F.abs("__d")), F.lit(0)).cast("bigint").alias("mismatched_rows"))
