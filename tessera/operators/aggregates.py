"""Grouping operators: counts, statistics, exact quantiles, nesting, latest values.

Every operator here aggregates raw rows only through Spark's partial (map-side)
aggregation, so a hot key collapses to one partial row per task before the shuffle.
Where a second step needs the group's statistics (share above the mean, exact
quantiles, replaced minimum), it runs against the already-aggregated (group, value,
count) table, never against the raw rows of a group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tessera.common import quote, stored


def _c(name: str) -> Column:
    return F.col(quote(name))


def mean_of(x: Column) -> Column:
    """Mean as double from the exact sum (decimals keep every digit until the division)."""
    return F.sum(x).cast("double") / F.count(x)


def value_counts(df: DataFrame, keys) -> DataFrame:
    """Rows per key combination; null is a group of its own."""
    return df.groupBy(*[_c(k) for k in keys]).count()


def group_non_null_counts(df: DataFrame, keys) -> DataFrame:
    """Per group, the number of non-null values of every other column.

    Rows with a null key are left out.
    """
    others = [c for c in df.columns if c not in keys]
    kept = df
    for k in keys:
        kept = kept.filter(_c(k).isNotNull())
    return kept.groupBy(*[_c(k) for k in keys]).agg(*[F.count(_c(c)).alias(c) for c in others])


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, null included."""
    return df.select(_c(column)).distinct()


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def column_stats(df: DataFrame, columns=None) -> DataFrame:
    """Count, mean, sample stddev, min and max per column, in one aggregation.

    Output: one row per column (``column_name, count, mean, stddev, min, max``), the
    statistics as double. Sample stddev is null below two values.
    """
    cols = list(columns or numeric_columns(df))
    aggs = []
    for i, c in enumerate(cols):
        x = _c(c)
        aggs += [
            F.count(x).alias(f"n{i}"),
            mean_of(x).alias(f"mean{i}"),
            F.stddev_samp(x.cast("double")).alias(f"sd{i}"),
            F.min(x).cast("double").alias(f"min{i}"),
            F.max(x).cast("double").alias(f"max{i}"),
        ]
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                 F.col(f"mean{i}").alias("mean"), F.col(f"sd{i}").alias("stddev"),
                 F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
        for i, c in enumerate(cols)
    ])
    return df.agg(*aggs).select(F.inline(rows))


def summary(df: DataFrame, columns, exact: bool = False, accuracy: int = 10000) -> DataFrame:
    """``column_stats`` plus quartiles q25, q50, q75.

    Approximate quartiles (the default) come from ``percentile_approx`` inside the same
    single aggregation, with rank error at most n/accuracy; ``exact`` uses linear
    interpolation from ``exact_quantiles``.
    """
    cols = list(columns)
    stats = column_stats(df, cols)
    if exact:
        q = exact_quantiles(_long(df, cols), "value", [0.25, 0.5, 0.75], by=["column_name"])
        q = q.select("column_name", F.col("q0").alias("q25"), F.col("q1").alias("q50"),
                     F.col("q2").alias("q75"))
    else:
        aggs = [F.percentile_approx(_c(c), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)),
                                    accuracy).alias(f"p{i}") for i, c in enumerate(cols)]
        rows = F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.col(f"p{i}")[0].cast("double").alias("q25"),
                     F.col(f"p{i}")[1].cast("double").alias("q50"),
                     F.col(f"p{i}")[2].cast("double").alias("q75"))
            for i, c in enumerate(cols)
        ])
        q = df.agg(*aggs).select(F.inline(rows))
    return stats.join(q, "column_name").select(
        "column_name", "count", "mean", "stddev", "min", "q25", "q50", "q75", "max")


def _long(df: DataFrame, cols) -> DataFrame:
    """(column_name, value double) rows for the given columns."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _c(c).cast("double").alias("value")) for c in cols
    ])))


def value_counts_long(df: DataFrame, value: str, by=()) -> DataFrame:
    """(group..., __v, __c): count of each non-null value as double, map-side combined."""
    by = list(by)
    return (df.select(*[_c(b) for b in by], _c(value).cast("double").alias("__v"))
            .filter(F.col("__v").isNotNull())
            .groupBy(*[_c(b) for b in by], "__v").agg(F.count(F.lit(1)).alias("__c")))


def exact_quantiles(df: DataFrame, value: str, probs, by=()) -> DataFrame:
    """Exact linearly interpolated quantiles (position (n-1)p) per group.

    Rows are first reduced to (group, value, count) with map-side combine; the running
    counts that locate each position are then computed over that reduced table, so a
    hot group costs its number of distinct values, not its number of rows. Output:
    the group columns, ``n`` and ``q0..q{k-1}`` as double (null for an empty group).
    """
    return quantiles_from_counts(value_counts_long(df, value, by), probs, by)


def spread_counts(counts: DataFrame, by=()) -> DataFrame:
    """Value counts cut into ranges of group and value, numbered in order by ``__part``, and stored.

    For few groups with very many values: ``quantiles_from_counts`` then ranks each range in a task of its own.
    Group columns are not null.
    """
    ranges = counts.repartitionByRange(*[_c(b) for b in by], "__v")
    return stored(ranges.withColumn("__part", F.spark_partition_id()), "value-counts")


def quantiles_from_counts(counts: DataFrame, probs, by=()) -> DataFrame:
    """``exact_quantiles`` over a (group..., __v, __c) table of value counts, spread or not."""
    by = list(by)
    part = Window.partitionBy(*[_c(b) for b in by])
    start = F.lit(0)
    if "__part" in counts.columns:
        sizes = counts.groupBy(*[_c(b) for b in by], "__part").agg(F.sum("__c").alias("__size"))
        earlier = part.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
        starts = sizes.select(*[_c(b) for b in by], "__part", F.sum("__size").over(part).alias("__n"),
                              F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__start"))
        counts = counts.join(starts, [*by, "__part"])
        part, start = Window.partitionBy(*[_c(b) for b in by], "__part"), F.col("__start")
    else:
        counts = counts.withColumn("__n", F.sum("__c").over(part))
    run = part.orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (counts.withColumn("__hi", start + F.sum("__c").over(run))
              .withColumn("__lo", F.col("__hi") - F.col("__c")))
    aggs = [F.max("__n").alias("n")]
    for i, p in enumerate(probs):
        h = (F.col("__n") - F.lit(1)) * F.lit(float(p))
        lo_i = F.floor(h)
        hit_lo = (F.col("__lo") <= lo_i) & (lo_i < F.col("__hi"))
        hit_hi = (F.col("__lo") <= lo_i + 1) & (lo_i + 1 < F.col("__hi"))
        aggs += [F.max(F.when(hit_lo, F.col("__v"))).alias(f"__a{i}"),
                 F.max(F.when(hit_hi, F.col("__v"))).alias(f"__b{i}"),
                 F.max(h - lo_i).alias(f"__f{i}")]
    grouped = ranked.groupBy(*[_c(b) for b in by]).agg(*aggs)
    outs = [_c(b) for b in by] + [F.col("n")]
    for i in range(len(probs)):
        a, b, f = F.col(f"__a{i}"), F.coalesce(F.col(f"__b{i}"), F.col(f"__a{i}")), F.col(f"__f{i}")
        outs.append(F.when(f == 0, a).otherwise(a + (b - a) * f).alias(f"q{i}"))
    return grouped.select(*outs)


def grouped_describe(df: DataFrame, group_col: str, stat_col: str) -> DataFrame:
    """Per group: count, mean, std (sample), min, p25, p50, p75, max; exact quartiles."""
    x = _c(stat_col)
    stats = df.filter(x.isNotNull()).groupBy(_c(group_col)).agg(
        F.count(x).alias("count"), mean_of(x).alias("mean"),
        F.stddev_samp(x.cast("double")).alias("std"), F.min(x).cast("double").alias("min"),
        F.max(x).cast("double").alias("max"))
    q = exact_quantiles(df, stat_col, [0.25, 0.5, 0.75], by=[group_col]).select(
        group_col, F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"))
    return (stats.join(q, [group_col])
            .select(group_col, "count", "mean", "std", "min", "p25", "p50", "p75", "max"))


def nest_children(df: DataFrame, keys, fields, name: str) -> DataFrame:
    """Per parent key, the sorted, duplicate-free array of child structs ``fields``.

    ``fields`` are Columns or names (alias Columns to rename or nest). A parent's
    children must fit in one row; that is the nature of a nested document.
    """
    cols = [f if isinstance(f, Column) else _c(f) for f in fields]
    return df.groupBy(*[_c(k) for k in keys]).agg(
        F.sort_array(F.collect_set(F.struct(*cols))).alias(name))


def latest_non_null(df: DataFrame, keys, order_col: str, columns=None) -> DataFrame:
    """One row per key; each column holds its value from the latest row where it is not null.

    "Latest" is the greatest ``order_col``; ``order_col`` itself becomes its maximum.
    Computed as ``max(struct(order, value))`` over non-null values, one aggregation.
    """
    cols = [c for c in (columns or df.columns) if c not in keys and c != order_col]
    o = _c(order_col)
    aggs = [F.max(F.when(_c(c).isNotNull(), F.struct(o.alias("o"), _c(c).alias("v"))))["v"].alias(c)
            for c in cols]
    aggs.append(F.max(o).alias(order_col))
    return df.groupBy(*[_c(k) for k in keys]).agg(*aggs)


def latest_row(df: DataFrame, keys, order_col: str) -> DataFrame:
    """The whole row with the greatest ``order_col`` per key (ties: greatest row)."""
    others = [c for c in df.columns if c not in keys]
    packed = F.max(F.struct(_c(order_col).alias("__o"), *[_c(c) for c in others])).alias("__r")
    return (df.groupBy(*[_c(k) for k in keys]).agg(packed)
            .select(*[_c(k) for k in keys], *[F.col("__r")[c].alias(c) for c in others])
            .select(*[_c(c) for c in df.columns]))


def score_totals(df: DataFrame, keys, score: str, max_each: int = 100) -> DataFrame:
    """Obtained = sum of scores; possible = ``max_each`` x rows (null scores and repeats count).

    percent = 100 x obtained / possible as decimal(5,2), rounded half up.
    """
    g = df.groupBy(*[_c(k) for k in keys]).agg(
        F.sum(_c(score)).cast("bigint").alias("obtained"),
        (F.count(F.lit(1)) * F.lit(max_each)).cast("bigint").alias("possible"))
    pct = F.round(F.col("obtained").cast("decimal(20,0)") * F.lit(100)
                  / F.col("possible").cast("decimal(20,0)"), 2).cast("decimal(5,2)")
    return g.withColumn("percent", pct)


def group_value_list(df: DataFrame, keys, column: str, sep: str = ",",
                     name: str = "values") -> DataFrame:
    """Per group: sorted distinct non-null values, their number and the joined text."""
    vals = F.array_sort(F.collect_set(_c(column)))
    return (df.groupBy(*[_c(k) for k in keys]).agg(vals.alias(name))
            .withColumn(f"{name}_count", F.size(name))
            .withColumn(f"{name}_joined", F.array_join(name, sep)))


def score_distribution(df: DataFrame, column: str, by) -> DataFrame:
    """Per group: n, mean, population stddev and percent of values strictly above the mean."""
    by = list(by)
    x = _c(column)
    rows = df.filter(x.isNotNull())
    stats = rows.groupBy(*by).agg(F.count(x).alias("n"), mean_of(x).alias("mean"),
                                  F.stddev_pop(x.cast("double")).alias("stddev_pop"))
    per_value = rows.groupBy(*by, x.alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    above = (per_value.join(stats.select(*by, "mean"), by)
             .groupBy(*by).agg(F.sum(F.when(F.col("__v") > F.col("mean"), F.col("__c"))
                                      .otherwise(F.lit(0))).alias("__above")))
    return (stats.join(above, by)
            .withColumn("pct_above", F.lit(100.0) * F.col("__above") / F.col("n"))
            .drop("__above"))


def replace_min_with_mean(df: DataFrame, column: str, key: str, by) -> DataFrame:
    """Per group, replace the first minimum by the truncated mean, then report max - min.

    The first minimum is the lowest value, smallest ``key`` on ties. Output per group:
    ``mean``, ``replaced_<key>``, ``range_after``. Null group keys form a group.
    The raw rows pass through two map-side-combined aggregations only; the second
    smallest value comes from the (group, value, count) table.
    """
    by = list(by)
    x = _c(column)
    rows = df.filter(x.isNotNull())
    gcols = [f"__g{i}" for i in range(len(by))]
    g = rows.groupBy(*[_c(b).alias(n) for b, n in zip(by, gcols)]).agg(
        mean_of(x).alias("mean"), F.max(x).alias("__max"), F.count(x).alias("__n"),
        F.min(F.struct(x.alias("v"), _c(key).alias("k"))).alias("__first"))
    pcols = [f"__p{i}" for i in range(len(by))]
    per_value = rows.groupBy(*[_c(b).alias(n) for b, n in zip(by, pcols)], x.alias("__v")).agg(
        F.count(F.lit(1)).alias("__c"))
    cond = [F.col(p).eqNullSafe(F.col(q)) for p, q in zip(pcols, gcols)]
    scols = [f"__s{i}" for i in range(len(by))]
    second = (per_value.join(g.select(*gcols, "__first"), cond if cond else F.lit(True))
              .groupBy(*[F.col(n).alias(m) for n, m in zip(gcols, scols)]).agg(
                  F.min(F.when(F.col("__v") > F.col("__first.v"), F.col("__v"))).alias("__next"),
                  F.max(F.when(F.col("__v") == F.col("__first.v"), F.col("__c"))).alias("__cmin")))
    cond2 = [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(gcols, scols)]
    out = g.join(second, cond2 if cond2 else F.lit(True))
    r = F.col("mean").cast("bigint")
    second_min = F.when(F.col("__cmin") >= 2, F.col("__first.v")).otherwise(F.col("__next"))
    max_after = F.when(F.col("__n") == 1, r).otherwise(F.greatest(F.col("__max").cast("bigint"), r))
    min_after = F.when(F.col("__n") == 1, r).otherwise(F.least(second_min.cast("bigint"), r))
    return out.select(*[F.col(n).alias(b) for b, n in zip(by, gcols)], "mean",
                      F.col("__first.k").alias(f"replaced_{key}"),
                      (max_after - min_after).alias("range_after"))


def partition_totals(df: DataFrame, keys, totals) -> DataFrame:
    """Attach whole-group sums ``{name: expression}`` to every row (unordered window)."""
    w = Window.partitionBy(*[_c(k) for k in keys])
    return df.withColumns({name: F.sum(expr).over(w) for name, expr in totals.items()})


def running_count(df: DataFrame, name: str, flag: Column, keys, bucket: str, order_by) -> DataFrame:
    """Attach how many rows of the group, up to and including each row, have ``flag``.

    ``bucket`` is a column that never falls in the order of ``order_by``, such as the day of a time. A task orders
    one bucket of a group, and the buckets before it add their totals, so a group may be of any size. Keys and
    buckets are not null.
    """
    totals = df.groupBy(*keys, bucket).agg(F.count_if(flag).alias("__n"))
    before = totals.select(*keys, bucket, (F.sum("__n").over(Window.partitionBy(*keys).orderBy(bucket))
                                           - F.col("__n")).alias("__before"))
    so_far = Window.partitionBy(*keys, bucket).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    return (df.withColumn(name, F.count_if(flag).over(so_far)).join(before, [*keys, bucket])
            .withColumn(name, F.col(name) + F.col("__before")).drop("__before"))


def sort_rows(df: DataFrame, order_by) -> DataFrame:
    """Global sort (range-partitioned by Spark)."""
    return df.orderBy(*order_by)


def top_k(df: DataFrame, k: int, order_by=None) -> DataFrame:
    """First ``k`` rows in ``order_by`` order (a per-task top-k, then a final merge)."""
    return (df.orderBy(*order_by) if order_by else df).limit(int(k))


def rows_at_max(df: DataFrame, column: str, by=()) -> DataFrame:
    """Every row holding its group's greatest value of ``column``; ties and repeats kept.

    The group maxima come from a map-side-combined aggregation and are matched back with
    a semi join on (group, value), so no group is ever gathered in one task.
    """
    by = list(by)
    m = df.groupBy(*[_c(b) for b in by]).agg(F.max(_c(column)).alias("__max"))
    cond = [df[quote(b)].eqNullSafe(m[quote(b)]) for b in by] + [df[quote(column)] == m["__max"]]
    return df.join(m, cond, "left_semi")


def union_mismatched(df_1: DataFrame, df_2: DataFrame) -> DataFrame:
    """Bag union by column name; absent columns are null. Left columns come first."""
    return df_1.unionByName(df_2, allowMissingColumns=True)
