"""Column profiles and frequent values.

The profile reads the table twice at most: one aggregation for counts and moments, and
one map-side-combined count of (column, value) pairs. Quantiles, the mode, the number
of distinct values and the median absolute deviation are all derived from that value
count table, which is stored in ranges of values, so no task ranks a whole column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.common import quote, stored
from tessera.operators.aggregates import mean_of, quantiles_from_counts, spread_counts

PROFILE_COLUMNS = [
    "column_name", "data_type", "count", "missing", "unique", "min", "max", "range", "sum",
    "mean", "median", "mode", "stddev", "q01", "q25", "q75", "q95", "q99", "iqr",
    "skewness", "kurtosis", "mad", "cv",
]
_PROBS = [0.5, 0.01, 0.25, 0.75, 0.95, 0.99]
_PNAMES = ["median", "q01", "q25", "q75", "q95", "q99"]


def _moments(df: DataFrame, cols) -> DataFrame:
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(quote(c))
        d = x.cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.count_if(x.isNull()).alias(f"miss{i}"),
                 F.min(x).cast("double").alias(f"min{i}"), F.max(x).cast("double").alias(f"max{i}"),
                 F.sum(x).cast("double").alias(f"sum{i}"), mean_of(x).alias(f"mean{i}"),
                 F.stddev_samp(d).alias(f"sd{i}"), F.skewness(d).alias(f"sk{i}"),
                 F.kurtosis(d).alias(f"ku{i}")]
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
        F.col(f"n{i}").alias("count"), F.col(f"miss{i}").alias("missing"),
        F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"),
        F.col(f"sum{i}").alias("sum"), F.col(f"mean{i}").alias("mean"),
        F.col(f"sd{i}").alias("stddev"), F.col(f"sk{i}").alias("skewness"),
        F.col(f"ku{i}").alias("kurtosis")) for i, c in enumerate(cols)])
    return df.agg(*aggs).select(F.inline(rows))


def _value_counts(df: DataFrame, cols) -> DataFrame:
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(quote(c)).cast("double").alias("__v"))
        for c in cols])))
    return (long.filter(F.col("__v").isNotNull())
            .groupBy("column_name", "__v").agg(F.count(F.lit(1)).alias("__c")))


def _mode_and_unique(counts: DataFrame) -> DataFrame:
    best = F.max(F.struct(F.col("__c").alias("c"), (-F.col("__v")).alias("negv")))
    return counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("unique"), (-best["negv"]).alias("mode"))


def profile_columns(df: DataFrame, columns, exact: bool = True, accuracy: int = 10000,
                    rsd: float = 0.01) -> DataFrame:
    """Per numeric column: type, counts, extremes, moments, quantiles, mode, MAD, CV.

    Quantiles interpolate linearly at (n-1)p when ``exact``; otherwise they come from
    ``percentile_approx`` (rank error at most n/accuracy) and ``unique`` from
    ``approx_count_distinct``. Skewness and kurtosis are the population forms (kurtosis
    minus 3). The mode is the most frequent value, smallest on ties.
    """
    cols = list(columns)
    moments = _moments(df, cols)
    counts = _value_counts(df, cols)
    if exact:
        counts = spread_counts(counts, ["column_name"])
    mode_unique = _mode_and_unique(counts)
    if exact:
        q = stored(quantiles_from_counts(counts, _PROBS, by=["column_name"]).select(
            "column_name", *[F.col(f"q{i}").alias(n) for i, n in enumerate(_PNAMES)]), "quantiles")
        med = q.select("column_name", F.col("median").alias("__med"))
        dev = (counts.join(med, "column_name")
               .groupBy("column_name", F.abs(F.col("__v") - F.col("__med")).alias("__v"))
               .agg(F.sum("__c").alias("__c")))
        mad = quantiles_from_counts(spread_counts(dev, ["column_name"]), [0.5], by=["column_name"]).select(
            "column_name", F.col("q0").alias("mad"))
    else:
        probs = F.array(*[F.lit(p) for p in _PROBS])
        aggs = [F.percentile_approx(F.col(quote(c)).cast("double"), probs, accuracy).alias(f"p{i}")
                for i, c in enumerate(cols)]
        aggs += [F.approx_count_distinct(F.col(quote(c)), rsd).alias(f"u{i}") for i, c in enumerate(cols)]
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"u{i}").alias("approx_unique"),
                                  *[F.col(f"p{i}")[j].alias(n) for j, n in enumerate(_PNAMES)])
                         for i, c in enumerate(cols)])
        q = df.agg(*aggs).select(F.inline(rows))
        # The medians are one number per column: bounded, so they travel as literals.
        medians = {r["column_name"]: r["median"] for r in q.select("column_name", "median").collect()}
        dev = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.abs(F.col(quote(c)).cast("double") - F.lit(medians.get(c))).alias("d"))
            for c in cols])))
        mad = dev.groupBy("column_name").agg(
            F.percentile_approx("d", F.lit(0.5), accuracy).alias("mad"))
        mode_unique = mode_unique.drop("unique")
        q = q.withColumnRenamed("approx_unique", "unique")
    out = (moments.join(mode_unique, "column_name", "left").join(q, "column_name", "left")
           .join(mad, "column_name", "left"))
    return out.select(
        "column_name", "data_type", "count", "missing",
        F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
        "min", "max", (F.col("max") - F.col("min")).alias("range"), "sum", "mean", "median",
        "mode", "stddev", "q01", "q25", "q75", "q95", "q99",
        (F.col("q75") - F.col("q25")).alias("iqr"), "skewness", "kurtosis", "mad",
        F.when(F.col("mean") != 0, F.col("stddev") / F.col("mean")).alias("cv"))


def frequent_values(df: DataFrame, columns, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-null values per column: ``column_name, rank, value, count``.

    Values compare as stored text; ties rank by value in code-point order. The ranking
    window runs over the already-counted distinct values, partitioned by column.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(quote(c)).cast("string").alias("value"))
        for c in columns])))
    counts = (long.filter(F.col("value").isNotNull()).groupBy("column_name", "value")
              .agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("column_name", F.col("rank").cast("int").alias("rank"), "value", "count"))
