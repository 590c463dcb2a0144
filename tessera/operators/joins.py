"""Equi-joins: plain, lookup, chained left joins and a skew-safe join for hot keys.

Algorithm choice is left to Spark: with adaptive execution a side that turns out small
at run time is broadcast, and skewed sort-merge partitions are split. ``skew_join`` adds
explicit salting for keys known to be hot, which works whatever the runtime sizes are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.common import quote


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def size_aware_join(left: DataFrame, right: DataFrame, key, how: str = "inner",
                    broadcast_right: bool = False) -> DataFrame:
    """Equi-join keeping the key once.

    No rows are counted up front: adaptive execution measures both sides at run time and
    broadcasts one that fits ``spark.sql.autoBroadcastJoinThreshold``. Pass
    ``broadcast_right`` only when the right side has a known small bound.
    """
    other = F.broadcast(right) if broadcast_right else right
    return left.join(other, _keys(key), how)


def lookup_join(df: DataFrame, lookup: DataFrame, key) -> DataFrame:
    """Left join to a dimension; every row of ``df`` survives, the key is kept once."""
    return df.join(lookup, _keys(key), "left")


def multi_left_join(root: DataFrame, children) -> DataFrame:
    """Fold of left joins ``[(df, key), ...]`` keeping every root row.

    Children are joined as given, so several matching child rows multiply the result
    (bag semantics); aggregate children first when one row per parent is wanted.
    """
    out = root
    for child, key in children:
        out = out.join(child, _keys(key), "left")
    return out


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01,
             sample_fraction: float | None = None) -> list:
    """Key values holding at least ``min_share`` of the rows (at most 1/min_share values).

    A row count and one aggregation with map-side combine over the key column only;
    with ``sample_fraction`` both run on a Bernoulli sample, which finds keys of that
    weight reliably at a fraction of the cost. Only the bounded list of hot values
    reaches the driver; no row of the data is dropped by this detection.
    """
    df = df.select(quote(key))
    if sample_fraction:
        df = df.sample(fraction=sample_fraction, seed=17)
    n = df.count()
    if n == 0:
        return []
    threshold = max(1, int(n * min_share))
    counts = df.filter(F.col(quote(key)).isNotNull()).groupBy(quote(key)).count()
    return [r[0] for r in counts.filter(F.col("count") >= F.lit(threshold)).collect()]


def skew_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
              hot=None, salt_buckets: int = 32, salt_by=None) -> DataFrame:
    """Equi-join that spreads the keys in ``hot`` over ``salt_buckets`` tasks.

    Without ``hot`` the join is left as it is: adaptive execution splits partitions that turn out
    skewed, and no job runs beforehand. ``hot_keys`` finds the keys where that isn't enough.

    Rows of ``big`` with a hot key get a deterministic salt (a hash of ``salt_by``
    columns, all columns by default, so a retried task reproduces it); the matching rows
    of ``small`` are replicated once per salt. Other keys use salt 0 and join as usual.
    The result equals ``big.join(small, key, how)`` for ``inner`` and ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_join supports inner and left joins")
    if not hot:
        return big.join(small, [key], how)
    k = F.col(quote(key))
    is_hot = k.isin(list(hot))
    salt_cols = [F.col(quote(c)) for c in (salt_by or big.columns)]
    big_s = big.withColumn(
        "__salt", F.when(is_hot, F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets))).otherwise(F.lit(0)))
    small_s = small.withColumn(
        "__salt",
        F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))))
    return big_s.join(small_s, [key, "__salt"], how).drop("__salt")
