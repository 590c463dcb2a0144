"""Boilerplate lines, found by how many pages of a site carry them.

For every site, each distinct line is counted once per page and divided by the number of pages. Lines
above the ratio are boilerplate of that site and go; the same line elsewhere stays. What is found is written as
sorted arrays on shared storage, where every task looks up the lines of its own pages, so the texts stay where they
are and a site with very many pages is no heavier than others.

Pages of a site with the same text count as one page. Otherwise a text that was copied often would make
boilerplate of all its own lines; copies are for near-duplicate removal to deal with.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.common import quote
from tessera.llm.selection import IdList

#: Share of a site's pages above which a line is boilerplate. On fewer pages than the second number it may be chance.
RATIO, LEAST_PAGES = 0.02, 3


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\n\r\f\v"))


def boilerplate(pages: DataFrame, site_col: str = "source", text_col: str = "text", ratio: float = RATIO,
                least_pages: int = LEAST_PAGES) -> DataFrame:
    """site, line_hash, pages, site_pages of every boilerplate line. Lines are compared without outer white space."""
    rows = pages.where(F.col(text_col).isNotNull()).select(
        F.col(site_col).alias("site"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("page"))
    totals = rows.groupBy("site").agg(F.countDistinct("page").alias("site_pages"))
    with_words = F.filter(F.transform(F.split("text", "\n"), _trimmed), lambda x: x != "")
    lines = rows.select("site", "page", F.explode(F.transform(with_words, lambda x: F.xxhash64(x))).alias("line_hash"))
    found = (lines.distinct().groupBy("site", "line_hash").agg(F.count("*").alias("pages"))
             .where(F.col("pages") >= least_pages))
    same = found["site"].eqNullSafe(totals["site"])
    return (found.join(totals, same).drop(totals["site"])
            .where(F.col("pages") > ratio * F.col("site_pages")))


def drop_boilerplate(pages: DataFrame, site_col: str = "source", text_col: str = "text", ratio: float = RATIO,
                     least_pages: int = LEAST_PAGES) -> DataFrame:
    """``pages`` without their sites' boilerplate lines, with n_lines_dropped.

    All rows and columns stay. A text that consists of boilerplate alone becomes empty, a null text stays
    null, and pages without a site count as one site.
    """
    found = boilerplate(pages, site_col, text_col, ratio, least_pages).select(F.xxhash64("site", "line_hash"))
    listed = IdList(found, max(8, pages.rdd.getNumPartitions()))

    @F.arrow_udf("array<boolean>")
    def is_boilerplate(lines: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(lines.offsets, pa.array(listed.has(lines.values.to_numpy(False))), mask=lines.is_null())

    kept = pages.drop("n_lines_dropped")
    lines = F.split(text_col, "\n")
    # Lines without words have no hash of their own in the list.
    keys = F.transform(lines, lambda x: F.xxhash64(F.col(site_col), F.xxhash64(_trimmed(x))))
    name = "drop_line"
    while name in kept.columns:
        name += "_"
    left = F.filter(lines, lambda x, i: ~F.get(name, i))
    n_dropped = F.coalesce(F.size(lines) - F.size(left), F.lit(0)).cast("bigint")
    text = F.when(F.exists(left, lambda x: _trimmed(x) != ""), F.array_join(left, "\n")).otherwise("")
    return kept.withColumn(name, is_boilerplate(keys)).select(
        *(F.when(n_dropped > 0, text).otherwise(F.col(c)).alias(c) if c == text_col else F.col(quote(c)) for c in kept.columns),
        n_dropped.alias("n_lines_dropped"))
