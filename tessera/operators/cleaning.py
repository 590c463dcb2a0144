"""Row and value cleaning: trimming, case, duplicates, nulls, banding and mapping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from tessera.common import quote
from tessera.functions.text import collapse_whitespace


def clean_data(df: DataFrame, columns_to_trim=None, columns_to_lower=None,
               remove_duplicates: bool = True) -> DataFrame:
    """Trim (U+0020 only), then lower-case, then drop whole-row duplicates, in that order."""
    changes: dict[str, Column] = {}
    for c in columns_to_trim or []:
        if c in df.columns:
            changes[c] = F.trim(F.col(quote(c)))
    for c in columns_to_lower or []:
        if c in df.columns:
            changes[c] = F.lower(changes.get(c, F.col(quote(c))))
    if changes:
        df = df.withColumns(changes)
    return df.dropDuplicates() if remove_duplicates else df


def remove_duplicates(df: DataFrame, subset=None, order_by=None) -> DataFrame:
    """One row per distinct row, or per ``subset`` key.

    Without ``order_by`` the survivor of a key is arbitrary (Spark keeps the first it
    meets, map-side combined). With ``order_by`` (a list of Columns) the first row in that
    order survives, which makes the result deterministic.
    """
    if subset is not None and len(subset) == 0:
        raise ValueError("an empty dedup subset would keep a single row; pass None instead")
    if order_by is None:
        return df.dropDuplicates(subset) if subset else df.dropDuplicates()
    keys = [F.col(quote(c)) for c in (subset or df.columns)]
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def drop_nulls(df: DataFrame, subset=None) -> DataFrame:
    """Rows without any null (or NaN) in ``subset`` (all columns by default)."""
    return df.dropna(how="any", subset=subset)


def fill_nulls(df: DataFrame, value, subset=None) -> DataFrame:
    """Fill nulls with a scalar (only columns of its kind) or a per-column dict.

    Numbers also fill NaN. A missing value raises instead of silently doing nothing.
    """
    if value is None:
        raise ValueError("fill_nulls needs a value or a dict of values")
    return df.fillna(value, subset=subset)


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def missing(df: DataFrame, name: str, nan_is_missing: bool = True) -> Column:
    """True where the column is null, or NaN for float and double columns only."""
    c = F.col(quote(name))
    if nan_is_missing and _is_floating(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def replace_missing(df: DataFrame, subset=None, token: str = "UNKNOWN") -> DataFrame:
    """Missing values become ``token``; every other value its text form.

    The listed columns therefore become strings.
    """
    cols = [c for c in (subset or df.columns) if c in df.columns]
    return df.withColumns({
        c: F.when(missing(df, c), F.lit(token)).otherwise(F.col(quote(c)).cast("string"))
        for c in cols
    })


def fill_string_nulls(df: DataFrame, token: str = "UNKNOWN") -> DataFrame:
    """Every null in a string column becomes ``token``; other columns are untouched."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.fillna(token, subset=strings) if strings else df


def clean_string_columns(df: DataFrame, columns=None) -> DataFrame:
    """Collapse ASCII whitespace runs to one space and trim (all string columns by default)."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: collapse_whitespace(F.col(quote(c))) for c in columns})


def band_values(df: DataFrame, column: str, bounds, labels, output: str,
                null_label: str | None = None) -> DataFrame:
    """Label each value by the first strict upper bound it is below; the rest get the last label.

    ``labels`` has one more entry than ``bounds``. Null stays null unless ``null_label``
    is given.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("labels must have exactly one more entry than bounds")
    c = F.col(quote(column))
    expr = F.when(c.isNull(), F.lit(null_label))
    for bound, label in zip(bounds, labels):
        expr = expr.when(c < F.lit(bound), F.lit(label))
    return df.withColumn(output, expr.otherwise(F.lit(labels[-1])))


def canonical_values(df: DataFrame, column: str, names, output: str,
                     default: str = "UNKNOWN") -> DataFrame:
    """Upper-case name where the value is exactly the all-lower or all-upper form of a name.

    Mixed case, padding and null all give ``default``.
    """
    c = F.col(quote(column))
    expr = None
    for name in names:
        cond = c.isin(name.lower(), name.upper())
        expr = F.when(cond, F.lit(name.upper())) if expr is None else expr.when(cond, F.lit(name.upper()))
    return df.withColumn(output, expr.otherwise(F.lit(default)))
