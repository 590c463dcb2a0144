"""Column-level operators: selection, renaming, casting, header fixing, flattening."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

from tessera.common import quote


def filter_project(df: DataFrame, predicate: Column | str | None, columns) -> DataFrame:
    """Rows passing ``predicate`` (null counts as false), then the given columns.

    Written as a plain ``filter``/``select`` so Catalyst pushes both into the scan.
    """
    if predicate is not None:
        df = df.filter(predicate)
    return df.select(*columns)


def select_columns_safe(df: DataFrame, columns) -> DataFrame:
    """Existing columns in the requested order; unknown names are skipped with a warning.

    Matching is case-sensitive. A name requested twice is kept once.
    """
    present = set(df.columns)
    keep, missing = [], []
    for name in columns:
        if name in present:
            if name not in keep:
                keep.append(name)
        else:
            missing.append(name)
    if missing:
        warnings.warn(f"columns not found and skipped: {missing}", UserWarning, stacklevel=2)
    return df.select(*[F.col(quote(c)) for c in keep])


def rename_columns(df: DataFrame, column_mapping) -> DataFrame:
    """Apply renames in mapping order, so ``a->b`` then ``b->c`` ends as ``c``.

    Unknown names are skipped. All renames are resolved first and applied in one
    projection, so the plan does not grow with the number of renames.
    """
    items = column_mapping.items() if hasattr(column_mapping, "items") else column_mapping
    names = list(df.columns)
    for old, new in items:
        if old in names:
            names = [new if n == old else n for n in names]
    if len(set(names)) != len(names):
        raise ValueError(f"renaming produces duplicate column names: {names}")
    return df.select(*[F.col(quote(o)).alias(n) for o, n in zip(df.columns, names)])


def cast_columns(df: DataFrame, column_types, strict: bool = False) -> DataFrame:
    """Cast columns in place; unknown names are skipped.

    By default a value that does not convert becomes null (``try_cast``); with
    ``strict`` the query fails on such a value instead. Text times without a zone are in UTC.
    """
    changes = {}
    for name, dtype in column_types.items():
        if name in df.columns:
            c = F.col(quote(name))
            changes[name] = c.cast(dtype) if strict else c.try_cast(dtype)
            if dtype in ("timestamp", TimestampType()) and df.schema[name].dataType == StringType():
                in_utc = F.concat(F.trim(c), F.when(c.contains(":"), "Z").otherwise("T00:00:00Z"))
                changes[name] = F.coalesce(in_utc.try_cast(dtype), changes[name])
    return df.withColumns(changes) if changes else df


def standardize_names(names) -> list[str]:
    """Header names stripped, each space replaced by ``_`` and lower-cased."""
    return [n.strip().replace(" ", "_").lower() for n in names]


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with ``standardize_names``; colliding results raise."""
    new = standardize_names(df.columns)
    if len(set(new)) != len(new):
        raise ValueError(f"standardised column names collide: {new}")
    return df.select(*[F.col(quote(o)).alias(n) for o, n in zip(df.columns, new)])


def add_audit_columns(df: DataFrame, user: str = "system", now=None,
                      time_column: str = "created_at", user_column: str | None = "created_by"
                      ) -> DataFrame:
    """Add or overwrite an audit timestamp (and optionally a user column).

    ``now`` may be a Python datetime or a Column; by default the query's
    ``current_timestamp()``, which is one value for every row of the query.
    """
    ts = F.current_timestamp() if now is None else (now if isinstance(now, Column) else F.lit(now))
    cols = {time_column: ts.cast("timestamp")}
    if user_column:
        cols[user_column] = F.lit(user)
    return df.withColumns(cols)


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Expand nested structs depth-first into columns named by their joined path.

    Arrays and maps stay whole. Two paths that flatten to one name raise, rather than
    silently shadowing one another. The result is a single projection.
    """
    out: list[Column] = []
    names: list[str] = []

    def walk(schema: StructType, path: list[str]):
        for field in schema.fields:
            p = path + [field.name]
            if isinstance(field.dataType, StructType):
                walk(field.dataType, p)
            else:
                expr = F.col(quote(p[0]))
                for part in p[1:]:
                    expr = expr.getField(part)
                names.append(sep.join(p))
                out.append(expr.alias(sep.join(p)))

    walk(df.schema, [])
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"flattened column names collide: {dupes}")
    return df.select(*out)
