"""JSON documents: object checks, path/value flattening and schema-driven parsing."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.common import quote

#: Leaves that a task holds at a time.
LEAVES = 1 << 14


def json_kind(text: Column) -> Column:
    """'object', 'array', 'scalar', 'null' or null (unparseable / null text) for JSON text."""
    v = F.try_parse_json(text)
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .when(s == "VOID", F.lit("null"))
            .otherwise(F.lit("scalar")))


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object (false for null or malformed text)."""
    return F.coalesce(json_kind(text) == F.lit("object"), F.lit(False))


#: A string, a bracket, comma or colon, or another literal.
TOKEN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[{}\[\],:]|[^\s{}\[\],:"]+', re.DOTALL)


def _unquoted(token: str) -> str:
    if "\\" not in token:
        return token[1:-1]
    # Halves of a surrogate pair that stand alone are no text.
    return json.loads(token, strict=False).encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def json_leaves(text: str, sep: str) -> Iterator[tuple[str | None, str | None]]:
    """Path and value of every leaf of valid JSON; an empty object or array is a leaf with neither.

    Open objects and arrays are kept on a list of its own, so documents may be nested as deeply as they like.
    """
    open_: list[list] = []  # path of the object or array, key or position of the next value, members so far
    for token in map(itemgetter(0), TOKEN.finditer(text)):
        if token == ",":
            frame = open_[-1]
            frame[1] = frame[1] + 1 if isinstance(frame[1], int) else None
            continue
        if token == ":":
            continue
        if token in ("}", "]"):
            if not open_.pop()[2]:
                yield None, None
            continue
        if open_ and open_[-1][1] is None:
            open_[-1][1] = _unquoted(token)
            continue
        path = None
        if open_:
            frame = open_[-1]
            frame[2] += 1
            path = str(frame[1]) if frame[0] is None else f"{frame[0]}{sep}{frame[1]}"
        if token in ("{", "["):
            open_.append([path, None if token == "{" else 0, 0])
        else:
            yield path, _unquoted(token) if token[0] == '"' else None if token == "null" else token


def flatten_json_paths(df: DataFrame, id_cols, json_col: str, sep: str = "_", keep_empty: bool = False) -> DataFrame:
    """Every leaf of each JSON document as one row: ``id_cols..., path, value``.

    Paths join object keys and 0-based array positions with ``sep`` (``location_lat``,
    ``tags_0``). Values are text: strings unquoted, numbers and booleans as written,
    JSON null as null. Empty objects and arrays give no row, or with ``keep_empty`` one row with
    neither path nor value. Documents that are not an object or array give no row. Each document is
    read once, whatever its depth.
    """
    text = F.col(quote(json_col))
    documents = df.filter(json_kind(text).isin("object", "array")).select(*(F.col(quote(c)) for c in id_cols), text.alias(json_col))
    schema = StructType([*documents.schema.fields[:-1], StructField("path", StringType()), StructField("value", StringType())])

    def flatten(batches):
        for batch in batches:
            rows = ((i, *leaf) for i, document in enumerate(batch.column(batch.num_columns - 1).to_pylist())
                    for leaf in json_leaves(document, sep) if keep_empty or leaf[0] is not None)
            while part := list(islice(rows, LEAVES)):
                at, path, value = zip(*part)
                kept = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*kept.columns[:-1], pa.array(path, pa.string()), pa.array(value, pa.string())],
                                                 schema.names)

    return documents.mapInArrow(flatten, schema)


def parse_json_object(df: DataFrame, json_col: str, schema, output: str = "doc") -> DataFrame:
    """Rows whose text is a JSON object, parsed under ``schema`` into struct ``output``.

    Absent fields and fields of another type read as null.
    """
    return (df.filter(is_json_object(F.col(quote(json_col))))
            .withColumn(output, F.from_json(F.col(quote(json_col)), schema)))
