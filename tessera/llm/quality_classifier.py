"""Text quality from how well compression dictionaries of good and bad text fit.

Two zstandard dictionaries are built, one from text labelled good and one from text labelled bad. A text is
cut into blocks, each compressed with either dictionary. The difference of the two sizes over their sum says which
of them the text resembles. A logistic curve, fitted on labelled texts that the dictionaries haven't seen,
turns it into a probability, with the logarithm of the plain compression ratio beside it, which tells repetition
from prose.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.common import stored

#: Labelled rows of each label that training takes at most.
TRAIN_ROWS = 4000
DICTIONARY_BYTES, LEVEL = 512 << 10, 6
#: Bytes compressed at a time with the dictionaries, so that what a text itself repeats doesn't hide how they differ,
#: and without one, so that the ratio doesn't depend on the length of the text.
BLOCK, PLAIN_BLOCK = 256, 4096


def _size(compressor, data: bytes, block: int) -> int:
    return sum(len(compressor.compress(data[i:i + block])) for i in range(0, len(data), block))


@dataclass
class QualityModel:
    """Contents of both dictionaries, and the logistic curve's weights."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = ()

    @cached_property
    def compressors(self):
        import zstandard as zstd

        plain = zstd.ZstdCompressor(level=LEVEL, write_checksum=False, write_content_size=False)
        return [plain, *(zstd.ZstdCompressor(
            dict_data=zstd.ZstdCompressionDict(d, dict_type=zstd.DICT_TYPE_RAWCONTENT), level=LEVEL, write_checksum=False,
            write_content_size=False, write_dict_id=False) for d in (self.good, self.bad))]

    def __getstate__(self):
        return {"good": self.good, "bad": self.bad, "weights": self.weights}

    def features(self, text: str | None) -> tuple[float, float, float]:
        """Constant, difference of the compressed sizes over their sum, logarithm of the plain size over the text's."""
        data = (text or "").encode()
        if not data:
            return 1.0, 0.0, 0.0
        plain, good, bad = self.compressors
        with_good, with_bad = _size(good, data, BLOCK), _size(bad, data, BLOCK)
        ratio = _size(plain, data, PLAIN_BLOCK) / len(data)
        return 1.0, 10 * (with_bad - with_good) / (with_bad + with_good), math.log(ratio)

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ np.array(self.weights), -30, 30)))


def _spread(data: bytes, size: int) -> bytes:
    """Blocks from random places over the whole text, ``size`` bytes together; always the same ones of a text."""
    if len(data) <= size:
        return data
    many = max(1, size // BLOCK)
    block = size // many
    starts = np.random.default_rng(zlib.crc32(data)).choice(-(-len(data) // block), many, replace=False) * block
    return b"".join(data[i:i + block] for i in np.sort(np.minimum(starts, len(data) - block)))


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps, slightly drawn to zero."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 1e-2 * weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(weights)), slope)
    return tuple(weights.tolist())


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", rows: int = TRAIN_ROWS) -> QualityModel:
    """Learn from labels of 0 or 1, at most ``rows`` of each, chosen by the hash of their document's id.

    The choice is made on the labels alone. It is small enough to be sent to where the documents are, so
    no text moves but those that are learnt from. These are learnt from over their whole length. Rows without a
    label or text don't count.
    """
    picked = None
    for label in (0, 1):
        some = (labels.where(F.col(label_col) == label).select(id_col, F.col(label_col).cast("int").alias("label"))
                .orderBy(F.xxhash64(id_col), id_col).limit(rows))
        picked = some if picked is None else picked.union(some)
    # Every other text goes into a dictionary. The rest shows how well the dictionaries fit.
    turn = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64(id_col), id_col)) % 2
    texts = documents.where(F.length(text_col) > 0).select(id_col, F.col(text_col).alias("text"))
    learnt = stored(texts.join(F.broadcast(picked.withColumn("turn", turn)), id_col), "labelled-texts")
    known, held = (learnt.where(F.col("turn") == t).select("label", "text") for t in (1, 0))
    each = {r["label"]: max(64, DICTIONARY_BYTES // r["count"]) for r in known.groupBy("label").count().collect()}

    def spread(batches):
        for batch in batches:
            found = [_spread(t.as_py().encode(), each[n.as_py()]) for n, t in zip(*batch.columns)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["label", "part"])

    parts = [(r["label"], bytes(r["part"])) for r in known.mapInArrow(spread, "label int, part binary").collect()]
    parts.sort(key=lambda x: (zlib.crc32(x[1]), x[1]))
    model = QualityModel(*(b"".join(p for n, p in parts if n == label)[:DICTIONARY_BYTES] for label in (1, 0)))
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def measure(batches):
        for batch in batches:
            found = [sent.value.features(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["label", "features"])

    found = sorted((r["label"], r["features"]) for r in held.mapInArrow(measure, "label int, features array<double>").collect())
    if not found:
        return QualityModel(model.good, model.bad, (0.0, 0.0, 0.0))
    return QualityModel(model.good, model.bad, _fit(np.array([f for _, f in found]), np.array([n for n, _ in found])))


def score(documents: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """All columns of ``documents``, then quality_score: how likely the whole text is of label 1. Null counts as empty."""
    sent = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop("quality_score")
    at, names = kept.columns.index(text_col), [*kept.columns, "quality_score"]

    def run(batches):
        for batch in batches:
            features = np.array([sent.value.features(t.as_py()) for t in batch.column(at)]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sent.value.score(features))], names)

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("quality_score", DoubleType())]))
