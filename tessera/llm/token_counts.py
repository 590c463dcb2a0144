"""Token counts of whole documents without making their token ids.

Every distinct pre-token (a run without ASCII white space, which no token crosses) is encoded once,
in the task that its hash belongs to, and only its number of pieces is kept, in sorted hash arrays on
shared storage. A second pass counts how often each pre-token occurs in a document, looks the pieces up
and sums the products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.common import scratch_path
from tessera.llm import words as w
from tessera.llm.pieces import WORD_BPE, by_text, vocabulary_path, word_encoder, word_strings
from tessera.llm.tables import HashTable, shard_of, write_shard

#: Hashes of pre-tokens that a task remembers having passed on.
REMEMBERED = 1 << 22
#: Words encoded in one call.
AT_ONCE = 20_000


def piece_table(texts: DataFrame, folder: str, shards: int, name: str, vocabularies: str | None) -> None:
    """Write the number of pieces of every distinct pre-token of the only column of ``texts``."""

    def distinct(batches):
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for chunk in w.chunks(batch.column(0)):
                found = w.split(chunk, fold=w.AS_IS)
                keys, first = np.unique(found.hashes, return_index=True)
                if len(seen) and len(keys):
                    new = seen[np.minimum(np.searchsorted(seen, keys), len(seen) - 1)] != keys
                    keys, first = keys[new], first[new]
                seen = np.sort(np.concatenate((seen, keys))) if len(seen) < REMEMBERED else keys
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard_of(keys, shards)), pa.array(keys.view(np.int64)),
                     word_strings(chunk, found, first).cast(pa.string())], ["shard", "key", "word"])

    def encode(batches):
        pieces = word_encoder(vocabulary_path(name, vocabularies))
        held: dict[int, list] = {}
        for batch in batches:
            keys, first = np.unique(batch.column(1).to_numpy().view(np.uint64), return_index=True)
            shard = batch.column(0).to_numpy()[first]
            for s in np.unique(shard):
                mine = keys[shard == s]
                old = held.setdefault(int(s), [])
                new = np.ones(len(mine), bool)
                for known, _ in old:
                    new &= known[np.minimum(np.searchsorted(known, mine), len(known) - 1)] != mine
                at, mine = first[shard == s][new], mine[new]
                if not len(mine):
                    continue
                words = batch.column(2).take(pa.array(at)).to_pylist()
                sizes = [len(ids) for lo in range(0, len(words), AT_ONCE) for ids in pieces(words[lo:lo + AT_ONCE])]
                old.append((mine, np.array(sizes, "<i4")))
                if len(old) > 16:
                    held[int(s)] = [_merged(old)]
        for s, parts in held.items():
            keys, sizes = _merged(parts)
            write_shard(folder, s, keys, pieces=sizes)
            yield pa.RecordBatch.from_pydict({"shard": [s], "words": [len(keys)]})

    (texts.mapInArrow(distinct, "shard int, key bigint, word string").repartitionById(shards, "shard")
     .mapInArrow(encode, "shard bigint, words bigint").collect())


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, sizes = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys)
    return keys[order], sizes[order]


def token_counts(documents: DataFrame, text_col: str = "text", name: str = WORD_BPE,
                 vocabularies: str | None = None) -> DataFrame:
    """All other columns of ``documents``, then n_bytes (UTF-8) and n_tokens of each whole text.

    Counts are those of the tokenizer library without added begin or end tokens; strings of special
    tokens inside a text count as the library's default takes them. A null text counts as empty.
    """
    texts = documents.select(F.col(text_col).alias("text"))
    shards = max(8, texts.rdd.getNumPartitions())
    folder = scratch_path(documents.sparkSession, "piece-counts")
    piece_table(texts, folder, shards, name, vocabularies)
    kept = documents.drop(text_col, "n_bytes", "n_tokens")
    names = [*kept.columns, "n_bytes", "n_tokens"]

    def count(batches):
        table = HashTable.open(folder, shards, {"pieces": "<i4"})
        for batch in batches:
            parts = []
            for chunk in w.chunks(batch.column(batch.num_columns - 1)):
                found = w.split(chunk, fold=w.AS_IS)
                # Occurrences by pre-token and document, then one look-up for each pre-token.
                keys, back = np.unique(found.hashes, return_inverse=True)
                pieces = table.find(keys)[1]["pieces"].astype(np.int64)
                parts.append((np.diff(chunk.bounds), by_text(pieces[back], found.per_text)))
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], *(pa.array(np.concatenate(c)) for c in zip(*parts))], names)

    schema = StructType([*kept.schema.fields, StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    return documents.select(*kept.columns, text_col).mapInArrow(count, schema)
