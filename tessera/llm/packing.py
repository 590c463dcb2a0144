"""Packing documents into training sequences, shortest pack first.

Documents longer than a sequence give full pieces and a rest. The rests are packed by their lengths alone:
a histogram with one bin per length goes through the lengths from the longest on and adds each to the
open pack with the least content that still takes it, many equal packs at a time. What comes out is a
short list of packing patterns with counts, whatever the number of documents. Documents then find
their place by rank: the r-th document of a length takes the r-th slot for that length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.common import stored
from tessera.llm import words as w
from tessera.llm.pieces import WORD_BPE, by_text, word_pieces
from tessera.llm.workers import small_batches, tidy

SEQUENCE, END_ID = 2048, 1
#: Groups into which equal lengths are split for ranking, so that a frequent length isn't one task's work.
RANK_GROUPS = 256
#: Bytes of text encoded at a time. The arrays made on the way are many times as large.
ENCODED_BYTES = 1 << 18


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Patterns (lengths in order) with the number of sequences of each."""
    open_: dict[int, list[tuple[list[int], int]]] = defaultdict(list)  # by content
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            fits = [have for have in open_ if have + length <= size]
            if not fits:
                # No open pack takes it, so new ones begin, each with as many of this length as it holds.
                each = size // length
                full, rest = divmod(left, each)
                for n, many in ((each, full), (rest, 1)):
                    if n and many:
                        open_[n * length].append(([length] * n, many))
                break
            have = min(fits)
            pattern, many = open_[have].pop()
            if not open_[have]:
                del open_[have]
            used = min(left, many)
            if many > used:
                open_[have].append((pattern, many - used))
            open_[have + length].append(([*pattern, length], used))
            left -= used
    return [pack for packs in open_.values() for pack in packs]


def token_pieces(documents: DataFrame, id_col: str, text_col: str, size: int, name: str,
                 vocabularies: str | None) -> DataFrame:
    """One row per piece: id, start, length, ids_crc32 (of little-endian 32-bit ids), doc_tokens."""
    fields = ["id", "start", "length", "ids_crc32", "doc_tokens"]

    def cut(batches):
        pieces = word_pieces(name, vocabularies)
        for batch in batches:
            at = 0
            for chunk in w.chunks(batch.column(1), ENCODED_BYTES):
                ids, per_word, words = pieces(chunk)
                per_text = by_text(per_word, words.per_text)
                ids = np.insert(ids, np.cumsum(per_text), END_ID).astype("<u4")
                tokens = per_text + 1
                many = -(-tokens // size)
                text = np.repeat(np.arange(len(chunk)), many)
                start = (np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)) * size
                length = np.minimum(size, tokens[text] - start)
                first = (np.cumsum(tokens) - tokens)[text] + start
                check = [zlib.crc32(ids[a:a + n]) for a, n in zip(first, length)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at + text)), pa.array(start), pa.array(length),
                     pa.array(check, pa.int64()), pa.array(tokens[text])], fields)
                at += len(chunk)

    return documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        tidy(cut), ", ".join(f"{f} bigint" for f in fields))


def pack(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE,
         name: str = WORD_BPE, vocabularies: str | None = None) -> DataFrame:
    """Pack the token ids of all texts, each followed by an end id, into sequences of ``size`` tokens.

    Returns one row per piece: id, start, length, ids_crc32, doc_tokens, sequence_id, offset. Every id of
    every document lies in exactly one piece. Null texts are empty and consist of their end id.
    """
    with small_batches(documents.sparkSession):
        pieces = stored(token_pieces(documents, id_col, text_col, size, name, vocabularies), "pieces")
    pieces = pieces.withColumn("part", F.expr(f"cast(pmod(xxhash64(id, start), {RANK_GROUPS}) as int)"))
    counted = pieces.groupBy("length", "part").count().toPandas().sort_values(["length", "part"])
    counted["before"] = counted.groupby("length")["count"].cumsum() - counted["count"]
    patterns = pack_histogram(counted.groupby("length")["count"].sum().to_dict(), size)
    slots: dict[int, list[tuple[int, int, int]]] = defaultdict(list)  # by length: sequences, first of them, offset
    first = 0
    for lengths, many in patterns:
        offset = 0
        for length in lengths:
            slots[length].append((many, first, offset))
            offset += length
        first += many
    table = {n: tuple(np.array(c) for c in zip(*rows)) for n, rows in slots.items()}
    ends = {n: np.cumsum(rows[0]) for n, rows in table.items()}
    before = {(int(n), int(p)): int(b) for n, p, b in counted[["length", "part", "before"]].itertuples(index=False)}
    plan = documents.sparkSession.sparkContext.broadcast((table, ends, before))

    def place(batches):
        table, ends, before = plan.value
        for batch in batches:
            length, part, rank = (batch.column(n).to_numpy() for n in ("length", "part", "rank"))
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            order = np.lexsort((part, length))
            cuts = np.flatnonzero(np.diff(length[order] * RANK_GROUPS + part[order])) + 1
            for rows in np.split(order, cuts) if len(order) else []:
                n = int(length[rows[0]])
                place_ = rank[rows] - 1 + before[n, int(part[rows[0]])]
                slot = np.searchsorted(ends[n], place_, "right")
                many, first, start = (c[slot] for c in table[n])
                sequence[rows], offset[rows] = first + place_ - (ends[n][slot] - many), start
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], names)

    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    ranked = pieces.selectExpr(*names[:5], "part",
                               "row_number() over (partition by length, part order by id, start) as rank")
    return ranked.mapInArrow(tidy(place), ", ".join(f"{n} bigint" for n in names)).withColumnRenamed("id", id_col)
