"""Benchmark passages in training documents, found by winnowing.

Of every ``WINDOW - GRAM + 1`` runs of GRAM words in a row, the one with the least hash is a fingerprint.
Two texts that share WINDOW words in a row therefore share a fingerprint within them. Benchmark items are
indexed by their fingerprints; a document's own fingerprints are joined with the index, and each hit is
extended to the windows of WINDOW words around it, which are shared if an item holds them too. Items shorter
than that are one window each and are found by the hash of all their words.

The index is sent to the workers in blocks of ``BLOCK_WORDS`` benchmark words, so its size there is
bounded; documents are read once for each block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import words as w
from tessera.llm.workers import tidy

WINDOW, GRAM = 10, 5
BLOCK_WORDS = 4 << 20


def fingerprints(grams: np.ndarray, span: int) -> np.ndarray:
    """Positions of the least hash of every ``span`` hashes in a row, the last of equal ones."""
    if len(grams) < span:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, span)
    return np.unique(np.arange(len(views)) + span - 1 - views[:, ::-1].argmin(1))


@dataclass
class Index:
    """Fingerprints of some benchmark items, and which items hold a window, by its length in words and its hash."""

    items: np.ndarray
    fingerprints: np.ndarray
    windows: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, items: np.ndarray, texts: pa.Array, window: int, gram: int) -> "Index":
        parts = [w.split(chunk, w.ALPHANUMERIC) for chunk in w.chunks(texts)]
        size = np.concatenate([p.counts for p in parts])
        hashes = np.concatenate([p.hashes for p in parts])
        first = np.cumsum(size) - size
        keys, windows = [np.zeros(0, np.uint64)], {}
        for i in np.flatnonzero(size >= window):
            grams = w.ngrams(hashes[first[i]:first[i] + size[i]], gram)
            keys.append(grams[fingerprints(grams, window - gram + 1)])
        for n in range(1, window + 1):
            of = np.flatnonzero(size >= n if n == window else size == n)
            if len(of):
                many = size[of] - n + 1
                item = np.repeat(of, many)
                at = np.arange(len(item)) - np.repeat(np.cumsum(many) - many - first[of], many)
                whole = w.ngrams(hashes, n)[at]
                windows[n] = _distinct(whole, item)
        return cls(items, np.unique(np.concatenate(keys)), windows)


def _distinct(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs in order."""
    order = np.lexsort((values, keys))
    keys, values = keys[order], values[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (values[1:] != values[:-1])
    return keys[new], values[new]


def _has(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whether the sorted keys, at least one, hold each wanted one."""
    return keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted


def passages(words: w.Words, index: Index, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """First word and end of the shared passages of a run of texts in order, then each text with each item it shares with.

    Windows are looked up by their hash wherever a fingerprint of an item is near, and those that a text repeats lead to
    their items once. So the work grows with the words, however repetitive text and items are.
    """
    hashes, text = words.hashes, words.text_of
    begins, ends, pairs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [(np.zeros(0, np.int64),) * 2]
    for n, (keys, items) in index.windows.items():
        at = w.within(words, n)
        if n == window and len(at):
            grams = w.ngrams(hashes, gram)
            marks = fingerprints(grams, window - gram + 1)
            marks = marks[_has(index.fingerprints, grams[marks])]
            near = np.zeros(len(hashes), bool)
            for i in range(window - gram + 1):
                near[marks[marks >= i] - i] = True
            at = at[near[at]]
        if len(at):
            whole = w.ngrams(hashes, n)[at]
            hit = _has(keys, whole)
            begins.append(at[hit])
            ends.append(at[hit] + n)
            key, of = _distinct(whole[hit], text[at[hit]])
            low = np.searchsorted(keys, key)
            many = np.searchsorted(keys, key, "right") - low
            pairs.append((np.repeat(of, many), items[np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - low, many)]))
    begin, end = np.concatenate(begins), np.concatenate(ends)
    order = np.argsort(begin, kind="stable")
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    # Passages that overlap or touch are one, but not across texts.
    new = np.ones(len(begin), bool)
    new[1:] = (begin[1:] > reach[:-1]) | (text[begin[1:]] != text[begin[:-1]])
    last = np.append(new[1:], True)[:len(begin)]
    return begin[new], reach[last], *_distinct(*map(np.concatenate, zip(*pairs)))


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, size: int):
    """The benchmark in blocks of about ``size`` words, as (item ids as text, texts)."""
    rows = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"),
                            (F.length(text_col) / 2 + 1).alias("most_words")).where("text != ''")
    blocks = max(1, -(-int(rows.agg(F.sum("most_words")).first()[0] or 0) // size))
    for block in range(blocks):
        table = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).select("item", "text").toArrow()
        yield np.array(table["item"].to_pylist(), object), table["text"].combine_chunks()


def contaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW, gram: int = GRAM,
                 block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document: id, n_words, n_hit, n_items, contaminated, items and spans.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case. ``spans`` are the
    passages (first word, end) shared with any item over ``window`` words or over the whole of a shorter
    item, merged where they overlap; n_hit counts their words. ``items`` are the ids, as text, of the items
    they come from; items without an id are searched too and count as one null. Null texts have no words, and items
    without words are never found. Every row of ``documents`` gives one, also if its id is null or repeated.
    """
    docs = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("digest"))
    found, blocks = None, 0
    for ids, texts in _blocks(benchmark, item_col, item_text_col, block_words):
        index = Index.of(ids, texts, window, gram) if len(ids) else None
        part = docs.mapInArrow(tidy(_search(docs.sparkSession.sparkContext.broadcast(index), window, gram)),
                               "id bigint, digest bigint, n_words bigint, items array<string>, spans array<bigint>")
        found, blocks = part if found is None else found.union(part), blocks + 1
    one = found.groupBy("id", "digest").agg(
        (F.count("*") / blocks).cast("int").alias("rows"),
        F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    # A span is one number, its first word above its end, so that sorting puts them in order.
    merged = F.expr("""aggregate(spans, cast(array() as array<struct<first: bigint, end: bigint>>), (done, x) ->
        if(size(done) > 0 and element_at(done, -1).end >= shiftright(x, 32),
           concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).first as first,
                  greatest(element_at(done, -1).end, x & 4294967295L) as end))),
           concat(done, array(struct(shiftright(x, 32) as first, x & 4294967295L as end)))))""")
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["first"])
    # Rows that repeat have the same result.
    return one.withColumn("spans", merged).withColumn("rows", F.explode(F.sequence(F.lit(1), "rows"))).select(
        F.col("id").alias(id_col), "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        (F.size("spans") > 0).alias("contaminated"), "items", "spans")


def _search(index, window: int, gram: int):
    def run(batches):
        for batch in batches:
            at = 0
            for chunk in w.chunks(batch.column(1)):
                words = w.split(chunk, w.ALPHANUMERIC)
                items: list = [[] for _ in range(len(chunk))]
                spans: list = [[] for _ in range(len(chunk))]
                if index.value:
                    begin, end, of, item = passages(words, index.value, window, gram)
                    text = words.text_of[begin]
                    first = words.per_text[text]
                    for t, span in zip(text.tolist(), ((begin - first) << 32 | (end - first)).tolist()):
                        spans[t].append(span)
                    for t, i in zip(of.tolist(), item.tolist()):
                        items[t].append(index.value.items[i])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(chunk)), batch.column(2).slice(at, len(chunk)), pa.array(words.counts),
                     pa.array(items, pa.list_(pa.string())), pa.array(spans, pa.list_(pa.int64()))],
                    ["id", "digest", "n_words", "items", "spans"])
                at += len(chunk)

    return run


