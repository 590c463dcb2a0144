"""Ranked word search: the documents that match each query best, found through norm buckets.

A document is a vector of impacts, one for each query term that it holds; a query is a vector of term weights, and
the score is their product. Every task keeps the best documents per query that it has met and the score
that a further one must reach. It takes its documents in blocks, longest vectors first:

1. By Cauchy-Schwarz no score in a bucket exceeds the query's length times that of the bucket's longest vector.
   Where that is too little, the query skips the bucket.
2. Inside, a query's heaviest terms are multiplied out, and the inequality bounds only the remaining coordinates.
3. Documents that may still reach the score are scored exactly, in integers.

Documents are read twice, once for term frequencies and once for the search, and their texts are never shuffled.
Queries are sent to the workers in blocks of ``BLOCK_QUERIES``, so what is sent has a fixed bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import words as w

#: Documents returned for each query.
TOP = 50
#: Queries, and distinct terms of theirs, that are sent to the workers at a time.
BLOCK_QUERIES = 2048
#: Coordinates of the document vectors that a task gathers before it orders them by length.
BLOCK_ENTRIES = 1 << 20
#: A bucket ends where vectors are shorter than this share of its longest one.
SHORTEST = 0.9
#: Pairs of a query and a document that are bounded at a time.
GRID = 1 << 19
#: Share of a query's squared length that its heaviest terms make up at least.
HEAVY = 0.9
#: Groups into which the results of all tasks are dealt before the last ranking of a query.
MERGE_GROUPS = 64
_NO_ID = np.iinfo(np.int64).max
_SLACK = 1 + 1e-9


@dataclass
class Queries:
    """Distinct terms of a block of queries, and each query's terms by their number (``bounds`` into ``of``)."""

    terms: np.ndarray
    of: np.ndarray
    bounds: np.ndarray

    @classmethod
    def parse(cls, texts: pa.Array) -> "Queries":
        parts = [w.split(chunk, w.ALPHANUMERIC) for chunk in w.chunks(texts)]
        hashes = [np.unique(p.hashes[a:b]) for p in parts for a, b in zip(p.per_text[:-1], p.per_text[1:])]
        terms, of = np.unique(np.concatenate(hashes), return_inverse=True)
        return cls(terms, of, np.cumsum([0, *map(len, hashes)]))

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Corpus:
    """How many documents have terms, how many terms they have in all, and the weight of each query term."""

    documents: int
    length: int
    weights: np.ndarray


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of several ranges in a row, and the range that each belongs to."""
    of = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(of)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes), of


def _term_counts(texts: w.Texts, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, number and occurrences of each query term in each text, and how many terms the texts have in all."""
    words = w.split(texts, w.ALPHANUMERIC)
    at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    known = terms[at] == words.hashes
    both, many = np.unique(words.text_of[known] * len(terms) + at[known], return_counts=True)
    return both // len(terms), both % len(terms), many, words.counts


def _statistics(documents: DataFrame, terms: np.ndarray) -> Corpus:
    """One pass over the texts. Only as many numbers as there are query terms reach the driver."""
    sent = documents.sparkSession.sparkContext.broadcast(terms)

    def count(batches):
        # After the terms come the numbers of documents and of all their terms.
        total = np.zeros(len(sent.value) + 2, np.int64)
        for batch in batches:
            for chunk in w.chunks(batch.column(1)):
                _, term, _, size = _term_counts(chunk, sent.value)
                total += np.bincount(term, minlength=len(total))
                total[-2:] += np.count_nonzero(size), size.sum()
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "n"])

    total = np.zeros(len(terms) + 2, np.int64)
    for term, n in documents.mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect():
        total[term] = n
    most = 2 * int(total[-2]) + 2
    weights = [math.floor(1000 * math.log(most / (2 * df + 1))) for df in total[:-2].tolist()]
    return Corpus(int(total[-2]), int(total[-1]), np.array(weights, np.int64))


@dataclass
class Vectors:
    """Impacts of a block of documents, longest vectors first; ``keys`` pack document and term in ascending order."""

    ids: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray
    impacts: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, sizes: np.ndarray, doc: np.ndarray, term: np.ndarray, many: np.ndarray, corpus: Corpus,
           terms: int) -> "Vectors":
        distinct, back = np.unique(sizes, return_inverse=True)
        # Python's integers have no upper limit, and there are few distinct sizes.
        part = [50 + 50 * n * corpus.documents // corpus.length for n in distinct.tolist()]
        impact = 1_000_000_000 * many // (1000 * many + 20 * np.array(part, np.int64)[back][doc])
        lengths = np.sqrt(np.bincount(doc, impact.astype(float) ** 2, len(ids)))
        order = np.argsort(-lengths, kind="stable")[:np.count_nonzero(lengths)]
        place = np.zeros(len(ids), np.int64)
        place[order] = np.arange(len(order))
        keys = place[doc] * terms + term
        by = np.argsort(keys)
        return cls(ids[order], lengths[order], keys[by], impact[by])

    def buckets(self, most: int) -> Iterator[tuple[int, int]]:
        """Runs of documents of similar length. The first are short, so that a query soon has a score to beat."""
        lo, size = 0, 64
        while lo < len(self.ids):
            near = int(np.searchsorted(-self.lengths, -SHORTEST * self.lengths[lo], "right"))
            hi = min(max(near, lo + 1), lo + min(size, most))
            yield lo, hi
            lo, size = hi, size * 2


class Search:
    """The best documents of each query among those met so far."""

    def __init__(self, queries: Queries, corpus: Corpus, top: int):
        self.queries, self.corpus, self.top = queries, corpus, top
        n, of_query = len(queries), np.repeat(np.arange(len(queries)), np.diff(queries.bounds))
        weight = corpus.weights[queries.of].astype(float)
        self.length = np.sqrt(np.bincount(of_query, weight ** 2, n))
        # A query's terms by falling weight; heavy ones are those before HEAVY of the squared length is reached.
        order = np.lexsort((-weight, of_query))
        before = np.cumsum(weight[order] ** 2) - weight[order] ** 2
        first = queries.bounds[:-1][of_query]
        before -= before[np.minimum(first, max(len(before) - 1, 0))]
        heavy = order[before < HEAVY * self.length[of_query] ** 2]
        rest = self.length ** 2 - np.bincount(of_query[heavy], weight[heavy] ** 2, n)
        self.rest = np.sqrt(np.maximum(rest, 0)) * _SLACK
        # For each term, the queries in which it is heavy.
        by_term = heavy[np.argsort(queries.of[heavy], kind="stable")]
        self.heavy_query, self.heavy_weight = of_query[by_term], weight[by_term]
        self.heavy_bounds = np.searchsorted(queries.of[by_term], np.arange(len(queries.terms) + 1))
        self.found = np.zeros((3, 0), np.int64)  # query, score, id
        self.least = np.ones(n)

    def add(self, vectors: Vectors) -> None:
        for lo, hi in vectors.buckets(max(1, GRID // len(self.queries))):
            open_ = self.length * vectors.lengths[lo] * _SLACK >= self.least
            if open_.any():
                query, doc = self._survivors(vectors, lo, hi, open_)
                self._keep(query, self._scores(vectors, query, doc), vectors.ids[doc])

    def _survivors(self, vectors: Vectors, lo: int, hi: int, open_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a document of the bucket whose score may be high enough."""
        terms, size = len(self.queries.terms), hi - lo
        a, b = np.searchsorted(vectors.keys, (lo * terms, hi * terms))
        doc, term = vectors.keys[a:b] // terms - lo, vectors.keys[a:b] % terms
        at, entry = _ranges(self.heavy_bounds[term], self.heavy_bounds[term + 1] - self.heavy_bounds[term])
        used = open_[self.heavy_query[at]]
        at, entry = at[used], entry[used]
        impact = vectors.impacts[a:b][entry].astype(float)
        cell, cells = self.heavy_query[at] * size + doc[entry], len(self.queries) * size
        score = np.bincount(cell, impact * self.heavy_weight[at], cells).reshape(-1, size)
        left = vectors.lengths[lo:hi] ** 2 * _SLACK - np.bincount(cell, impact ** 2, cells).reshape(-1, size)
        bound = score * _SLACK + self.rest[:, None] * np.sqrt(np.maximum(left, 0)) + 1
        query, doc = np.nonzero((bound >= self.least[:, None]) & open_[:, None])
        return query, doc + lo

    def _scores(self, vectors: Vectors, query: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Exact scores of pairs of a query and a document."""
        sizes = np.diff(self.queries.bounds)[query]
        scores = np.zeros(len(query), np.int64)
        cuts = np.searchsorted(np.cumsum(sizes), np.arange(0, int(sizes.sum()), 4 * GRID))
        for lo, hi in zip(cuts, [*cuts[1:], len(query)]):
            at, pair = _ranges(self.queries.bounds[query[lo:hi]], sizes[lo:hi])
            term = self.queries.of[at]
            key = doc[lo:hi][pair] * len(self.queries.terms) + term
            place = np.minimum(np.searchsorted(vectors.keys, key), len(vectors.keys) - 1)
            part = np.where(vectors.keys[place] == key, self.corpus.weights[term] * vectors.impacts[place], 0)
            scores[lo:hi] = np.add.reduceat(part, np.cumsum(sizes[lo:hi]) - sizes[lo:hi])
        return scores

    def _keep(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        enough = score >= self.least[query]
        rows = np.concatenate((self.found, np.stack((query, score, ids))[:, enough]), 1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.searchsorted(rows[0], np.arange(len(self.queries)))
        self.found = rows[:, np.arange(rows.shape[1]) - first[rows[0]] < self.top]
        many = np.bincount(self.found[0], minlength=len(self.queries))
        full = many >= self.top
        self.least[full] = self.found[1][(np.cumsum(many) - 1)[full]]


def _search(sent, top: int, block_entries: int):
    def run(batches):
        queries, corpus = sent.value
        search, held, entries = Search(queries, corpus, top), [], 0

        def flush() -> None:
            first = np.cumsum([0, *(len(h[0]) for h in held)])
            ids, sizes, doc, term, many = (np.concatenate(c) for c in zip(*((i, s, d + f, t, n) for (i, s, d, t, n), f
                                                                           in zip(held, first))))
            search.add(Vectors.of(ids, sizes, doc, term, many, corpus, len(queries.terms)))

        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            for chunk in w.chunks(batch.column(1)):
                doc, term, many, size = _term_counts(chunk, queries.terms)
                held.append((ids[:len(chunk)], size, doc, term, many))
                ids, entries = ids[len(chunk):], entries + len(doc)
                if entries >= block_entries:
                    flush()
                    held, entries = [], 0
        if held:
            flush()
        query, score, ids = search.found
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(ids, mask=ids == _NO_ID), pa.array(score),
             pa.array(np.full(len(ids), TaskContext.get().partitionId() % MERGE_GROUPS))], ["query", "id", "score", "part"])

    return run


def search(documents: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text", top: int = TOP,
           block_queries: int = BLOCK_QUERIES, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """The ``top`` documents of highest positive score for each query: item, rank (from 1), id, score.

    Terms are runs of digits, letters and non-ASCII characters, with A-Z in lower case. A document's score is the sum
    over the query's distinct terms of weight times impact: rare terms weigh more, and repeats and long documents add
    less. Equal scores are ranked by ascending id, documents without an id last. Rows of ``documents`` that repeat are
    ranked each; a repeated row of ``queries`` is answered once, and rows that only share their id are separate queries.
    Null texts have no terms and are neither found nor answered.
    """
    docs = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    items = queries.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text != ''").distinct()
    blocks = max(1, -(-items.count() // block_queries))
    order = [F.col("score").desc(), F.col("id").asc_nulls_last()]
    found = None
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        parsed = Queries.parse(table["text"]) if len(table) else None
        if parsed is None or not len(parsed.terms):
            continue
        sent = docs.sparkSession.sparkContext.broadcast((parsed, _statistics(docs, parsed.terms)))
        rows = docs.mapInArrow(_search(sent, top, block_entries), "query bigint, id bigint, score bigint, part bigint")
        for keys in (["query", "part"], ["query"]):
            rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(
                F.col("rank") <= top)
        names = docs.sparkSession.createDataFrame(
            pa.table({"query": np.arange(len(table)), "item": table["item"]}))
        part = rows.join(F.broadcast(names), "query").select(
            F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
        found = part if found is None else found.union(part)
    if found is None:
        return items.select(F.col("item").alias(item_col), F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias(id_col),
                            F.lit(0).cast("bigint").alias("score")).where("false")
    return found
