"""Collocations: phrases whose words occur together far more often than apart, per language.

Frequent phrases are found by partitioning the corpus into ``SHARDS`` shards. A phrase that occurs ``least`` times in all
occurs at least (least - 1) // SHARDS + 1 times in some shard, so each shard is mined completely with that lower support,
and the union of what is frequent in any shard misses nothing. One more pass counts the candidates exactly. A shard
is mined level by level: a phrase is looked at only if both phrases of one word less in it are frequent.

Counting passes share one reading: while the candidates of k words are counted over the whole corpus, phrases of
k + 1 words are mined in the shards. Each task adds up its own counts first, so a phrase that half of all texts hold
costs no more than another. Candidates and counts lie in sorted arrays on shared storage that workers memory-map.

Phrases are told apart by 64-bit hashes; the few that are returned get their text from one last pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.common import scratch_path, stored
from tessera.llm import words as w
from tessera.llm.pieces import word_strings
from tessera.llm.tables import HashTable, by_shard, shard_of, totals, write_shard

SHARDS = 2
#: Language of texts without one.
UNKNOWN = "und"
#: Counts that a task gathers before it passes them on.
BATCH_KEYS = 4 << 20

_BYTES = np.arange(256)
#: Marks that end a piece of text; no phrase goes beyond them.
_END = np.isin(_BYTES, [*b".,;:!?", *range(0x0A, 0x0E)])
_WORD = ~(_END | np.isin(_BYTES, [0x20, 0x09]))


@dataclass
class Run:
    """Words of a run of texts: keys that differ between languages, and the number of the piece that each is in."""

    texts: w.Texts
    words: w.Words
    keys: np.ndarray
    piece: np.ndarray

    def phrases(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all runs of n words, and which of them lie within one piece."""
        if n == 1:
            return self.keys, np.ones(len(self.keys), bool)
        keys = w.ngrams(self.keys, n)
        return keys, self.piece[:len(keys)] == self.piece[n - 1:]


def _runs(batches) -> Iterator[tuple[np.ndarray, Run]]:
    """The language of each text and the words, for batches of language and text."""
    for batch in batches:
        langs, at = batch.column(0), 0
        for texts in w.chunks(batch.column(1)):
            texts = w.Texts(texts.first, w.LOWER[texts.data], texts.bounds)
            words = w.split(texts, _WORD, w.AS_IS)
            names = langs.slice(at, len(texts)).dictionary_encode()
            own = next(w.chunks(names.dictionary.cast(pa.string())))
            code = w.split(own, np.ones(256, bool), w.AS_IS)
            # An empty name has no word and keeps the key 0.
            lang = np.zeros(len(own), np.uint64)
            lang[code.text_of] = code.hashes
            text = words.text_of
            ends = np.cumsum(_END[texts.data])[words.starts] if len(words.starts) else words.starts
            keys = w.mix(words.hashes + lang[names.indices.to_numpy()][text])
            yield np.array(names.dictionary.to_pylist(), object)[names.indices.to_numpy()], Run(texts, words, keys, ends + text)
            at += len(texts)


def _added(rows: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Add up (group, keys) within a task: batches of group, key, n. ``names`` are those of the three columns."""
    held: dict = {}
    size = 0

    def flush():
        for group, parts in held.items():
            keys, n = totals(*(np.concatenate(c) for c in zip(*parts)))
            for lo in range(0, len(keys), 1 << 17):
                part = keys[lo:lo + (1 << 17)].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([group] * len(part)), pa.array(part), pa.array(n[lo:lo + (1 << 17)])], names)

    for group, keys in rows:
        if len(keys):
            held.setdefault(group, []).append(np.unique(keys, return_counts=True))
            size += len(held[group][-1][0])
            if size > BATCH_KEYS:
                yield from flush()
                held, size = {}, 0
    yield from flush()


class Counts:
    """Counts of phrases in sorted arrays on shared storage."""

    def __init__(self, rows: DataFrame, shards: int):
        """Write ``rows`` (key, n: bigint) with distinct keys."""
        self.folder, self.shards = scratch_path(rows.sparkSession, "phrases"), shards
        folder = self.folder

        def add_shard(batches):
            for batch in batches:
                shard = shard_of(batch.column(0).to_numpy().view(np.uint64), shards)
                yield pa.RecordBatch.from_arrays([pa.array(shard), *batch.columns], ["shard", "key", "n"])

        def write(batches):
            for shard, part in by_shard(batches):
                keys, n = totals(part["key"].to_numpy().view(np.uint64), part["n"].to_numpy())
                write_shard(folder, shard, keys, n=n)
                yield pa.RecordBatch.from_pydict({"shard": [shard]})

        rows.select("key", "n").mapInArrow(add_shard, "shard int, key bigint, n bigint").repartitionById(
            shards, "shard").mapInArrow(write, "shard bigint").collect()

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Count of each key, 0 where there is none."""
        distinct, back = np.unique(keys, return_inverse=True)
        return HashTable.open(self.folder, self.shards, {"n": "<i8"}).find(distinct)[1]["n"][back]


class Unseen:
    """Picks keys that a task hasn't met lately, by a table of fixed size with one place for each hash."""

    def __init__(self):
        self.met = np.zeros(1 << 20, np.uint64)

    def __call__(self, keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct new ones among the keys at some positions, and the first position of each."""
        place = (keys[at] & np.uint64(len(self.met) - 1)).astype(np.int64)
        new = self.met[place] != keys[at]
        self.met[place] = keys[at]
        found, first = np.unique(keys[at[new]], return_index=True)
        return found, at[new][first]


def _count(docs: DataFrame, find: Callable[[Run], Iterator[tuple]]) -> DataFrame:
    """group, key and n of what ``find`` yields for the words of each run of texts."""

    def run(batches):
        yield from _added((row for _, words in _runs(batches) for row in find(words)), ["group", "key", "n"])

    return docs.mapInArrow(run, "group bigint, key bigint, n bigint").groupBy("group", "key").agg(F.sum("n").alias("n"))


def _frequent(docs: DataFrame, words: Counts, most_words: int, least: int, shards: int, parts: int) -> list[Counts]:
    """Exact counts of all phrases of 1, 2, ... words that occur ``least`` times."""
    support = (least - 1) // shards + 1
    levels, candidates = [words], None
    for n in range(2, most_words + 2):
        known = candidates or words

        def find(run: Run, n=n, known=known):
            shorter, inside = run.phrases(n - 1)
            held = inside.copy()
            held[inside] = known.find(shorter[inside]) > 0
            # Candidates of the level before are counted in all shards alike, as group -1.
            if n > 2:
                yield -1, shorter[held]
            if n <= most_words:
                keys, inside = run.phrases(n)
                yield TaskContext.get().partitionId() % shards, keys[inside & held[:len(keys)] & held[1:len(keys) + 1]]

        counted = stored(_count(docs, find).where(F.col("n") >= F.when(F.col("group") < 0, least).otherwise(support)),
                         f"phrases-{n}")
        if n > 2:
            levels.append(Counts(counted.where("group < 0"), parts))
        if n <= most_words:
            candidates = Counts(counted.where("group >= 0").groupBy("key").agg(F.max("n").alias("n")), parts)
    return levels


def _described(docs: DataFrame, levels: list[Counts]) -> DataFrame:
    """lang, key, size and a of every frequent phrase, counts of both sides of each cut, and its two shorter phrases.

    Tasks pass on only the words of the frequent phrases that they meet; counts are looked up once for each phrase.
    """
    most = len(levels)
    spelt = [f"w{i}" for i in range(most)]
    sides = [f"{side}{k}" for k in range(1, most) for side in ("l", "r")]
    numbers = ["key", "size", "a", "head", "tail", *sides]

    def spell(batches):
        unseen = [Unseen() for _ in range(most + 1)]
        for langs, run in _runs(batches):
            for n in range(2, most + 1):
                keys, inside = run.phrases(n)
                keys, at = unseen[n](keys, np.flatnonzero(inside))
                at = at[levels[n - 1].find(keys) > 0]
                words = [run.keys[at + i].view(np.int64) if i < n else np.zeros(len(at), np.int64) for i in range(most)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(langs[run.words.text_of[at]], pa.string()), pa.array(np.full(len(at), n)), *map(pa.array, words)],
                    ["lang", "size", *spelt])

    def look_up(batches):
        for batch in batches:
            size = batch.column(1).to_numpy()
            for n in range(2, most + 1):
                rows = np.flatnonzero(size == n)
                words = np.stack([batch.column(2 + i).to_numpy()[rows] for i in range(n)], 1).ravel().view(np.uint64)

                def part(start: int, many: int) -> np.ndarray:
                    """Keys of some neighbouring words of each phrase."""
                    return (words if many == 1 else w.ngrams(words, many))[np.arange(len(rows)) * n + start]

                key, head, tail = part(0, n), part(0, n - 1), part(1, n - 1)
                columns = [key.view(np.int64), size[rows], levels[n - 1].find(key), head.view(np.int64), tail.view(np.int64)]
                for k in range(1, most):
                    columns += [levels[k - 1].find(part(0, k)), levels[n - k - 1].find(part(k, n - k))
                                ] if k < n else [np.zeros(len(rows), np.int64)] * 2
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *map(pa.array, columns)], ["lang", *numbers])

    fields = lambda names: "lang string, " + ", ".join(f"{n} bigint" for n in names)
    return docs.mapInArrow(spell, fields(["size", *spelt])).distinct().mapInArrow(look_up, fields(numbers))


def _texts(docs: DataFrame, wanted: Counts, most_words: int) -> DataFrame:
    """key and text of the wanted phrases, with one blank between their words."""

    def run(batches):
        unseen = [Unseen() for _ in range(most_words + 1)]
        for _, words in _runs(batches):
            for n in range(2, most_words + 1):
                keys, inside = words.phrases(n)
                keys, at = unseen[n](keys, np.flatnonzero(inside))
                hit = wanted.find(keys) > 0
                strings = [word_strings(words.texts, words.words, at[hit] + i) for i in range(n)]
                phrase = pc.binary_join_element_wise(*strings, pa.scalar(" ", pa.large_string()))
                yield pa.RecordBatch.from_arrays([pa.array(keys[hit].view(np.int64)), phrase.cast(pa.string())],
                                                 ["key", "phrase"])

    return docs.mapInArrow(run, "key bigint, phrase string").distinct()


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)); the products may need more than 64 bits."""
    wide = [c.cast("decimal(19,0)") for c in (a, left, right)]
    above = (wide[0] * wide[0]).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", above, wide[1] * wide[2])


def collocations(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", most_words: int = 3, least: int = 10,
                 top: int = 2000, covered: float = 0.5, shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of 2 to ``most_words`` words of each language: lang, rank, phrase, a, l, r, n, score.

    Words are lower-cased (A-Z) and parted by blanks and tabs; phrases don't cross ``.,;:!?`` and line breaks. ``a`` counts
    the phrase, which must occur ``least`` times, and ``n`` all words of the language. Cutting the phrase in two, with ``l``
    and ``r`` occurrences of the parts, gives the score a * a / (l * r) in millionths; the cut with the lowest one counts,
    the first of equal ones. A phrase inside a longer one that occurs at least ``covered`` times as often is left out. Equal scores are
    ranked by ``a``, then by the phrase's bytes. Texts without a language count as ``und``; null texts have no words,
    and repeated rows count each.
    """
    docs = documents.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    parts = max(8, docs.rdd.getNumPartitions())

    def count_words(batches):
        for langs, run in _runs(batches):
            for lang in set(langs.tolist()):
                yield lang, run.keys[(langs == lang)[run.words.text_of]]

    words = stored(docs.mapInArrow(lambda batches: _added(count_words(batches), ["lang", "key", "n"]),
                                   "lang string, key bigint, n bigint").groupBy("lang", "key").agg(F.sum("n").alias("n")), "words")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    levels = _frequent(docs, Counts(words.where(F.col("n") >= least), parts), most_words, least, shards, parts)
    found = stored(_described(docs, levels), "phrases")
    longer = found.where("size > 2").select("a", F.explode(F.array("head", "tail")).alias("key")).groupBy("key").agg(
        F.max("a").alias("longer"))
    # array_min leaves out the nulls of cuts that a shorter phrase doesn't have.
    cuts = F.array(*(F.when(F.col("size") > k, F.struct(
        _score(F.col("a"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("cut"), F.col(f"l{k}").alias("l"),
        F.col(f"r{k}").alias("r"))) for k in range(1, most_words)))
    scored = (found.join(longer, "key", "left").where(F.coalesce(F.col("longer"), F.lit(0)) < covered * F.col("a"))
              .withColumn("cut", F.array_min(cuts)).select("lang", "key", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.col("score").desc(), F.col("a").desc()]
    # Phrases that tie with the last one stay until their texts are known.
    best = stored(scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order)))
                  .where(F.col("rank") <= top).drop("rank"), "best-phrases")
    texts = _texts(docs, Counts(best.select("key", "a").toDF("key", "n"), parts), most_words)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, F.col("phrase").cast("binary")))
    return (best.join(texts, "key").withColumn("rank", rank).where(F.col("rank") <= top).join(sizes, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
