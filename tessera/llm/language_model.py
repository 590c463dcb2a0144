"""An interpolated modified Kneser-Ney bigram model that Spark counts and workers memory-map.

Training makes two passes. The first counts words, whose rank in the sorted hash array is their
number. The second counts pairs of neighbouring words, each packed into one 64-bit key, and
writes them as sorted arrays, one shard per task. The arrays lie on shared storage, grow with the
corpus, and are memory-mapped for scoring, so neither the driver nor a worker holds the model.

For a word w after v (a text begins after its own start mark, and ends with an end mark):

    p(w | v) = (c(v w) - D(c(v w))) / c(v) + g(v) * p(w)
    p(w)     = (n(w) - E(n(w))) / n + h / (V + 1)

c counts pairs, n(w) the distinct words seen before w, D and E are the three discounts of the
modified method from the counts of counts, g and h give back what they take. Unknown words share
the last term, so the probabilities over the V known words and one unknown add up to 1.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tessera.common import scratch_path, stored
from tessera.llm import words as w
from tessera.llm.tables import HashTable, by_shard, shard_of, totals, write_shard

#: Hash of the mark that ends every text.
END = np.uint64(0x9E3779B97F4A7C15)
#: Keys that a task gathers before it passes them on summed.
BATCH_KEYS = 4 << 20
#: Pairs that one shard of the model holds on average at most.
SHARD_PAIRS = 4 << 20

_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BACK_A, _BACK_B = (np.uint64(pow(int(x), -1, 1 << 64)) for x in (_MIX_A, _MIX_B))


def _unmix(x: np.ndarray) -> np.ndarray:
    """Inverse of words.mix."""
    x = (x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))) * _BACK_B
    x = (x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))) * _BACK_A
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def tokens(texts: w.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words followed by its end mark, and the bounds of each text in them."""
    words = w.split(texts)
    ends = words.per_text[1:]
    return np.insert(words.hashes, ends, END), words.per_text + np.arange(len(words.per_text))


def discounts(n: list[int]) -> list[float]:
    """The three discounts, from how many entries have count 1, 2, 3 and 4."""
    if not all(n):
        # Too little text for an estimate: the usual absolute discount.
        return [0.5, 0.5, 0.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.01), i + 1 - 0.01) for i in range(3)]


@dataclass(frozen=True)
class LanguageModel:
    """Where the arrays of a trained model lie, and its few overall numbers."""

    folder: str
    word_shards: int
    pair_shards: int
    first_number: tuple[int, ...]
    words: int
    train_tokens: int
    pair_discounts: tuple[float, ...] = ()
    unknown: float = 0.0

    def numbers(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each word (``words`` if unknown) and its count in training."""
        distinct, back = np.unique(keys, return_inverse=True)
        table = HashTable.open(f"{self.folder}/words", self.word_shards, {"count": "<i8", "rank": "<i4"})
        found, values = table.find(distinct)
        number = values["rank"] + np.array(self.first_number, np.int64)[shard_of(distinct, self.word_shards)]
        return np.where(found, number, self.words)[back], values["count"][back]

    def pair_keys(self, numbers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Key of each token with the one before it; the start mark has the number words + 1."""
        before = np.concatenate(([0], numbers[:-1]))
        before[bounds[:-1]] = self.words + 1
        return w.mix(before.astype(np.uint64) << np.uint64(32) | numbers.astype(np.uint64))

    def spread(self, numbers: np.ndarray) -> np.ndarray:
        """Keys in the order of the numbers that fill the range of a hash evenly."""
        return numbers.astype(np.uint64) * np.uint64((1 << 64) // (self.words + 2))

    def _of_word(self, numbers: np.ndarray) -> dict[str, np.ndarray]:
        distinct, back = np.unique(numbers, return_inverse=True)
        table = HashTable.open(f"{self.folder}/weights", self.word_shards, WEIGHTS)
        return {n: v[back] for n, v in table.find(self.spread(distinct))[1].items()}

    def log10(self, numbers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """log10 probability of each token after the one before it."""
        distinct, back = np.unique(self.pair_keys(numbers, bounds), return_inverse=True)
        pairs = HashTable.open(f"{self.folder}/pairs", self.pair_shards, {"count": "<u4"})
        count = pairs.find(distinct)[1]["count"].astype(np.int64)
        before, word = _parted(distinct)
        history, lower = self._of_word(before), self._of_word(word)["lower"] + self.unknown
        total = np.maximum(history["total"], 1)
        taken = np.array([0.0, *self.pair_discounts])[np.minimum(count, 3)]
        back_off = np.where(history["total"] > 0, history["freed"] / total, 1.0)
        return np.log10((count - taken) / total + back_off * lower)[back]


#: Per word: pairs that it begins, what their discounts free, and its own discounted share of all histories.
WEIGHTS = {"total": "<i8", "freed": "<f8", "lower": "<f8"}


def _parted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the two words of a pair."""
    pair = _unmix(keys)
    return (pair >> np.uint64(32)).astype(np.int64), (pair & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _summed(rows, shards: int):
    """Sum (keys, weights) within a task and yield them as batches by shard."""
    held, size = [], 0
    for keys, weights in rows:
        held.append((keys, weights))
        size += len(keys)
        if size >= BATCH_KEYS:
            held = [totals(*(np.concatenate(x) for x in zip(*held)))]
            if len(held[0][0]) > BATCH_KEYS // 2:
                yield from _batches(*held[0], shards)
                held = []
            size = sum(len(x[0]) for x in held)
    if held:
        yield from _batches(*totals(*(np.concatenate(x) for x in zip(*held))), shards)


def _batches(keys: np.ndarray, weights: np.ndarray, shards: int):
    for lo in range(0, len(keys), 1 << 18):
        part = keys[lo:lo + (1 << 18)]
        yield pa.RecordBatch.from_arrays([pa.array(shard_of(part, shards)), pa.array(part.view(np.int64)),
                                          pa.array(weights[lo:lo + (1 << 18)])], ["shard", "key", "n"])


def _gather(batches) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """All rows of a task by shard, summed."""
    held: dict[int, list] = {}
    for batch in batches:
        shard, keys, n = (c.to_numpy() for c in batch.columns)
        for s in np.unique(shard):
            held.setdefault(int(s), []).append((keys[shard == s].view(np.uint64), n[shard == s]))
    return {s: totals(*(np.concatenate(x) for x in zip(*parts))) for s, parts in held.items()}


def train(documents: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count a bigram model over every text of ``documents``; null texts count as empty ones."""
    texts = documents.select(F.col(text_col).alias("text"))
    folder = scratch_path(documents.sparkSession, "language-model")
    shards = max(8, texts.rdd.getNumPartitions())

    def count_words(batches):
        found = (tokens(chunk)[0] for batch in batches for chunk in w.chunks(batch.column(0)))
        yield from _summed(((keys, np.ones(len(keys), np.int64)) for keys in found), shards)

    def write_words(batches):
        for shard, (keys, n) in _gather(batches).items():
            write_shard(f"{folder}/words", shard, keys, count=n, rank=np.arange(len(keys), dtype="<i4"))
            yield pa.RecordBatch.from_pydict({"shard": [shard], "words": [len(keys)], "tokens": [int(n.sum())]})

    written = (texts.mapInArrow(count_words, "shard int, key bigint, n bigint").repartitionById(shards, "shard")
               .mapInArrow(write_words, "shard bigint, words bigint, tokens bigint").collect())
    sizes = dict.fromkeys(range(shards), 0) | {r["shard"]: r["words"] for r in written}
    first = np.cumsum([0, *sizes.values()]).tolist()
    train_tokens = sum(r["tokens"] for r in written)
    return _with_pairs(texts, LanguageModel(folder, shards, max(shards, -(-train_tokens // SHARD_PAIRS)),
                                            tuple(first[:-1]), first[-1], train_tokens))


def _with_pairs(texts: DataFrame, model: LanguageModel) -> LanguageModel:
    """Second pass: count and write the pairs, then the weights that they give each word."""
    folder, shards = model.folder, model.pair_shards

    def count_pairs(batches):
        found = (tokens(chunk) for batch in batches for chunk in w.chunks(batch.column(0)))
        keys = (model.pair_keys(model.numbers(hashes)[0], bounds) for hashes, bounds in found)
        yield from _summed(((k, np.ones(len(k), np.int64)) for k in keys), shards)

    # What the pairs of a shard say of each word: how many it begins, in all and by their count, how often
    # they occur, and how many distinct words come before it.
    names = ["number", "begun", "one", "two", "three", "four", "total", "before"]

    def write_pairs(batches):
        for shard, (keys, n) in _gather(batches).items():
            write_shard(f"{folder}/pairs", shard, keys, count=np.minimum(n, 0xFFFFFFFF).astype("<u4"))
            before, word = _parted(keys)
            numbers, at = np.unique(np.concatenate((before, word)), return_inverse=True)
            v, u, size = at[:len(n)], at[len(n):], len(numbers)
            columns = [numbers, np.bincount(v, minlength=size),
                       *(np.bincount(v[n == i], minlength=size) for i in range(1, 5)),
                       np.bincount(v, n, size).astype(np.int64), np.bincount(u, minlength=size)]
            for lo in range(0, size, 1 << 17):
                yield pa.RecordBatch.from_arrays([pa.array(c[lo:lo + (1 << 17)]) for c in columns], names)

    stats = stored(texts.mapInArrow(count_pairs, "shard int, key bigint, n bigint").repartitionById(shards, "shard")
                   .mapInArrow(write_pairs, ", ".join(f"{n} bigint" for n in names))
                   .groupBy("number").agg(*(F.sum(n).alias(n) for n in names[1:])), "word-stats")
    whole = stats.agg(*(F.sum(n).alias(n) for n in names[1:]), F.sum((F.col("before") > 0).cast("int")).alias("words"),
                      *(F.sum((F.col("before") == i).cast("int")).alias(f"before_{i}") for i in range(1, 5))).first()
    upper = discounts([whole[n] or 0 for n in ("one", "two", "three", "four")])
    lower = discounts([whole[f"before_{i}"] or 0 for i in range(1, 5)])
    histories = max(whole["before"] or 0, 1)
    more = F.col("begun") - F.col("one") - F.col("two")
    taken = (F.when(F.col("before") == 0, 0.0).when(F.col("before") == 1, lower[0])
             .when(F.col("before") == 2, lower[1]).otherwise(lower[2]))
    weights = stats.select("number", "total", (F.col("one") * upper[0] + F.col("two") * upper[1] + more * upper[2])
                           .alias("freed"), ((F.col("before") - taken) / histories).alias("lower"),
                           (taken / histories).alias("taken"))
    given_back = weights.agg(F.sum("taken")).first()[0] or 1.0

    def add_shard(batches):
        for batch in batches:
            shard = shard_of(model.spread(batch.column(0).to_numpy()), model.word_shards)
            yield pa.RecordBatch.from_arrays([pa.array(shard), *batch.columns[:4]],
                                             ["shard", "number", "total", "freed", "lower"])

    def write_weights(batches):
        for shard, part in by_shard(batches):
            part = part.sort_by("number")
            write_shard(f"{folder}/weights", shard, model.spread(part["number"].to_numpy()),
                        **{n: part[n].to_numpy().astype(t) for n, t in WEIGHTS.items()})
            yield pa.RecordBatch.from_pydict({"shard": [shard]})

    fields = "shard int, number bigint, total bigint, freed double, lower double"
    weights.mapInArrow(add_shard, fields).repartitionById(model.word_shards, "shard").mapInArrow(
        write_weights, "shard bigint").collect()
    return replace(model, pair_discounts=tuple(upper), unknown=given_back / (model.words + 1))


def score(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Score every text: all other columns of ``documents``, then these.

    n_tokens (words and one end mark), n_known (tokens seen in training), train_tokens, base_score
    (log10 probability by word counts alone, each raised by 0.5), score (by the model) and perplexity.
    Null texts are scored as empty ones.
    """
    out = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = documents.drop(text_col, *out, "perplexity")
    names = [*kept.columns, *out]

    def score_batches(batches):
        for batch in batches:
            parts = []
            for chunk in w.chunks(batch.column(batch.num_columns - 1)):
                hashes, bounds = tokens(chunk)
                numbers, count = model.numbers(hashes)
                base = np.log10((count + 0.5) / (model.train_tokens + 0.5 * (model.words + 1)))
                by_text = [np.add.reduceat(x, bounds[:-1]) for x in
                           ((count > 0).astype(np.int64), base, model.log10(numbers, bounds))]
                parts.append((np.diff(bounds), by_text[0], np.full(len(chunk), model.train_tokens), *by_text[1:]))
            columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
            if columns:
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names)

    schema = StructType([*kept.schema.fields, *(StructField(n, LongType()) for n in out[:3]),
                         *(StructField(n, DoubleType()) for n in out[3:])])
    return documents.select(*kept.columns, text_col).mapInArrow(score_batches, schema).withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
