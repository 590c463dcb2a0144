"""Language identification with a Bloom filter that answers for all languages at once.

Every slot of the filter is a bitmask with one bit for each language. An n-gram sets its languages' bits in
``PROBES`` slots; the AND of these slots tells all languages that may contain it. For a text, the bits are
counted per language over all its n-grams. A language's count holds false positives in proportion to how full
its slice of the filter is, which is subtracted, and the best rest decides.

The n-grams of a language are those over letters that make up most of its texts and are more frequent there than
in the average of the languages, counted over all labelled texts.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tessera.common import stored
from tessera.llm import words as w
from tessera.llm.pieces import by_text
from tessera.llm.tables import totals
from tessera.llm.workers import tidy

#: Length of the n-grams in bytes of lower-case text, where each run of other characters is one blank.
GRAM = 4
#: The filter: slots (a power of two) and slots per n-gram.
SLOTS, PROBES = 1 << 20, 2
#: Least share of a language's n-grams that one must have to be learnt; so there are at most 50,000 of them.
LEAST_SHARE = 1 / 50_000
#: How many times more frequent than in the mean of all languages an n-gram must be.
TYPICAL = 1.5
UNKNOWN = "und"
#: Counts that a task gathers before it passes them on.
BATCH_KEYS = 1 << 20

_BYTES = np.arange(256)
_LETTER = (_BYTES >= 97) & (_BYTES <= 122)


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Of every code point: whether it is a letter, and whether it belongs to a word (letters and their marks)."""
    kinds = np.array([unicodedata.category(chr(i))[0] for i in range(0x110000)])
    return kinds == "L", (kinds == "L") | (kinds == "M")


def letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes of lower-case UTF-8 text belong to words, and which begin a letter."""
    inside, begins = _LETTER[data], _LETTER[data]
    at = np.flatnonzero(data >= 0xC2)
    lead = data[at]
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    point = lead.astype(np.int64) & (0x7F >> size)
    for i in range(1, 4):
        more = size > i
        point[more] = point[more] << 6 | data[at[more] + i] & 0x3F
    letter, of_word = (kind[point] for kind in _letters())
    begins[at] = letter
    for i in range(4):
        inside[at[of_word & (size > i)] + i] = True
    return inside, begins


def grams(texts: w.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram keys of the letters of each text, the text of each, and whether a text has letters.

    A key packs the bytes themselves. What Unicode doesn't class as a letter or a mark on one is a blank.
    """
    data = w.LOWER[texts.data]
    letter, first = letters(data)
    has = by_text(first, texts.bounds) > 0
    shown = np.where(letter, data, 0x20)
    begins = np.zeros(len(data), bool)
    begins[texts.bounds[:-1][np.diff(texts.bounds) > 0]] = True
    # Keep letters and the first blank after them.
    keep = letter | begins
    keep[1:] |= letter[:-1]
    shown, at = shown[keep], np.flatnonzero(keep)
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(at, texts.bounds)))
    if len(shown) < GRAM:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), has
    n = len(shown) - GRAM + 1
    keys = np.zeros(n, np.uint64)
    for i in range(GRAM):
        keys = keys << np.uint64(8) | shown[i:i + n].astype(np.uint64)
    same = text[:n] == text[GRAM - 1:]
    return keys[same], text[:n][same], has


def _slots(keys: np.ndarray) -> list[np.ndarray]:
    mixed = w.mix(keys)
    return [(mixed >> np.uint64(24 * i) & np.uint64(SLOTS - 1)).astype(np.int64) for i in range(PROBES)]


@dataclass
class LanguageFilter:
    """Languages, the slots with a bit for each (64 languages to a layer), and how often each language's
    bits answer by chance."""

    languages: list[str]
    layers: np.ndarray
    chance: np.ndarray

    @classmethod
    def of(cls, by_language: dict[str, np.ndarray]) -> "LanguageFilter":
        layers = np.zeros((max(1, -(-len(by_language) // 64)), SLOTS), np.uint64)
        chance = np.zeros(len(by_language))
        for i, keys in enumerate(by_language.values()):
            bit = np.uint64(1) << np.uint64(i % 64)
            for slot in _slots(keys):
                layers[i // 64, slot] |= bit
            chance[i] = np.count_nonzero(layers[i // 64] & bit) / SLOTS
        return cls(list(by_language), layers, chance ** PROBES)

    def predict(self, texts: w.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each text."""
        keys, text, has = grams(texts)
        if not self.languages:
            return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        total = np.bincount(text, minlength=len(texts))
        share = np.zeros((len(texts), len(self.languages)))
        slots = _slots(keys)
        for i in range(len(self.languages)):
            if i % 64 == 0:
                masks = self.layers[i // 64][slots[0]]
                for slot in slots[1:]:
                    masks &= self.layers[i // 64][slot]
            hits = np.bincount(text[(masks >> np.uint64(i % 64) & np.uint64(1)).astype(bool)], minlength=len(texts))
            share[:, i] = (hits / np.maximum(total, 1) - self.chance[i]) / (1 - self.chance[i])
        share = np.maximum(share, 0) + 1e-9
        best = share.argmax(1)
        score = share.max(1) / share.sum(1)
        return (np.where(has, np.array(self.languages, object)[best], UNKNOWN), np.where(has, score, 0.0))


def train(documents: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilter:
    """Learn from every text with a language. Without any, every text will be ``und``."""
    rows = documents.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def count(batches):
        held: dict[str, list] = {}
        size = 0

        def flush():
            for lang, parts in held.items():
                keys, n = totals(*(np.concatenate(x) for x in zip(*parts)))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)),
                                                  pa.array(n)], ["lang", "gram", "n"])

        for batch in batches:
            langs, at = np.array(batch.column(0).to_pylist(), object), 0
            for chunk in w.chunks(batch.column(1)):
                keys, text, _ = grams(chunk)
                lang = langs[at:at + len(chunk)]
                names, code = np.unique(lang.astype(str), return_inverse=True)
                for i, name in enumerate(names):
                    held.setdefault(name, []).append(totals(*(lambda k: (k, np.ones(len(k), np.int64)))(keys[code[text] == i])))
                    size += len(held[name][-1][0])
                at += len(chunk)
            if size > BATCH_KEYS:
                yield from flush()
                held, size = {}, 0
        yield from flush()

    counts = rows.mapInArrow(tidy(count), "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = stored(counts, "language-grams")
    sizes = counts.groupBy("lang").agg(F.sum("n").alias("all"))
    sizes = {r["lang"]: r["all"] for r in sizes.collect()}
    total = F.create_map(*(F.lit(x) for pair in (sizes or {"": 1}).items() for x in pair))
    shares = counts.withColumn("share", F.col("n") / total[F.col("lang")])
    mean = shares.groupBy("gram").agg((F.sum("share") / max(len(sizes), 1)).alias("mean"))
    typical = shares.join(mean, "gram").where(F.col("share") >= (TYPICAL if len(sizes) > 1 else 0) * F.col("mean"))
    best = typical.where(F.col("share") >= LEAST_SHARE).select("lang", "gram").toPandas()
    found = {lang: rows["gram"].to_numpy().view(np.uint64) for lang, rows in best.groupby("lang")}
    # The language with the most text comes first, so that it wins a tie.
    return LanguageFilter.of({lang: found[lang] for lang in sorted(found, key=lambda x: (-sizes[x], x))})


def identify(documents: DataFrame, model: LanguageFilter, text_col: str = "text") -> DataFrame:
    """All columns of ``documents``, then lang_pred and lang_score (0 to 1).

    Texts that are null or have no letters are ``und`` with score 0. A text with letters but no known n-gram
    gets some language with a score near 1 / the number of languages.
    """
    filter_ = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop("lang_pred", "lang_score")
    at = kept.columns.index(text_col)
    names = [*kept.columns, "lang_pred", "lang_score"]

    def run(batches):
        for batch in batches:
            parts = [filter_.value.predict(chunk) for chunk in w.chunks(batch.column(at))]
            if parts:
                lang, score = (np.concatenate(c) for c in zip(*parts))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lang, pa.string()), pa.array(score)], names)

    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())])
    return kept.mapInArrow(tidy(run), schema)
