"""Quality rules from how a public vocabulary cuts a text.

Ordinary prose in a language that a vocabulary knows gives tokens of a typical length, few single-byte
tokens and a varied mix of tokens. Shouting, symbol noise, encoded data and repeated phrases leave these
ranges. Each measure is compared with a band around the usual value of the text's language or, where
that is unknown, of its main script. Bands come from quantiles over all documents of the group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tessera.common import quote, stored
from tessera.llm import words as w
from tessera.llm.pieces import PIECE_BPE, by_text, word_pieces

#: How far below and above the usual value a measure may lie, in distances between the quartiles of its group.
#: Values are compared after scaling by the square root of the token count, since short texts vary more.
BANDS = {"chars_per_token": (4.0, 6.0), "entropy": (2.0, 12.0)}
#: Single-byte tokens above the upper quartile of the group that a text may have, as a share of its tokens.
BYTE_SHARE_ABOVE = 0.05
MEASURES = ["chars_per_token", "byte_share", "entropy"]
#: How a measure changes with length, and how far it spreads, is a blend of what the group's own texts say and of what all
#: groups say. The group's own share is n / (n + this number) for n texts. Its level is always its own.
BORROWED_DOCUMENTS = 30
#: What a text counts in the line of another length, for each doubling between the two.
NEIGHBOUR_WEIGHT = 0.1

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_IN_LINE = np.arange(256) != 0x0A
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: First code points of the lead bytes of UTF-8 give the script: those of ASCII and Latin, then others in blocks.
_SCRIPTS = [(0x00, "latin"), (0xCD, "greek"), (0xD0, "cyrillic"), (0xD4, "other"), (0xD6, "hebrew"), (0xD8, "arabic"),
            (0xDC, "other"), (0xE0, "indic"), (0xE1, "other"), (0xE3, "east-asian"), (0xEE, "other")]
_SCRIPT_OF = np.searchsorted([lead for lead, _ in _SCRIPTS], np.arange(256), "right") - 1
_LETTER = ((np.arange(256) | 32) >= 97) & ((np.arange(256) | 32) <= 122) & (np.arange(256) < 128) | (np.arange(256) >= 0xC3)


def _repeats(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur before in the same text, and which occur there more than once."""
    both = w.mix(keys + w.mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(both, kind="stable")
    same = both[order][1:] == both[order][:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_[order[1:]] |= same
    any_[order[:-1]] |= same
    return later, any_


def _counts(texts: w.Texts, words: w.Words) -> list[np.ndarray]:
    """The COUNTS of each text."""
    inside = w.NOT_SPACE[texts.data]
    chars = by_text(inside & ((texts.data & 0xC0) != 0x80), texts.bounds)
    lines = w.split(texts, _IN_LINE, w.AS_IS)
    used = np.concatenate(([0], np.cumsum(inside)))
    with_word = used[lines.ends] > used[lines.starts]
    line_text = lines.text_of[with_word]
    again = _repeats(lines.hashes[with_word], line_text)[0]
    at = w.within(words, 3)
    twice = at[_repeats(w.ngrams(words.hashes, 3)[at], words.text_of[at])[1]]
    covered = np.zeros(len(words.hashes), bool)
    for i in range(3):
        covered[twice + i] = True
    return [words.counts, chars, by_text(_SYMBOL[texts.data], texts.bounds),
            np.bincount(line_text[again], minlength=len(texts)), by_text(covered, words.per_text)]


def _scripts(texts: w.Texts) -> list[str]:
    at = np.flatnonzero(_LETTER[texts.data])
    text = np.searchsorted(texts.bounds, at, "right") - 1
    many = np.bincount(text * len(_SCRIPTS) + _SCRIPT_OF[texts.data[at]], minlength=len(texts) * len(_SCRIPTS))
    return [_SCRIPTS[i][1] for i in many.reshape(len(texts), -1).argmax(1)]


def _entropy(ids: np.ndarray, text: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Entropy of each text's tokens in bits."""
    both = np.sort(text.astype(np.uint64) << np.uint64(32) | ids.astype(np.uint64))
    first = np.flatnonzero(np.concatenate(([True], both[1:] != both[:-1]))) if len(both) else np.zeros(0, int)
    many = np.diff(np.append(first, len(both)))
    of = (both[first] >> np.uint64(32)).astype(np.int64)
    part = many / np.maximum(size[of], 1)
    return np.bincount(of, -part * np.log2(part), len(size)).astype(float)


def measure(documents: DataFrame, text_col: str = "text", name: str = PIECE_BPE,
            vocabularies: str | None = None) -> DataFrame:
    """All other columns, then word and repeat counts, script, n_tokens and the MEASURES of each whole text."""
    out = [*COUNTS, "n_tokens", *MEASURES, "script"]
    kept = documents.drop(text_col, *out)
    names = [*kept.columns, *out]

    def run(batches):
        pieces = word_pieces(name, vocabularies)
        # Single-byte tokens follow the three special ones in this kind of vocabulary.
        for batch in batches:
            parts = []
            for chunk in w.chunks(batch.column(batch.num_columns - 1)):
                ids, size, words = pieces(chunk)
                counts = _counts(chunk, words)
                tokens = by_text(size, words.per_text)
                some = np.maximum(tokens, 1)
                text = np.repeat(np.arange(len(chunk)), tokens)
                raw = np.bincount(text[(ids >= 3) & (ids < 259)], minlength=len(chunk))
                parts.append((*counts, tokens, counts[1] / some, raw / some, _entropy(ids, text, tokens),
                              np.array(_scripts(chunk), object)))
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], *(pa.array(np.concatenate(c)) for c in zip(*parts))], names)

    schema = StructType([*kept.schema.fields, *(StructField(n, LongType()) for n in [*COUNTS, "n_tokens"]),
                         *(StructField(n, DoubleType()) for n in MEASURES), StructField("script", StringType())])
    return documents.select(*kept.columns, text_col).mapInArrow(run, schema)


def _own_share(n: Column) -> Column:
    return n / (n + BORROWED_DOCUMENTS)


def _lines(rows: DataFrame) -> DataFrame:
    """band_group, octave, and slope and start of each measure's usual line over the log of the token count.

    Every line runs through the mean of the group's texts in that octave and, by a small weight, in those around it, which
    decide where the octave has few texts. The slope leans on that of all groups the more, the fewer these texts are.
    """
    sums = {"n": F.count("*"), "x": F.sum("log"), "xx": F.sum(F.col("log") * F.col("log"))}
    for m in BANDS:
        sums |= {f"{m}_y": F.sum(m), f"{m}_xy": F.sum(F.col(m) * F.col("log"))}
    parts = stored(rows.groupBy("band_group", "octave").agg(*(c.alias(n) for n, c in sums.items())), "fertility-parts")
    weight = F.pow(F.lit(NEIGHBOUR_WEIGHT), F.abs(F.col("octave") - F.col("at")))
    pooled = (parts.select("band_group", F.col("octave").alias("at")).join(parts, "band_group").groupBy("band_group", "at")
              .agg(*(F.sum(F.col(n) * weight).alias(n) for n in sums)).withColumnRenamed("at", "octave"))
    spread = F.col("n") * F.col("xx") - F.col("x") * F.col("x")
    own = {m: F.when(spread > 1e-6 * F.col("n") * F.col("n"), (F.col("n") * F.col(f"{m}_xy") - F.col("x") * F.col(f"{m}_y"))
                     / spread).otherwise(0.0) for m in BANDS}
    lines = pooled.withColumns({f"{m}_own": slope for m, slope in own.items()}).withColumn("share", _own_share(F.col("n")))
    usual = lines.groupBy("octave").agg(*((F.sum(F.col(f"{m}_own") * F.col("share")) / F.sum("share")).alias(f"{m}_all") for m in BANDS))
    lines = lines.join(usual, "octave").withColumns(
        {f"{m}_slope": F.col("share") * F.col(f"{m}_own") + (1 - F.col("share")) * F.col(f"{m}_all") for m in BANDS})
    starts = ((F.col(f"{m}_y") - F.col(f"{m}_slope") * F.col("x")) / F.col("n") for m in BANDS)
    return lines.select("band_group", "octave", *(f"{m}_slope" for m in BANDS),
                        *(c.alias(f"{m}_start") for m, c in zip(BANDS, starts)))


def _bands(rows: DataFrame) -> DataFrame:
    """band_group, and the lowest and highest usual value of each measure's distance from its line."""
    quartiles = {m: F.percentile_approx(f"{m}_off", [0.25, 0.5, 0.75], 1000) for m in BANDS}
    own = rows.groupBy("band_group").agg(F.count("*").alias("n"), *(c.alias(m) for m, c in quartiles.items()),
                                         F.percentile_approx("byte_share", 0.75, 1000).alias("byte_share"))
    every = rows.agg(*(c.alias(f"{m}_all") for m, c in quartiles.items())).first()
    share, edges = _own_share(F.col("n")), {"byte_share_high": F.col("byte_share") + BYTE_SHARE_ABOVE}
    for m, (below, above) in BANDS.items():
        low, middle, high = every[f"{m}_all"] or (0.0, 0.0, 0.0)
        width = share * (F.col(m)[2] - F.col(m)[0]) + (1 - share) * (high - low)
        usual = share * F.col(m)[1] + (1 - share) * middle
        edges |= {f"{m}_low": usual - below * width, f"{m}_high": usual + above * width}
    return own.select("band_group", *(c.alias(n) for n, c in edges.items()))


def quality_rules(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", name: str = PIECE_BPE,
                  vocabularies: str | None = None) -> DataFrame:
    """Measure every whole text and judge it: all other columns, the counts and measures, then the verdict.

    ``base_failed``: fewer than 50 words, or over half of them in runs of three that recur. ``kept`` is false
    for these and for texts with a measure outside the band of their group. The group is the language, or
    the main script where that is null. What is usual depends on the length of a text: within each doubling
    of the token count it follows a straight line through texts of the same group. The only text of a group
    has nothing to be compared with and stays inside. Null texts have no words. Columns of the input that are named like
    results give way to them.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(measure(documents.drop("base_failed", "kept"), text_col, name, vocabularies)
                      .withColumn("base_failed", failed), "fertility")
    log = F.log2(F.greatest("n_tokens", F.lit(1)))
    # The caller's columns travel in one, so that none is mistaken for a figure of this operator.
    rows = measured.select(F.struct(*map(quote, measured.columns)).alias("document"), "n_tokens", "base_failed", *MEASURES,
                           F.coalesce(F.col(quote(lang_col)), F.concat(F.lit("script:"), "script")).alias("band_group"),
                           log.alias("log"), F.floor(log).alias("octave"))
    # Both tables of usual values are stored: known to be small, they are sent to the documents, else both sides are sorted.
    rows = rows.join(stored(_lines(rows.where("not base_failed")), "fertility-lines"), ["band_group", "octave"], "left")
    rows = rows.withColumns({f"{m}_off": (F.col(m) - F.col(f"{m}_start") - F.col(f"{m}_slope") * F.col("log")) * F.sqrt("n_tokens")
                             for m in BANDS})
    rows = rows.join(stored(_bands(rows.where("not base_failed")), "fertility-bands"), "band_group", "left")
    inside = F.col("byte_share") <= F.col("byte_share_high")
    for m in BANDS:
        inside &= F.col(f"{m}_off").between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    kept = ~F.col("base_failed") & F.coalesce(inside, F.lit(True))
    return rows.select(*(F.col("document")[c].alias(c) for c in measured.columns), kept.alias("kept"))
