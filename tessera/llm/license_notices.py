"""Short licence notices in texts, also misspelt ones.

Texts are searched as lower-case words with one blank between them. A notice that may differ by k bytes is cut
into k + 1 pieces; wherever it stands, at least one piece stands unchanged. One automaton finds the pieces of all
notices in a single pass, and only around these does the ``regex`` library look for the whole notice within its number
of edits. Notices that stand unchanged are found by the same pass as a whole, every place of them.

Edits are counted in bytes of UTF-8: an accented letter instead of a plain one counts as two.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType, StringType

from tessera.llm import words as w


@dataclass(frozen=True)
class Notice:
    """Lower-case words that name a licence, and how many bytes may be added, missing or different."""

    label: str
    text: str
    edits: int = 0


#: Phrases that name the commonest licences of web text.
NAMES = [Notice("gpl", "gnu general public license", 2), Notice("apache", "apache license", 1), Notice("cc-by", "cc by"),
         Notice("mit", "mit license", 1)]
#: More names, and the sentences by which licences are usually granted.
NOTICES = NAMES + [
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("agpl", "gnu affero general public license", 2),
    Notice("gpl", "this program is free software you can redistribute it and or modify it", 4),
    Notice("apache-2.0", "apache license version 2 0", 2),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 4),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 4),
    Notice("bsd", "bsd license", 1),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", 4),
    Notice("cc-by-sa", "cc by sa"), Notice("cc-by-nc", "cc by nc"), Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-nc-sa", "cc by nc sa"), Notice("cc-by-nc-nd", "cc by nc nd"),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("all-rights-reserved", "all rights reserved", 1),
]

MATCH = StructType([StructField("label", StringType()), StructField("notice", StringType()),
                    *(StructField(n, LongType()) for n in ("first_word", "end_word", "edits"))])


def pieces(notice: Notice) -> list[tuple[int, str]]:
    """Start and text of edits + 1 pieces of about equal length."""
    cuts = np.linspace(0, len(notice.text), notice.edits + 2).astype(int).tolist()
    return [(a, notice.text[a:b]) for a, b in zip(cuts, cuts[1:])]


class Finder:
    """Finds notices in runs of texts. Positions are those of the bytes of the searched form."""

    def __init__(self, notices: list[Notice]):
        self.notices = notices
        leads = defaultdict(list)
        for number, notice in enumerate(notices):
            leads[notice.text].append((number, None))
            for start, piece in pieces(notice) if notice.edits else []:
                leads[piece].append((number, start))
        self.seeds = ahocorasick.Automaton()
        for text, what in leads.items():
            self.seeds.add_word(text, (len(text), what))
        self.seeds.make_automaton()
        # (?b) takes the match with the fewest edits. It consists of whole words of one text.
        self.patterns = [regex.compile(r"(?b)(?<=[ \n])(?=[^ \n])(?:%s){e<=%d:[^\n]}(?<=[^ \n])(?=[ \n])" % (n.text, n.edits))
                         for n in notices]
        # The same notices stand in many documents with the same words around them.
        self.closest = lru_cache(1 << 14)(self._closest)

    def _closest(self, number: int, around: str) -> tuple[int, int, int] | None:
        found = self.patterns[number].search(around)
        return found and (*found.span(), sum(found.fuzzy_counts))

    def __call__(self, texts: w.Texts) -> tuple[np.ndarray, list[list[tuple]]]:
        """The number of words of each text, and its matches as (label, notice, first word, end, edits)."""
        data, starts, bounds = searched(texts)
        shown = data.tobytes().decode("latin-1")
        matches, near = set(), set()
        for last, (size, what) in self.seeds.iter(shown):
            begin = last + 1 - size
            for number, start in what:
                if start is not None:
                    near.add((number, begin - start))
                elif shown[begin - 1] in " \n" and shown[last + 1] in " \n":
                    matches.add((0, begin, last + 1, number))
        for number, begin in near - {(number, begin) for _, begin, _, number in matches}:
            notice = self.notices[number]
            # One byte more on each side, to see where words begin and end.
            lo, hi = max(begin - notice.edits - 1, 0), begin + len(notice.text) + notice.edits + 1
            if match := self.closest(number, shown[lo:hi]):
                matches.add((match[2], lo + match[0], lo + match[1], number))
        first_words = np.searchsorted(starts, bounds)
        found: list = [[] for _ in range(len(texts))]
        taken = set()
        for edits, begin, end, number in sorted(matches):
            first, after = np.searchsorted(starts, (begin, end)).tolist()
            places = {(number, i) for i in range(first, after)}
            if not edits or taken.isdisjoint(places):
                taken |= places
                text = int(np.searchsorted(bounds, begin, "right")) - 1
                notice, before = self.notices[number], int(first_words[text])
                found[text].append((notice.label, notice.text, first - before, after - before, edits))
        return np.diff(first_words), [sorted(f, key=lambda m: m[2:]) for f in found]


def searched(texts: w.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of texts with one blank after each and a line break before and after each text; word starts; text bounds."""
    data = np.insert(w.LOWER[texts.data], texts.bounds, 0x0A)
    word, edge = w.ALPHANUMERIC[data], np.zeros(len(data), bool)
    edge[texts.bounds + np.arange(len(texts.bounds))] = True
    after = np.concatenate(([False], word[:-1]))
    kept = word | edge | after
    place = np.cumsum(kept) - 1
    return np.where(word | edge, data, 0x20)[kept], place[word & ~after], place[edge]


def find_notices(documents: DataFrame, notices: list[Notice] = NOTICES, text_col: str = "text") -> DataFrame:
    """All columns of ``documents`` but the text, then ``n_words`` and ``notices``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case. ``notices`` lists the matches in
    the order of the text: label, notice, first_word, end_word (words from 0) and edits. Every place where a notice stands
    unchanged is listed, and of overlapping places of the same notice otherwise the one with the fewest edits. A null
    text has no words.
    """
    kept = documents.drop(text_col, "n_words", "notices")
    names = [*kept.columns, "n_words", "notices"]
    sent = documents.sparkSession.sparkContext.broadcast(notices)

    def run(batches):
        finder = Finder(sent.value)
        for batch in batches:
            parts = [finder(chunk) for chunk in w.chunks(batch.column(batch.num_columns - 1))]
            if parts:
                rows = [[dict(zip(MATCH.names, m)) for m in found] for _, part in parts for found in part]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(np.concatenate([n for n, _ in parts])),
                     pa.array(rows, pa.list_(pa.struct([(f.name, pa.string() if i < 2 else pa.int64())
                                                        for i, f in enumerate(MATCH)])))], names)

    schema = StructType([*kept.schema.fields, StructField("n_words", LongType()), StructField("notices", ArrayType(MATCH))])
    return documents.select(*kept.columns, F.col(text_col)).mapInArrow(run, schema)
