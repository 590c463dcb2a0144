"""Vectorised word handling over Arrow text batches.

Workers receive texts as Arrow string columns. The functions here look at the UTF-8 bytes
of many texts at once with numpy: they find words, hash each word to 64 bits and combine
neighbouring word hashes to n-grams, without making a Python string per word. Separators
are ASCII bytes, which in UTF-8 never occur inside another character, so byte positions and
character classes agree. A null text counts as an empty one.

Work is cut into chunks of about ``CHUNK_BYTES`` of text, which bounds the memory of a
worker whatever the size of the batch; only a single longer text makes a larger chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

U64 = np.uint64
_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
AS_IS = _BYTES.astype(np.uint8)
#: Bytes of words that white space separates.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes of words made of digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)


def mix(x: np.ndarray) -> np.ndarray:
    """Finalising 64-bit mixer: every input bit changes every output bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _keys(n: int, seed: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=U64) * U64(0x9E3779B97F4A7C15) + U64(seed)) | U64(1)


_OF_BYTE = _keys(256, 11)
_OF_PLACE = _keys(1 << 16, 23)
_OF_PAGE = _keys(1 << 16, 37)


@dataclass
class Texts:
    """A run of texts: their bytes, and where each text begins and ends in them."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of a run of texts. ``per_text`` has len(texts) + 1 bounds into the other arrays."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    per_text: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.per_text)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.per_text) - 1), self.counts)


def chunks(column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of whole texts of about ``size`` bytes."""
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        part = pc.fill_null(part, "")
        if not len(part):
            continue
        wide = pa.types.is_large_string(part.type)
        _, offsets, values = part.buffers()
        bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[part.offset:part.offset + len(part) + 1]
        bounds = bounds.astype(np.int64)
        data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
        lo = 0
        while lo < len(part):
            hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + size, "right")) - 1)
            yield Texts(lo, data[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo])
            lo = hi


def split(texts: Texts, inside: np.ndarray = NOT_SPACE, fold: np.ndarray = LOWER) -> Words:
    """Find the words of each text: maximal runs of bytes that ``inside`` marks, after ``fold``."""
    data = fold[texts.data]
    mark = inside[data]
    n = len(data)
    begins, finishes = mark.copy(), mark.copy()
    begins[1:] &= ~mark[:-1]
    finishes[:-1] &= ~mark[1:]
    edges = texts.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    begins[edges] = mark[edges]
    finishes[edges - 1] = mark[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    lengths = ends - starts
    if len(starts):
        first = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        key = _OF_PLACE[place & 0xFFFF]
        if int(lengths.max()) > 0x10000:
            key = key * _OF_PAGE[place >> 16 & 0xFFFF]
        hashes = mix(np.add.reduceat(_OF_BYTE[data[mark]] * key, first) + lengths.astype(U64))
    else:
        hashes = np.zeros(0, U64)
    return Words(starts, ends, hashes, np.searchsorted(starts, texts.bounds))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; n - 1 fewer than there are words."""
    if len(hashes) < n:
        return np.zeros(0, U64)
    size = len(hashes) - n + 1
    total = np.zeros(size, U64)
    for i in range(n):
        total += hashes[i:i + size] * _OF_PAGE[i & 0xFFFF]
    return mix(total + U64(n))


def within(words: Words, n: int) -> np.ndarray:
    """Positions from which n words follow within the same text."""
    if len(words.hashes) < n:
        return np.zeros(0, np.int64)
    text = words.text_of
    return np.flatnonzero(text[:len(text) - n + 1] == text[n - 1:])
