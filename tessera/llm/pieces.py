"""Token ids of whole texts from public vocabularies, each distinct word encoded once.

The vocabularies used here never join characters across ASCII white space, so the ids of a text
are those of its white-space-separated words in a row. ``WordPieces`` finds the words of many
texts with numpy and asks the tokenizer library only for words that it doesn't remember.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tessera.llm import words as w
from tessera.llm.workers import cache

WORD_BPE, PIECE_BPE = "word_bpe_49k.json", "piece_bpe_32k.model"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default in the one that TOKENIZER_DIR names on this machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def word_encoder(path: str) -> Callable[[list[str]], list[list[int]]]:
    """The function that turns words into ids, by the kind of the file."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: model.encode(texts, num_threads=1)
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def word_strings(texts: w.Texts, words: w.Words, at: np.ndarray) -> pa.Array:
    """The text of some of the words."""
    size = words.ends[at] - words.starts[at]
    bounds = np.concatenate(([0], np.cumsum(size)))
    place = np.arange(bounds[-1]) + np.repeat(words.starts[at] - bounds[:-1], size)
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(bounds.astype(np.int64)),
                                            pa.py_buffer(texts.data[place]))


class WordPieces:
    """Ids of words, remembered in a table of fixed size with one place for each hash.

    A word that finds its place taken is encoded again and takes it over, so memory stays bounded
    while frequent words are nearly always there.
    """

    PLACES, POOL = 1 << 20, 1 << 23

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.key = np.zeros(self.PLACES, np.uint64)
        self.at = np.zeros(self.PLACES, np.int32)
        self.size = np.zeros(self.PLACES, np.int32)
        self.pool = np.zeros(self.POOL, np.uint32)
        self.used = 0

    def __call__(self, texts: w.Texts) -> tuple[np.ndarray, np.ndarray, w.Words]:
        """All ids in order, the number of ids of each word, and the words."""
        words = w.split(texts, fold=w.AS_IS)
        keys = words.hashes
        place = (keys & np.uint64(self.PLACES - 1)).astype(np.int64)
        missing = np.flatnonzero(self.key[place] != keys)
        fresh, fresh_size, back = np.zeros(0, np.uint32), np.zeros(0, np.int64), missing
        if len(missing):
            new, first, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            ids = self.encode(word_strings(texts, words, missing[first]).to_pylist())
            fresh_size = np.fromiter(map(len, ids), np.int64, len(ids))
            fresh = np.fromiter((i for x in ids for i in x), np.uint32, int(fresh_size.sum()))
        pool, fits = self.pool, self.used + len(fresh) <= self.POOL
        if fits:
            pool[self.used:self.used + len(fresh)] = fresh
        else:
            pool = np.concatenate((pool[:self.used], fresh))
        at, size = self.at[place].astype(np.int64), self.size[place].astype(np.int64)
        if len(missing):
            start = self.used + np.cumsum(fresh_size) - fresh_size
            at[missing], size[missing] = start[back], fresh_size[back]
        bounds = np.cumsum(size)
        out = pool[np.arange(int(size.sum())) + np.repeat(at - (bounds - size), size)]
        if len(missing):
            if not fits:
                self._clear()
            elif len(fresh):
                new_place = (new & np.uint64(self.PLACES - 1)).astype(np.int64)
                self.key[new_place] = new
                # Of words with the same place, the one whose key stands there counts.
                mine = self.key[new_place] == new
                self.at[new_place[mine]], self.size[new_place[mine]] = start[mine], fresh_size[mine]
                self.used += len(fresh)
        return out, size, words


_kept: dict[str, WordPieces] = cache()


def word_pieces(name: str, folder: str | None = None) -> WordPieces:
    """The worker's own WordPieces for a vocabulary, kept for later tasks of the same operator."""
    path = vocabulary_path(name, folder)
    if path not in _kept:
        _kept[path] = WordPieces(word_encoder(path))
    return _kept[path]


def by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each two bounds."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[bounds[1:]] - total[bounds[:-1]]
