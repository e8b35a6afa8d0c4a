"""Remove long word sequences that an earlier document already has, by recompression.

Words are symbols. In each round, runs of one symbol and then pairs of neighbours become new symbols,
named by a hash of their parts, so that every task of the cluster gives the same name to the same
content without asking. Which neighbours pair up depends on the symbols alone, so equal word sequences
get equal symbols inside. The highest symbols inside a window are its key; documents that share a key
are candidates, and their windows are then compared word for word.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from traitcast.llm.byte_repeats import _BASE, _INVERSE, _powers, _table
from traitcast.llm.repeats import Scheme, mix, remove_repeats, sliding_least

ROUNDS = 3
FAR = 1 << 40
LARGEST = np.uint64(0xFFFFFFFFFFFFFFFF)


def word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit name for every word."""
    raw = np.frombuffer(data, np.uint8)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_table[raw] * _powers(_BASE, len(raw)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(raw) + 1)[starts] + (ends - starts).astype(np.uint64))


def recompress(names: np.ndarray, rounds: int = ROUNDS):
    """New symbols of every round as (name, first, last): the words first..last-1 settle a symbol's name and
    place, wherever they occur. A symbol that depends on what would stand beyond the text has no such range
    and gets first = -FAR."""
    first = np.arange(len(names))
    last = first + 1
    for r in range(1, rounds + 1):
        salt = np.uint64(r * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF)
        # runs; where one ends is known only with the symbols on both sides
        begin = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
        end = np.r_[begin[1:], len(names)]
        first = np.minimum(np.r_[-FAR, first][begin], np.minimum.reduceat(first, begin))
        last = np.maximum(np.r_[last, FAR][end], np.maximum.reduceat(last, begin))
        names = np.where(end - begin > 1, mix(names[begin] + (end - begin).astype(np.uint64) * salt), names[begin])
        # pairs: a symbol of the left class followed by one of the right class
        right = (mix(names ^ salt) & np.uint64(1)).astype(bool)
        pair = np.flatnonzero(~right[:-1] & right[1:])
        if not len(pair):
            return
        # a symbol stays single because of its neighbour's class, so it depends on what its neighbour does
        wide_first = np.where(right, np.minimum(first, np.r_[-FAR, first[:-1]]), first)
        wide_last = np.where(right, last, np.maximum(last, np.r_[last[1:], FAR]))
        wide_first[pair], wide_last[pair] = np.minimum(first[pair], first[pair + 1]), np.maximum(last[pair], last[pair + 1])
        names[pair] = mix(names[pair] * np.uint64(3) + mix(names[pair + 1] + salt))
        yield names[pair], wide_first[pair], wide_last[pair]
        keep = np.ones(len(names), bool)
        keep[pair + 1] = False
        names, first, last = names[keep], wide_first[keep], wide_last[keep]


class WordScheme(Scheme):
    def __init__(self, width: int):
        self.width = width

    def normalise(self, text: bytes) -> bytes:
        """Every word with one blank after it."""
        return b" ".join([*text.split(), b""])

    def windows(self, text: bytes) -> int:
        return text.count(b" ") + 2 - self.width

    def units(self, data):
        blank = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
        return np.r_[0, blank + 1][:-1], blank

    def names(self, data, starts, ends):
        return word_hashes(data, starts, ends)

    def keys(self, data, names):
        # words themselves key the windows without any higher symbol
        best, place = sliding_least(names >> np.uint64(4) | np.uint64(15 << 60), self.width)
        for level, (symbols, first, last) in enumerate(recompress(names), 1):
            # higher symbols win over lower ones, then the smallest name
            reach = min(self.width, 3 * level + 2)
            fits = (first >= 0) & (last - first <= reach)
            low = np.full(len(names), LARGEST, np.uint64)
            np.minimum.at(low, first[fits], symbols[fits] >> np.uint64(4) | np.uint64((15 - level) << 60))
            # a symbol is inside the windows that start at most `width - reach` words before what settles it
            low, where = sliding_least(low, self.width - reach + 1)
            low, where = low[:len(best)], where[:len(best)]
            place = np.where(low < best, where, place)
            best = np.minimum(best, low)
        return mix(best), place

    def window_hashes(self, data, starts, ends):
        h = word_hashes(data, starts, ends)
        n = max(0, len(h) - self.width + 1)
        out = np.zeros(n, np.uint64)
        for k in range(self.width):
            out = mix(out + h[k:k + n])
        return out

    def smallest_ids(self, texts, keys, ids):
        low: dict[bytes, int] = {}
        windows = []
        for text, i in zip(texts, ids):
            starts, ends = (x.tolist() for x in self.units(text + b" "))
            own = [text[a:b] for a, b in zip(starts, ends[self.width - 1:])]
            windows.append(own)
            for w in own:
                if low.setdefault(w, i) > i:
                    low[w] = i
        return [np.array([low[w] for w in own], np.int64) for own in windows]


def _describe(text: bytes, covered: np.ndarray):
    if covered.any():
        words = text.split(b" ")
        kept = b" ".join([words[k] for k in np.flatnonzero(~covered).tolist()])
    else:
        kept = text[:-1]
    return len(covered), int(covered.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                     ("kept_sha256", pa.string()), ("kept", pa.string())])


def remove_repeated_words(docs: DataFrame, width: int = 13, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Remove every word covered by `width` consecutive words that also start in a document with a smaller id.

    Words are split at ASCII white space. Returns doc_id, n_words, n_removed, kept_sha256 and kept (the
    remaining words joined by one space) for every row with an id. A null text has no words; rows that share
    an id don't remove each other's text; other columns are not read."""
    return remove_repeats(docs, WordScheme(width), _describe, _SCHEMA, id_column, text_column)


def repeated_words_report(spark, base_dir: str) -> DataFrame:
    """What removing repeated 13-word sequences leaves of every document, as counts and a digest."""
    return remove_repeated_words(spark.read.parquet(f"{base_dir}/documents.parquet")).drop("kept")
