"""Remove long byte strings that an earlier document already has, with a suffix array.

Windows are keyed by the smallest hash of their 16-byte pieces, which spreads the corpus over buckets so
that equal windows meet. Where texts under one key differ, a suffix array over them
(`suffix_groups.suffix_array`) brings equal windows side by side.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from traitcast.llm.repeats import Scheme, mix, remove_repeats
from traitcast.llm.suffix_groups import suffix_array

PIECE = 16
#: Symbols sorted together at least; one key's texts are never parted.
SORT_SYMBOLS = 40_000
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_CHUNK = 1 << 16
_table = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _CHUNK), _powers(_INVERSE, _CHUNK)


def piece_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every piece of `width` bytes, in chunks that fit the processor's cache."""
    out = np.zeros(max(0, len(data) - width + 1), np.uint64)
    for a in range(0, len(out), _CHUNK - width):
        part = data[a:a + _CHUNK - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_table[part] * _UP[:len(part)], out=sums[1:])
        n = len(part) - width + 1
        out[a:a + n] = mix((sums[width:] - sums[:-width]) * _DOWN[:n])
    return out


def least_pieces(hashes: np.ndarray, span: int) -> np.ndarray:
    """Place of the smallest of every `span` neighbours, the first one if several agree in their upper 48 bits.

    The place takes the lower 16 bits, so that one minimum finds both. There may be up to 65,536 hashes."""
    least, done = hashes & np.uint64(0xFFFFFFFFFFFF0000) | np.arange(len(hashes), dtype=np.uint64), 1
    while done < span:
        step = min(done, span - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return (least & np.uint64(0xFFFF)).astype(np.int64)


class ByteScheme(Scheme):
    def __init__(self, width: int):
        if width < PIECE:
            raise ValueError(f"windows need at least {PIECE} bytes")
        self.width = width

    def normalise(self, text: bytes) -> bytes:
        return text

    def windows(self, text: bytes) -> int:
        return len(text) - self.width + 1

    def units(self, data):
        at = np.arange(len(data) + 1)
        return at[:-1], at[1:]

    def names(self, data, starts, ends):
        return _table[np.frombuffer(data, np.uint8)]

    def keys(self, data, names):
        raw = np.frombuffer(data, np.uint8)
        out, place = np.zeros(len(raw) - self.width + 1, np.uint64), np.zeros(len(raw) - self.width + 1, np.int64)
        step = _CHUNK // 4
        for at in range(0, len(out), step):
            hashes = piece_hashes(raw[at:at + step + self.width - 1], PIECE)
            where = least_pieces(hashes, self.width - PIECE + 1)
            out[at:at + step], place[at:at + step] = hashes[where], where + at
        return out, place

    def window_hashes(self, data, starts, ends):
        return piece_hashes(np.frombuffer(data, np.uint8), self.width)

    def _stretches(self, texts: list[bytes]) -> list[tuple[int, int, int]]:
        """(text, start, end) of what can hold a window of another text: all its pieces of four fifths of a window are in another."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        owner = np.repeat(np.arange(len(texts)), np.diff(np.r_[0, ends]))
        seed = self.width * 4 // 5
        h = piece_hashes(data, seed)
        inside = np.flatnonzero(owner[:len(h)] == owner[seed - 1:])
        order = inside[np.argsort(h[inside], kind="stable")]
        h, own = h[order], owner[order]
        # equal pieces stand together, in the order of their texts
        first = np.flatnonzero(np.r_[True, h[1:] != h[:-1]])
        several = own[first] != own[np.r_[first[1:], len(h)] - 1]
        met = np.zeros(len(data), bool)
        met[order[np.repeat(several, np.diff(np.r_[first, len(h)]))]] = True
        start = np.flatnonzero(met & np.r_[True, ~met[:-1] | (owner[1:] != owner[:-1])])
        end = np.flatnonzero(met & np.r_[~met[1:] | (owner[1:] != owner[:-1]), True]) + seed
        long = end - start >= self.width
        text = owner[start[long]]
        base = np.r_[0, ends][text]
        return list(zip(text.tolist(), (start[long] - base).tolist(), (end[long] - base).tolist()))

    def smallest_ids(self, texts, keys, ids):
        n = [self.windows(t) for t in texts]
        out = np.split(np.repeat(np.array(ids, np.int64), n), np.cumsum(n)[:-1])
        # equal stretches are sorted once, with their smallest id
        places: dict[tuple[int, bytes], list[tuple[int, int]]] = {}
        for k, a, b in self._stretches(texts):
            places.setdefault((keys[k], texts[k][a:b]), []).append((k, a))
        stretches = list(places)
        low = [np.full(self.windows(t), min(ids[k] for k, _ in places[key, t]), np.int64) for key, t in stretches]
        begin = size = 0
        for n, (key, text) in enumerate(stretches, 1):
            size += len(text) + 1
            if n == len(stretches) or size >= SORT_SYMBOLS and stretches[n][0] != key:
                if n - begin > 1:
                    self._sort([t for _, t in stretches[begin:n]], low[begin:n])
                begin, size = n, 0
        for stretch, own in zip(stretches, low):
            for k, a in places[stretch]:
                np.minimum(out[k][a:a + len(own)], own, out=out[k][a:a + len(own)])
        return out

    def _sort(self, texts: list[bytes], ids: list[np.ndarray]) -> None:
        """Lower every window's id in `ids` to the smallest one among equal windows."""
        width = self.width
        symbols = np.ones(sum(map(len, texts)) + len(texts) + 1, np.int64)
        low, window = np.zeros(len(symbols), np.int64), np.zeros(len(symbols), bool)
        begins = np.cumsum([0] + [len(t) + 1 for t in texts]).tolist()
        for begin, text, own in zip(begins, texts, ids):
            symbols[begin:begin + len(text)] = np.frombuffer(text, np.uint8).astype(np.int64) + 2
            low[begin:begin + len(own)] = own
            window[begin:begin + len(own)] = True
        symbols[-1] = 0
        order = np.array(suffix_array(symbols.tolist()))
        order = order[window[order]]
        views = np.lib.stride_tricks.sliding_window_view(symbols.astype(np.uint16), width)
        equal = np.ones(len(order) - 1, bool)
        for a in range(0, len(equal), 1 << 14):
            b = min(a + (1 << 14), len(equal))
            equal[a:b] = (views[order[a + 1:b + 1]] == views[order[a:b]]).all(1)
        first = np.flatnonzero(np.r_[True, ~equal])
        low[order] = np.repeat(np.minimum.reduceat(low[order], first), np.diff(np.r_[first, len(order)]))
        for begin, own in zip(begins, ids):
            own[:] = low[begin:begin + len(own)]


def _describe(text: bytes, covered: np.ndarray):
    kept = np.frombuffer(text, np.uint8)[~covered].tobytes()
    spans = int(covered[:1].sum() + (covered[1:] & ~covered[:-1]).sum())
    return len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                     ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())])


def remove_repeated_bytes(docs: DataFrame, width: int = 50, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Remove every byte covered by a `width`-byte string that also starts in a document with a smaller id.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and kept (the remaining
    bytes) for every row of `docs` with an id. A null text counts as empty; rows that share an id count as
    documents of equal rank and don't remove each other's text; other columns are not read."""
    return remove_repeats(docs, ByteScheme(width), _describe, _SCHEMA, id_column, text_column)


def repeated_bytes_report(spark, base_dir: str) -> DataFrame:
    """What removing repeated 50-byte strings leaves of every document, as counts and a digest."""
    return remove_repeated_bytes(spark.read.parquet(f"{base_dir}/documents.parquet")).drop("kept")
