"""Find every window of a fixed length that also occurs in a document with a smaller id.

The work is exact and never holds more than a bounded share of the corpus in one task:

1. Documents are packed into compressed blocks of about a megabyte and written once. Of texts that are equal as
   a whole, only the first goes on; the others are covered from end to end.
2. Every window gets a key that depends on its content only (a `Scheme` says how), chosen so that
   neighbouring windows mostly share it, and a place inside the window that the key stands for. Blocks send
   their distinct keys to buckets with short tags of the text before and after that place. Equal windows agree
   in one of the two tags, so buckets answer which keys have a partner that does.
3. For those only, blocks send the text under each run of windows with one key. Equal texts meet
   in one bucket, enter once with their smallest document id, and differing texts under one key are
   compared by the scheme. A key with very many texts is split by window content, so no bucket grows
   with a common phrase.
4. Spans found go back to their blocks, which are the only rows that carry text again.

All columns of packed numbers are little-endian binaries.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitcast.llm.components import stored
from traitcast.session import ship_package, work_path

BLOCK_BYTES = 1 << 20
#: Blocks cross the network twice, so they are packed tightly.
LEVEL = 5
BUCKET_BYTES = 4 << 20
MIN_BUCKETS = 256
#: Different tags of the texts under one key beyond which its windows are dealt out by their own content.
SPLIT_KEY = 400
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Scheme:
    """How one kind of unit (bytes, words) is cut, keyed and compared."""

    #: window length in units
    width: int

    def normalise(self, text: bytes) -> bytes:
        """The bytes that windows are taken from. Texts are handled one after the other in one stretch of bytes."""
        raise NotImplementedError

    def units(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start and end offset of every unit in a stretch of texts."""
        raise NotImplementedError

    def windows(self, text: bytes) -> int:
        """Number of windows in a text that holds at least one."""
        raise NotImplementedError

    def names(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit number for every unit, a function of its content."""
        raise NotImplementedError

    def keys(self, data: bytes, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Key of the window that starts at each unit, and the unit inside that the key stands for.

        Key and distance of that unit from the start depend on the window's content only."""
        raise NotImplementedError

    def window_hashes(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the content of every window."""
        raise NotImplementedError

    def smallest_ids(self, texts: list[bytes], keys: list[int], ids: list[int]) -> list[np.ndarray]:
        """For each text, the smallest id with each of its windows. Equal windows have equal keys."""
        raise NotImplementedError


def mix(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint64(32))
    h = h * _MIX
    return h ^ (h >> np.uint64(29))


def sliding_least(values: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest of every `span` neighbours and the first place that has it."""
    place, done = np.arange(len(values), dtype=np.int32), 1
    while done < span:
        step = min(done, span - done)
        place = np.where(values[step:] < values[:-step], place[step:], place[:-step])
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values, place


def _pack(values, dtype) -> bytes:
    return np.asarray(values, dtype).tobytes()


def _blocks(scheme: Scheme, id_column: str, text_column: str) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        base, number = TaskContext.get().partitionId() << 32, 0
        ids: list[int] = []
        texts: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            data = b"".join(texts)
            return pa.RecordBatch.from_pydict({
                "block_id": pa.array([base + number], pa.int64()), "ids": [_pack(ids, "<i8")],
                "lengths": [_pack([len(t) for t in texts], "<i8")], "n_bytes": pa.array([len(data)], pa.int64()),
                "digests": [b"".join(hashlib.blake2b(t, digest_size=16).digest() for t in texts)],
                "data": [pa.Codec("zstd", LEVEL).compress(data, asbytes=True)]})

        for batch in batches:
            for i, text in zip(batch.column(id_column).to_pylist(), batch.column(text_column)):
                raw = text.as_buffer() if text.is_valid else None
                texts.append(scheme.normalise(raw.to_pybytes() if raw is not None else b""))
                ids.append(i)
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield block()
    return run


BLOCK_SCHEMA = "block_id long, ids binary, lengths binary, n_bytes long, digests binary, data binary"


def unpack(row: dict) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Ids, end offsets and the joined texts of one block."""
    n = row["n_bytes"]
    data = pa.decompress(row["data"], decompressed_size=n, codec="zstd", asbytes=True) if n else b""
    return np.frombuffer(row["ids"], "<i8"), np.cumsum(np.frombuffer(row["lengths"], "<i8")), data


def write_blocks(docs: DataFrame, scheme: Scheme, id_column: str, text_column: str) -> DataFrame:
    """Pack documents into compressed blocks, stored in the shared folder."""
    spark = docs.sparkSession
    ship_package(spark)
    path = work_path(spark, "blocks")
    (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
     .where(F.col("id").isNotNull())
     .mapInArrow(_blocks(scheme, "id", "text"), BLOCK_SCHEMA)
     .write.option("compression", "uncompressed").parquet(path))
    return spark.read.parquet(path)


def _runs(scheme: Scheme, data: bytes, text_ends: np.ndarray):
    """Runs of consecutive windows of one text with one key: unit offsets, texts, first and last window, keys, tags.

    Keys are worked out over the whole block; a window that reaches into the next text is left out. Tags are
    three bytes: of the units before the key's place, of those from it on, and of the neighbouring keys."""
    starts, ends = scheme.units(data)
    n = len(starts) - scheme.width + 1
    if n <= 0:
        return None
    owner = np.repeat(np.arange(len(text_ends)), np.diff(np.r_[0, np.searchsorted(starts, text_ends)]))
    inside = owner[:n] == owner[scheme.width - 1:]
    if not inside.any():
        return None
    names = scheme.names(data, starts, ends)
    keys, place = scheme.keys(data, names)
    # windows of two texts never stand for one place
    first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])])
    last = np.r_[first[1:], n][inside[first]]
    first = first[inside[first]]
    keys, place, owner = keys[first], place[first], owner[first]
    # a window has half its units before the place, or the other half and one more from there on
    sums, half = np.r_[np.uint64(0), np.cumsum(names)], scheme.width // 2
    before = mix(sums[place] - sums[np.maximum(place - half, 0)])
    after = mix(sums[np.minimum(place + scheme.width - half + 1, len(names))] - sums[place])
    # neighbouring keys tell apart most texts under one key
    near = mix(np.r_[keys[1:], keys[:1]] * np.uint64(3) + np.r_[keys[-1:], keys[:-1]] + (last - first).astype(np.uint64))
    tags = np.stack([before, after, near], 1).astype(np.uint8)
    return starts, ends, owner, first, last, keys, tags


def _bucket(codes: np.ndarray, buckets: int) -> np.ndarray:
    return ((codes >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)


def _low(codes: np.ndarray) -> bytes:
    """The low 32 bits of every code."""
    return codes.astype("<u4").tobytes()


def _from_low(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u4").astype(np.uint64)


def _entries(keys: np.ndarray, tags: np.ndarray, buckets: int):
    """Distinct keys with tags as sent, in the order of their buckets, and the place of every run among them.

    Of a key, 32 bits are sent; keys that fall together cost a comparison, no result."""
    bucket, low = _bucket(keys, buckets), keys & np.uint64((1 << 32) - 1)
    rest = low << np.uint64(24) | tags.astype(np.uint64) @ np.array([1 << 16, 1 << 8, 1], np.uint64)
    order = np.lexsort((rest, bucket))
    new = np.r_[True, (rest[order][1:] != rest[order][:-1]) | (bucket[order][1:] != bucket[order][:-1])]
    run = np.empty(len(keys), np.int64)
    run[order] = np.cumsum(new) - 1
    own = order[new]
    return bucket[own], low[own], tags[own], run


def _send_keys(scheme: Scheme, buckets: int) -> Callable:
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, text_ends, data = unpack(row)
                if (runs := _runs(scheme, data, text_ends)) is None:
                    continue
                _, _, owner, _, _, keys, tags = runs
                fresh = ~_copied(row, len(ids))[owner]
                if not fresh.any():
                    continue
                owner, keys, tags = owner[fresh], keys[fresh], tags[fresh]
                bucket, low, tags, entry = _entries(keys, tags, buckets)
                # two documents are enough to show that a text is shared
                several = np.full(len(low), -1)
                several[entry] = owner
                several = np.bincount(entry, several[entry] != owner, len(low)) > 0
                cut = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
                ends = np.r_[cut[1:], len(low)]
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(bucket[cut], pa.int64()), "block_id": pa.array([row["block_id"]] * len(cut), pa.int64()),
                    "keys": [_low(low[a:b]) for a, b in zip(cut, ends)], "tags": [tags[a:b].tobytes() for a, b in zip(cut, ends)],
                    "several": [np.packbits(several[a:b]).tobytes() for a, b in zip(cut, ends)]})
    return run


def _answer_keys(table: pa.Table) -> pa.Table:
    """Per block of one bucket, for its keys in the order sent: is there a partner, and is the key to be split?"""
    keys = [_from_low(x) for x in table.column("keys").to_pylist()]
    size = [len(k) for k in keys]
    several = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(table.column("several").to_pylist(), size)])
    tags = np.frombuffer(b"".join(table.column("tags").to_pylist()), np.uint8).reshape(-1, 3).astype(np.uint64)
    key = np.concatenate(keys)
    shared = several > 0
    for side in (0, 1):
        _, place, total = np.unique(key << np.uint64(8) | tags[:, side], return_inverse=True, return_counts=True)
        shared |= total[place] > 1
    # texts of a key that will be sent, told apart by all tags
    found, place = np.unique(key[shared], return_inverse=True)
    texts = np.unique(place.astype(np.uint64) << np.uint64(24) | tags[shared] @ np.array([1 << 16, 1 << 8, 1], np.uint64))
    split = np.zeros(len(key), bool)
    split[shared] = np.bincount((texts >> np.uint64(24)).astype(np.int64), minlength=len(found))[place] > SPLIT_KEY
    bound = np.r_[0, np.cumsum(size)]
    rows = [(k, a, b) for k, (a, b) in enumerate(zip(bound[:-1], bound[1:])) if shared[a:b].any()]
    blocks = table.column("block_id").to_pylist()
    return pa.table({
        "block_id": pa.array([blocks[k] for k, _, _ in rows], pa.int64()),
        "bucket": pa.array([table.column("bucket")[0].as_py()] * len(rows), pa.int64()),
        "shared": pa.array([np.packbits(shared[a:b]).tobytes() for _, a, b in rows], pa.binary()),
        "split": pa.array([np.packbits(split[a:b]).tobytes() for _, a, b in rows], pa.binary())})


def _later_copies(blocks: DataFrame) -> DataFrame:
    """Per block, the places of texts that a document with a smaller id has as a whole."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                digests = np.frombuffer(row["digests"], "<i8")
                ids = np.frombuffer(row["ids"], "<i8")
                yield pa.RecordBatch.from_pydict({"high": digests[::2], "low": digests[1::2], "id": ids,
                                                  "block_id": np.full(len(ids), row["block_id"]), "place": np.arange(len(ids))})
    texts = blocks.select("block_id", "ids", "digests").mapInArrow(run, "high long, low long, id long, block_id long, place long")
    first = texts.groupBy("high", "low").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return (texts.join(first, ["high", "low"]).where("id > first")
            .groupBy("block_id").agg(F.collect_list("place").alias("copies")))


def _copied(row: dict, n: int) -> np.ndarray:
    out = np.zeros(n, bool)
    out[row["copies"] or []] = True
    return out


def _send_texts(scheme: Scheme, buckets: int) -> Callable:
    """For the shared keys of each block, the distinct texts under their windows and where they stand."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, text_ends, data = unpack(row)
                starts, ends, owner, first, last, keys, tags = _runs(scheme, data, text_ends)
                fresh = ~_copied(row, len(ids))[owner]
                owner, first, last, keys, tags = owner[fresh], first[fresh], last[fresh], keys[fresh], tags[fresh]
                bucket, _, _, entry = _entries(keys, tags, buckets)
                shared, hot = np.zeros(len(bucket), bool), np.zeros(len(bucket), bool)
                for a in row["answers"] or []:
                    lo, hi = np.searchsorted(bucket, [a["bucket"], a["bucket"] + 1])
                    for bits, name in ((shared, "shared"), (hot, "split")):
                        bits[lo:hi] = np.unpackbits(np.frombuffer(a[name], np.uint8), count=hi - lo)
                shared = shared[entry]
                hot = shared & hot[entry]
                if hot.any():
                    length = (last - first)[hot]
                    single = np.repeat(first[hot] - np.r_[0, np.cumsum(length)[:-1]], length) + np.arange(length.sum())
                    shared &= ~hot
                    keys = np.r_[keys[shared], scheme.window_hashes(data, starts, ends)[single]]
                    owner = np.r_[owner[shared], np.repeat(owner[hot], length)]
                    first, last = np.r_[first[shared], single], np.r_[last[shared], single + 1]
                else:
                    owner, first, last, keys = owner[shared], first[shared], last[shared], keys[shared]
                found: dict[tuple[int, bytes], list[int]] = {}
                lo, hi = starts[first], ends[last + scheme.width - 2]
                for k, (key, a, b) in enumerate(zip(keys.tolist(), lo.tolist(), hi.tolist())):
                    found.setdefault((key, data[a:b]), []).append(k)
                if not found:
                    continue
                items = list(found.items())
                key = np.fromiter((k for (k, _), _ in items), np.uint64, len(items))
                at = _bucket(key, buckets)
                order = np.argsort(at, kind="stable")
                cut = np.flatnonzero(np.r_[True, np.diff(at[order]) != 0])
                out = {n: [] for n in ("bucket", "block_id", "n_bytes", "packed")}
                for a, b in zip(cut, np.r_[cut[1:], len(order)]):
                    part = [items[i] for i in order[a:b].tolist()]
                    place = np.array([x for _, p in part for x in p], np.int64)
                    out["bucket"].append(int(at[order[a]]))
                    out["block_id"].append(row["block_id"])
                    packed = pickle.dumps((key[order[a:b]], np.array([len(t) for (_, t), _ in part], np.uint32), b"".join(t for (_, t), _ in part),
                                           np.array([len(p) for _, p in part], np.uint32), first[place].astype(np.uint32), ids[owner[place]]))
                    out["n_bytes"].append(len(packed))
                    out["packed"].append(pa.compress(packed, codec="zstd", asbytes=True))
                yield pa.RecordBatch.from_pydict(out)
    return run


TEXT_SCHEMA = "bucket long, block_id long, n_bytes long, packed binary"


def _compare(scheme: Scheme) -> Callable:
    """Within one bucket, the windows of every text that a smaller document id has too."""
    def run(table: pa.Table) -> pa.Table:
        number: dict[tuple[int, bytes], int] = {}
        smallest: list[int] = []
        places = []
        for r, row in enumerate(table.to_pylist()):
            keys, sizes, texts, counts, windows, ids = pickle.loads(
                pa.decompress(row["packed"], decompressed_size=row["n_bytes"], codec="zstd", asbytes=True))
            keys, sizes, counts = keys.tolist(), sizes.tolist(), counts.astype(np.int64)
            least = np.minimum.reduceat(ids, np.r_[0, np.cumsum(counts)[:-1]]).tolist()
            at, own = 0, []
            for key, n, low in zip(keys, sizes, least):
                entry = (key, texts[at:at + n])
                at += n
                k = number.setdefault(entry, len(smallest))
                if k == len(smallest):
                    smallest.append(low)
                elif low < smallest[k]:
                    smallest[k] = low
                own.append(k)
            places.append((row["block_id"], np.repeat(np.array(own), counts), ids, windows.astype(np.int64)))
        texts = list(number)
        keys = np.fromiter((k for k, _ in texts), np.uint64, len(texts))
        _, group, sizes = np.unique(keys, return_inverse=True, return_counts=True)
        # windows starts[r] to stops[r] of a text have the smallest id value[r], in its runs from run_from[k] on
        run_from, n_runs = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        several = np.flatnonzero(sizes[group] > 1)
        several = several[np.argsort(group[several], kind="stable")]
        if len(several):
            least = scheme.smallest_ids([texts[k][1] for k in several.tolist()], [texts[k][0] for k in several.tolist()],
                                        [smallest[k] for k in several.tolist()])
            ends = np.cumsum([len(x) for x in least])
            least = np.concatenate(least)
            new = np.r_[True, least[1:] != least[:-1]]
            new[ends[:-1]] = True
            starts = np.flatnonzero(new)
            value, stops = least[starts], np.r_[starts[1:], len(least)]
            run_ends = np.searchsorted(starts, ends)
            n_runs[several] = np.diff(np.r_[0, run_ends])
            run_from[several] = run_ends - n_runs[several]
            base = np.repeat(np.r_[0, ends[:-1]], n_runs[several])
            starts, stops = starts - base, stops - base
        alone = np.array([scheme.windows(t) if sizes[g] == 1 else 0 for (_, t), g in zip(texts, group.tolist())], np.int64)
        least = np.array(smallest, np.int64)
        out = {"block_id": [], "first": [], "last": []}
        for block, text, ids, windows in places:
            whole = (alone[text] > 0) & (least[text] < ids)
            a, b = [windows[whole]], [windows[whole] + alone[text[whole]]]
            rest = np.flatnonzero(alone[text] == 0)
            if len(rest):
                times = n_runs[text[rest]]
                r = np.repeat(run_from[text[rest]] - np.cumsum(times) + times, times) + np.arange(times.sum())
                rest = np.repeat(rest, times)
                lower = value[r] < ids[rest]
                r, rest = r[lower], rest[lower]
                a.append(windows[rest] + starts[r])
                b.append(windows[rest] + stops[r])
            first, last = np.concatenate(a), np.concatenate(b)
            if len(first):
                out["block_id"].append(block)
                out["first"].append(_pack(first, "<u4"))
                out["last"].append(_pack(last, "<u4"))
        return pa.table({"block_id": pa.array(out["block_id"], pa.int64()),
                         "first": pa.array(out["first"], pa.binary()), "last": pa.array(out["last"], pa.binary())})
    return run


def _finish(scheme: Scheme, describe: Callable, schema: pa.Schema) -> Callable:
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, text_ends, data = unpack(row)
                starts, ends = scheme.units(data)
                first, last = (np.concatenate([np.zeros(0, "<u4"), *(np.frombuffer(x[n], "<u4") for x in row["spans"] or [])])
                               .astype(np.int64) for n in ("first", "last"))
                # windows first..last-1 cover the units first..last+width-2
                delta = (np.bincount(first, minlength=len(starts) + 1)
                         - np.bincount(last + scheme.width - 1, minlength=len(starts) + 1))
                covered = np.cumsum(delta)[:-1] > 0
                cut = np.r_[0, np.searchsorted(starts, text_ends)]
                size = np.diff(cut)
                covered |= np.repeat(_copied(row, len(ids)) & (size >= scheme.width), size)
                text_cut = np.r_[0, text_ends].tolist()
                out = [(i, *describe(data[text_cut[k]:text_cut[k + 1]], covered[cut[k]:cut[k + 1]]))
                       for k, i in enumerate(ids.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
    return run


def remove_repeats(docs: DataFrame, scheme: Scheme, describe: Callable, schema: pa.Schema,
                   id_column: str, text_column: str) -> DataFrame:
    """One row per document: its id and what `describe(text, covered)` returns.

    `covered` marks the units inside a window that a document with a smaller id has too."""
    spark = docs.sparkSession
    blocks = write_blocks(docs, scheme, id_column, text_column)
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = max(MIN_BUCKETS, total // BUCKET_BYTES)
    copies = stored(_later_copies(blocks), "copies")
    # an inner join adds this filter by itself; with it everywhere, all joins share one shuffle of the blocks
    texts = blocks.select("block_id", "ids", "lengths", "n_bytes", "data").where("block_id IS NOT NULL")
    answers = (texts.join(copies, "block_id", "left")
               .mapInArrow(_send_keys(scheme, buckets), "bucket long, block_id long, keys binary, tags binary, several binary")
               .groupBy("bucket").applyInArrow(_answer_keys, "block_id long, bucket long, shared binary, split binary")
               .groupBy("block_id").agg(F.collect_list(F.struct("bucket", "shared", "split")).alias("answers")))
    spans = (texts.join(answers.join(copies, "block_id", "left"), "block_id")
             .mapInArrow(_send_texts(scheme, buckets), TEXT_SCHEMA)
             .groupBy("bucket").applyInArrow(_compare(scheme), "block_id long, first binary, last binary")
             .groupBy("block_id").agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    from pyspark.sql.pandas.types import from_arrow_schema
    return (texts.join(spans.join(copies, "block_id", "full"), "block_id", "left").drop("block_id")
            .mapInArrow(_finish(scheme, describe, schema), from_arrow_schema(schema)))
