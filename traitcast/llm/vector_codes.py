"""Compress vectors to a few bytes: every part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by k-means in whole numbers, so the result doesn't depend on how rows are dealt out.
Between the rounds, each part of each vector keeps its few nearest entries in order with a lower bound on the
distance to each, and one more bound for all entries further out. When the codebooks have moved, the bounds are
lowered by how far, and only where they no longer prove the nearest entry are distances computed again. Once
fewer of the kept entries are looked at, fewer are kept.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitcast.llm.components import stored
from traitcast.session import ship_package, work_path

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Whole-number steps per unit.
SCALE = 4096
#: Components of this size and more would overflow the sums; they count as not finite.
LARGEST = 1 << 15
#: Rows below which the smallest ids are simply sorted out.
FEW_ROWS = 10_000
_WIDEN = 1 + 1e-6  # covers the rounding of bounds kept in single precision


def binary_column(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as binary values."""
    matrix = np.ascontiguousarray(matrix)
    width = matrix.itemsize * int(np.prod(matrix.shape[1:]))
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(ends), pa.py_buffer(matrix.tobytes())])


def matrix_of(column: pa.Array, kind: str, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


class Codebooks:
    """Entries (part, entry, position), how far each has moved since the last round, and how many are kept per part."""

    def __init__(self, entries: np.ndarray, moved: np.ndarray | None = None, keep: int | None = None):
        self.entries = entries
        self.moved = np.zeros(entries.shape[:2]) if moved is None else moved
        self.keep = max(1, entries.shape[1] // 4) if keep is None else keep

    def updated(self, sums: dict[tuple[int, int], tuple[int, list[int]]], depth: int) -> Codebooks:
        """Entries replaced by the means of their parts, rounded down; unused ones stay."""
        new = self.entries.copy()
        for (part, entry), (n, total) in sums.items():
            new[part, entry] = [t // n for t in total]
        moved = np.sqrt(((new - self.entries).astype(float) ** 2).sum(2)) * _WIDEN
        least = max(1, self.entries.shape[1] // 8)
        return Codebooks(new, moved, max(least, min(self.keep, depth)))


def nearest_entries(parts: np.ndarray, books: Codebooks, near: np.ndarray | None, low: np.ndarray | None
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each part's kept entries, nearest first, their lower bounds, squared distance to the first, and depth.

    `parts` is (row, part, position). `near` (row, part, kept) and `low` (row, part, kept) come from the last round:
    low[..., i] is the bound of near[..., i + 1], and the last one holds for all entries that aren't kept. The
    depth says how many kept entries were in question."""
    rows, n_parts, _ = parts.shape
    n_entries, keep = books.entries.shape[1], books.keep
    out_near = np.zeros((rows, n_parts, keep), np.uint8)
    out_low = np.zeros((rows, n_parts, keep), np.float32)
    out_best = np.zeros((rows, n_parts), np.int64)
    depth = np.ones((rows, n_parts), np.uint8)
    for p in range(n_parts):
        x, book = parts[:, p], books.entries[p]
        if near is None:
            unsure = np.arange(rows)
        else:
            held, had = near[:, p].astype(np.int64), near.shape[2]
            bound = low[:, p].astype(float)
            bound[:, :-1] -= books.moved[p][held[:, 1:]]
            bound[:, -1] -= books.moved[p].max()
            best = ((x - book[held[:, 0]]) ** 2).sum(1)
            reach = np.sqrt(best.astype(float))[:, None] * _WIDEN
            open_ = bound <= reach
            # only kept entries in question: their distances decide
            some = np.flatnonzero(open_[:, :-1].any(1) & ~open_[:, -1])
            if len(some):
                depth[some, p] = had - np.argmax(open_[some, -2::-1], axis=1)
                order = np.sort(held[some], axis=1)
                d = ((x[some, None] - book[order]) ** 2).sum(2)
                rank = np.argsort(d, axis=1, kind="stable")
                held[some] = np.take_along_axis(order, rank, 1)
                best[some] = d.min(1)
                bound[some, :-1] = np.sqrt(np.take_along_axis(d, rank, 1)[:, 1:].astype(float))
            kept = min(keep, had)
            out_near[:, p, :kept] = held[:, :kept]
            out_low[:, p, :kept - 1] = bound[:, :kept - 1]
            out_low[:, p, kept - 1] = bound[:, kept - 1:].min(1)
            out_best[:, p] = best
            unsure = np.flatnonzero(open_[:, -1])
        if len(unsure):
            d = ((x[unsure, None] - book[None]) ** 2).sum(2)
            rank = np.argsort(d, axis=1, kind="stable")
            ordered = np.sqrt(np.take_along_axis(d, rank, 1).astype(float))
            out_near[unsure, p] = rank[:, :keep]
            out_low[unsure, p, :keep - 1] = ordered[:, 1:keep]
            out_low[unsure, p, keep - 1] = ordered[:, keep] if keep < n_entries else np.inf
            out_best[unsure, p] = d.min(1)
    # single precision may have rounded bounds up
    return out_near, np.nextafter(out_low, np.float32(-np.inf)), out_best, depth


def _whole_numbers(id_column: str, kept: list[str], scale: int):
    def run(batches):
        for batch in batches:
            vectors = batch.column("vector")
            values = vectors.flatten()
            missing = values.is_null().to_numpy(zero_copy_only=False)
            x = np.floor(values.fill_null(0).to_numpy(zero_copy_only=False) * scale)
            bad = missing | ~(np.abs(x) < LARGEST * scale)
            sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            row = np.repeat(np.arange(len(batch)), sizes)
            good = (sizes > 0) & (np.bincount(row, bad, len(batch)) == 0)
            flat = np.where(bad, 0, x).astype("<i4").tobytes()
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32) * 4
            whole = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(flat)])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in [id_column, *kept]), whole],
                                             [id_column, *kept, "vector"]).filter(pa.array(good))
    return run


def smallest_rows(df: DataFrame, key: str, n: int) -> list:
    """The `n` rows with the smallest `key`, in order; equal keys are ordered by the other columns.

    Ever finer counts by key narrow the rows down first, so no task sends rows that others have smaller ones for."""
    step = 0
    while step != 1:
        lo, hi, rows = df.agg(F.min(key), F.max(key), F.count(key)).first()
        if rows <= FEW_ROWS:
            break
        step = (hi - lo) // 4096 + 1
        at = F.expr(f"`{key}` div {step}L")
        seen = 0
        for r in df.groupBy(at.alias("at")).count().orderBy("at").limit(n).collect():
            seen += r["count"]
            if seen >= n:
                df = df.where(at <= r["at"])
                break
    return df.orderBy(key, *(c for c in df.columns if c != key)).limit(n).collect()


def _assigned(id_columns: list[str], books: Codebooks, length: int, first: bool):
    def run(batches):
        n_parts, _, width = books.entries.shape
        for batch in batches:
            if not len(batch):
                continue
            x = np.zeros((len(batch), n_parts * width), np.int64)
            x[:, :length] = matrix_of(batch.column("vector"), "<i4", length)
            near = low = None
            if not first:
                near = matrix_of(batch.column("near"), np.uint8, n_parts, -1)
                low = matrix_of(batch.column("low"), "<f4", n_parts, -1)
            near, low, best, depth = nearest_entries(x.reshape(-1, n_parts, width), books, near, low)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in id_columns), batch.column("vector"), binary_column(near), binary_column(low),
                 binary_column(near[:, :, 0]), pa.array(best.sum(1)), pa.array(depth.max(1).astype(np.int32))],
                [*id_columns, "vector", "near", "low", "code", "error", "depth"])
    return run


def _part_sums(n_parts: int, n_entries: int, width: int, length: int):
    """Sums of the parts of every entry, one row per position; position -1 has their number, part -1 the depth."""
    def run(batches):
        sums, counts, depth = np.zeros((n_parts, n_entries, width), np.int64), np.zeros((n_parts, n_entries), np.int64), 1
        for batch in batches:
            if not len(batch):
                continue
            x = np.zeros((len(batch), n_parts * width), np.int64)
            x[:, :length] = matrix_of(batch.column("vector"), "<i4", length)
            code = matrix_of(batch.column("code"), np.uint8, n_parts)
            for p in range(n_parts):
                np.add.at(sums[p], code[:, p], x[:, p * width:(p + 1) * width])
                counts[p] += np.bincount(code[:, p], minlength=n_entries)
            depth = max(depth, int(batch.column("depth").to_numpy().max()))
        part, entry = np.nonzero(counts)
        whole = np.concatenate([counts[part, entry][:, None], sums[part, entry]], axis=1)
        at = np.tile(np.arange(-1, width), len(part))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(np.repeat(part, width + 1), -1), pa.int32()), pa.array(np.append(np.repeat(entry, width + 1), -1), pa.int32()),
             pa.array(np.append(at, -1), pa.int32()), pa.array(np.append(whole.ravel(), depth))], ["part", "entry", "at", "total"])
    return run


def _moved_books(rows: DataFrame, books: Codebooks, length: int) -> Codebooks:
    n_parts, n_entries, width = books.entries.shape
    found = rows.select("vector", "code", "depth").mapInArrow(
        _part_sums(n_parts, n_entries, width, length), "part int, entry int, at int, total long").groupBy("part", "entry", "at").agg(
        F.sum("total").alias("total"), F.max("total").alias("most")).collect()  # one row per number of the codebooks
    depth = max((r["most"] for r in found if r["part"] < 0), default=1)
    sums: dict = {}
    for r in sorted(r for r in found if r["part"] >= 0):
        if r["at"] < 0:
            sums[r["part"], r["entry"]] = r["total"], []
        else:
            sums[r["part"], r["entry"]][1].append(r["total"])
    return books.updated(sums, depth)


def _remove(spark: SparkSession, path: str) -> None:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


def compress_vectors(df: DataFrame, id_column: str, vector_column: str, keep: list[str] | None = None, parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array of whole numbers (part, entry, position).

    The table has `id_column`, the columns of `keep`, code (binary, one byte per part) and error (squared distance
    between the vector and its entries, in steps of 1 / `scale`). Codebooks begin with the parts of the smallest ids.

    Rows without an id and vectors that are null, empty, or hold null, non-finite or huge components are left out,
    and so are vectors of another length than that of the smallest id. Rows that share an id each get a code. A
    length that doesn't divide into equal parts is filled up with zeros. An empty table has empty codebooks."""
    if not 1 <= entries <= 256:
        raise ValueError("entries must be between 1 and 256")
    spark, columns = df.sparkSession, [id_column, *(keep or [])]
    ship_package(spark)
    source = df.select(F.col(id_column).cast("long").alias(id_column), *(keep or []), F.col(vector_column).cast("array<double>").alias("vector"))
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "vector")
    whole = stored(source.where(F.col(id_column).isNotNull() & F.col("vector").isNotNull()).mapInArrow(
        _whole_numbers(id_column, keep or [], scale), f"{types}, vector binary"), "whole-vectors")
    seeds = smallest_rows(whole.select(id_column, "vector"), id_column, 1)
    length = len(seeds[0]["vector"]) // 4 if seeds else 0
    rows = whole.where(F.length("vector") == 4 * length)
    seeds = smallest_rows(rows.select(id_column, "vector"), id_column, entries)
    width = -(-length // parts)
    start = np.zeros((len(seeds), parts * width), np.int64)
    for i, r in enumerate(seeds):
        start[i, :length] = np.frombuffer(r["vector"], "<i4")
    books = Codebooks(start.reshape(len(seeds), parts, width).transpose(1, 0, 2))
    if not seeds:
        return rows.select(*columns, F.col("vector").alias("code"), F.lit(0).cast("long").alias("error")), books.entries

    schema, path = f"{types}, vector binary, near binary, low binary, code binary, error long, depth int", None
    for k in range(rounds + 1):
        last, path = path, work_path(spark, "vector-codes")
        rows.mapInArrow(_assigned(columns, books, length, first=k == 0), schema).write.parquet(path)
        rows = spark.read.parquet(path)
        if last:
            _remove(spark, last)  # written by the round before, and read for the last time
        if k < rounds:
            books = _moved_books(rows, books, length)
            if not books.moved.any():
                break  # further rounds would change nothing
    return rows.select(*columns, "code", "error"), books.entries


def vector_code_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all embeddings with their errors, the errors summed by label, and a digest of the codebooks."""
    codes, books = compress_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"), "vec_id", "embedding", ["label"])
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    same = codes["label"].eqNullSafe(by_label["label"])
    return codes.join(by_label, same).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                                             F.lit(digest).alias("codebooks_sha256"))
