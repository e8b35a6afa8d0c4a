"""Transpose variant rows into one packed genotype row per sample.

Each valid row is coded into two bits per call where it is read. Rows are gathered in blocks of consecutive lines
of a file, NumPy turns each block, and every sample gets its part of the block as a few bytes. So neither of the
two shuffles has a record per call: one moves a record per row, the other one per sample and block. A file of any
size spreads over as many tasks as it has blocks. Samples come from the header catalogue, so a sample is listed
even when its file has no valid rows.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitcast.functions.genotype import HET_CALLS, HOM_ALT_CALLS
from traitcast.session import ship_package
from traitcast.sources.vcf import FIXED_FIELDS, after_header, vcf_headers, vcf_samples

# Lines per block.
BLOCK_LINES = 512
# The state of a missing call; other calls have their code.
MISSING = 0


def call_states(line: bytes) -> np.ndarray:
    """The code of every call of a variant row, or MISSING for an empty call and one that starts with a dot."""
    text = np.frombuffer(line, np.uint8)
    tabs = np.flatnonzero(text == ord("\t"))
    start = tabs[FIXED_FIELDS - 1:] + 1
    size = np.append(tabs[FIXED_FIELDS:], len(text))[:len(start)] - start
    padded = np.append(text, np.zeros(3, np.uint8)).astype(np.uint32)
    call = padded[start] << 16 | padded[start + 1] << 8 | padded[start + 2]
    number = lambda calls: [int.from_bytes(c.encode(), "big") for c in calls]
    states = np.full(len(start), 3, np.uint8)
    states[np.isin(call, number(HET_CALLS)) & (size >= 3)] = 2
    states[np.isin(call, number(HOM_ALT_CALLS)) & (size >= 3)] = 1
    states[(size == 0) | (padded[start] == ord("."))] = MISSING
    return states


def pack(states: np.ndarray) -> np.ndarray:
    """Four states per byte along the last axis."""
    short = -states.shape[-1] % 4
    s = np.concatenate([states, np.zeros((*states.shape[:-1], short), np.uint8)], axis=-1)
    return s[..., ::4] | s[..., 1::4] << 2 | s[..., 2::4] << 4 | s[..., 3::4] << 6


def unpack(packed: np.ndarray, n: int) -> np.ndarray:
    """The first `n` states of each row of `packed`."""
    bits = np.array([0, 2, 4, 6], np.uint8)
    return (packed[..., None] >> bits & 3).reshape(*packed.shape[:-1], -1)[..., :n]


def _coded_rows(batches):
    for batch in batches:
        rows = [call_states(t.as_buffer().to_pybytes()) for t in batch.column("line")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("file_name", "block", "line_no")), pa.array([len(r) for r in rows], pa.int32()),
             pa.array([pack(r).tobytes() for r in rows], pa.binary())], ["file_name", "block", "line_no", "n", "states"])


def _turned_blocks(batches):
    """Rows ordered by file and line in; per block and sample, its states of the block's rows out."""
    rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("file_name", "block", "n", "states"))))
    for (name, block), part in groupby(rows, key=lambda r: r[:2]):
        part = list(part)
        n = part[0][2]
        turned = pack(unpack(np.frombuffer(b"".join(r[3] for r in part), np.uint8).reshape(len(part), -1), n).T)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * n, pa.string()), pa.array(np.arange(1, n + 1), pa.int32()), pa.array([block] * n, pa.int64()),
             pa.array([len(part)] * n, pa.int32()), pa.array([r.tobytes() for r in turned], pa.binary())],
            ["file_name", "sample_idx", "block", "n", "states"])


def _joined_blocks(keep_missing: bool):
    def run(batches):
        for batch in batches:
            codes = []
            for blocks in batch.column("blocks").to_pylist():
                parts = [unpack(np.frombuffer(b["states"], np.uint8), b["n"]) for b in blocks or ()]
                codes.append(np.concatenate(parts) if parts else np.zeros(0, np.uint8))
            flat = np.concatenate(codes).astype(np.int8) if codes else np.zeros(0, np.int8)
            if not keep_missing:
                flat[flat == MISSING] = 3
            sizes = np.array([len(c) for c in codes], np.int32)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("file_name", "sample_idx", "sample_id")), pa.array(sizes),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                ["file_name", "sample_idx", "sample_id", "n_variants", "codes"])
    return run


def to_genotypes(lines: DataFrame, headers: DataFrame | None = None, keep_missing: bool = False,
                 block_lines: int = BLOCK_LINES) -> DataFrame:
    """Packed genotypes: ``file_name, sample_idx, sample_id, n_variants, codes`` (codes by variant_ord).

    Among a file's valid rows, line order is variant order. A missing call has code 3 like other calls without
    a code of their own, or 0 with ``keep_missing``."""
    ship_package(lines.sparkSession)
    h = headers if headers is not None else vcf_headers(lines)
    coded = after_header(lines, h).select(
        "file_name", F.floor(F.col("line_no") / block_lines).alias("block"), F.col("line_no").cast("long").alias("line_no"), "line"
        ).mapInArrow(_coded_rows, "file_name string, block long, line_no long, n int, states binary")
    blocks = (coded.repartition("file_name", "block").sortWithinPartitions("file_name", "block", "line_no")
              .mapInArrow(_turned_blocks, "file_name string, sample_idx int, block long, n int, states binary"))
    by_sample = blocks.groupBy("file_name", "sample_idx").agg(F.sort_array(F.collect_list(F.struct("block", "n", "states"))).alias("blocks"))
    return vcf_samples(lines, h).join(by_sample, ["file_name", "sample_idx"], "left").mapInArrow(
        _joined_blocks(keep_missing),
        "file_name string, sample_idx int, sample_id string, n_variants int, codes array<tinyint>")
