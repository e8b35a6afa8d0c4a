"""Near-duplicate documents by SimHash fingerprints.

A fingerprint's 64 bits are cut into short segments, and the number of set bits per segment makes it a
point. Two fingerprints that differ in d bits lie at most d apart by Manhattan distance, so points further
apart need no look at their bits. The points are joined through a grid: if two lie within the limit, at
most that many of their segment groups differ, and they share the cell of the remaining groups. Pairs from
a cell are checked by Manhattan distance and then bit by bit.

A cell with very many fingerprints is not paired. Its fingerprints send every value within half the limit
to be grouped; two fingerprints are linked exactly if such values meet, and few can share one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitcast.llm.components import connected_components, stored
from traitcast.session import ship_package

SEGMENT_BITS = 2
#: Fingerprints in one grid cell that are still compared with each other.
PAIR_CELL = 64
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash over the text's word shingles, repeats included, as a signed 64-bit number; 0 without words."""
    from xxhash import xxh64_intdigest
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    size = min(shingle, len(words))
    parts = map(b" ".join, zip(*(words[k:] for k in range(size))))
    hashes = np.array([xxh64_intdigest(p, 42) for p in parts], "<u8")
    counts = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[a:a + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.uint16)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_column: str, text_column: str) -> DataFrame:
    """(doc_id, bits) of every row with an id."""
    def run(batches):
        for batch in batches:
            bits = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid and len(t.as_buffer()) else b"", shingle)
                    for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    ship_package(docs.sparkSession)
    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
            .where("doc_id is not null").mapInArrow(run, "doc_id long, bits long"))


def _point(bits: Column) -> Column:
    """Number of set bits of every two-bit segment, each written as 00, 01 or 11 in the segment's place.

    In this form, two points differ in as many bits as they lie apart by Manhattan distance."""
    either = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x5555555555555555))
    both = bits.bitwiseAND(F.shiftleft(bits, 1)).bitwiseAND(F.lit(-0x5555555555555556))
    return either.bitwiseOR(both)


def shared_cells(points: DataFrame, max_bits: int) -> DataFrame:
    """(cell, node, bits, size) of every cell with two or more `points`; those within `max_bits` bits share one.

    Each point has up to 15 cells, so they take far more memory than the stored points: a merge join, not a broadcast."""
    groups = max_bits + 4
    edges = [round(k * 32 / groups) * SEGMENT_BITS for k in range(groups + 1)]
    masks = []
    for left_out in combinations(range(groups), max_bits):
        mask = sum(((1 << edges[g + 1]) - (1 << edges[g])) for g in range(groups) if g not in left_out)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    cells = points.select("node", "bits", F.explode(F.array(*(
        F.xxhash64(F.lit(k), _point(F.col("bits")).bitwiseAND(F.lit(m))) for k, m in enumerate(masks)))).alias("cell"))
    sizes = cells.groupBy("cell").agg(F.count("*").alias("size")).where("size > 1")
    return cells.join(sizes.hint("merge"), "cell")


def near_links(points: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between `points` (node long, bits long; distinct bits) that differ in at most `max_bits` bits.

    Connects exactly the fingerprints that such links connect; in crowded cells not every pair is listed."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be between 0 and 2")
    shared = stored(shared_cells(points, max_bits), "cells")
    small = shared.where(F.col("size") <= PAIR_CELL)
    pairs = (small.select("cell", "node", "bits").join(
        small.select("cell", F.col("node").alias("other"), F.col("bits").alias("other_bits")), "cell")
        .where((F.col("node") > F.col("other"))
               & (F.bit_count(_point(F.col("bits")).bitwiseXOR(_point(F.col("other_bits")))) <= max_bits)
               & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))) <= max_bits))
        .select(F.col("node").alias("a"), F.col("other").alias("b")))
    crowded = shared.where(F.col("size") > PAIR_CELL).select("node", "bits").distinct()
    return pairs.union(_links_by_values_between(crowded, max_bits))


def _links_by_values_between(points: DataFrame, max_bits: int) -> DataFrame:
    """Link fingerprints through values that differ from each in at most one bit."""
    flips = [0] + [1 << i for i in range(64 if max_bits else 0)]
    flips = [f - (1 << 64) if f >> 63 else f for f in flips]
    values = points.select("node", "bits", F.explode(F.array(*map(F.lit, flips))).alias("flip")).select(
        "node", "bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("value"))
    if max_bits % 2 == 0:
        # all that meet in one value lie within the limit
        return (values.groupBy("value").agg(F.min("node").alias("b"), F.collect_set("node").alias("nodes"))
                .where(F.size("nodes") > 1).select(F.explode("nodes").alias("a"), "b").where("a != b"))
    other = values.select("value", F.col("node").alias("other"), F.col("bits").alias("other_bits"))
    return (values.join(other.hint("merge"), "value")
            .where((F.col("node") > F.col("other")) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))) <= max_bits))
            .select(F.col("node").alias("a"), F.col("other").alias("b")))


def simhash_classes(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most `max_bits` differing bits.

    Returns doc_id, fingerprint (16 hex digits) and component_id (the smallest doc_id of the group) for every
    row of `docs` with an id. Null texts and texts without words have fingerprint zero, linked like any other.
    Rows that share an id each get a row. Other columns are not read."""
    prints = stored(fingerprints(docs, shingle, id_column, text_column), "fingerprints")
    points = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    points = stored(points, "points")
    groups = connected_components(near_links(points, max_bits))
    labels = points.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_report(spark, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents: 3-word shingles, at most 2 differing bits."""
    return simhash_classes(spark.read.parquet(f"{base_dir}/documents.parquet"))
