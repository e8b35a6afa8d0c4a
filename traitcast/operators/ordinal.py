"""Dense 1-based ranks within groups without sorting any whole group in one task.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sends every row of
a group to one task, which fails when one file, trait or class holds a large
share of the data. ``ordinal`` instead cuts each group into blocks of
consecutive order values (the caller supplies a block expression that never
decreases along the order), counts rows per block with a partially aggregated
``groupBy``, turns the counts into block offsets with a window over the small
block table, and ranks rows within their own block. The rank is the block
offset plus the rank inside the block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of high bits of a 64-bit hash used as its block: 4,096 blocks per group.
HASH_BLOCK_BITS = 12


def hash_block(h: Column) -> Column:
    """Order-preserving block of a signed 64-bit hash (its top bits)."""
    return F.shiftright(h, 64 - HASH_BLOCK_BITS)


def seeded_hash(seed: int, *cols) -> Column:
    """A 64-bit hash of ``cols`` under ``seed``, stable across runs and partitionings."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def ordinal(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
            block: Column, name: str = "ordinal") -> DataFrame:
    """Add ``name``: the 1-based rank of each row within ``group_cols`` by ``order_cols``.

    ``order_cols`` must order the rows of a group without ties, ``block``
    must not decrease along that order, and ``group_cols`` must be non-null."""
    group_cols = list(group_cols)
    blk = df.withColumn("_blk", block)
    counts = blk.groupBy(*group_cols, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = blk.withColumn("_r", F.row_number().over(Window.partitionBy(*group_cols, "_blk").orderBy(*order_cols)))
    out = ranked.join(offsets, on=group_cols + ["_blk"], how="inner")
    return out.withColumn(name, (F.col("_off") + F.col("_r")).cast("long")).drop("_blk", "_r", "_off")


def cumulative_sum(df: DataFrame, group_cols: Sequence[str], order_col: str, value_cols: Sequence[str],
                   block: Column) -> DataFrame:
    """Replace ``value_cols`` by their running sums within ``group_cols`` in ``order_col`` order
    (rows up to and including the current one), with the same block scheme as ``ordinal``:
    per-block totals become offsets over the small block table, and running sums are taken
    within blocks only. ``order_col`` must be unique within a group."""
    group_cols = list(group_cols)
    value_cols = list(value_cols)
    blk = df.withColumn("_blk", block)
    totals = blk.groupBy(*group_cols, "_blk").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    before = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_blk",
                            *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in value_cols])
    inside = Window.partitionBy(*group_cols, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    run = blk.select(*[c for c in blk.columns if c not in value_cols],
                     *[F.sum(c).over(inside).alias(c) for c in value_cols])
    out = run.join(offsets, group_cols + ["_blk"])
    return out.select(*[c for c in df.columns if c not in value_cols],
                      *[(F.col(c) + F.col(f"_o_{c}")).alias(c) for c in value_cols])
