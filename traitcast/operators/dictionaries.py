"""Trait dictionaries and label encoding.

Level dictionary: per quality trait, its distinct ``ok`` levels numbered
0, 1, 2, ... by first appearance (smallest ``row_id``); levels compare exactly.
Range dictionary: per quantity trait, min and max of its ``ok`` values over
all rows, before any split. Both are fitted once, stored with the training run
and used again for prediction, so labels and decoded outputs agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from traitcast.sources.phenotypes import QUALITY, QUANTITY, Trait, traits_frame


def level_dictionary(values: DataFrame) -> DataFrame:
    """``trait, level_idx, level`` for every quality trait with at least one ok level."""
    firsts = (values.filter((F.col("kind") == QUALITY) & (F.col("status") == "ok"))
              .groupBy("trait", "level").agg(F.min("row_id").alias("first_row")))
    w = Window.partitionBy("trait").orderBy("first_row", "level")
    return firsts.select("trait", (F.row_number().over(w) - 1).cast("int").alias("level_idx"), "level")


def range_dictionary(spark: SparkSession, values: DataFrame, traits: list[Trait]) -> DataFrame:
    """``trait, min, max, n_values`` for every quantity trait of the selection (null range when empty)."""
    ok = values.filter((F.col("kind") == QUANTITY) & (F.col("status") == "ok"))
    agg = ok.groupBy("trait").agg(F.min("value").alias("min"), F.max("value").alias("max"),
                                  F.count("value").alias("n_values"))
    wanted = traits_frame(spark, traits).filter(F.col("kind") == QUANTITY).select("trait")
    return (wanted.join(agg, "trait", "left")
            .select("trait", "min", "max", F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values")))


def min_max_scale(x, lo, hi):
    """``(x - lo) / (hi - lo)``; null when x is null or the range is empty."""
    return F.when(hi != lo, (x - lo) / (hi - lo))


def normalize(values: DataFrame, ranges: DataFrame) -> DataFrame:
    """``row_id, trait, value, scaled`` for every sheet row of each quantity trait."""
    q = values.filter(F.col("kind") == QUANTITY).select("row_id", "trait", "value")
    r = F.broadcast(ranges.select("trait", "min", "max"))  # one row per configured trait
    return q.join(r, "trait", "left").select(
        "row_id", "trait", "value", min_max_scale(F.col("value"), F.col("min"), F.col("max")).alias("scaled"))


def encode_labels(values: DataFrame, levels: DataFrame, ranges: DataFrame) -> DataFrame:
    """``row_id, acid, trait, kind, label``: level index for quality traits, scaled value for
    quantity traits, null when the value is missing, invalid or the range is empty."""
    r = F.broadcast(ranges.select("trait", "min", "max"))  # one row per configured trait
    lv = levels.select("trait", "level", "level_idx")
    enc = values.join(r, "trait", "left").join(lv, ["trait", "level"], "left")
    label = F.when(F.col("status") != "ok", F.lit(None)).when(
        F.col("kind") == QUANTITY, min_max_scale(F.col("value"), F.col("min"), F.col("max"))
    ).otherwise(F.col("level_idx").cast("double"))
    return enc.select("row_id", "acid", "trait", "kind", label.alias("label"))


def denormalize(y, lo, hi):
    """``y * (hi - lo) + lo``, not clipped (undoes ``min_max_scale``)."""
    return y * (hi - lo) + lo
