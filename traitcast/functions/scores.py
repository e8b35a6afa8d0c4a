"""Column expressions over model output vectors: argmax decoding and per-row losses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_nan(scores: Column) -> Column:
    return F.exists(scores, lambda x: F.isnan(x))


def argmax(scores: Column) -> Column:
    """0-based index of the first maximum; null for an empty vector or one holding NaN."""
    idx = F.array_position(scores, F.array_max(scores)) - 1
    return F.when((F.size(scores) > 0) & ~has_nan(scores), idx.cast("int"))


def smooth_l1(pred: Column, label: Column) -> Column:
    """Smooth L1 (Huber with delta 1): ``d^2/2`` where ``|d| < 1``, else ``|d| - 1/2``."""
    d = pred - label
    return F.when(F.abs(d) < 1, d * d / 2).otherwise(F.abs(d) - 0.5)


def cross_entropy(scores: Column, label: Column) -> Column:
    """``ln(sum_k exp(s_k)) - s[label]`` with a max shift for stability; null for a label outside the vector."""
    m = F.array_max(scores).cast("double")
    lse = m + F.log(F.aggregate(scores, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x.cast("double") - m)))
    picked = F.try_element_at(scores, (label.try_cast("int") + 1)).cast("double")
    return lse - picked
