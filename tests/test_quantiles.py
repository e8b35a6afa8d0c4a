"""Approximate quantiles: each q is a data value whose rank is within 1% of n of ceil(p * n)."""

import math

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from traitcast import jobs


def _check(values_by_trait, quantiles, count_col):
    for trait, rows in quantiles.items():
        vals = np.sort(np.array(values_by_trait[trait]))
        n = len(vals)
        qs = [q for _, q, _ in sorted(rows)]
        assert qs == sorted(qs)
        for p, q, cnt in rows:
            assert cnt == n
            lo = np.searchsorted(vals, q, side="left") + 1
            hi = np.searchsorted(vals, q, side="right")
            target = math.ceil(p * n)
            assert q in vals
            assert lo - 0.01 * n - 1e-9 <= target <= hi + 0.01 * n + 1e-9


def test_trait_value_quantiles(spark):
    base = data_dir("sf0.01")
    v = jobs.phenotype_values(spark, base).filter((F.col("kind") == "n") & (F.col("status") == "ok"))
    by = {}
    for r in v.select("trait", "value").collect():
        by.setdefault(r["trait"], []).append(r["value"])
    q = {}
    for r in jobs.trait_value_quantiles(spark, base).collect():
        q.setdefault(r["trait"], []).append((r["p"], r["q"], r["n_values"]))
    assert set(q) == set(by)
    _check(by, q, "n_values")


def test_prediction_quantiles(spark):
    base = data_dir("sf0.001")
    preds = jobs.predict_traits(spark, base).filter(F.col("value").isNotNull())
    by = {}
    for r in preds.select("trait", "value").collect():
        by.setdefault(r["trait"], []).append(r["value"])
    q, means = {}, {}
    for r in jobs.prediction_quantiles(spark, base).collect():
        q.setdefault(r["trait"], []).append((r["p"], r["q"], r["n_samples"]))
        means[r["trait"]] = r["mean"]
    _check(by, q, "n_samples")
    for t, m in means.items():
        assert math.isclose(m, float(np.mean(by[t])), rel_tol=1e-9)
