"""Hand-computed cases for the column functions and small operators."""

import math

import numpy as np
from pyspark.sql import functions as F

from traitcast.functions.genotype import feature_map, genotype_code, resize_codes
from traitcast.functions.scores import argmax, cross_entropy, smooth_l1


def test_genotype_code_truth_table(spark):
    cases = {"1/1": 1, "1|1": 1, "1|1:0.98": 1, "1/10": 1, "0/1": 2, "0|1": 2,
             "0/0": 3, "1|0": 3, "./.": 3, "1/2": 3, "1": 3, "": 3, ".": 3, ".|.": 3, None: 3}
    df = spark.createDataFrame([(k,) for k in cases], "gt string")
    got = {r["gt"]: r["code"] for r in df.select("gt", genotype_code(F.col("gt")).alias("code")).collect()}
    assert got == cases


def _codes_df(spark, codes):
    return spark.createDataFrame([(codes,)], "codes array<tinyint>")


def test_feature_map_wraps_and_cuts(spark):
    f1 = _codes_df(spark, [1, 2, 3]).select(feature_map(F.col("codes"), 2, 2)).first()[0]
    assert f1 == [1, 1, 0, 1, 1, 0, 1, 1, 0, 1, 1, 0]
    f2 = _codes_df(spark, [1, 2, 3, 3, 1]).select(feature_map(F.col("codes"), 2, 2)).first()[0]
    assert f2 == [1, 1, 0, 0, 1, 0, 1, 1, 0, 1, 1, 1]


def test_resize_matches_numpy(spark):
    rng = np.random.default_rng(0)
    for m in (5, 64, 100, 150):
        codes = rng.integers(1, 4, size=m).tolist()
        got = _codes_df(spark, codes).select(resize_codes(F.col("codes"), 100)).first()[0]
        assert got == np.resize(np.array(codes), 100).tolist()


def test_feature_map_channel_sums(spark):
    rng = np.random.default_rng(1)
    codes = rng.integers(1, 4, size=37).tolist()
    f = np.array(_codes_df(spark, codes).select(feature_map(F.col("codes"), 8, 8)).first()[0]).reshape(3, 64)
    assert (f.sum(axis=0) == 2).all()


def test_argmax_first_maximum_and_nan(spark):
    df = spark.createDataFrame([([0.2, 0.9, 0.9],), ([float("nan"), 1.0],), ([],)], "s array<float>")
    assert [r[0] for r in df.select(argmax(F.col("s"))).collect()] == [1, None, None]


def test_smooth_l1_example(spark):
    df = spark.createDataFrame([(0.5, 0.0), (2.0, 0.0)], "p double, y double")
    assert math.isclose(df.select(F.avg(smooth_l1(F.col("p"), F.col("y")))).first()[0], 0.8125)


def test_cross_entropy(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], 2.0)], "s array<float>, y double")
    got = df.select(cross_entropy(F.col("s"), F.col("y"))).first()[0]
    z = np.array([1.0, 2.0, 3.0])
    assert math.isclose(got, math.log(np.exp(z).sum()) - 3.0, rel_tol=1e-9)
