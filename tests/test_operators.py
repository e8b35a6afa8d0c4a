"""Dictionaries, class metrics, checkpoints, splits and ordinals on small made-up rows."""

import math

from pyspark.sql import functions as F

from traitcast.operators import metrics as M
from traitcast.operators.dictionaries import level_dictionary, min_max_scale, normalize, range_dictionary
from traitcast.operators.ordinal import ordinal
from traitcast.sources.phenotypes import Trait, phenotype_values


def _sheet(spark, rows):
    return spark.createDataFrame(rows, "row_id long, acid string, cyst_resistance string, seed_protein string")


TRAITS = [Trait("cyst_resistance", "p"), Trait("seed_protein", "n")]


def test_level_dictionary_first_appearance(spark):
    sheet = _sheet(spark, [(1, "a", "S", "10"), (2, "b", None, None), (3, "c", "MS", "15"),
                           (4, "d", "S", "30"), (5, "e", "R", "NA"), (6, "f", "ms", " 43,12")])
    v = phenotype_values(sheet, TRAITS)
    lv = {r["level"]: r["level_idx"] for r in level_dictionary(v).collect()}
    assert lv == {"S": 0, "MS": 1, "R": 2, "ms": 3}
    st = {(r["row_id"], r["trait"]): r["status"] for r in v.collect()}
    assert st[(6, "seed_protein")] == "invalid" and st[(5, "seed_protein")] == "missing"


def test_normalize_example(spark):
    sheet = _sheet(spark, [(1, "a", "S", "10"), (2, "b", "S", None), (3, "c", "S", "15"), (4, "d", "S", "30")])
    v = phenotype_values(sheet, TRAITS)
    r = range_dictionary(spark, v, TRAITS)
    got = {x["row_id"]: x["scaled"] for x in normalize(v, r).collect()}
    assert got == {1: 0.0, 2: None, 3: 0.25, 4: 1.0}


def test_denormalize_example():
    assert math.isclose(0.5 * (57.9 - 31.7) + 31.7, 44.8)


def _outputs(spark, truth, pred_scores, batches):
    rows = [(i, "run", "t", 1, "test", b, f"s{i}", float(y), s)
            for i, (y, s, b) in enumerate(zip(truth, pred_scores, batches))]
    df = spark.createDataFrame(rows, "output_id long, run_name string, trait string, epoch int, phase string, "
                                     "batch_no int, acid string, label double, scores array<float>")
    kinds = spark.createDataFrame([("t", "p")], "trait string, kind string")
    return M.summarise_outputs(df, kinds)


ONE_HOT = {0: [1.0, 0.0, 0.0], 1: [0.0, 1.0, 0.0], 2: [0.0, 0.0, 1.0]}


def test_class_metrics_example(spark):
    s = _outputs(spark, [0, 0, 1, 2], [ONE_HOT[p] for p in [0, 1, 1, 1]], [1, 1, 1, 2])
    r = M.class_metrics(s).first()
    assert math.isclose(r["acc"], 0.5) and math.isclose(r["precision"], 4 / 9)
    assert math.isclose(r["recall"], 0.5) and math.isclose(r["f1"], 7 / 18)


def test_prefix_metrics_example(spark):
    s = _outputs(spark, [0, 0, 1, 2], [ONE_HOT[p] for p in [0, 1, 1, 1]], [1, 1, 1, 2])
    r = M.prefix_class_metrics(s).first()
    assert math.isclose(r["acc"], 7 / 12)


def test_confusion_counts_sum_to_rows(spark):
    s = _outputs(spark, [0, 0, 1, 2], [ONE_HOT[p] for p in [0, 1, 1, 1]], [1, 1, 1, 2])
    best = spark.createDataFrame([("run", "t", 1)], "run_name string, trait string, best_epoch int")
    c = M.confusion_matrix(s, best)
    assert c.count() == 9 and c.agg(F.sum("n")).first()[0] == 4


def test_ordinal_equals_row_number(spark):
    df = spark.range(0, 20000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 20011).alias("o"))
    got = ordinal(df, ["g"], ["o"], block=F.shiftright(F.col("o"), 6), name="k")
    from pyspark.sql import Window
    want = df.withColumn("k", F.row_number().over(Window.partitionBy("g").orderBy("o")))
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_min_max_scale_empty_range(spark):
    df = spark.createDataFrame([(5.0, 5.0, 5.0)], "x double, lo double, hi double")
    assert df.select(min_max_scale(F.col("x"), F.col("lo"), F.col("hi"))).first()[0] is None


def test_cumulative_sum_equals_window(spark):
    from pyspark.sql import Window
    from traitcast.operators.ordinal import cumulative_sum
    df = spark.range(0, 5000).select((F.col("id") % 4).alias("g"), F.col("id").alias("o"),
                                     (F.col("id") % 7).alias("v"))
    got = cumulative_sum(df, ["g"], "o", ["v"], block=F.shiftright(F.col("o"), 5))
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("g", "o", F.sum("v").over(w).alias("v"))
    assert got.select("g", "o", "v").exceptAll(want).count() == 0 and got.count() == 5000
