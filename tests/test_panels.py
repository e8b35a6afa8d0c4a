"""Predictions in panel order and the effects of single variants."""

import numpy as np

from traitcast.plans.panels import model_panels, predict_by_panel, variant_effects
from traitcast.sources.phenotypes import Trait


def made_up_tables(spark):
    """A panel of three variants and a linear model on a 2 x 2 map, both made up for these tests."""
    panel = model_panels(spark.createDataFrame([("p", 5, "C", 1), ("p", 7, "C", 2), ("p", 9, "C", 3)],
                                               "panel_id string, variant_idx int, chrom string, pos long"))
    weights = np.random.default_rng(3).normal(size=12).tolist()
    model = spark.createDataFrame(
        [(1, "height", "n", 1, "p", 2, 2, 1, None, 0.0, 1.0, weights, [0.25])],
        "model_id long, trait string, kind string, version int, panel_id string, map_height int, map_width int, "
        "n_outputs int, levels array<string>, range_min double, range_max double, weights array<double>, "
        "bias array<double>")
    return panel, model


def test_order_copies_and_other_variants_change_nothing(spark):
    panel, model = made_up_tables(spark)
    files = {"plain": ["C_1", "C_2", "C_3"], "mixed": ["C_9", "C_3", "C_1", "C_3", "C_2"], "short": ["C_2", "C_1"]}
    codes = {"plain": [1, 2, 3], "mixed": [1, 3, 1, 2, 2], "short": [2, 1], "empty": []}
    variants = spark.createDataFrame([(f, i + 1, v) for f, vs in files.items() for i, v in enumerate(vs)],
                                     "file_name string, variant_ord int, variant_id string")
    genotypes = spark.createDataFrame([(f, "s", len(c), c) for f, c in codes.items()],
                                      "file_name string, sample_id string, n_variants int, codes array<tinyint>")
    absent, predicted = predict_by_panel(genotypes, variants, panel, model, [Trait("height", "n")])
    value = {r["file_name"]: r["value"] for r in predicted.collect()}
    assert value["plain"] == value["mixed"] == value["short"]
    assert {(r["file_name"], r["variant_id"]) for r in absent.collect()} == {
        ("short", "C_3"), ("empty", "C_1"), ("empty", "C_2"), ("empty", "C_3")}

    # A sample's score is the bias plus what its codes add.
    effects = {r["variant_id"]: r for r in variant_effects(model, panel, 0.4).collect()}
    for file, sample in {"plain": [1, 2, 3], "empty": [3, 3, 3]}.items():
        total = 0.25 + sum(effects[v][f"code{c}"] for v, c in zip(["C_1", "C_2", "C_3"], sample))
        assert abs(total - value[file]) < 1e-8
    assert sorted(r["effect_rank"] for r in effects.values()) == [1, 2, 3]
    assert [r["top"] for r in sorted(effects.values(), key=lambda r: -r["effect"])] == [True, False, False]
