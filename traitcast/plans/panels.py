"""Jobs that relate VCF files and stored models through the models' variant panel."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traitcast.functions.genotype import genotype_code, is_missing_call
from traitcast.operators.metrics import class_scores
from traitcast.operators.panel import absent_variants, panel_codes
from traitcast.operators.scoring import fold_weights
from traitcast.plans.predict import active_models, predict_with
from traitcast.session import ship_package, write_table
from traitcast.sources import vcf
from traitcast.sources.phenotypes import QUALITY, Trait


def model_panels(panel_variants: DataFrame) -> DataFrame:
    """``panel_id, variant_idx, variant_id`` with each panel's variants numbered from 0."""
    # A panel is one model's input, so its variants fit a single row, and one task.
    place = F.row_number().over(Window.partitionBy("panel_id").orderBy("variant_idx"))
    return panel_variants.select("panel_id", (place - 1).alias("variant_idx"),
                                 F.concat("chrom", F.lit("_"), F.col("pos").cast("string")).alias("variant_id"))


def numbered(panels: DataFrame) -> DataFrame:
    """``variant_idx, variant_id`` of all different variants in ``panels``: inputs of models, so they fit one task."""
    ids = panels.select("variant_id").distinct()
    return ids.select((F.row_number().over(Window.orderBy("variant_id")) - 1).alias("variant_idx"), "variant_id")


def score_by_panel(genotypes: DataFrame, variants: DataFrame, panels: DataFrame, models: DataFrame
                   ) -> tuple[DataFrame, DataFrame]:
    """Variants that files lack (panel_id, file_name, variant_idx, variant_id), and predictions as in ``predict_with``."""
    files = genotypes.select("file_name").distinct()
    absent, predicted = [], []
    for row in models.select("panel_id").distinct().orderBy("panel_id").collect():  # a few panels
        panel = panels.filter(F.col("panel_id") == row["panel_id"]).drop("panel_id")
        absent.append(absent_variants(files, variants, panel).withColumn("panel_id", F.lit(row["panel_id"])))
        predicted.append(predict_with(panel_codes(genotypes, variants, panel), models.filter(F.col("panel_id") == row["panel_id"])))
    if not predicted:
        raise ValueError("no stored model for the requested traits")
    return reduce(DataFrame.unionByName, absent), reduce(DataFrame.unionByName, predicted)


def predict_by_panel(genotypes: DataFrame, variants: DataFrame, panels: DataFrame, models: DataFrame,
                     traits: list[Trait]) -> tuple[DataFrame, DataFrame]:
    """As ``score_by_panel``, by the active model of each trait; predictions without model ids."""
    absent, predicted = score_by_panel(genotypes, variants, panels, active_models(models).filter(
        F.col("trait").isin([t.name for t in traits])))
    return absent, predicted.drop("model_id")


def validate_models(models: DataFrame, predicted: DataFrame, labelled: DataFrame, samples: DataFrame) -> DataFrame:
    """How well each row of ``models`` predicts the known values of genotyped samples.

    ``predicted`` comes from ``score_by_panel``, ``labelled`` are parsed sheet values; every row counts."""
    known = labelled.filter("status = 'ok'").join(samples.withColumnRenamed("sample_id", "acid"), "acid").select(
        "trait", "file_name", F.col("acid").alias("sample_id"), F.col("value").alias("y"), F.col("level").alias("truth"))
    # Equal pairs are counted before anything else; samples with many sheet rows cost one row per value.
    key = ["trait", "file_name", "sample_id"]
    pairs = predicted.filter("value IS NOT NULL OR level IS NOT NULL").join(
        known.groupBy(*key, "y", "truth").agg(F.count(F.lit(1)).alias("k")), key)
    numbers = pairs.filter("value IS NOT NULL")
    weighted = lambda c: F.sum(F.col("k") * c)
    p, y = F.col("value"), F.col("y")
    means = numbers.groupBy("model_id").agg((weighted(p) / F.sum("k")).alias("mp"), (weighted(y) / F.sum("k")).alias("my"))
    # Deviations from the means keep the digits that sums of squares would lose.
    p0, y0 = p - F.col("mp"), y - F.col("my")
    fit = numbers.join(F.broadcast(means), "model_id").groupBy("model_id").agg(  # one row per stored model
        F.sum("k").alias("n"), (weighted((p - y) * (p - y)) / F.sum("k")).alias("mse"), weighted(p0 * y0).alias("py"),
        weighted(p0 * p0).alias("pp"), weighted(y0 * y0).alias("yy"), F.count_distinct(p).alias("ps"), F.count_distinct(y).alias("ys"))
    r = F.when((F.col("ps") > 1) & (F.col("ys") > 1), F.col("py") / F.sqrt(F.col("pp") * F.col("yy")))
    classes = class_scores(pairs.filter("level IS NOT NULL").select("model_id", "truth", F.col("level").alias("pred"), "k"), ["model_id"])
    found = fit.select("model_id", "n", "mse", r.alias("r")).unionByName(classes, allowMissingColumns=True)
    return models.select("model_id", "trait", "kind", "version").join(found, "model_id", "left").fillna(0, ["n"]).select(
        "model_id", "trait", "kind", "version", "n", "mse", "r", "acc", "precision", "recall", "f1")


EFFECT_SCHEMA = ("model_id long, trait string, panel_id string, output_idx int, level string, variant_idx int, "
                 "code1 double, code2 double, code3 double")


def _effects(models: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in models:
        for m in part.itertuples():
            added = fold_weights(np.asarray(m.weights), m.n_outputs, m.map_height, m.map_width, m.n_variants).round(9)
            for k in range(m.n_outputs):
                yield pd.DataFrame({
                    "model_id": m.model_id, "trait": m.trait, "panel_id": m.panel_id, "output_idx": k,
                    "level": m.levels[k] if m.kind == QUALITY else None, "variant_idx": np.arange(m.n_variants),
                    "code1": added[0, k], "code2": added[1, k], "code3": added[2, k]})


def variant_effects(models: DataFrame, panels: DataFrame, share: float) -> DataFrame:
    """What each code at each panel variant adds to each output of each model, and the variants' ranks.

    A variant's effect is the largest difference between two codes over all outputs; ``top`` marks the
    given share of a model's variants."""
    ship_package(models.sparkSession)
    sizes = panels.groupBy("panel_id").agg(F.count(F.lit(1)).cast("int").alias("n_variants"))
    added = models.join(sizes, "panel_id").select(
        "model_id", "trait", "kind", "panel_id", "map_height", "map_width", "n_outputs", "levels", "weights",
        "n_variants").mapInPandas(_effects, EFFECT_SCHEMA)
    codes = ["code1", "code2", "code3"]
    # One model's variants and outputs came from one row, so they fit one task.
    spread = F.round(F.greatest(*codes) - F.least(*codes), 9)
    out = added.withColumn("effect", F.max(spread).over(Window.partitionBy("model_id", "variant_idx")))
    by_effect = Window.partitionBy("model_id").orderBy(F.desc("effect"), "variant_idx")
    out = out.withColumn("effect_rank", F.dense_rank().over(by_effect))
    return out.join(panels, ["panel_id", "variant_idx"]).join(sizes, "panel_id").select(
        "model_id", "trait", "output_idx", "level", "variant_idx", "variant_id", *codes, "effect", "effect_rank",
        (F.col("effect_rank") <= F.lit(share) * F.col("n_variants")).alias("top"))


def call_rates(lines: DataFrame, panels: DataFrame, max_missing: float) -> DataFrame:
    """Per file and variant: calls, shares of missing calls and of each code, and whether a panel variant is weak.

    Panel variants that a file lacks get a row without calls. Calls are counted within their line, so only
    one row of counts per line is shuffled."""
    headers = write_table(vcf.search_headers(lines), "headers")
    calls = F.slice("fields", vcf.FIXED_FIELDS + 1, 1 << 30)

    def with_code(code: int) -> Column:
        return F.size(F.filter(calls, lambda gt: genotype_code(gt) == code))
    rows = vcf.vcf_body(lines, headers).filter("valid").select(
        "file_name", vcf.variant_key().alias("variant_id"), F.size(calls).alias("n"),
        F.size(F.filter(calls, is_missing_call)).alias("missing"),
        *[with_code(c).alias(f"code{c}") for c in (1, 2, 3)])
    counts = ["n", "missing", "code1", "code2", "code3"]
    found = rows.groupBy("file_name", "variant_id").agg(*[F.sum(c).alias(c) for c in counts])
    ids = panels.select("variant_id").distinct()
    absent = absent_variants(headers.select("file_name"), found, numbered(panels)).select(
        "file_name", "variant_id", *[F.lit(0).cast("long").alias(c) for c in counts])
    out = found.unionByName(absent).join(ids.withColumn("in_panel", F.lit(True)), "variant_id", "left")
    share = {c: F.when(F.col("n") > 0, F.col(c) / F.col("n")) for c in counts[1:]}
    in_panel = F.coalesce("in_panel", F.lit(False))
    return out.select(
        "file_name", "variant_id", in_panel.alias("in_panel"), F.col("n").alias("n_calls"),
        *[share[c].alias(f"{c}_share") for c in counts[1:]],
        (in_panel & ((F.col("n") == 0) | F.coalesce(share["missing"] > max_missing, F.lit(False)))).alias("flagged"))
