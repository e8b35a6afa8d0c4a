"""Metrics over logged per-sample model outputs.

The outputs are read once, into a summary of counts and sums per batch that all
metrics follow from (``summarise_outputs``). It is combined on the map side, so a
run holding a large share of the rows costs no more than its share of the scan;
no group is ever collected into one task. Repeated log rows (same ``output_id``,
identical copies) are removed once, up front.

Definitions, per run, trait and epoch:

- row loss: smooth L1 of ``scores[0] - label`` (quantity) or cross-entropy of
  the logits against the class index (quality);
- epoch loss: the unweighted mean of batch mean losses (a short batch weighs as
  much as a full one), as the training loop reports it;
- regression: n, row-mean smooth L1, MSE and Pearson r (population moments;
  null when n < 2 or a deviation is 0);
- classification: accuracy and macro precision, recall and F1 over the classes
  seen in truth or prediction, 0/0 counted as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traitcast.functions.scores import argmax, cross_entropy, has_nan, smooth_l1
from traitcast.operators.ordinal import cumulative_sum
from traitcast.sources.phenotypes import QUALITY, QUANTITY

# Batches per block when taking running sums over batch numbers.
BATCH_BLOCK_BITS = 10
GROUP = ["run_name", "trait", "epoch"]
SCORED_INPUT = ["output_id", "run_name", "trait", "epoch", "phase", "batch_no", "label", "scores"]


def dedupe_outputs(outputs: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per ``output_id``. Copies of an output are identical, so a ``distinct`` over the
    needed columns removes them; unlike keeping the first row per key it plans as a hash
    aggregate (no sort of the array-valued rows) and still combines on the map side."""
    return outputs.select(*(cols or outputs.columns)).distinct()


def with_kind(outputs: DataFrame, kinds: DataFrame) -> DataFrame:
    """Attach the trait kind (``kinds``: trait, kind; one row per configured trait)."""
    return outputs.join(F.broadcast(kinds.select("trait", "kind")), "trait")


def summarise_outputs(outputs: DataFrame, kinds: DataFrame, dedupe: bool = True) -> DataFrame:
    """Counts and sums per run, trait, epoch, phase, batch and (truth, pred) pair, from which all metrics follow.

    ``width`` is the longest score vector and ``k`` the number of usable rows: those with a label and without
    NaN scores. ``losses`` counts and ``loss`` sums their losses; ``p`` and ``y`` stand for a quantity trait's
    prediction and label. ``truth`` and ``pred`` are class indices of quality traits. Summaries of different
    outputs merge by adding, and taking the least and greatest. ``dedupe=False`` skips the repeat removal for
    outputs known to be unique."""
    o = with_kind(dedupe_outputs(outputs, SCORED_INPUT) if dedupe else outputs.select(*SCORED_INPUT), kinds)
    usable = F.col("label").isNotNull() & ~has_nan(F.col("scores"))
    is_n = F.col("kind") == QUANTITY
    p, y = F.get(F.col("scores"), 0).cast("double"), F.col("label")
    loss = F.when(is_n, smooth_l1(p, y)).otherwise(cross_entropy(F.col("scores"), y))
    rows = o.select(
        *GROUP, "kind", "phase", "batch_no", F.size("scores").alias("width"), usable.alias("usable"), F.when(usable, loss).alias("loss"),
        F.when(usable & ~is_n, y.try_cast("int")).alias("truth"), F.when(usable & ~is_n, argmax(F.col("scores"))).alias("pred"),
        F.when(usable & is_n, p).alias("p"), F.when(usable & is_n, y).alias("y"))
    p, y = F.col("p"), F.col("y")
    sums = {"loss": F.col("loss"), "p": p, "y": y, "pp": p * p, "yy": y * y, "py": p * y, "error": (p - y) * (p - y)}
    return rows.groupBy(*GROUP, "kind", "phase", "batch_no", "truth", "pred").agg(
        F.max("width").alias("width"), F.count_if("usable").alias("k"), F.count("loss").alias("losses"),
        *[F.sum(c).alias(n) for n, c in sums.items()],
        *[f(c).alias(f"{n}_{c}") for c in ("p", "y") for n, f in (("least", F.min), ("most", F.max))])


def epoch_losses(summary: DataFrame) -> DataFrame:
    """``run_name, trait, epoch, phase, loss, n_batches``."""
    batches = summary.filter("k > 0").groupBy(*GROUP, "phase", "batch_no").agg(
        F.try_divide(F.sum("loss"), F.sum("losses")).alias("bl"))
    return batches.groupBy(*GROUP, "phase").agg(
        F.avg("bl").alias("loss"), F.count("bl").cast("int").alias("n_batches"))


def regression_metrics(summary: DataFrame) -> DataFrame:
    """``run_name, trait, epoch, n, smooth_l1, mse, r`` over usable test rows of quantity traits."""
    u = summary.filter("k > 0 AND phase = 'test'").filter(F.col("kind") == QUANTITY)
    n = F.sum("k")
    moment = lambda ab, a, b: F.sum(ab) / n - F.sum(a) / n * (F.sum(b) / n)
    agg = u.groupBy(*GROUP).agg(
        n.alias("n"), (F.sum("loss") / n).alias("smooth_l1"), (F.sum("error") / n).alias("mse"),
        moment("py", "p", "y").alias("cov"), moment("pp", "p", "p").alias("vp"), moment("yy", "y", "y").alias("vy"),
        ((F.min("least_p") < F.max("most_p")) & (F.min("least_y") < F.max("most_y"))).alias("varied"))
    r = F.when(F.col("varied") & (F.col("vp") > 0) & (F.col("vy") > 0), F.col("cov") / F.sqrt(F.col("vp") * F.col("vy")))
    return agg.select(*GROUP, "n", "smooth_l1", "mse", r.alias("r"))


def class_pairs(summary: DataFrame) -> DataFrame:
    """Counts of (truth, pred) over usable test rows of quality traits: ``run_name, trait, epoch,
    batch_no, truth, pred, k``."""
    return summary.filter("k > 0 AND phase = 'test'").filter(F.col("kind") == QUALITY).select(
        *GROUP, "batch_no", "truth", "pred", "k")


def _class_counts(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Per class: tp, fp, fn from pair counts (a class appears iff it is in truth or pred)."""
    contrib = F.when(F.col("truth") == F.col("pred"),
                     F.array(F.struct(F.col("truth").alias("c"), F.col("k").alias("tp"),
                                      F.lit(0).cast("long").alias("fp"), F.lit(0).cast("long").alias("fn")))
                     ).otherwise(
        F.array(F.struct(F.col("truth").alias("c"), F.lit(0).cast("long").alias("tp"),
                         F.lit(0).cast("long").alias("fp"), F.col("k").alias("fn")),
                F.struct(F.col("pred").alias("c"), F.lit(0).cast("long").alias("tp"),
                         F.col("k").alias("fp"), F.lit(0).cast("long").alias("fn"))))
    ex = pairs.select(*keys, F.explode(contrib).alias("x")).filter(F.col("x.c").isNotNull())
    return ex.groupBy(*keys, F.col("x.c").alias("class")).agg(
        F.sum("x.tp").alias("tp"), F.sum("x.fp").alias("fp"), F.sum("x.fn").alias("fn"))


def _prf(tp, fp, fn):
    p = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0)
    r = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(0.0)
    f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(0.0)
    return p, r, f1


def class_scores(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """``*keys, n, acc, precision, recall, f1`` from counts ``k`` of (truth, pred) pairs."""
    pairs = pairs.groupBy(*keys, "truth", "pred").agg(F.sum("k").alias("k"))
    acc = pairs.groupBy(*keys).agg(
        F.sum("k").alias("n"), F.sum(F.when(F.col("truth") == F.col("pred"), F.col("k")).otherwise(0)).alias("ok"))
    p, r, f1 = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    macro = _class_counts(pairs, keys).groupBy(*keys).agg(
        F.avg(p).alias("precision"), F.avg(r).alias("recall"), F.avg(f1).alias("f1"))
    return acc.join(macro, keys, "left").select(
        *keys, F.col("n").cast("long").alias("n"), (F.col("ok") / F.col("n")).alias("acc"), "precision", "recall", "f1")


def class_metrics(summary: DataFrame) -> DataFrame:
    """``run_name, trait, epoch, n, acc, precision, recall, f1`` over usable test rows."""
    return class_scores(class_pairs(summary), GROUP)


def prefix_class_metrics(summary: DataFrame) -> DataFrame:
    """Class metrics over growing batch prefixes, averaged over the prefixes (the figure the
    training loop prints): ``run_name, trait, epoch, acc, precision, recall, f1``.

    Per-batch class counts are laid on a dense batch x class grid of the group,
    turned into running sums, and a class enters a prefix's average once it has
    appeared in truth or prediction."""
    pairs = class_pairs(summary)
    bkeys = GROUP + ["batch_no"]
    per_batch = pairs.groupBy(*bkeys).agg(
        F.sum("k").alias("n"), F.sum(F.when(F.col("truth") == F.col("pred"), F.col("k")).otherwise(0)).alias("ok"))
    cc = _class_counts(pairs, bkeys)
    classes = cc.select(*GROUP, "class").distinct()
    grid = per_batch.select(*bkeys).join(classes, GROUP)
    g = grid.join(cc, bkeys + ["class"], "left").fillna(0, ["tp", "fp", "fn"])
    block = F.shiftright(F.col("batch_no"), BATCH_BLOCK_BITS)
    g = cumulative_sum(g, GROUP + ["class"], "batch_no", ["tp", "fp", "fn"], block)
    g = g.filter(F.col("tp") + F.col("fp") + F.col("fn") > 0)
    p, r, f1 = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    macro = g.groupBy(*bkeys).agg(F.avg(p).alias("p"), F.avg(r).alias("r"), F.avg(f1).alias("f1"))
    cum = cumulative_sum(per_batch.select(*bkeys, "ok", "n"), GROUP, "batch_no", ["ok", "n"], block)
    accs = cum.select(*bkeys, (F.col("ok") / F.col("n")).alias("acc"))
    k = accs.join(macro, bkeys, "left")
    return k.groupBy(*GROUP).agg(F.avg("acc").alias("acc"), F.avg("p").alias("precision"),
                                 F.avg("r").alias("recall"), F.avg("f1").alias("f1"))


def confusion_matrix(summary: DataFrame, best: DataFrame) -> DataFrame:
    """Dense K x K counts at each quality run's best epoch: ``run_name, trait, epoch, true_idx,
    pred_idx, n``; K is the longest score vector logged for the run and trait.

    ``best``: ``run_name, trait, best_epoch`` (one row per run and trait)."""
    q = summary.filter(F.col("kind") == QUALITY)
    k = q.groupBy("run_name", "trait").agg(F.max("width").alias("K"))
    b = best.select("run_name", "trait", F.col("best_epoch").alias("epoch")).join(k, ["run_name", "trait"])
    grid = b.select("run_name", "trait", "epoch", F.explode(F.sequence(F.lit(0), F.col("K") - 1)).alias("true_idx"),
                    "K").select("run_name", "trait", "epoch", "true_idx",
                                F.explode(F.sequence(F.lit(0), F.col("K") - 1)).alias("pred_idx"))
    pairs = class_pairs(summary).groupBy(*GROUP, F.col("truth").alias("true_idx"), F.col("pred").alias("pred_idx")
                                        ).agg(F.sum("k").alias("n"))
    out = grid.join(pairs, GROUP + ["true_idx", "pred_idx"], "left")
    return out.select("run_name", "trait", F.col("epoch").cast("int").alias("epoch"),
                      F.col("true_idx").cast("int").alias("true_idx"), F.col("pred_idx").cast("int").alias("pred_idx"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def confusion_rates(confusion: DataFrame) -> DataFrame:
    """Row-normalised confusion with the rounded percent label: ``..., rate, pct``."""
    row = Window.partitionBy("run_name", "trait", "true_idx")
    total = F.sum("n").over(row)
    rate = F.when(total > 0, F.col("n") / total)
    c = confusion.withColumn("rate", rate)
    pct = F.when(F.col("rate") > 0, F.floor(F.col("rate") * 100 + 0.5).cast("int"))
    return c.select("run_name", "trait", "true_idx", "pred_idx", "rate", pct.alias("pct"))
