"""Report tables from training-log histories: learning curves, metric envelopes,
cohort-size comparison, best epochs and save points. All are small per-epoch
aggregates of one parse, so the four report tables always agree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitcast.operators.checkpoints import best_rows, class_score_mean, class_score_sum, save_marks
from traitcast.sources.logs import HISTORY_FIELDS, QUALITY_FIELDS, QUANTITY_FIELDS
from traitcast.sources.phenotypes import QUALITY, QUANTITY

# Cohort sizes compared side by side, one output column each.
COHORT_SIZES = (2000, 5000, 8000, 10000)


def with_kind(history: DataFrame, kinds: DataFrame) -> DataFrame:
    return history.join(F.broadcast(kinds.select("trait", "kind")), "trait")


def _long(history: DataFrame, kinds: DataFrame, series_n: list[str], series_p: list[str]) -> DataFrame:
    h = with_kind(history, kinds)
    cells = [F.struct(F.lit(s).alias("series"), F.col(s).alias("value"),
                      F.lit(s in series_n).alias("in_n"), F.lit(s in series_p).alias("in_p"))
             for s in HISTORY_FIELDS]
    x = h.select("file_name", "trait", "kind", "epoch", F.explode(F.array(*cells)).alias("c"))
    keep = F.when(F.col("kind") == QUANTITY, F.col("c.in_n")).otherwise(F.col("c.in_p"))
    return x.filter(keep & F.col("c.value").isNotNull()).select(
        "file_name", "trait", "kind", F.col("c.series").alias("series"), "epoch", F.col("c.value").alias("value"))


def learning_curves(history: DataFrame, kinds: DataFrame) -> DataFrame:
    """``file_name, trait, series, epoch, value`` for every non-null plotted value."""
    return _long(history, kinds, QUANTITY_FIELDS, QUALITY_FIELDS).select(
        "file_name", "trait", "series", "epoch", "value")


def metric_envelope(history: DataFrame, kinds: DataFrame) -> DataFrame:
    """Min and max of the loss group and the metric group per trait, per file and over all files."""
    x = _long(history, kinds, QUANTITY_FIELDS, QUALITY_FIELDS)
    x = x.withColumn("grp", F.when(F.col("series").isin("train_loss", "test_loss"), "loss").otherwise("metric"))
    per_file = x.groupBy("trait", "grp", F.col("file_name").alias("scope")).agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    overall = per_file.groupBy("trait", "grp").agg(
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value")).select(
        "trait", "grp", F.lit(None).cast("string").alias("scope"), "min_value", "max_value")
    return per_file.unionByName(overall)


def cohort_size(file_name) -> F.Column:
    """The first '_'-separated token of the file name made only of digits, as an int."""
    toks = F.filter(F.split(file_name, "_"), lambda t: t.rlike("^[0-9]+$"))
    return F.try_element_at(toks, F.lit(1)).try_cast("int")


def compare_runs(history: DataFrame, kinds: DataFrame) -> DataFrame:
    """``trait, series, epoch, n2000, n5000, n8000, n10000``: the mean over files of each cohort size."""
    series_n = [s for s in QUANTITY_FIELDS if s != "train_loss"]
    series_p = [s for s in QUALITY_FIELDS if s != "train_loss"]
    x = _long(history, kinds, series_n, series_p).withColumn("size", cohort_size(F.col("file_name")))
    x = x.filter(F.col("size").isin(*COHORT_SIZES))
    p = x.groupBy("trait", "series", "epoch").pivot("size", list(COHORT_SIZES)).agg(F.avg("value"))
    return p.select("trait", "series", "epoch", *[F.col(str(s)).alias(f"n{s}") for s in COHORT_SIZES])


def log_best_epochs(history: DataFrame, kinds: DataFrame) -> DataFrame:
    """Per file and trait, the earliest epoch with the best score and its values."""
    h = with_kind(history, kinds).withColumn(
        "_s", F.when(F.col("kind") == QUANTITY, F.col("r")).otherwise(
            class_score_sum(recall="recall", precision="precision")))
    b = best_rows(h, ["file_name", "trait"], "_s")
    return b.select("file_name", "trait", F.col("epoch").alias("best_epoch"), *HISTORY_FIELDS)


def log_checkpoints(history: DataFrame, kinds: DataFrame) -> DataFrame:
    """Saving epochs per file and trait with their score (r, or the mean of the four class metrics)."""
    h = with_kind(history, kinds).withColumn(
        "score", F.when(F.col("kind") == QUANTITY, F.col("r")).otherwise(class_score_mean()))
    h = save_marks(h, ["file_name", "trait"], "score", strict=F.col("kind") == QUALITY)
    return h.filter("saved").select("file_name", "trait", "epoch", "score")
