"""Association of panel variants with traits, over all labelled rows at once.

A task holds a matrix of its samples' codes and one of their label sums: how many labels each sample has, their
sum and sum of squares for every quantity trait, and their number per level for every quality trait. One matrix
product per code gives what each variant needs for all traits. Only these products are shuffled, so the traffic
depends on the panel and the number of tasks, not on the number of samples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitcast.functions.tails import chi_squared_tail, f_tail
from traitcast.operators.panel import panel_codes
from traitcast.session import ship_package
from traitcast.sources.phenotypes import QUANTITY, Trait

CODES = (1, 2, 3)
# Sums kept per quantity trait: labels, values, squares, and two that tell whether all values are equal.
SUMS = 5
# Cells of the code matrix that are compared at once.
CELLS = 1 << 22

RESULT = ("trait string, variant_idx int, n long, n_codes int, statistic double, df1 long, df2 long, p_value double")


def _label_sums(labelled: DataFrame, samples: DataFrame, columns: DataFrame) -> DataFrame:
    """``file_name, sample_idx, sums``: per sample, (column, value) pairs summed over its sheet rows."""
    rows = labelled.join(samples.select(F.col("sample_id").alias("acid"), "file_name", "sample_idx"), "acid").join(
        F.broadcast(columns), (labelled["trait"] == columns["c_trait"]) & labelled["level"].eqNullSafe(columns["c_level"]))
    y = F.col("value") - F.col("middle")
    # equal values have equal marks, and sums of marks are exact
    mark = F.pmod(F.xxhash64("value"), F.lit(1024)).cast("double")
    sums = F.when(F.col("kind") == QUANTITY, F.array(F.lit(1.0), y, y * y, mark, mark * mark)).otherwise(F.array(F.lit(1.0)))
    cells = rows.select("file_name", "sample_idx", "column", F.posexplode(sums).alias("at", "x")).groupBy(
        "file_name", "sample_idx", (F.col("column") + F.col("at")).alias("column")).agg(F.sum("x").alias("x"))
    return cells.groupBy("file_name", "sample_idx").agg(F.collect_list(F.struct("column", "x")).alias("sums"))


def _products(n_variants: int, n_columns: int):
    names = ["variant_idx", "code", *(f"s{i}" for i in range(n_columns))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(CODES), n_variants, n_columns))
        seen = False
        for batch in batches:
            if not len(batch):
                continue
            seen = True
            codes = batch.column("codes").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), n_variants)
            labels = np.zeros((len(batch), n_columns))
            sums = batch.column("sums")
            row = np.repeat(np.arange(len(batch)), sums.value_lengths().to_numpy(zero_copy_only=False))
            cells = sums.flatten()
            labels[row, cells.field("column").to_numpy(zero_copy_only=False)] = cells.field("x").to_numpy(zero_copy_only=False)
            step = max(1, CELLS // len(batch))
            for lo in range(0, n_variants, step):
                part = codes[:, lo:lo + step]
                for i, code in enumerate(CODES):
                    total[i, lo:lo + step] += (part == code).T.astype(float) @ labels
        if seen:
            for i, code in enumerate(CODES):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(n_variants), pa.int32()), pa.array([code] * n_variants, pa.int32()), *map(pa.array, total[i].T)], names)
    return run, "variant_idx int, code int, " + ", ".join(f"{n} double" for n in names[2:])


def variance_ratio(sums: np.ndarray) -> tuple:
    """(n, n_codes, statistic, df1, df2, p_value) of a one-way analysis of variance, from a row of SUMS per code."""
    sums = sums[sums[:, 0] > 0]
    n, k = int(sums[:, 0].sum()), len(sums)
    df1, df2 = k - 1, n - k
    within = (sums[:, 2] - sums[:, 1] ** 2 / np.maximum(sums[:, 0], 1)).sum()
    constant = within <= 1e-9 * sums[:, 2].sum() and all(int(a) * int(c) == int(b) ** 2 for a, _, _, b, c in sums)
    if df1 < 1 or df2 < 1 or constant:
        return n, k, None, df1, df2, None
    mean = sums[:, 1].sum() / n
    between = (sums[:, 0] * (sums[:, 1] / sums[:, 0] - mean) ** 2).sum()
    f = between / df1 / (within / df2)
    return n, k, f, df1, df2, f_tail(f, df1, df2)


def independence(counts: np.ndarray) -> tuple:
    """(n, n_codes, statistic, df1, None, p_value) of Pearson's chi-squared test, from counts by code and level."""
    counts = counts[counts.sum(1) > 0][:, counts.sum(0) > 0]
    n, k = int(counts.sum()), len(counts)
    df = (k - 1) * (counts.shape[1] - 1)
    if n == 0 or df < 1:
        return n, k, None, df, None, None
    expected = counts.sum(1, keepdims=True) * counts.sum(0) / n
    x = ((counts - expected) ** 2 / expected).sum()
    return n, k, x, df, None, chi_squared_tail(x, df)


def _tests(places: list[tuple[str, str, int, int]], n_columns: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for variant, by_code in zip(batch["variant_idx"], batch["by_code"]):
                sums = np.zeros((len(CODES), n_columns))
                for r in by_code:
                    sums[r["code"] - 1] = r["sums"]
                for trait, kind, lo, hi in places:
                    test = variance_ratio if kind == QUANTITY else independence
                    rows.append((trait, variant, *test(sums[:, lo:hi])))
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in RESULT.split(", ")]).astype({"df2": "Int64", "statistic": float, "p_value": float})
    return run


def variant_associations(values: DataFrame, samples: DataFrame, genotypes: DataFrame, variants: DataFrame, panel: DataFrame,
                         traits: list[Trait]) -> DataFrame:
    """F or chi-squared test of each trait against the code at each variant of ``panel`` (``variant_idx, variant_id``).

    ``values`` are parsed sheet values, ``genotypes`` have code 0 for missing calls. Every labelled sheet row of a
    genotyped sample counts, but for variants whose call is missing or that the sample's file lacks. Levels of
    quality traits are few enough to be columns."""
    spark = values.sparkSession
    ship_package(spark)
    labelled = values.filter("status = 'ok'").select("acid", "trait", "kind", "value", "level")
    found = {t.name: [] for t in traits}
    middle = {}
    # one row per trait and level
    for r in labelled.groupBy("trait", "level").agg(F.avg("value").alias("middle")).orderBy("trait", "level").collect():
        found[r["trait"]].append(r["level"])
        middle[r["trait"]] = r["middle"]
    columns, places, n_columns = [], [], 0
    for t in traits:
        start = n_columns
        for level in found[t.name]:
            columns.append((t.name, level, n_columns, middle[t.name]))
            n_columns += SUMS if t.kind == QUANTITY else 1
        places.append((t.name, t.kind, start, max(n_columns, start + SUMS * (t.kind == QUANTITY))))
        n_columns = places[-1][3]
    n_variants = panel.count()
    columns = spark.createDataFrame(columns, "c_trait string, c_level string, column int, middle double")
    aligned = panel_codes(genotypes, variants, panel, absent_code=0).join(_label_sums(labelled, samples, columns), ["file_name", "sample_idx"])
    run, schema = _products(n_variants, n_columns)
    sums = aligned.select("codes", "sums").mapInArrow(run, schema).groupBy("variant_idx", "code").agg(
        *[F.sum(f"s{i}").alias(f"s{i}") for i in range(n_columns)])
    by_code = sums.groupBy("variant_idx").agg(F.collect_list(F.struct("code", F.array(*[f"s{i}" for i in range(n_columns)]).alias("sums"))).alias("by_code"))
    # variants without any labelled call are tested on nothing
    return panel.select("variant_idx").join(by_code, "variant_idx", "left").withColumn(
        "by_code", F.coalesce("by_code", F.array())).mapInPandas(_tests(places, n_columns), RESULT)
