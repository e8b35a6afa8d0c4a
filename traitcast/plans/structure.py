"""Main axes of genetic variation among samples: principal components of the panel's dosages.

The components follow from sums over pairs of variants, so one pass over the samples is enough: every task adds up
products of its samples' dosages, and only these sums are shuffled. They are whole numbers, so the result does not
depend on how samples are spread over tasks. The driver gets one matrix over the panel's variants, whatever the number
of samples. Stored axes place samples of later cohorts too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traitcast.operators.panel import panel_codes
from traitcast.session import ship_package

# Copies of the alternative allele per code; code 0 marks a missing call.
DOSAGE = np.array([0.0, 2.0, 1.0, 0.0])
# Axes with a smaller share of the variance are rounding errors.
LEAST_SHARE = 1e-9

AXES = ("axis int, share double, variant_key long, variant_id string, loading double, mean double, deviation double")
SCORES = "file_name string, sample_id string, axis int, score double, share double"


def _places(variants: DataFrame) -> DataFrame:
    """``variant_idx, variant_key, variant_id`` of model inputs, which fit one task; an id may have several keys."""
    return variants.select((F.row_number().over(Window.orderBy("variant_key")) - 1).alias("variant_idx"), "variant_key", "variant_id")


def _codes(batch: pa.RecordBatch, n: int) -> np.ndarray:
    return batch.column("codes").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), n)


def _products(n: int):
    """Per task and variant: sums over samples of dosage products, of dosages where the other is known, and of known pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n, 3, n))
        seen = False
        for batch in batches:
            if len(batch):
                seen = True
                codes = _codes(batch, n)
                dosage, known = DOSAGE[codes], (codes != 0).astype(float)
                total[:, 0] += dosage.T @ dosage
                total[:, 1] += dosage.T @ known
                total[:, 2] += known.T @ known
        if seen:
            yield _rows(enumerate(total))
    return run


def _rows(sums) -> pa.RecordBatch:
    places, values = zip(*sums)
    return pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array([v.tobytes() for v in values], pa.binary())], ["variant_idx", "sums"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for place, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total[place] = total.get(place, 0) + np.frombuffer(sums)
    if total:
        yield _rows(total.items())


def components(sums: np.ndarray, n_samples: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of the variants that vary, their means and deviations, and the first ``k`` axes' shares and loadings.

    ``sums`` has what ``_products`` yields, by variant. A missing dosage counts as the variant's mean."""
    squares, totals, known = (np.diagonal(sums[:, i]) for i in range(3))
    # all dosages are equal if and only if n times their squares' sum is their sum squared
    varied = np.array([i for i, (a, b, c) in enumerate(zip(squares, totals, known)) if int(a) * int(c) != int(b) ** 2], int)
    dd, dk, kk = (sums[:, i][np.ix_(varied, varied)] for i in range(3))
    mean = totals[varied] / known[varied]
    covariance = (dd - mean[:, None] * dk.T - mean * dk + np.outer(mean, mean) * kk) / max(n_samples, 1)
    deviation = np.sqrt(np.diagonal(covariance))
    values, vectors = np.linalg.eigh(covariance / np.outer(deviation, deviation))
    share = values[::-1][:k] / max(len(varied), 1)
    share = share[share >= LEAST_SHARE]
    loadings = vectors[:, ::-1][:, :len(share)]
    if len(share):
        loadings = loadings * np.sign(loadings[np.abs(loadings).argmax(0), np.arange(len(share))])
    return varied, mean, deviation, share, loadings


def main_axes(genotypes: DataFrame, variants: DataFrame, panel: DataFrame, k: int) -> DataFrame:
    """The first ``k`` principal components over the samples of ``genotypes``, one row per axis and variant of ``panel``
    (``variant_key, variant_id``) that varies. ``genotypes`` have code 0 for missing calls."""
    spark = genotypes.sparkSession
    ship_package(spark)
    panel = _places(panel)
    listed = panel.orderBy("variant_idx").collect()  # the inputs of models
    n, schema = len(listed), "variant_idx int, sums binary"
    sums = np.zeros((n, 3, n))
    rows = panel_codes(genotypes, variants, panel, absent_code=0).select("codes").mapInArrow(_products(n), schema)
    for r in rows.repartition("variant_idx").mapInArrow(_added, schema).collect():
        sums[r["variant_idx"]] = np.frombuffer(r["sums"]).reshape(3, n)
    varied, mean, deviation, share, loadings = components(sums, genotypes.count(), k)
    return spark.createDataFrame(
        [(a + 1, float(share[a]), listed[v]["variant_key"], listed[v]["variant_id"], float(loadings[i, a]), float(mean[i]), float(deviation[i]))
         for a in range(len(share)) for i, v in enumerate(varied)], AXES)


def place_samples(genotypes: DataFrame, variants: DataFrame, axes: DataFrame) -> DataFrame:
    """``file_name, sample_id, axis, score, share``: coordinates of each sample on axes from ``main_axes``."""
    ship_package(genotypes.sparkSession)
    by_axis: dict[int, list] = {}
    for r in axes.orderBy("axis", "variant_key").collect():  # a few axes over the inputs of models
        by_axis.setdefault(r["axis"], []).append(r)
    first = next(iter(by_axis.values()), [])
    n, numbers, shares = len(first), list(by_axis), [rows[0]["share"] for rows in by_axis.values()]
    mean, deviation = (np.array([r[c] for r in first]) for c in ("mean", "deviation"))
    loadings = np.array([[r["loading"] for r in rows] for rows in by_axis.values()]).reshape(len(by_axis), n).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _codes(batch, n)
            scores = np.where(codes == 0, 0.0, (DOSAGE[codes] - mean) / deviation) @ loadings
            sample = pa.array(np.repeat(np.arange(len(batch)), len(numbers)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("file_name").take(sample), batch.column("sample_id").take(sample), pa.array(numbers * len(batch), pa.int32()),
                 pa.array(scores.ravel(), pa.float64()), pa.array(shares * len(batch), pa.float64())], ["file_name", "sample_id", "axis", "score", "share"])
    panel = _places(axes.select("variant_key", "variant_id").distinct())
    return panel_codes(genotypes, variants, panel, absent_code=0).select("file_name", "sample_id", "codes").mapInArrow(run, SCORES)
