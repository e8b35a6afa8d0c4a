"""Stored models measured against the sheets, by a direct calculation on the project's odd tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from traitcast import jobs
from traitcast.functions.genotype import feature_map


def by_hand(kind, rows):
    """mse, r, acc, precision, recall, f1 from (prediction, truth) pairs."""
    if not rows:
        return (None,) * 6
    p, y = zip(*rows)
    if kind == "n":
        r = np.corrcoef(p, y)[0, 1] if len(set(p)) > 1 and len(set(y)) > 1 else None
        return (np.mean((np.array(p) - y) ** 2), r, None, None, None, None)
    parts = []
    for c in set(p) | set(y):
        hit, said, is_ = sum(a == b == c for a, b in rows), p.count(c), y.count(c)
        a, b = hit / said if said else 0, hit / is_ if is_ else 0
        parts.append((a, b, 2 * a * b / (a + b) if a + b else 0))
    return (None, None, np.mean([a == b for a, b in rows]), *np.mean(parts, axis=0))


def test_validation_equals_a_direct_calculation(spark):
    base = data_dir("odd")
    read = lambda name: spark.read.parquet(f"{base}/{name}.parquet")
    got = {r.model_id: tuple(r) for r in jobs.validate_models(spark, base).collect()}
    order = [f"{r.chrom}_{r.pos}" for r in read("panel_variants").orderBy("variant_idx").collect()]
    codes = {}
    for r in jobs.vcf_calls(spark, base).orderBy("variant_ord").collect():  # a variant's first row counts
        codes.setdefault((r.file_name, r.sample_id), {}).setdefault(r.variant_id, r.code)
    values = {(r.trait, r.row_id): r.value if r.kind == "n" else r.level for r in jobs.phenotype_values(spark, base).collect()}
    truth = [(r.trait, (r.file_name, r.acid), values[r.trait, r.row_id]) for r in jobs.align_labels(spark, base).collect()]
    rows = [(*k, [c.get(v, 3) for v in order]) for k, c in codes.items()]
    genotypes = spark.createDataFrame(rows, "file_name string, sample_id string, codes array<tinyint>")
    models = read("trait_models").collect()
    assert len(got) == len(models)
    for m in models:
        maps = genotypes.select("file_name", "sample_id", feature_map(F.col("codes"), m.map_height, m.map_width)).collect()
        x = np.array([r[2] for r in maps])
        scores = x @ np.array(m.weights).reshape(m.n_outputs, -1).T + m.bias
        if m.kind == "p":
            said = [m.levels and m.levels[k] for k in scores.argmax(1)]
        else:
            lo, hi = m.range_min, m.range_max
            said = [None if lo is None or hi is None else float(s * (hi - lo) + lo) for s in scores[:, 0]]
        said = {(r.file_name, r.sample_id): s for r, s in zip(maps, said) if s is not None}
        pairs = [(said[sample], y) for trait, sample, y in truth if trait == m.trait and sample in said]
        want = (m.model_id, m.trait, m.kind, m.version, len(pairs), *by_hand(m.kind, pairs))
        assert got[m.model_id] == tuple(v if v is None or isinstance(v, str) else pytest.approx(v, rel=1e-6) for v in want)
