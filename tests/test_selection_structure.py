"""Ranked candidates and axes of variation against direct calculations on the project's odd tables."""

import numpy as np
import pytest

from tests.conftest import data_dir
from traitcast import jobs
from traitcast.session import work_path


def test_candidates_equal_a_direct_ranking(spark):
    base = data_dir("odd")
    weights, accepted = {"seed_protein": 2, "oil_content": -0.5}, {"cyst_resistance": ["R", "MS"], "pubescence": ["T", "G"]}
    got = [tuple(r) for r in jobs.select_accessions(spark, base, weights, accepted, 25).orderBy("rank").collect()]
    known = {}
    for r in jobs.model_panel_join(spark, base).collect():
        known.setdefault((r.file_name, r.sample_id), {})[r.trait] = r.value if r.level is None else r.level
    index = dict.fromkeys(known, 0.0)
    for name, weight in weights.items():
        values = np.array([s[name] for s in known.values() if s[name] is not None], float)
        if len(values) and values.std() >= 1e-9:
            for key, s in known.items():
                index[key] += weight * (s[name] - values.mean()) / values.std() if s[name] is not None else 0
    fit = [key for key, s in known.items() if all(s[n] in levels for n, levels in accepted.items())]
    want = sorted(fit, key=lambda key: (-round(index[key], 9), key))[:25]
    assert want and [r[:3] for r in got] == [(i + 1, *key) for i, key in enumerate(want)]
    assert [r[3] for r in got] == pytest.approx([index[key] for key in want], abs=2e-9)


def test_axes_equal_a_direct_decomposition(spark):
    base = data_dir("odd")
    path = work_path(spark, "axes")
    got = {(r.file_name, r.sample_id, r.axis): (r.score, r.share) for r in jobs.population_structure(spark, base, 4, path).collect()}
    panel = [f"{r.chrom}_{r.pos}" for r in spark.read.parquet(f"{base}/panel_variants.parquet").orderBy("variant_key").collect()]
    calls = {(r.file_name, r.sample_id): {} for r in jobs.vcf_samples(spark, base).collect()}
    for r in jobs.vcf_calls(spark, base).orderBy("variant_ord").collect():  # a variant's first row counts
        calls[r.file_name, r.sample_id].setdefault(r.variant_id, np.nan if not r.gt or r.gt[0] == "." else {1: 2, 2: 1, 3: 0}[r.code])
    x = np.array([[c.get(v, np.nan) for v in panel] for c in calls.values()], float)
    x = x[:, [len(set(column[~np.isnan(column)])) > 1 for column in x.T]]
    x = np.where(np.isnan(x), np.nanmean(x, axis=0), x)
    x = (x - x.mean(0)) / x.std(0)
    _, size, axes = np.linalg.svd(x, full_matrices=False)
    axes = axes[:4] * np.sign(axes[range(4), np.abs(axes[:4]).argmax(1)])[:, None]
    want = {(*key, a + 1): (s, size[a] ** 2 / (size ** 2).sum()) for key, row in zip(calls, x @ axes[:4].T) for a, s in enumerate(row)}
    assert got.keys() == want.keys()
    assert all(got[key] == pytest.approx(want[key], rel=1e-6, abs=1e-6) for key in want)
    again = {(r.file_name, r.sample_id, r.axis): (r.score, r.share) for r in jobs.place_on_axes(spark, base, path).collect()}
    assert again == got
