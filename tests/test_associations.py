"""Variant associations against a direct calculation over single calls, on the project's odd tables."""

import numpy as np
import pytest

from tests.conftest import data_dir
from traitcast import jobs
from traitcast.functions.tails import chi_squared_tail, f_tail
from traitcast.plans.associations import independence, variance_ratio


def by_hand(kind, rows):
    """(n, n_codes, statistic, df1, df2, p_value) from (code, value or level) pairs."""
    n, codes = len(rows), sorted({c for c, _ in rows})
    groups = [[y for c, y in rows if c == k] for k in codes]
    if kind == "n":
        df1, df2 = len(codes) - 1, n - len(codes)
        if df1 < 1 or df2 < 1 or all(len(set(g)) == 1 for g in groups):
            return n, len(codes), None, df1, df2, None
        mean = sum(y for _, y in rows) / n
        within = sum((y - np.mean(g)) ** 2 for g in groups for y in g)
        f = sum(len(g) * (np.mean(g) - mean) ** 2 for g in groups) / df1 / (within / df2)
        return n, len(codes), f, df1, df2, f_tail(f, df1, df2)
    levels = sorted({y for _, y in rows})
    df1 = (len(codes) - 1) * (len(levels) - 1)
    if not n or df1 < 1:
        return n, len(codes), None, df1, None, None
    x = 0
    for g in groups:
        for level in levels:
            e = len(g) * sum(y == level for _, y in rows) / n
            x += (g.count(level) - e) ** 2 / e
    return n, len(codes), x, df1, None, chi_squared_tail(x, df1)


def test_associations_equal_a_direct_calculation(spark):
    base = data_dir("odd")
    got = {(r.trait, r.variant_key): tuple(r)[3:] for r in jobs.variant_associations(spark, base).collect()}
    panel = spark.read.parquet(f"{base}/panel_variants.parquet").collect()
    kinds = {r.trait: r.kind for r in spark.read.parquet(f"{base}/trait_config.parquet").collect()}
    assert len(got) == len(panel) * len(kinds)

    calls = {}
    for r in jobs.vcf_calls(spark, base).orderBy("variant_ord").collect():  # a variant's first row counts
        calls.setdefault((r.file_name, r.sample_id), {}).setdefault(r.variant_id, None if not r.gt or r.gt[0] == "." else r.code)
    labels = {}
    values = {(r.trait, r.row_id): r.value if r.kind == "n" else r.level for r in jobs.phenotype_values(spark, base).collect()}
    for r in jobs.align_labels(spark, base).collect():
        labels.setdefault(r.trait, []).append((calls.get((r.file_name, r.acid), {}), values[r.trait, r.row_id]))
    for v in panel[::5]:
        for trait, kind in kinds.items():
            rows = [(c[f"{v.chrom}_{v.pos}"], y) for c, y in labels.get(trait, []) if c.get(f"{v.chrom}_{v.pos}")]
            want = by_hand(kind, rows)
            assert got[trait, v.variant_key] == tuple(x if x is None else pytest.approx(x, rel=1e-6, abs=1e-290) for x in want)


def test_rules_for_missing_results():
    alike = np.array([[2, 6.2, 19.22, 10, 50], [3, -3.3, 3.63, 21, 147], [0, 0, 0, 0, 0.0]])
    assert variance_ratio(alike) == (5, 2, None, 1, 3, None)
    assert variance_ratio(np.zeros((3, 5))) == (0, 0, None, -1, 0, None)
    assert independence(np.array([[4.0, 0], [3, 0], [0, 0]])) == (7, 2, None, 0, None, None)
    assert independence(np.zeros((3, 2)))[:3] == (0, 0, None)
