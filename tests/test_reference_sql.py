"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from tests.conftest import data_dir
from tests.oracle_compare import compare, duck_result
from traitcast import jobs
from traitcast.reference_sql import names_with_sql, reference_sql

SLOW = {"vcf_stream_ingest", "eval_stream_history", "log_stream_history", "feature_maps", "resize_codes"}


@pytest.mark.parametrize("name", names_with_sql())
def test_job_matches_reference_sql(spark, name):
    for scale in ("sf0.001", "odd"):
        base = data_dir(scale)
        if not os.path.isdir(base) or (scale == "odd" and name in SLOW):
            continue
        df = getattr(jobs, name)(spark, base)
        cols, rows = duck_result(reference_sql(name), base)
        problems = compare([tuple(r) for r in df.collect()], df.columns, rows, cols)
        assert not problems, f"{scale}: " + "\n".join(problems)
