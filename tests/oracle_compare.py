"""Compare a Spark result with a DuckDB result as multisets, with a float tolerance."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np

TABLES = ["panel_variants", "trait_config", "trait_models", "vcf_lines", "phenotype_rows", "eval_outputs",
          "training_logs"]


def duck_result(sql: str, base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 5)))
        elif v is None:
            out.append((0, 0))
        elif isinstance(v, tuple):
            out.append((2, str(tuple(round(x, 5) if isinstance(x, float) else x for x in v))))
        else:
            out.append((3, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-6, abs_=1e-7):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_rows, spark_cols, duck_rows, duck_cols, max_report=5):
    """Return a list of problems (empty when the results agree)."""
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        return [f"columns differ: {spark_cols} vs {duck_cols}"]
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    for ra, rb in zip(a, b):
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"row differs:\n  spark {str(ra)[:400]}\n  sql   {str(rb)[:400]}")
            if len(problems) >= max_report:
                break
    return problems
