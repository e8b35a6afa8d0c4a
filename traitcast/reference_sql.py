"""Reference SQL shipped beside the jobs: ``<job name>.sql`` files, written for DuckDB over the
job's input tables registered as views under their table names. They state what a job returns
and serve as executable specifications in tests."""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, or None when the job has none."""
    hits = sorted(_ROOT.rglob(f"{name}.sql"))
    return hits[0].read_text() if hits else None


def names_with_sql() -> list[str]:
    return sorted(p.stem for p in _ROOT.rglob("*.sql"))
