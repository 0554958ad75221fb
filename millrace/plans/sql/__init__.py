"""Reference SQL (DuckDB dialect) stating what some jobs return, one file per job.

Each ``NAME.sql`` reads the plant tables as views named after them and returns the
rows the job of that name must return. The tests compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_texts() -> dict[str, str]:
    """All reference SQL texts by job name."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return dict(sorted(out.items()))


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
