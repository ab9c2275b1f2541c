"""Jobs over the stored input tables.

Each job is a function ``(spark, base_dir, **parameters) -> DataFrame`` that
reads the raw tables it needs from ``base_dir`` and returns its result.
Where a job's result can be stated in plain SQL, the statement sits beside
it as ``<job>.sql`` and the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def job_sql(name: str) -> str:
    """The SQL statement kept beside a job, stating what it returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def job_sql_names() -> list[str]:
    """Names of the jobs that have a SQL statement beside them."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
