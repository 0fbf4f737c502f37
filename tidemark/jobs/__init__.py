"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding one Parquet table per raw feed
(``customers.parquet``, ``shop_orders.parquet``, ``payments.parquet``,
``subscriptions.parquet``, ``stores.parquet``, ``visits_web.parquet``,
``visits_app.parquet``).  The ``sql`` folder beside this package holds, for
many jobs, an independent SQL statement of the same result over those
tables, used to test the job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement of a job's result, from ``jobs/sql/<name>.sql``."""
    return resources.files("tidemark.jobs").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a SQL statement of their result."""
    folder = resources.files("tidemark.jobs").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
