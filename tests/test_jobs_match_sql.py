"""Every job that has a SQL statement of its result gives the same bag of rows."""

import importlib

import pytest

from tests.helpers import assert_matches_sql, data_dir
from tidemark.jobs import reference_sql, reference_sql_names

_MODULES = [importlib.import_module(f"tidemark.jobs.{m}")
            for m in ("marts", "functions", "operators", "checks", "history", "reports", "streams")]


def _job(name):
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_sql(spark, name, scale):
    src = data_dir(scale)
    assert_matches_sql(_job(name)(spark, src), reference_sql(name), src)
