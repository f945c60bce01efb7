"""Every job that has expected-result SQL returns exactly what the SQL states.

The SQL runs on DuckDB over the same Parquet tables; the job runs on Spark.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import farebox.plans
from farebox.plans.expected_sql import expected_names, expected_sql
from tests.compare import assert_same_rows


def find_job(name: str):
    for mod in pkgutil.iter_modules(farebox.plans.__path__):
        module = importlib.import_module(f"farebox.plans.{mod.name}")
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", expected_names())
def test_job_matches_expected_sql(spark, sf001, duck001, name):
    _compare(spark, sf001, duck001, name)


@pytest.mark.parametrize("name", expected_names())
def test_job_matches_expected_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    """The same on a copy of the tables with nulls, repeated rows and repeated keys."""
    _compare(spark, odd_dir, duck_odd, name)


def _compare(spark, folder, duck, name):
    job = find_job(name)
    df = job(spark, folder)
    got = [tuple(r) for r in df.collect()]
    rel = duck.sql(expected_sql(name))
    want = rel.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert_same_rows(got, want, df.columns)
