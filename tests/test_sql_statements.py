"""Every job that has a DuckDB statement of its result matches it, on the
regular tables and on the copy with nulls, repeated rows and keys."""

import importlib
import inspect
import pkgutil

import duckdb
import pytest

import orderlake.plans
from tests.compare import diff_frames, duckdb_result, spark_result


def _pairs():
    out = []
    for info in pkgutil.iter_modules(orderlake.plans.__path__):
        mod = importlib.import_module(f"orderlake.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, name.upper() + "_SQL", None)
            if fn.__module__ == mod.__name__ and isinstance(sql, str):
                out.append(pytest.param(fn, sql, id=name))
    return out


PAIRS = _pairs()


def check(spark, folder, job, sql):
    """Both give the same rows, or both refuse (a statement may raise, as
    the strict report does when a counted order has no freight)."""
    try:
        want = duckdb_result(folder, sql)
    except duckdb.Error:
        with pytest.raises(Exception):
            spark_result(job(spark, folder))
        return
    problems = diff_frames(spark_result(job(spark, folder)), want)
    assert not problems, problems


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_sql_statement(spark, tables_dir, job, sql):
    check(spark, tables_dir, job, sql)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_sql_statement_on_odd_tables(spark, odd_dir, job, sql):
    check(spark, odd_dir, job, sql)
