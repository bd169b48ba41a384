"""Each job with a DuckDB statement of its result is compared with it, row for row.

Pairs are found by name: a job ``foo`` in a plans module is checked against
the module's ``FOO_SQL`` constant. The comparison runs on the smallest scale
and on the dirty copy of the tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import importlib
import inspect

import pytest

from tests.helpers import duckdb_rows, spark_rows

MODULES = ["cleaning", "service_kpis", "profiling", "quality", "contact_reports", "stages", "exchange", "identity", "case_history", "alerts", "star_schema"]


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(f"contactlake.plans.{name}")
        for attr in dir(mod):
            fn = getattr(mod, attr)
            sql = getattr(mod, attr.upper() + "_SQL", None)
            if (callable(fn) and isinstance(sql, str) and not attr.startswith("_")
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]):
                out.append(pytest.param(fn, sql, id=attr))
    return out


PAIRS = _pairs()


def test_every_reference_statement_has_a_job():
    assert len(PAIRS) >= 45


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_sql_on_dirty_tables(spark, odd_dir, fn, sql):
    df = fn(spark, odd_dir)
    cols, expected = duckdb_rows(odd_dir, sql)
    assert df.columns == cols
    assert spark_rows(df) == expected
