"""Large tables: more tasks than the session's number share the rows, with the same results, and each table is cleaned once."""

from __future__ import annotations

import re

import pytest

from contactlake.operators import dealing
from contactlake.plans import case_history, contact_reports, service_kpis
from tests.helpers import duckdb_rows, spark_rows


@pytest.fixture()
def plan(capsys):
    """The physical plan of a DataFrame as text."""

    def text(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return text


@pytest.fixture()
def many_tasks(spark, monkeypatch):
    """Small tables count as large ones: eleven tasks or more, where the session deals rows to eight."""
    session = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(dealing, "stored_bytes", lambda spark, path: (session + 3) * dealing.TASK_BYTES)
    return session + 3


@pytest.mark.parametrize("report,sql", [
    (case_history.complaint_process_map, case_history.COMPLAINT_PROCESS_MAP_SQL),
    (contact_reports.channel_switching, contact_reports.CHANNEL_SWITCHING_SQL),
    (service_kpis.repeat_complaint_rate, service_kpis.REPEAT_COMPLAINT_RATE_SQL),
    (contact_reports.fault_report_before_complaint, contact_reports.FAULT_REPORT_BEFORE_COMPLAINT_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_reports_deal_large_tables_to_more_tasks(spark, sf_small, many_tasks, plan, report, sql):
    df = report(spark, sf_small)
    shuffles = re.findall(r"hashpartitioning\((.*?), (\d+)\)", plan(df))
    by_id = [(keys, int(n)) for keys, n in shuffles if re.search(r"\bid_(reclamo|cliente|log)#", keys)]
    assert by_id and [s for s in by_id if s[1] < many_tasks] == []
    assert spark_rows(df) == duckdb_rows(sf_small, sql)[1]


def test_backlog_by_age_reads_the_complaints_once(spark, sf_small, plan):
    df = service_kpis.complaint_backlog_aging(spark, sf_small)
    assert plan(df).count("complaint_tickets.parquet") == 1
    assert spark_rows(df) == duckdb_rows(sf_small, service_kpis.COMPLAINT_BACKLOG_AGING_SQL)[1]
