"""Reports keyed by customer stay exact when one customer holds a third of the rows."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from contactlake.plans import contact_reports, service_kpis
from tests.helpers import INPUT_TABLES, duckdb_rows, spark_rows

HOT = "CLI000042"


@pytest.fixture(scope="module")
def hot_dir(sf_mid):
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in INPUT_TABLES:
        table = pq.read_table(f"{sf_mid}/{name}.parquet")
        if name in ("complaint_tickets", "app_log_events", "call_center_contacts"):
            every_third = pa.array([i % 3 == 0 for i in range(table.num_rows)])
            ids = pc.if_else(every_third, pa.scalar(HOT), table.column("id_cliente"))
            table = table.set_column(table.schema.get_field_index("id_cliente"), "id_cliente", ids)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("fn,sql", [
    (contact_reports.repeat_contact_after_complaint, contact_reports.REPEAT_CONTACT_AFTER_COMPLAINT_SQL),
    (contact_reports.fault_report_before_complaint, contact_reports.FAULT_REPORT_BEFORE_COMPLAINT_SQL),
    (contact_reports.customer_contact_summary, contact_reports.CUSTOMER_CONTACT_SUMMARY_SQL),
    (contact_reports.agent_repeat_call_rate, contact_reports.AGENT_REPEAT_CALL_RATE_SQL),
    (service_kpis.repeat_complaint_rate, service_kpis.REPEAT_COMPLAINT_RATE_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_hot_customer_reports_match(spark, hot_dir, fn, sql):
    df = fn(spark, hot_dir)
    cols, expected = duckdb_rows(hot_dir, sql)
    assert df.columns == cols and spark_rows(df) == expected
