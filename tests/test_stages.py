"""Stages of the daily refresh: guard, replacement, restart."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest
from contactlake.plans import quality


def _table_rows(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).collect()), key=str)


def test_quality_report_grades_the_rest_when_tables_are_missing_or_damaged(spark, sf_small, tmp_path):
    for name in ("customer_profiles", "complaint_tickets", "type_catalog"):
        shutil.copy(f"{sf_small}/{name}.parquet", tmp_path)
    whole = Path(sf_small, "app_log_events.parquet").read_bytes()
    # Deliberately corrupted for the test: the footer is whole, the rows are not.
    (tmp_path / "app_log_events.parquet").write_bytes(whole[:4] + bytes(len(whole) // 2) + whole[4 + len(whole) // 2 :])
    report = {(r.table_name, r.rule, r.column_name): r for r in quality.quality_report(spark, str(tmp_path)).collect()}
    assert len(report) == 21
    for table in ("calls", "app_logs"):
        assert {(r.status, r.observed) for k, r in report.items() if k[0] == table} == {("FAIL", None)}
    assert report["complaints", "min_rows", None].observed > 0
