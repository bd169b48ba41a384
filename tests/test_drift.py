"""Delivered files beside the raw tables, on files and rows made up for the test."""

from __future__ import annotations

import json

from contactlake import schemas
from contactlake.plans import drift


def test_every_file_has_all_columns_of_its_raw_table(spark, odd_dir):
    rows = drift.delivery_drift_report(spark, odd_dir).collect()
    assert rows and len({(r["file_name"], r["column_name"]) for r in rows}) == len(rows)
    for source, (_, schema) in schemas.RAW_TABLES.items():
        files = {r["file_name"] for r in rows if r["source"] == source}
        assert {(r["file_name"], r["column_name"]) for r in rows if r["status"] != "extra" and r["source"] == source} == {(f, c) for f in files for c in schema.names}
    assert all(r[c] is None or 0 <= r[c] <= 1 for r in rows for c in ("null_share", "usual_null_share", "unseen_share"))
