"""The regulator's figures beside the company's own, on rows made up for the test."""

from __future__ import annotations

from contactlake.plans import reconciliation

RATE, TIME = reconciliation.COMPLAINT_RATE, reconciliation.RESOLUTION_TIME


def test_reported_and_own_figures_meet_by_area_and_month(spark):
    versions = spark.createDataFrame([
        ("Lima", "Callao", "2025-01", RATE, 7.5, "2025-02-01"), (" LIMA", "callao ", "2025-01", RATE, 9.0, "2025-03-01"),
        ("lima", "callao", "2025-01", RATE, 8.0, "2025-03-01"), ("Lima", "Callao", "2025-02", TIME, 30.0, None),
        ("Lima", "Callao", "2025-Q1", RATE, 1.0, "2025-03-01"), ("Lima", "Callao", "2025-07", "otro", 1.0, "2025-03-01"),
    ], "region string, departamento string, periodo string, indicador string, valor double, delivered_at string")
    complaints = spark.createDataFrame([
        ("a", "lima ", "Callao", "2025-01-31 23:59:59", 10.0), (None, "Lima", "Callao", "2025-01-01 00:00:00", 20.0),
        ("c", "Lima", None, "2025-01-05 00:00:00", 99.0), ("d", "Puno", "Puno", "2025-02-05 00:00:00", 4.0),
    ], "id_reclamo string, region string, departamento string, at string, duracion_horas double").selectExpr("*", "timestamp(at) AS fecha_apertura")
    customers = spark.createDataFrame([("Lima", "callao")] * 8 + [(None, "callao")], "region string, departamento string")
    areas = spark.createDataFrame([("Lima", "Callao"), ("Puno", "Puno")], "region string, departamento string")
    found = {tuple(r)[1:] for r in reconciliation.reconcile(versions, complaints, customers, areas).collect()}
    assert found == {
        ("Callao", "2025-01", RATE, 9.0, 250.0, -241.0), ("Callao", "2025-01", TIME, None, 15.0, None),
        ("Callao", "2025-02", RATE, None, 0.0, None), ("Callao", "2025-02", TIME, 30.0, None, None),
        ("Puno", "2025-01", RATE, None, None, None), ("Puno", "2025-01", TIME, None, None, None),
        ("Puno", "2025-02", RATE, None, None, None), ("Puno", "2025-02", TIME, None, 4.0, None),
    }
    assert reconciliation.reconcile(versions.limit(0), complaints, customers, areas).count() == 0


def test_every_area_has_both_figures_for_every_month(spark, odd_dir):
    rows = reconciliation.regulator_reconciliation(spark, odd_dir).collect()
    areas, months = ({tuple(r[c] for c in names) for r in rows} for names in (("region", "departamento"), ("periodo",)))
    assert rows and len(rows) == 2 * len(areas) * len(months) == len({tuple(r)[:4] for r in rows})
    assert any(r["difference"] is not None for r in rows)
