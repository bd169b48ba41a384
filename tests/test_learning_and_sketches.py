"""Approximate reports within their error bounds; models score every held-out complaint."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from contactlake.functions.timeparse import utc_date
from contactlake.plans import approximate
from contactlake.plans.cleaning import CleanTables


def test_approximations_within_bounds(spark, sf_mid):
    t = CleanTables(spark, sf_mid)
    exact = {r.canal_ingreso: r.n for r in t.complaints.groupBy("canal_ingreso").agg(F.countDistinct("id_cliente").alias("n")).collect()}
    for r in approximate.approx_distinct_customers_by_channel(spark, sf_mid).collect():
        assert abs(r.customers_approx - exact[r.canal_ingreso]) <= 0.05 * exact[r.canal_ingreso]
    durations = {}
    for r in t.complaints.select("tipo_reclamo", "duracion_horas").collect():
        durations.setdefault(r.tipo_reclamo, []).append(r.duracion_horas)
    for r in approximate.approx_resolution_quantiles(spark, sf_mid).collect():
        vals = sorted(durations[r.tipo_reclamo])
        n = len(vals)
        for p, est in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            positions = [i + 1 for i, v in enumerate(vals) if v == est]
            assert positions and min(abs(pos - p * n) for pos in positions) <= 0.01 * n + 1
    counts = {r.id_cliente: r.n for r in t.app_logs.groupBy("id_cliente").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r.id_cliente: r.events_approx for r in approximate.approx_top_active_customers(spark, sf_mid).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.005 * total and abs(v - counts[k]) <= 0.02 * counts[k] for k, v in got.items())
    daily = {r.day: r.n for r in t.app_logs.groupBy(utc_date("timestamp").alias("day")).agg(F.countDistinct("id_cliente").alias("n")).collect()}
    for r in approximate.approx_daily_unique_app_users(spark, sf_mid).collect():
        assert abs(r.users_approx - daily[r.day]) <= 0.05 * daily[r.day]
