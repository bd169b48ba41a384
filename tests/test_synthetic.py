"""Synthetic tables: reproducible, partitioning-independent, with the stated shares."""

from __future__ import annotations

from pyspark.sql import functions as F

from contactlake.plans.synthetic_tables import (
    generate_app_logs,
    generate_calls,
    generate_complaints,
    generate_customers,
)


def test_same_rows_whatever_the_partitioning(spark, sf_small):
    a = generate_complaints(spark, sf_small, n=3000)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = generate_complaints(spark, sf_small, n=3000)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_customers_shapes(spark, sf_small):
    df = generate_customers(spark, sf_small, n=100_000)
    areas = spark.read.parquet(f"{sf_small}/service_areas.parquet")
    assert df.count() == 100_000 == df.select("id_cliente").distinct().count()
    assert df.where(~F.col("dni").rlike(r"^\d{8}$") | ~F.col("telefono").rlike(r"^9\d{8}$")).count() == 0
    assert df.join(areas, ["region", "departamento"], "left_anti").count() == 0
    plans = df.groupBy("tipo_plan").count().collect()
    assert len(plans) == 5 and all(abs(r["count"] / 100_000 - 0.2) < 0.01 for r in plans)


def test_complaint_shares(spark, sf_small):
    df = generate_complaints(spark, sf_small, n=100_000)
    r = df.agg(
        F.avg("duracion_horas").alias("h"), F.avg(F.col("num_reescalamientos").eqNullSafe(0).cast("int")).alias("e0"),
        F.avg(F.col("reabierto_7dias").cast("int")).alias("re"), F.avg(F.col("canal_ingreso").isNull().cast("int")).alias("nul"),
        F.min("csat_score").alias("smin"), F.max("csat_score").alias("smax"), F.max(F.length("id_reclamo")).alias("len"),
    ).first()
    assert abs(r.h - 360.5) < 3 and abs(r.e0 - 0.6) < 0.01 and abs(r.re - 0.1) < 0.01 and abs(r.nul - 0.05) < 0.01
    assert r.smin == 1.0 and r.smax == 5.0 and r.len == 10
    spans = df.select(((F.unix_timestamp("fecha_cierre") - F.unix_timestamp("fecha_apertura")) / 3600.0
                       - F.col("duracion_horas")).alias("d"))
    assert spans.where(F.abs("d") > 1e-6).count() == 0


def test_app_logs_and_calls(spark, sf_small):
    logs = generate_app_logs(spark, sf_small, n=100_000)
    shares = {r.evento: r["count"] / 100_000 for r in logs.groupBy("evento").count().collect()}
    assert len(shares) == 10 and all(abs(s - 0.1) < 0.01 for s in shares.values())
    faults = logs.where(F.col("evento") == "reporte_falla").select(
        F.get_json_object("detalle_json", "$.intensidad_señal").cast("int").alias("s"))
    assert faults.agg(F.min("s"), F.max("s")).first() == (-120, -50)
    calls = generate_calls(spark, sf_small, n=20_000)
    r = calls.agg(F.min("tiempo_espera_seg"), F.max("tiempo_espera_seg"), F.min("tiempo_atencion_seg"),
                  F.max("tiempo_atencion_seg"), F.countDistinct("agente")).first()
    assert tuple(r) == (30, 1200, 60, 1800, 200)
