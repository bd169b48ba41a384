"""Boundary cases of the cleaning and quality rules, empty inputs, and plan shape."""

from __future__ import annotations

import re

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contactlake import schemas
from contactlake.functions.numeric import half_up_quotient, half_up_quotient_rowwise
from contactlake.operators.quality import min_rows_status, summarize
from contactlake.plans.cleaning import call_rows, clean_complaints_df
from contactlake.plans.profiling import grade_orphans
from contactlake.plans.quality import complaint_row_rules, quality_report_df
from contactlake.operators.quality import evaluate_count_rules
from contactlake.plans.service_kpis import kpi_summary_df, top_channels_df

CATALOG = [("cobro", "facturación"), ("sin señal", "cobertura"), ("numero portado", "portabilidad")]


def _complaint(i, opened, closed, tipo="cobro", canal="app_movil", esc=0, score=3.0, cliente="CLI1"):
    return (f"REC{i}", cliente, opened, closed, tipo, canal, "R", "D", "cerrado", esc, 1.0, None, False, score)


def _clean(spark, rows, customers=(("CLI1", "Ana", None, None, None, "R", "D", "prepago", "2024-01-01"),)):
    raw = spark.createDataFrame(rows, schemas.COMPLAINTS_RAW)
    cust = spark.createDataFrame(list(customers), schemas.CUSTOMERS_RAW)
    cat = spark.createDataFrame(CATALOG, schemas.TYPE_CATALOG)
    return clean_complaints_df(raw, cust, cat)


def test_duration_and_interval_boundaries(spark):
    base = "2024-01-01 00:00:00"
    rows = [
        _complaint(1, base, "2024-01-01 00:00:00"),   # 0 s: dropped
        _complaint(2, base, "2024-01-01 00:00:17"),   # 17 s: 0.00 h, dropped
        _complaint(3, base, "2024-01-01 00:00:18"),   # 18 s: 0.01 h, kept
        _complaint(4, base, "2024-01-01 01:00:18"),   # 3,618 s: 1.01 h
        _complaint(5, base, "2023-12-31 23:00:00"),   # closing before opening: dropped
        _complaint(6, base, None),                    # still open: dropped
        _complaint(7, "junk", "2024-01-02 00:00:00"), # unparseable opening: dropped
        _complaint(8, None, "2024-01-02 00:00:00"),   # no opening: dropped
        _complaint(9, base, "2024-01-02 00:00:00", cliente=None),  # no customer: dropped
    ]
    got = {r.id_reclamo: r.duracion_horas for r in _clean(spark, rows).collect()}
    assert got == {"REC3": 0.01, "REC4": 1.01}


def test_type_channel_and_flag_rules(spark):
    base, end = "2024-01-01 00:00:00", "2024-01-01 02:00:00"
    rows = [
        _complaint(1, base, end, tipo=" COBRO ", canal=None, esc=0),
        _complaint(2, base, end, tipo="Sin Señal", canal="  ", esc=1),
        _complaint(3, base, end, tipo="número portado", canal=" App_Movil ", esc=None, score=float("nan")),
        _complaint(4, base, end, tipo=None, canal="fax", esc=0, cliente="CLI404"),
    ]
    got = {r.id_reclamo: r for r in _clean(spark, rows).collect()}
    assert [got[f"REC{i}"].tipo_reclamo for i in (1, 2, 3, 4)] == ["facturación", "cobertura", "otro", "otro"]
    assert [got[f"REC{i}"].canal_ingreso for i in (1, 2, 3, 4)] == ["desconocido", "desconocido", " App_Movil ", "fax"]
    assert [got[f"REC{i}"].resuelto_primer_contacto for i in (1, 2, 3)] == [True, False, None]
    assert got["REC3"].csat_score is None
    assert got["REC4"].nombre_cliente is None and got["REC1"].nombre_cliente == "Ana"


def test_repeated_customer_rows_repeat_the_complaint(spark):
    cust = [("CLI1", "Ana", None, None, None, "R", "D", "prepago", "2024-01-01"),
            ("CLI1", "ANA", None, None, None, "R", "D", "hogar", "2024-01-01")]
    rows = [_complaint(1, "2024-01-01 00:00:00", "2024-01-01 02:00:00")]
    assert _clean(spark, rows, cust).count() == 2


def test_valid_call_times(spark):
    rows = [("C1", "K", "2024-01-01 00:00:00", 0, 1, "A", " Resuelto "), ("C2", "K", None, -1, 1, "A", "x"),
            ("C3", "K", None, 0, 0, "A", "x"), ("C4", "K", None, None, 1, "A", "x"), ("C5", None, "bad", 30, 45, None, None)]
    got = {r.id_atencion: r for r in call_rows(spark.createDataFrame(rows, schemas.CALLS_RAW)).collect()}
    assert set(got) == {"C1", "C5"}
    assert got["C1"].tiempo_total_min == 0.02 and got["C1"].resultado == "resuelto"
    assert got["C5"].fecha_llamada is None and got["C5"].tiempo_total_min == 1.25


def test_grades(spark):
    df = spark.createDataFrame([(100,), (91,), (90,)], "n long")
    assert [r[0] for r in df.select(min_rows_status(F.col("n"), 100)).collect()] == ["PASS", "WARN", "FAIL"]
    df = spark.createDataFrame([(0,), (5,), (6,)], "n long")
    assert [r[0] for r in df.select(grade_orphans(F.col("n"))).collect()] == ["PASS", "WARN", "FAIL"]


def test_range_rules_count_nulls(spark):
    rows = [(h, s) for h, s in [(0.0, 1.0), (0.05, 5.0), (8760.0, 0.9), (8760.01, None), (None, 3.0)]]
    df = spark.createDataFrame(rows, "duracion_horas double, csat_score double")
    rules = [r for r in complaint_row_rules(schemas.DEFAULT_AS_OF) if r.rule in ("duration_range", "score_range")]
    got = {r.rule: (r.observed, r.status) for r in evaluate_count_rules(spark, df, rules).collect()}
    assert got == {"duration_range": (3, "WARN"), "score_range": (2, "WARN")}


def test_unbuildable_rule_is_a_fail_row(spark):
    tables = {n: spark.createDataFrame([("x",)], "other string") for n in ("complaints", "customers", "app_logs", "calls")}
    report = quality_report_df(spark, tables).collect()
    assert len(report) == 21 and all(r.status == "FAIL" for r in report)
    assert summarize(quality_report_df(spark, tables)).first().success is False


def test_kpis_on_empty_and_flag_rate(spark):
    empty = spark.createDataFrame([], "duracion_horas double, resuelto_primer_contacto boolean, csat_score double, canal_ingreso string")
    assert tuple(kpi_summary_df(empty).first()) == (0, 0.0, 0.0, 0.0)
    assert top_channels_df(empty).count() == 0
    df = spark.createDataFrame([(1.0, True, None, "a"), (2.0, False, None, "a"), (3.0, None, None, "b")], empty.schema)
    assert tuple(kpi_summary_df(df).first()) == (3, 2.0, 33.33, 0.0)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=40),
       st.integers(0, 4))
def test_rounding_matches_decimal_half_up(spark, pairs, digits):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(half_up_quotient(F.col("n"), F.col("d"), digits), half_up_quotient_rowwise(F.col("n"), F.col("d"), digits)).collect()
    for (n, d), (a, b) in zip(pairs, got):
        units = (Decimal(n) * 10**digits / Decimal(d)).to_integral_value(ROUND_HALF_UP)
        expected = float(units) / 10**digits
        assert a == expected and b == expected, (n, d, digits)


def test_cleaning_plan_stays_in_the_jvm(spark, sf_small):
    from contactlake.plans.cleaning import CleanTables

    t = CleanTables(spark, sf_small)
    for df in (t.complaints, t.customers, t.app_logs, t.calls):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_quality_report_deduplicates_complaints_once(spark, sf_small):
    from contactlake.plans.cleaning import CleanTables

    t = CleanTables(spark, sf_small)
    df = quality_report_df(spark, {n: t.by_name(n) for n in ("complaints", "customers", "app_logs", "calls")})
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert final.count("ReusedExchange") >= 1


def test_reports_read_only_the_columns_they_need(spark, sf_small):
    from contactlake.plans import service_kpis

    needed = {"id_reclamo", "id_cliente", "fecha_apertura", "fecha_cierre"}
    reports = {
        service_kpis.kpi_summary: needed | {"canal_ingreso", "tipo_reclamo", "num_reescalamientos", "csat_score"},
        service_kpis.complaint_backlog_daily: needed,
        service_kpis.top_channels: needed | {"canal_ingreso"},
    }
    for report, columns in reports.items():
        plan = report(spark, sf_small)._jdf.queryExecution().sparkPlan().toString()
        scans = [line for line in plan.splitlines() if "FileScan" in line and "complaint_tickets" in line]
        assert scans
        for line in scans:
            assert set(re.findall(r"(\w+):", line.split("ReadSchema: struct<")[1])) <= columns


def test_complaints_are_counted_per_customer_before_any_join(spark, sf_small):
    from contactlake.plans import profiling

    for report in (profiling.referential_check, profiling.orphan_customer_keys, profiling.customers_with_complaints):
        lines = report(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString().splitlines()
        depth = lambda line: len(line) - len(line.lstrip(" :+-"))
        for at, line in enumerate(lines):
            if "Relation" in line and "csat_score" in line:
                above, level = [], depth(line)
                for other in reversed(lines[:at]):
                    if depth(other) < level:
                        above.append(other.lstrip(" :+-"))
                        level = depth(other)
                first = next(node for node in above if node.startswith("Join") or node.startswith("Aggregate [id_cliente"))
                assert first.startswith("Aggregate")
