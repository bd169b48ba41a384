"""Column functions: timestamp rule, exact rounding, text and payload handling."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from contactlake.functions.numeric import half_up_mean, half_up_quotient, half_up_ratio_pct
from contactlake.functions.text import blank_to, normalize_text, trim_spaces
from contactlake.functions.timeparse import parse_utc_timestamp, utc_date, utc_hour, utc_month
from contactlake.plans.service_kpis import kpi_summary_df


def test_timestamp_rule(spark):
    cases = [
        ("2024-1-5 3:04:05", datetime.datetime(2024, 1, 5, 3, 4, 5)),
        ("2024-01-05 03:04:05.678", datetime.datetime(2024, 1, 5, 3, 4, 5)),
        ("2024-12-31 23:59:59 trailing words", datetime.datetime(2024, 12, 31, 23, 59, 59)),
        ("junk", None), ("", None), ("N/A", None), ("31/12/2024 10:00", None),
        ("2024-02-30 00:00:00", None), ("2024-13-01 00:00:00", None), ("2024-01-05", None),
        ("2024-01-05T03:04:05", None), ("2024-01-05 24:00:00", None), ("2024-01-05 10:00:60", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_utc_timestamp("s")).collect()]
    assert got == [e for _, e in cases]


def test_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-03-10 02:30:00",)], "s string")
    before = df.select(F.unix_seconds(parse_utc_timestamp("s"))).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        during = df.select(F.unix_seconds(parse_utc_timestamp("s")), utc_hour(parse_utc_timestamp("s")),
                           utc_month(parse_utc_timestamp("s")), utc_date(parse_utc_timestamp("s"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert during[0] == before == 1710037800
    assert during[1] == 2 and during[2] == "2024-03" and during[3] == datetime.date(2024, 3, 10)


def test_duration_rounding_boundaries(spark):
    # seconds -> hours at 2 decimals, half up: 17 s is 0.00, 18 s is 0.01, 3618 s is 1.01
    df = spark.createDataFrame([(0,), (17,), (18,), (3618,), (9630,)], "s long")
    got = [r[0] for r in df.select(half_up_quotient(F.col("s"), F.lit(3600), 2)).collect()]
    assert got == [0.0, 0.0, 0.01, 1.01, 2.68]


def test_half_up_mean_and_ratio(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.015,), (None,)], "x double")
    row = df.agg(half_up_mean("x", 3, 2).alias("m"), half_up_ratio_pct(F.count_if(F.col("x") > 1.5), F.count(F.lit(1))).alias("p")).first()
    assert row.m == 1.67  # (1 + 2 + 2.015) / 3 = 1.671666...
    assert row.p == 50.0
    empty = spark.createDataFrame([], "x double").agg(half_up_mean("x", 2, 2)).first()[0]
    assert empty is None
    neg = spark.createDataFrame([(-0.125,)], "x double").agg(half_up_mean("x", 3, 2)).first()[0]
    assert neg == -0.13


def test_means_of_exported_values_round_once(spark):
    schema = "duracion_horas double, resuelto_primer_contacto boolean, csat_score double"
    for scores, mean in (([3.25], 3.25), ([2.675], 2.68), ([1.04, 1.04, 4.0], 2.03), ([0.1, 0.2, 0.015], 0.11), ([-0.125], -0.13)):
        df = spark.createDataFrame([(1.0, True, s) for s in scores], schema)
        assert kpi_summary_df(df).first()["csat_avg"] == mean


def test_ratio_exact_for_thirds(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "f boolean")
    assert df.agg(half_up_ratio_pct(F.count_if(F.col("f")), F.count(F.lit(1)))).first()[0] == 33.33


def test_text_normalisation(spark):
    # made-up spellings: a no-break space and an accent must survive
    df = spark.createDataFrame([(" COBRO ",), ("Sin Señal",), (" chip",), (None,), ("  ",), (" App_Movil ",)], "s string")
    rows = df.select(trim_spaces("s"), normalize_text("s"), blank_to("s", "desconocido")).collect()
    assert rows[0][1] == "cobro" and rows[1][1] == "sin señal" and rows[2][1] == " chip"
    assert [r[2] for r in rows] == [" COBRO ", "Sin Señal", " chip", "desconocido", "desconocido", " App_Movil "]
