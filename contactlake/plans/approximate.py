"""Approximate reports: sketches that keep memory bounded however large the input.

* distinct counts use DataSketches HLL sketches (``hll_sketch_agg``) with
  lgConfigK 14 (16 KB per group, about 0.8% relative standard error, so a 5%
  bound is six standard errors); small groups stay in the sketch's exact
  coupon-list mode, and sketches merge, so daily sketches roll up to months;
* quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``) with
  accuracy 10,000, i.e. a rank error of at most 0.0001 x n, and always return
  an actual value of the column;
* heavy hitters are exact partial-aggregated counts filtered at 1% of the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.functions.timeparse import utc_date
from contactlake.plans.cleaning import CleanTables

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def _distinct_estimate(c: str):
    """Estimated distinct non-null values of ``c`` from an HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), HLL_LG_K)).cast("double")


def approx_distinct_customers_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per intake channel: complaints and an estimate of distinct complaining customers."""
    df = CleanTables(spark, data_dir).complaints_with("canal_ingreso", "id_cliente")
    return df.groupBy("canal_ingreso").agg(
        F.count(F.lit(1)).alias("complaints"),
        _distinct_estimate("id_cliente").alias("customers_approx"),
    )


def approx_resolution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complaint type: approximate p50, p90 and p99 of resolution hours with a bounded rank error."""
    df = CleanTables(spark, data_dir).complaints_with("tipo_reclamo", "duracion_horas")
    q = F.percentile_approx("duracion_horas", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return df.groupBy("tipo_reclamo").agg(F.count(F.lit(1)).alias("complaints"), q.alias("_q")).select(
        "tipo_reclamo", "complaints",
        F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"), F.col("_q")[2].alias("p99_hours"),
    )


def approx_top_active_customers(spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Customers holding at least ``share`` of all clean app events, with their event counts."""
    counts = CleanTables(spark, data_dir).app_logs_without_payload.groupBy("id_cliente").agg(F.count(F.lit(1)).alias("events"))
    total = counts.select(F.sum("events")).scalar()
    return counts.where(F.col("events") >= total * F.lit(share)).select(
        "id_cliente", F.col("events").cast("double").alias("events_approx")
    )


def approx_daily_unique_app_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: exact app events and an estimate of distinct active customers."""
    logs = CleanTables(spark, data_dir).app_logs_without_payload
    return logs.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        _distinct_estimate("id_cliente").alias("users_approx"),
    )
