"""Grouped aggregates used by the KPI reports.

All aggregates here are combinable (count, sum, min, max), so Spark computes a
partial result on every map task before the shuffle; a hot group never lands
whole on one task. Percentiles are computed exactly from per-value counts,
whose number is bounded by the distinct values, not by the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactlake.functions.numeric import ANY_SCALE, half_up_mean, half_up_ratio_pct


def rows() -> Column:
    return F.count(F.lit(1))


#: The columns of clean complaints that the service KPIs are computed from.
KPI_COLUMNS = ("duracion_horas", "resuelto_primer_contacto", "csat_score", "reabierto_7dias")


def service_kpi_columns() -> list[Column]:
    """Volume, resolution time, first-contact rate, satisfaction and reopen rate."""
    n = rows()
    return [
        n.alias("complaints"),
        half_up_mean("duracion_horas", 2, 2).alias("ttr_hours"),
        half_up_ratio_pct(F.count_if(F.col("resuelto_primer_contacto")), n).alias("fcr_pct"),
        half_up_mean("csat_score", ANY_SCALE, 2).alias("csat_avg"),
        half_up_ratio_pct(F.count_if(F.col("reabierto_7dias")), F.count("reabierto_7dias")).alias("reopen_pct"),
    ]


def share_of_total(count_col: str, partition: Sequence[str] = ()) -> Column:
    """count / total count of the partition, over an already grouped (small) result."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*partition))


def pct_of_total(count_col: str, digits: int, partition: Sequence[str]) -> Column:
    total = F.sum(count_col).over(Window.partitionBy(*partition))
    return half_up_ratio_pct(F.col(count_col), total, digits)


def top_k(grouped: DataFrame, count_col: str, key_cols: Sequence[str], k: int) -> DataFrame:
    """The k rows with the largest ``count_col``; ties broken by the key, ascending."""
    order = [F.col(count_col).desc(), *[F.col(c).asc_nulls_first() for c in key_cols]]
    w = Window.orderBy(*order)
    return grouped.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(w).cast("int"))


def nearest_rank_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, ps: dict[str, float]
) -> DataFrame:
    """Exact nearest-rank percentiles: the smallest v with count(<= v) >= p * n.

    Values are first counted per (group, value); the running count is a window
    over those distinct values only.
    """
    g = list(group_cols)
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*g, value_col).agg(rows().alias("_n"))
    running = F.sum("_n").over(Window.partitionBy(*g).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("_n").over(Window.partitionBy(*g))
    ranked = counts.withColumn("_cum", running).withColumn("_tot", total)
    aggs = []
    for name, p in ps.items():
        frac = Fraction(str(p))
        hit = F.col("_cum") * F.lit(frac.denominator) >= F.col("_tot") * F.lit(frac.numerator)
        aggs.append(F.min(F.when(hit, F.col(value_col))).alias(name))
    return ranked.groupBy(*g).agg(*aggs)
