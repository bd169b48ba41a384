"""Data-quality rules graded PASS, WARN or FAIL.

A rule names a table and column and yields an observed count. Row-level rules
of one table are fused into a single aggregation, so the table is scanned once
however many rules apply. A rule that cannot be built (for example, a missing
column) still yields a row, graded FAIL with a null count, and never stops the
other rules.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

REPORT_SCHEMA = StructType([
    StructField("rule", StringType()),
    StructField("table_name", StringType()),
    StructField("column_name", StringType()),
    StructField("observed", LongType()),
    StructField("status", StringType()),
])


@dataclass(frozen=True)
class CountRule:
    """Severity when a count-valued aggregate over one table is above zero."""

    rule: str
    table: str
    column: str | None
    observed: Callable[[], Column]
    severity: str = "FAIL"

    def status(self, observed: Column) -> Column:
        return F.when(observed.isNull(), "FAIL").when(observed > 0, self.severity).otherwise("PASS")


def count_rows_rule(rule: str, table: str, column: str | None, predicate: Callable[[], Column], severity: str) -> CountRule:
    return CountRule(rule, table, column, lambda: F.count_if(predicate()), severity)


def distinct_rule(rule: str, table: str, column: str, predicate: Callable[[], Column], severity: str) -> CountRule:
    return CountRule(rule, table, column, lambda: F.count_distinct(F.when(predicate(), F.col(column))), severity)


def min_rows_status(rows: Column, minimum: int) -> Column:
    """PASS at or above the minimum, WARN above 90% of it, otherwise FAIL."""
    return (
        F.when(rows.isNull(), "FAIL")
        .when(rows >= minimum, "PASS")
        .when(rows * 10 > minimum * 9, "WARN")
        .otherwise("FAIL")
    )


def failed_rule(spark: SparkSession, rule: str, table: str, column: str | None) -> DataFrame:
    return spark.createDataFrame([(rule, table, column, None, "FAIL")], REPORT_SCHEMA)


def _row(rule: str, table: str, column: str | None, observed: Column, status: Column) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
        F.lit(column).cast("string").alias("column_name"),
        observed.cast("bigint").alias("observed"), status.alias("status"),
    )


def evaluate_count_rules(spark: SparkSession, df: DataFrame, rules: list[CountRule]) -> DataFrame:
    """All rules of one table in one aggregation; rules that cannot be built become FAIL rows."""
    built, broken = [], []
    for i, r in enumerate(rules):
        try:
            expr = r.observed().alias(f"_r{i}")
            df.select(F.col("*")).agg(expr).schema
            built.append((i, r, expr))
        except Exception:
            broken.append(failed_rule(spark, r.rule, r.table, r.column))
    frames = list(broken)
    if built:
        agg = df.agg(*[e for _, _, e in built])
        structs = [_row(r.rule, r.table, r.column, F.col(f"_r{i}"), r.status(F.col(f"_r{i}"))) for i, r, _ in built]
        frames.append(agg.select(F.inline(F.array(*structs))))
    return reduce(lambda a, b: a.unionByName(b), frames)


def guarded(spark: SparkSession, rule: str, table: str, column: str | None, build: Callable[[], DataFrame]) -> DataFrame:
    """Build a rule's result frame, or a FAIL row if it cannot be built."""
    try:
        out = build()
        out.schema
        return out
    except Exception:
        return failed_rule(spark, rule, table, column)


def row(rule: str, table: str, column: str | None, observed: Column, status: Column) -> Column:
    return _row(rule, table, column, observed, status)


def summarize(report: DataFrame) -> DataFrame:
    """Totals per grade; success when no rule failed."""
    return report.agg(
        F.count_if(F.col("status") == "PASS").alias("pass_count"),
        F.count_if(F.col("status") == "WARN").alias("warn_count"),
        F.count_if(F.col("status") == "FAIL").alias("fail_count"),
        F.count(F.lit(1)).alias("rules"),
    ).withColumn("success", F.col("fail_count") == 0)
