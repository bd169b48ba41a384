"""The validation stage: 21 quality rules over the serving tables, and their summary."""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake import schemas
from contactlake.functions.timeparse import parse_utc_timestamp
from contactlake.operators.profiling import orphan_keys, orphans_among
from contactlake.operators.quality import (
    REPORT_SCHEMA,
    CountRule,
    count_rows_rule,
    distinct_rule,
    evaluate_count_rules,
    failed_rule,
    guarded,
    min_rows_status,
    row,
    summarize,
)
from contactlake.plans.cleaning import CLEAN_TABLES_CTE, CleanTables
from contactlake.plans.profiling import grade_orphans

READ_ERRORS = (PySparkException, Py4JJavaError)
TABLE_ORDER = ("complaints", "customers", "app_logs", "calls")
NOT_NULL_COLUMNS = ("id_reclamo", "id_cliente", "fecha_apertura", "tipo_reclamo", "canal_ingreso")


def _ts(text: str):
    return parse_utc_timestamp(F.lit(text))


def complaint_row_rules(as_of: str) -> list[CountRule]:
    c = F.col
    lo, hi = schemas.SCORE_RANGE
    rules = [count_rows_rule("not_null", "complaints", name, (lambda n=name: c(n).isNull()), "FAIL")
             for name in NOT_NULL_COLUMNS]
    rules += [
        count_rows_rule("min_date", "complaints", "fecha_apertura",
                        lambda: c("fecha_apertura") < _ts(schemas.EARLIEST_OPENING), "WARN"),
        count_rows_rule("not_future", "complaints", "fecha_apertura",
                        lambda: c("fecha_apertura") > _ts(as_of), "FAIL"),
        count_rows_rule("interval_order", "complaints", "fecha_cierre",
                        lambda: (c("fecha_cierre") < c("fecha_apertura"))
                        | (c("fecha_cierre").isNull() & c("fecha_apertura").isNotNull()), "FAIL"),
        count_rows_rule("duration_range", "complaints", "duracion_horas",
                        lambda: c("duracion_horas").isNull() | (c("duracion_horas") <= 0)
                        | (c("duracion_horas") > schemas.MAX_DURATION_HOURS), "WARN"),
        count_rows_rule("score_range", "complaints", "csat_score",
                        lambda: ~F.coalesce(c("csat_score").between(lo, hi), F.lit(False)), "WARN"),
        distinct_rule("type_domain", "complaints", "tipo_reclamo",
                      lambda: c("tipo_reclamo").isNotNull() & ~c("tipo_reclamo").isin(*schemas.COMPLAINT_TYPES), "FAIL"),
        distinct_rule("channel_domain", "complaints", "canal_ingreso",
                      lambda: c("canal_ingreso").isNotNull()
                      & ~c("canal_ingreso").isin(*schemas.CHANNELS, schemas.UNKNOWN_CHANNEL), "WARN"),
    ]
    return rules


def quality_report_df(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    as_of: str = schemas.DEFAULT_AS_OF,
    minimums: dict[str, int] | None = None,
    complaint_customers: DataFrame | None = None,
) -> DataFrame:
    """The 21 rule rows over the four serving (or clean) tables.

    ``complaint_customers`` may give the complaints per customer id where they are already counted.
    """
    minimums = {**schemas.MIN_ROWS, **(minimums or {})}
    tables = {name: tables.get(name) for name in TABLE_ORDER}
    frames = [_table_rules(spark, name, tables.get(name), minimums[name]) for name in TABLE_ORDER]
    frames.append(evaluate_count_rules(spark, tables["complaints"], complaint_row_rules(as_of)))

    def referential():
        counted = complaint_customers is not None and tables["complaints"] is not None
        orphans = (
            orphans_among(complaint_customers, tables["customers"], "id_cliente") if counted
            else orphan_keys(tables["complaints"], tables["customers"], "id_cliente")
        )
        n = F.col("_orphans")
        return orphans.agg(F.count(F.lit(1)).alias("_orphans")).select(
            F.inline(F.array(row("referential", "complaints", "id_cliente", n, grade_orphans(n))))
        )

    frames.append(guarded(spark, "referential", "complaints", "id_cliente", referential))
    return reduce(lambda a, b: a.unionByName(b), frames)


def _table_rules(spark: SparkSession, name: str, table: DataFrame | None, minimum: int) -> DataFrame:
    """min_rows and unique_key of one table from a single per-key count."""
    key = schemas.KEYS[name]

    def build() -> DataFrame:
        per_key = table.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        stats = per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"), F.count_if(F.col("_n") > 1).alias("_dups"))
        return stats.select(F.inline(F.array(
            row("min_rows", name, None, F.col("_rows"), min_rows_status(F.col("_rows"), minimum)),
            row("unique_key", name, key, F.col("_dups"), F.when(F.col("_dups") > 0, "FAIL").otherwise("PASS")),
        )))

    try:
        out = build()
        out.schema
        return out
    except Exception:
        return failed_rule(spark, "min_rows", name, None).unionByName(failed_rule(spark, "unique_key", name, key))


def quality_report(spark: SparkSession, data_dir: str, as_of: str = schemas.DEFAULT_AS_OF) -> DataFrame:
    """The 21 graded quality rules over the clean tables of ``data_dir``.

    A table that is missing or cannot be read to its end fails its rules; the others are still graded.
    """
    t = CleanTables(spark, data_dir)
    tables = {n: _opened(t, n) for n in TABLE_ORDER}
    try:
        rows = quality_report_df(spark, tables, as_of, complaint_customers=_opened(t, "complaint_customers")).collect()
    except READ_ERRORS:
        tables = {n: df if df is not None and _whole(df) else None for n, df in tables.items()}
        rows = quality_report_df(spark, tables, as_of).collect()
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _opened(tables: CleanTables, name: str) -> DataFrame | None:
    try:
        return tables.by_name(name)
    except READ_ERRORS:
        return None


def _whole(df: DataFrame) -> bool:
    """Whether every row of a table can be read."""
    try:
        df.agg(F.bit_xor(F.xxhash64(*df.columns))).collect()
        return True
    except READ_ERRORS:
        return False


def quality_summary(spark: SparkSession, data_dir: str, as_of: str = schemas.DEFAULT_AS_OF) -> DataFrame:
    """Totals of the quality report per grade, and overall success."""
    return summarize(quality_report(spark, data_dir, as_of))


def _sql_status(observed: str, severity: str) -> str:
    return f"CASE WHEN {observed} > 0 THEN '{severity}' ELSE 'PASS' END"


def _sql_table_rules(name: str) -> str:
    key = schemas.KEYS[name]
    m = schemas.MIN_ROWS[name]
    src = f"(SELECT {key}, count(*) AS n FROM clean_{name} GROUP BY {key})"
    return (
        f"SELECT 'min_rows' AS rule, '{name}' AS table_name, NULL::VARCHAR AS column_name, "
        f"coalesce(sum(n), 0)::BIGINT AS observed, CASE WHEN coalesce(sum(n), 0) >= {m} THEN 'PASS' "
        f"WHEN coalesce(sum(n), 0) * 10 > {m} * 9 THEN 'WARN' ELSE 'FAIL' END AS status FROM {src} "
        f"UNION ALL SELECT 'unique_key', '{name}', '{key}', count_if(n > 1), "
        f"{_sql_status('count_if(n > 1)', 'FAIL')} FROM {src}"
    )


def _sql_count(rule: str, column: str, pred: str, severity: str) -> str:
    return (f"SELECT '{rule}', 'complaints', '{column}', count_if({pred}), "
            f"{_sql_status(f'count_if({pred})', severity)} FROM clean_complaints")


def _sql_distinct(rule: str, column: str, allowed, severity: str) -> str:
    lst = ", ".join(f"'{v}'" for v in allowed)
    obs = f"count(DISTINCT {column}) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN ({lst}))"
    return f"SELECT '{rule}', 'complaints', '{column}', {obs}, {_sql_status(obs, severity)} FROM clean_complaints"


_ORPHANS = ("(SELECT count(DISTINCT id_cliente) FROM clean_complaints WHERE id_cliente IS NOT NULL AND id_cliente <> '' "
            "AND id_cliente NOT IN (SELECT id_cliente FROM clean_customers))")

QUALITY_REPORT_SQL = f"""{CLEAN_TABLES_CTE}
""" + "\nUNION ALL ".join(
    [_sql_table_rules(n) for n in TABLE_ORDER]
    + [_sql_count("not_null", c, f"{c} IS NULL", "FAIL") for c in NOT_NULL_COLUMNS]
    + [
        _sql_count("min_date", "fecha_apertura", "fecha_apertura < TIMESTAMP '2020-01-01 00:00:00'", "WARN"),
        _sql_count("not_future", "fecha_apertura", "fecha_apertura > TIMESTAMP '2026-01-01 00:00:00'", "FAIL"),
        _sql_count("interval_order", "fecha_cierre",
                   "fecha_cierre < fecha_apertura OR (fecha_cierre IS NULL AND fecha_apertura IS NOT NULL)", "FAIL"),
        _sql_count("duration_range", "duracion_horas",
                   "duracion_horas IS NULL OR duracion_horas <= 0 OR duracion_horas > 8760", "WARN"),
        _sql_count("score_range", "csat_score", "NOT coalesce(csat_score BETWEEN 1 AND 5, false)", "WARN"),
        _sql_distinct("type_domain", "tipo_reclamo", schemas.COMPLAINT_TYPES, "FAIL"),
        _sql_distinct("channel_domain", "canal_ingreso", (*schemas.CHANNELS, schemas.UNKNOWN_CHANNEL), "WARN"),
        f"SELECT 'referential', 'complaints', 'id_cliente', {_ORPHANS}, CASE WHEN {_ORPHANS} = 0 THEN 'PASS' "
        f"WHEN {_ORPHANS} <= 5 THEN 'WARN' ELSE 'FAIL' END",
    ]
)

QUALITY_SUMMARY_SQL = f"""SELECT count_if(status = 'PASS') AS pass_count, count_if(status = 'WARN') AS warn_count,
  count_if(status = 'FAIL') AS fail_count, count(*) AS rules, count_if(status = 'FAIL') = 0 AS success
FROM ({QUALITY_REPORT_SQL})"""
