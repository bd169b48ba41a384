"""Profiling jobs over the raw and clean tables: repetition, domains, orphans, samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake import schemas
from contactlake.functions.text import normalize_text
from contactlake.functions.timeparse import parse_utc_timestamp
from contactlake.operators.dedup import dedup_by_key
from contactlake.operators.lookup import map_through_catalog
from contactlake.operators.profiling import (
    duplicate_key_total,
    hash_sample,
    existing_keys,
    orphan_keys,
    orphans_among,
    repetition_profile,
    usable_key,
    values_outside,
)
from contactlake.plans.cleaning import CLEAN_TABLES_CTE, CleanTables, sql_parse_ts
from contactlake.plans.inputs import load_raw

_Q = CLEAN_TABLES_CTE
_RAW = {"customers": "customer_profiles", "complaints": "complaint_tickets", "app_logs": "app_log_events",
        "calls": "call_center_contacts"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition in each raw table: repeated keys, surplus rows and exact row copies."""
    raw = load_raw(spark, data_dir)
    frames = []
    for name in ("customers", "complaints", "app_logs", "calls"):
        key = schemas.KEYS[name]
        prof = repetition_profile(getattr(raw, name), key)
        frames.append(prof.select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
            "duplicate_keys", "surplus_rows", "exact_copy_rows",
        ))
    return _union(frames)


def _sql_dup(name: str) -> str:
    key = schemas.KEYS[name]
    t = _RAW[name]
    return (
        f"SELECT '{name}' AS table_name, '{key}' AS key_column, "
        f"(SELECT count(*) FROM (SELECT {key} FROM {t} GROUP BY {key} HAVING count(*) > 1)) AS duplicate_keys, "
        f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {t})) AS surplus_rows, "
        f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS exact_copy_rows"
    )


DUPLICATE_KEY_COUNT_SQL = " UNION ALL ".join(_sql_dup(n) for n in ("customers", "complaints", "app_logs", "calls"))


def unique_key_guard_df(raw_customers: DataFrame, clean_customers: DataFrame) -> DataFrame:
    frames = [
        duplicate_key_total(df, "id_cliente").select(F.lit(name).alias("input_name"), "duplicate_keys")
        for name, df in (("raw", raw_customers), ("clean", clean_customers))
    ]
    return _union(frames).withColumn("passed", F.col("duplicate_keys") == 0)


def unique_key_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated customer keys in raw and clean customers; a load must refuse when any repeat."""
    t = CleanTables(spark, data_dir)
    return unique_key_guard_df(t.raw.customers, t.customers)


UNIQUE_KEY_GUARD_SQL = f"""{_Q}
SELECT 'raw' AS input_name, count(*) AS duplicate_keys, count(*) = 0 AS passed
FROM (SELECT id_cliente FROM customer_profiles GROUP BY id_cliente HAVING count(*) > 1)
UNION ALL
SELECT 'clean', count(*), count(*) = 0 FROM (SELECT id_cliente FROM clean_customers GROUP BY id_cliente HAVING count(*) > 1)
"""


def customers_with_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean customers who filed at least one clean complaint, one row each."""
    t = CleanTables(spark, data_dir)
    return existing_keys(t.complaint_customers.where(usable_key("id_cliente")), t.customers, "id_cliente")


CUSTOMERS_WITH_COMPLAINTS_SQL = f"""{_Q}
SELECT DISTINCT id_cliente FROM clean_customers
WHERE id_cliente <> '' AND id_cliente IN (SELECT id_cliente FROM clean_complaints)
"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, duplicates removed, incomplete rows removed and rows out of each cleaning job."""
    t = CleanTables(spark, data_dir)
    raw = t.raw
    deduped = dedup_by_key(raw.complaints.select("id_reclamo", "id_cliente", "fecha_apertura"), "id_reclamo")
    rows_in = raw.complaints.select(F.count(F.lit(1))).scalar()
    complaints = deduped.agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(F.col("id_cliente").isNull() | F.col("fecha_apertura").isNull()).alias("incomplete_removed"),
    ).select(
        F.lit("complaints").alias("table_name"),
        rows_in.alias("rows_in"),
        (rows_in - F.col("_distinct")).alias("duplicates_removed"),
        F.col("incomplete_removed"),
        t.complaints_with("id_cliente").select(F.count(F.lit(1))).scalar().alias("rows_out"),
    )
    frames = [complaints]
    for name in ("customers", "app_logs", "calls"):
        rows_in = getattr(raw, name).agg(F.count(F.lit(1)).alias("rows_in"))
        frames.append(rows_in.select(
            F.lit(name).alias("table_name"), "rows_in",
            F.lit(None).cast("bigint").alias("duplicates_removed"),
            F.lit(None).cast("bigint").alias("incomplete_removed"),
            t.by_name(name).select(F.count(F.lit(1))).scalar().alias("rows_out"),
        ))
    return _union(frames).withColumn("removed_total", F.col("rows_in") - F.col("rows_out"))


CLEANING_FUNNEL_SQL = f"""{_Q},
dd AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_reclamo ORDER BY
   {', '.join(f'{c} ASC NULLS FIRST' for c in [f.name for f in schemas.COMPLAINTS_RAW.fields] if c != 'id_reclamo')}) AS _rn
   FROM complaint_tickets) WHERE _rn = 1),
f AS (
  SELECT 'complaints' AS table_name, (SELECT count(*) FROM complaint_tickets) AS rows_in,
    (SELECT count(*) FROM complaint_tickets) - (SELECT count(*) FROM dd) AS duplicates_removed,
    (SELECT count(*) FROM dd WHERE id_cliente IS NULL OR fecha_apertura IS NULL) AS incomplete_removed,
    (SELECT count(*) FROM clean_complaints) AS rows_out
  UNION ALL SELECT 'customers', (SELECT count(*) FROM customer_profiles), NULL, NULL, (SELECT count(*) FROM clean_customers)
  UNION ALL SELECT 'app_logs', (SELECT count(*) FROM app_log_events), NULL, NULL, (SELECT count(*) FROM clean_app_logs)
  UNION ALL SELECT 'calls', (SELECT count(*) FROM call_center_contacts), NULL, NULL, (SELECT count(*) FROM clean_calls)
)
SELECT table_name, rows_in, duplicates_removed::BIGINT AS duplicates_removed,
  incomplete_removed::BIGINT AS incomplete_removed, rows_out, rows_in - rows_out AS removed_total FROM f
"""


def complaint_type_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw complaint-type spelling, its canonical type and how many raw rows carry it."""
    raw = load_raw(spark, data_dir)
    counts = raw.complaints.groupBy(F.col("tipo_reclamo").alias("tipo_raw")).agg(F.count(F.lit(1)).alias("rows"))
    mapped = map_through_catalog(
        counts, "tipo_raw", raw.type_catalog, "raw_spelling", "canonical_type",
        normalize_text, schemas.DEFAULT_COMPLAINT_TYPE, out_col="tipo_canonico",
    )
    return mapped.select("tipo_raw", "tipo_canonico", "rows")


COMPLAINT_TYPE_MAPPING_SQL = """
SELECT g.tipo_raw, coalesce(tc.canonical_type, 'otro') AS tipo_canonico, g.rows
FROM (SELECT tipo_reclamo AS tipo_raw, count(*) AS rows FROM complaint_tickets GROUP BY 1) g
LEFT JOIN type_catalog tc ON lower(trim(g.tipo_raw, ' ')) = tc.raw_spelling
"""

TIMESTAMP_COLUMNS = [
    ("complaints", "complaint_tickets", "fecha_apertura"),
    ("complaints", "complaint_tickets", "fecha_cierre"),
    ("app_logs", "app_log_events", "timestamp"),
    ("calls", "call_center_contacts", "fecha_llamada"),
]


def parse_timestamp_audit(spark: SparkSession, data_dir: str, as_of: str = schemas.DEFAULT_AS_OF) -> DataFrame:
    """Per raw timestamp column: null, parseable and unparseable values, and the parsed range."""
    raw = load_raw(spark, data_dir)
    tables = {"complaints": raw.complaints, "app_logs": raw.app_logs, "calls": raw.calls}
    texts = _union([
        tables[t].select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("text"))
        for t, _, c in TIMESTAMP_COLUMNS
    ])
    ts = parse_utc_timestamp("text")
    floor = parse_utc_timestamp(F.lit(schemas.EARLIEST_OPENING))
    limit = parse_utc_timestamp(F.lit(as_of))
    return texts.withColumn("ts", ts).groupBy("table_name", "column_name").agg(
        F.count_if(F.col("text").isNull()).alias("null_text"),
        F.count("ts").alias("parsed"),
        F.count_if(F.col("text").isNotNull() & F.col("ts").isNull()).alias("unparseable"),
        F.count_if(F.col("ts") < floor).alias("before_2020"),
        F.count_if(F.col("ts") > limit).alias("after_as_of"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


PARSE_TIMESTAMP_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count_if({c} IS NULL) AS null_text,
  count({sql_parse_ts(c)}) AS parsed, count_if({c} IS NOT NULL AND {sql_parse_ts(c)} IS NULL) AS unparseable,
  count_if({sql_parse_ts(c)} < TIMESTAMP '2020-01-01 00:00:00') AS before_2020,
  count_if({sql_parse_ts(c)} > TIMESTAMP '2026-01-01 00:00:00') AS after_as_of,
  min({sql_parse_ts(c)}) AS min_ts, max({sql_parse_ts(c)}) AS max_ts FROM {table}"""
    for t, table, c in TIMESTAMP_COLUMNS
)

DOMAINS = [
    ("complaints", "tipo_reclamo", schemas.COMPLAINT_TYPES),
    ("complaints", "canal_ingreso", (*schemas.CHANNELS, schemas.UNKNOWN_CHANNEL)),
    ("complaints", "estado", schemas.STATES),
    ("customers", "tipo_plan", schemas.PLANS),
    ("app_logs", "evento", schemas.EVENTS),
    ("calls", "resultado", schemas.CALL_OUTCOMES),
]


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside each closed vocabulary in the clean tables, with their row counts."""
    t = CleanTables(spark, data_dir)
    frames = [
        values_outside(t.app_logs_without_payload if table == "app_logs" else t.by_name(table), column, allowed).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows"
        )
        for table, column, allowed in DOMAINS
    ]
    return _union(frames)


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


DOMAIN_VIOLATIONS_SQL = f"""{_Q}
""" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows FROM clean_{t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({_sql_list(a)}) GROUP BY {c}"
    for t, c, a in DOMAINS
)

FACT_TABLES = ("complaints", "app_logs", "calls")


def orphan_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids used by complaints, app logs or calls that match no clean customer."""
    t = CleanTables(spark, data_dir)
    customers = t.customers
    orphans = {
        "complaints": orphans_among(t.complaint_customers, customers, "id_cliente"),
        "app_logs": orphan_keys(t.app_logs_without_payload, customers, "id_cliente"),
        "calls": orphan_keys(t.calls, customers, "id_cliente"),
    }
    return _union([orphans[name].select(F.lit(name).alias("table_name"), "id_cliente", "rows") for name in FACT_TABLES])


ORPHAN_CUSTOMER_KEYS_SQL = f"""{_Q}
""" + " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, id_cliente, count(*) AS rows FROM clean_{n} "
    f"WHERE id_cliente IS NOT NULL AND id_cliente <> '' AND id_cliente NOT IN (SELECT id_cliente FROM clean_customers) "
    f"GROUP BY id_cliente"
    for n in FACT_TABLES
)


def grade_orphans(orphan_ids: F.Column) -> F.Column:
    return (
        F.when(orphan_ids == 0, "PASS")
        .when(orphan_ids <= schemas.REFERENTIAL_WARN_MAX, "WARN")
        .otherwise("FAIL")
    )


def referential_check_df(complaint_customers: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """The check over complaints that are already counted per customer id."""
    orphans = orphans_among(complaint_customers, clean_customers, "id_cliente")
    checked = complaint_customers.where(usable_key("id_cliente")).select(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint")).scalar()
    return orphans.agg(
        F.count(F.lit(1)).alias("orphan_ids"), F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("orphan_rows")
    ).select(checked.alias("checked_rows"), "orphan_ids", "orphan_rows", grade_orphans(F.col("orphan_ids")).alias("status"))


def referential_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact referential check of every clean complaint against clean customers."""
    t = CleanTables(spark, data_dir)
    return referential_check_df(t.complaint_customers, t.customers)


REFERENTIAL_CHECK_SQL = f"""{_Q},
o AS (SELECT id_cliente, count(*) AS rows FROM clean_complaints
      WHERE id_cliente IS NOT NULL AND id_cliente <> '' AND id_cliente NOT IN (SELECT id_cliente FROM clean_customers)
      GROUP BY id_cliente)
SELECT (SELECT count(*) FROM clean_complaints WHERE id_cliente IS NOT NULL AND id_cliente <> '') AS checked_rows,
  count(*) AS orphan_ids, coalesce(sum(rows), 0)::BIGINT AS orphan_rows,
  CASE WHEN count(*) = 0 THEN 'PASS' WHEN count(*) <= 5 THEN 'WARN' ELSE 'FAIL' END AS status
FROM o
"""


def sample_complaints(spark: SparkSession, data_dir: str, n: int = 100, seed: str = "0") -> DataFrame:
    """A reproducible sample of n complaint ids, chosen by the smallest md5(seed:id)."""
    df = CleanTables(spark, data_dir).complaints_with("id_reclamo", "id_cliente", "tipo_reclamo").distinct()
    return hash_sample(df, "id_reclamo", n, seed)


SAMPLE_COMPLAINTS_SQL = f"""{_Q}
SELECT id_reclamo, id_cliente, tipo_reclamo FROM (SELECT DISTINCT id_reclamo, id_cliente, tipo_reclamo
  FROM clean_complaints WHERE id_reclamo IS NOT NULL)
ORDER BY md5('0:' || id_reclamo), id_reclamo LIMIT 100
"""


def region_area_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer (region, area) pairs that the region-area reference does not hold, ignoring case."""
    t = CleanTables(spark, data_dir)
    areas = t.raw.service_areas
    pairs = t.customers.groupBy("region", "departamento").agg(F.count(F.lit(1)).alias("rows"))
    known_pairs = areas.select(F.lower("region").alias("_r"), F.lower("departamento").alias("_d")).distinct()
    known_regions = areas.select(F.lower("region").alias("_kr")).distinct()
    bad = pairs.join(
        known_pairs, (F.lower(F.col("region")) == F.col("_r")) & (F.lower(F.col("departamento")) == F.col("_d")),
        "left_anti",
    )
    return bad.join(known_regions, F.lower(F.col("region")) == F.col("_kr"), "left").select(
        "region", "departamento", "rows", F.col("_kr").isNotNull().alias("region_known")
    )


REGION_AREA_CONSISTENCY_SQL = f"""{_Q},
p AS (SELECT region, departamento, count(*) AS rows FROM clean_customers GROUP BY ALL)
SELECT region, departamento, rows,
  coalesce(lower(region) IN (SELECT lower(region) FROM service_areas), false) AS region_known
FROM p WHERE NOT EXISTS (SELECT 1 FROM service_areas s WHERE lower(s.region) = lower(p.region)
  AND lower(s.departamento) = lower(p.departamento))
"""
