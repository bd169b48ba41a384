"""The transform stage: cleaning the four raw tables.

Each cleaning job is one lazy chain of DataFrame operations; the order of the
steps matters and is kept:

complaints  dedup by id_reclamo -> require customer and opening text -> parse
            both times -> drop missing or inverted intervals -> canonical type
            -> default channel -> recompute hours, keep > 0 -> first-contact
            flag -> NaN score to null -> add raw customer attributes
customers   dedup by id_cliente -> require id and name -> trim region and area
            -> normalise plan
app logs    dedup by id_log -> parse time -> require customer and time ->
            normalise event
calls       dedup by id_atencion -> parse time (kept if unparseable) -> valid
            wait and handling -> total minutes -> normalise outcome

Deduplication runs first, before any filter, so an invalid copy can displace a
valid twin; the survivor is the smallest row by its other columns, in a fixed
order per table. Reports that need few columns compare copies by the first
columns of that order only: the survivor's values are the same, and the columns
after them are never read.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contactlake import schemas
from contactlake.functions.numeric import half_up_quotient_rowwise, sql_half_up_quotient
from contactlake.functions.text import blank_to, normalize_text, trim_spaces
from contactlake.functions.timeparse import TIMESTAMP_PREFIX, epoch_seconds, parse_utc_timestamp
from contactlake.operators.dedup import dedup_by_key
from contactlake.operators.lookup import map_through_catalog
from contactlake.plans.inputs import load_raw
from contactlake.session import work_dir
from contactlake.sources.files import write_parquet

log = logging.getLogger(__name__)

CUSTOMER_ATTRIBUTES = {
    "nombre": "nombre_cliente",
    "tipo_plan": "tipo_plan_cliente",
    "region": "region_cliente",
    "fecha_alta": "fecha_alta_cliente",
}

CLEAN_COMPLAINT_COLUMNS = [
    "id_cliente", "id_reclamo", "fecha_apertura", "fecha_cierre", "tipo_reclamo",
    "canal_ingreso", "region", "departamento", "estado", "num_reescalamientos",
    "duracion_horas", "resuelto_primer_contacto", "reabierto_7dias", "csat_score",
    *CUSTOMER_ATTRIBUTES.values(),
]


# Survivor order of complaint copies: what most reports need first, columns that cleaning computes anew last.
COMPLAINT_SURVIVOR_ORDER = [
    "id_cliente", "fecha_apertura", "fecha_cierre", "canal_ingreso", "tipo_reclamo", "num_reescalamientos", "csat_score",
    "reabierto_7dias", "estado", "region", "departamento", "resuelto_primer_contacto", "duracion_horas",
]
# The raw columns that computed ones come from.
COMPUTED_FROM = {"duracion_horas": "fecha_cierre", "resuelto_primer_contacto": "num_reescalamientos"}


def nan_to_null(c: str):
    return F.nanvl(F.col(c), F.lit(None).cast("double"))


def complaint_rows(
    complaints_raw: DataFrame, type_catalog: DataFrame, deduplicate: bool = True, columns: Sequence[str] | None = None
) -> DataFrame:
    """Row rules and transformations of complaints, without the customer columns.

    With ``columns`` only these are returned, and only the raw columns that they need are read. Without, all
    columns are, also those that the raw table doesn't have.
    """
    columns = list(dict.fromkeys(columns or complaints_raw.columns))
    needed = {"fecha_cierre", *(COMPUTED_FROM.get(c, c) for c in columns)}
    order = COMPLAINT_SURVIVOR_ORDER[: 1 + max(i for i, c in enumerate(COMPLAINT_SURVIVOR_ORDER) if c in needed)]
    order += [c for c in columns if c not in COMPLAINT_SURVIVOR_ORDER and c != "id_reclamo"]
    df = complaints_raw.select("id_reclamo", *order)
    if deduplicate:
        df = dedup_by_key(df, "id_reclamo", order)
    df = df.where(F.col("id_cliente").isNotNull() & F.col("fecha_apertura").isNotNull())
    parsed = {"fecha_apertura": parse_utc_timestamp("fecha_apertura"), "fecha_cierre": parse_utc_timestamp("fecha_cierre")}
    df = df.select(*[parsed[c].alias(c) if c in parsed else F.col(c) for c in df.columns])
    df = df.where(
        F.col("fecha_apertura").isNotNull()
        & F.col("fecha_cierre").isNotNull()
        & (F.col("fecha_cierre") >= F.col("fecha_apertura"))
    )
    if "tipo_reclamo" in columns:
        df = map_through_catalog(
            df, "tipo_reclamo", type_catalog, "raw_spelling", "canonical_type",
            normalize_text, schemas.DEFAULT_COMPLAINT_TYPE,
        )
    seconds = epoch_seconds("fecha_cierre") - epoch_seconds("fecha_apertura")
    hours = half_up_quotient_rowwise(seconds, F.lit(3600), 2)
    derived = {
        "canal_ingreso": blank_to("canal_ingreso", schemas.UNKNOWN_CHANNEL),
        "duracion_horas": hours,
        "resuelto_primer_contacto": F.col("num_reescalamientos") == 0,
        "csat_score": nan_to_null("csat_score"),
    }
    return df.where(hours > 0).select(*[derived[c].alias(c) if c in derived else F.col(c) for c in columns])


def enrich_with_customers(complaints: DataFrame, customers_raw: DataFrame, columns: Sequence[str] = CLEAN_COMPLAINT_COLUMNS) -> DataFrame:
    """Left join of four customer attributes; one output row per matching customer row."""
    dim = customers_raw.select(
        F.col("id_cliente"), *[F.col(k).alias(v) for k, v in CUSTOMER_ATTRIBUTES.items()]
    )
    return complaints.join(dim, "id_cliente", "left").select(*columns)


def clean_complaints_df(complaints_raw: DataFrame, customers_raw: DataFrame, type_catalog: DataFrame) -> DataFrame:
    return enrich_with_customers(complaint_rows(complaints_raw, type_catalog), customers_raw)


def clean_customers_df(customers_raw: DataFrame) -> DataFrame:
    df = dedup_by_key(customers_raw, "id_cliente")
    df = df.where(F.col("id_cliente").isNotNull() & F.col("nombre").isNotNull())
    derived = {"region": trim_spaces("region"), "departamento": trim_spaces("departamento"),
               "tipo_plan": normalize_text("tipo_plan")}
    return df.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in df.columns])


def app_log_rows(app_logs: DataFrame) -> DataFrame:
    """Per-row rules of app logs (everything but deduplication)."""
    df = app_logs.select(*[parse_utc_timestamp(c).alias(c) if c == "timestamp" else F.col(c) for c in app_logs.columns])
    df = df.where(F.col("id_cliente").isNotNull() & F.col("timestamp").isNotNull())
    return df.select(*[normalize_text(c).alias(c) if c == "evento" else F.col(c) for c in df.columns])


# Survivor order of app-log copies: the payload, the widest column, comes last,
# so the smallest copy by the other columns is the survivor's prefix (see below).
APP_LOG_SURVIVOR_ORDER = ["id_cliente", "timestamp", "evento", "canal", "version_app", "sistema_operativo", "detalle_json"]


def clean_app_logs_df(app_logs_raw: DataFrame) -> DataFrame:
    return app_log_rows(dedup_by_key(app_logs_raw, "id_log", APP_LOG_SURVIVOR_ORDER))


def clean_app_logs_without_payload_df(app_logs_raw: DataFrame) -> DataFrame:
    """Clean app logs without ``detalle_json``, never reading the payload column.

    The survivor of each id is chosen by all other columns before the payload,
    so dropping the payload from the ordering keeps the same values in every
    other column: reports that do not use payloads skip the widest column.
    """
    order = APP_LOG_SURVIVOR_ORDER[:-1]
    return app_log_rows(dedup_by_key(app_logs_raw.select("id_log", *order), "id_log", order))


def call_rows(calls: DataFrame) -> DataFrame:
    """Per-row rules of call-centre contacts (everything but deduplication)."""
    df = calls.where((F.col("tiempo_espera_seg") >= 0) & (F.col("tiempo_atencion_seg") > 0))
    total = F.col("tiempo_espera_seg") + F.col("tiempo_atencion_seg")
    derived = {"fecha_llamada": parse_utc_timestamp("fecha_llamada"), "resultado": normalize_text("resultado")}
    return df.select(
        *[derived[c].alias(c) if c in derived else F.col(c) for c in df.columns],
        half_up_quotient_rowwise(total, F.lit(60), 2).alias("tiempo_total_min"),
    )


def clean_calls_df(calls_raw: DataFrame) -> DataFrame:
    return call_rows(dedup_by_key(calls_raw, "id_atencion"))


class CleanTables:
    """The four clean tables of one input folder, built lazily from the raw tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.raw = load_raw(spark, data_dir)

    @property
    def complaints(self) -> DataFrame:
        return clean_complaints_df(self.raw.together("complaints", "id_reclamo"), self.raw.customers, self.raw.type_catalog)

    def complaints_with(self, *columns: str, once: bool = False) -> DataFrame:
        """The clean complaints with some of their columns; raw columns that these don't need aren't read.

        With ``once`` a complaint is one row however often its customer is in the customer table, and
        complaints without an id are left out. Customers' columns can't be asked for then.
        """
        own = [c for c in columns if c not in CUSTOMER_ATTRIBUTES.values()]
        rows = complaint_rows(self.raw.together("complaints", "id_reclamo"), self.raw.type_catalog, columns=["id_cliente", *own, *(["id_reclamo"] if once else [])])
        if once:
            return rows.where(F.col("id_reclamo").isNotNull()).select(*columns)
        return enrich_with_customers(rows, self.raw.customers, columns)

    @property
    def complaint_customers(self) -> DataFrame:
        """Clean complaints per customer id, counted before they meet the customer table.

        A customer with any share of all complaints is then one row, and counts once per raw customer row
        as in the clean complaints.
        """
        filed = complaint_rows(self.raw.complaints, self.raw.type_catalog, columns=["id_cliente"])
        filed = filed.groupBy("id_cliente").agg(F.count(F.lit(1)).alias("filed"))
        copies = self.raw.customers.groupBy("id_cliente").agg(F.count(F.lit(1)).alias("copies"))
        return filed.join(copies, "id_cliente", "left").select(
            "id_cliente", (F.col("filed") * F.coalesce("copies", F.lit(1))).alias("rows")
        )

    @property
    def customers(self) -> DataFrame:
        return clean_customers_df(self.raw.customers)

    @property
    def app_logs(self) -> DataFrame:
        return clean_app_logs_df(self.raw.together("app_logs", "id_log"))

    @property
    def app_logs_without_payload(self) -> DataFrame:
        return clean_app_logs_without_payload_df(self.raw.together("app_logs", "id_log"))

    @property
    def calls(self) -> DataFrame:
        return clean_calls_df(self.raw.together("calls", "id_atencion"))

    def by_name(self, name: str) -> DataFrame:
        return getattr(self, name)


def write_clean_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Clean one raw table, replace its clean table under the work folder, and report the counts.

    Rows in (raw rows, repeats included) and rows out are observed during the
    write itself, so the report costs no extra pass. Returns the written table.
    """
    raw = load_raw(spark, data_dir)
    rows_in = Observation(f"{name}_rows_in")
    source = {"complaints": raw.complaints, "customers": raw.customers, "app_logs": raw.app_logs, "calls": raw.calls}[name]
    observed = source.observe(rows_in, F.count(F.lit(1)).alias("rows"))
    clean = {
        "complaints": lambda: clean_complaints_df(observed, raw.customers, raw.type_catalog),
        "customers": lambda: clean_customers_df(observed),
        "app_logs": lambda: clean_app_logs_df(observed),
        "calls": lambda: clean_calls_df(observed),
    }[name]()
    # Its own folder: the transform stage writes the clean tables it publishes elsewhere.
    path = work_dir(spark, data_dir, "clean_jobs", name)
    rows_out = write_parquet(clean, path)
    log.info("clean %s: rows in %s, rows out %s", name, rows_in.get.get("rows"), rows_out)
    return spark.read.parquet(path)


def clean_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean complaints of ``data_dir`` (18 columns, customer key first), written and read back."""
    return write_clean_table(spark, data_dir, "complaints")


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customers: one row per non-null id_cliente that has a name; written and read back."""
    return write_clean_table(spark, data_dir, "customers")


def clean_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean app logs: one row per id_log with a customer and a valid time; written and read back."""
    return write_clean_table(spark, data_dir, "app_logs")


def clean_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean call-centre contacts with valid wait and handling times; written and read back."""
    return write_clean_table(spark, data_dir, "calls")


# ---------------------------------------------------------------------------
# DuckDB statements of the same cleaning, over views named like the raw tables.
# Survivors are chosen by the same order: other columns ascending, nulls first.

def sql_parse_ts(col: str) -> str:
    return f"try_strptime(nullif(regexp_extract({col}, '{TIMESTAMP_PREFIX}', 0), ''), '%Y-%m-%d %H:%M:%S')"


def _sql_dedup(table: str, key: str, columns: list[str]) -> str:
    """Keep the smallest row per key, comparing ``columns`` in the given order, nulls first."""
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in columns if c != key)
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS _rn "
        f"FROM {table}) WHERE _rn = 1"
    )


_CUSTOMER_RAW_COLS = [f.name for f in schemas.CUSTOMERS_RAW.fields]
_APP_RAW_COLS = [f.name for f in schemas.APP_LOGS_RAW.fields]
_CALL_RAW_COLS = [f.name for f in schemas.CALLS_RAW.fields]

_COMPLAINT_ROWS_SQL = f"""
WITH d AS ({_sql_dedup('complaint_tickets', 'id_reclamo', COMPLAINT_SURVIVOR_ORDER)}),
p AS (
  SELECT * REPLACE ({sql_parse_ts('fecha_apertura')} AS fecha_apertura, {sql_parse_ts('fecha_cierre')} AS fecha_cierre)
  FROM d WHERE id_cliente IS NOT NULL AND fecha_apertura IS NOT NULL
),
v AS (
  SELECT *, date_diff('second', fecha_apertura, fecha_cierre) AS _secs FROM p
  WHERE fecha_apertura IS NOT NULL AND fecha_cierre IS NOT NULL AND fecha_cierre >= fecha_apertura
)
SELECT v.id_reclamo, v.id_cliente, v.fecha_apertura, v.fecha_cierre,
  coalesce(tc.canonical_type, 'otro') AS tipo_reclamo,
  CASE WHEN v.canal_ingreso IS NULL OR trim(v.canal_ingreso, ' ') = '' THEN 'desconocido' ELSE v.canal_ingreso END AS canal_ingreso,
  v.region, v.departamento, v.estado, v.num_reescalamientos,
  {sql_half_up_quotient('v._secs', '3600', 2)} AS duracion_horas,
  (v.num_reescalamientos = 0) AS resuelto_primer_contacto,
  v.reabierto_7dias,
  CASE WHEN isnan(v.csat_score) THEN NULL ELSE v.csat_score END AS csat_score
FROM v LEFT JOIN type_catalog tc ON lower(trim(v.tipo_reclamo, ' ')) = tc.raw_spelling
WHERE {sql_half_up_quotient('v._secs', '3600', 2)} > 0
"""

CLEAN_COMPLAINTS_SQL = f"""
SELECT r.id_cliente, r.id_reclamo, r.fecha_apertura, r.fecha_cierre, r.tipo_reclamo, r.canal_ingreso,
  r.region, r.departamento, r.estado, r.num_reescalamientos, r.duracion_horas,
  r.resuelto_primer_contacto, r.reabierto_7dias, r.csat_score,
  c.nombre AS nombre_cliente, c.tipo_plan AS tipo_plan_cliente, c.region AS region_cliente,
  c.fecha_alta AS fecha_alta_cliente
FROM ({_COMPLAINT_ROWS_SQL}) r LEFT JOIN customer_profiles c ON r.id_cliente = c.id_cliente
"""

CLEAN_CUSTOMERS_SQL = f"""
SELECT id_cliente, nombre, dni, telefono, email, trim(region, ' ') AS region,
  trim(departamento, ' ') AS departamento, lower(trim(tipo_plan, ' ')) AS tipo_plan, fecha_alta
FROM ({_sql_dedup('customer_profiles', 'id_cliente', _CUSTOMER_RAW_COLS)})
WHERE id_cliente IS NOT NULL AND nombre IS NOT NULL
"""

CLEAN_APP_LOGS_SQL = f"""
SELECT id_log, id_cliente, ts AS timestamp, lower(trim(evento, ' ')) AS evento, detalle_json, canal,
  version_app, sistema_operativo
FROM (SELECT *, {sql_parse_ts('timestamp')} AS ts FROM ({_sql_dedup('app_log_events', 'id_log', APP_LOG_SURVIVOR_ORDER)}))
WHERE id_cliente IS NOT NULL AND ts IS NOT NULL
"""

CLEAN_CALLS_SQL = f"""
SELECT id_atencion, id_cliente, {sql_parse_ts('fecha_llamada')} AS fecha_llamada, tiempo_espera_seg,
  tiempo_atencion_seg, agente, lower(trim(resultado, ' ')) AS resultado,
  {sql_half_up_quotient('tiempo_espera_seg + tiempo_atencion_seg', '60', 2)} AS tiempo_total_min
FROM ({_sql_dedup('call_center_contacts', 'id_atencion', _CALL_RAW_COLS)})
WHERE tiempo_espera_seg >= 0 AND tiempo_atencion_seg > 0
"""

# A WITH prefix defining the four clean tables, for statements of later reports.
CLEAN_TABLES_CTE = f"""WITH clean_complaints AS ({CLEAN_COMPLAINTS_SQL}),
clean_customers AS ({CLEAN_CUSTOMERS_SQL}),
clean_app_logs AS ({CLEAN_APP_LOGS_SQL}),
clean_calls AS ({CLEAN_CALLS_SQL})"""
