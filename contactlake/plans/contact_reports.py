"""Call-centre, app-usage and cross-channel contact reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.functions.numeric import (
    ANY_SCALE,
    half_up_mean,
    half_up_mean_of,
    half_up_quotient_rowwise,
    half_up_ratio_pct,
    scaled_units,
    sql_half_up_mean,
    sql_half_up_quotient,
    sql_units,
)
from contactlake.functions.payload import (
    integer_field,
    is_object_variant,
    number_field,
    parse_payload,
    string_field,
)
from contactlake.functions.text import normalize_text, trim_spaces
from contactlake.functions.timeparse import parse_utc_timestamp, utc_date, utc_hour, utc_month
from contactlake.operators.aggregates import nearest_rank_percentiles, pct_of_total, rows, top_k
from contactlake.operators.lookup import canonicalize
from contactlake.operators.temporal import count_following, latest_preceding
from contactlake.plans.cleaning import CLEAN_TABLES_CTE, CleanTables, sql_parse_ts
from contactlake.plans.inputs import load_raw
from contactlake.plans.service_kpis import sql_ref_map, sql_ref_value

_Q = CLEAN_TABLES_CTE


def _sql_pct(hits: str, total: str, digits: int = 2) -> str:
    return sql_half_up_quotient(f"({hits}) * 100", total, digits)


# --------------------------------------------------------------------------- calls

def agent_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent scorecard: calls, outcome mix, resolved share and mean wait, handling and total time."""
    calls = CleanTables(spark, data_dir).calls.where(F.col("agente").isNotNull())
    outcome = F.col("resultado")
    return calls.groupBy("agente").agg(
        rows().alias("calls"),
        F.count_if(outcome == "resuelto").alias("resolved"),
        F.count_if(outcome == "escalado").alias("escalated"),
        F.count_if(outcome == "callback").alias("callbacks"),
        F.count_if(outcome == "abandonado").alias("abandoned"),
        half_up_ratio_pct(F.count_if(outcome == "resuelto"), rows()).alias("resolved_pct"),
        half_up_mean("tiempo_espera_seg", 0, 2).alias("mean_wait_sec"),
        half_up_mean("tiempo_atencion_seg", 0, 2).alias("mean_handle_sec"),
        half_up_mean("tiempo_total_min", 2, 2).alias("mean_total_min"),
    )


AGENT_PERFORMANCE_SQL = f"""{_Q}
SELECT agente, count(*) AS calls, count_if(resultado = 'resuelto') AS resolved,
  count_if(resultado = 'escalado') AS escalated, count_if(resultado = 'callback') AS callbacks,
  count_if(resultado = 'abandonado') AS abandoned, {_sql_pct("count_if(resultado = 'resuelto')", 'count(*)')} AS resolved_pct,
  {sql_half_up_mean('tiempo_espera_seg', 0, 2)} AS mean_wait_sec,
  {sql_half_up_mean('tiempo_atencion_seg', 0, 2)} AS mean_handle_sec,
  {sql_half_up_mean('tiempo_total_min', 2, 2)} AS mean_total_min
FROM clean_calls WHERE agente IS NOT NULL GROUP BY agente
"""


def call_wait_service_level(spark: SparkSession, data_dir: str, threshold_sec: int = 60) -> DataFrame:
    """Daily share of calls answered within ``threshold_sec``, mean and p90 wait."""
    calls = CleanTables(spark, data_dir).calls.where(F.col("fecha_llamada").isNotNull()).select(
        utc_date("fecha_llamada").alias("day"), "tiempo_espera_seg"
    )
    within = F.count_if(F.col("tiempo_espera_seg") <= threshold_sec)
    daily = calls.groupBy("day").agg(
        rows().alias("calls"),
        within.alias("within_threshold"),
        half_up_ratio_pct(within, rows()).alias("service_level_pct"),
        half_up_mean("tiempo_espera_seg", 0, 2).alias("mean_wait_sec"),
    )
    p90 = nearest_rank_percentiles(calls, ["day"], "tiempo_espera_seg", {"p90_wait_sec": 0.9})
    return daily.join(p90, "day", "left")


CALL_WAIT_SERVICE_LEVEL_SQL = f"""{_Q},
c AS (SELECT fecha_llamada::DATE AS day, tiempo_espera_seg FROM clean_calls WHERE fecha_llamada IS NOT NULL),
v AS (SELECT day, tiempo_espera_seg, count(*) AS _n FROM c GROUP BY ALL),
r AS (SELECT *, sum(_n) OVER (PARTITION BY day ORDER BY tiempo_espera_seg ROWS UNBOUNDED PRECEDING) AS _cum,
        sum(_n) OVER (PARTITION BY day) AS _tot FROM v),
p AS (SELECT day, min(CASE WHEN _cum * 10 >= _tot * 9 THEN tiempo_espera_seg END) AS p90_wait_sec FROM r GROUP BY day)
SELECT c.day, count(*) AS calls, count_if(tiempo_espera_seg <= 60) AS within_threshold,
  {_sql_pct('count_if(tiempo_espera_seg <= 60)', 'count(*)')} AS service_level_pct,
  {sql_half_up_mean('tiempo_espera_seg', 0, 2)} AS mean_wait_sec, any_value(p.p90_wait_sec) AS p90_wait_sec
FROM c LEFT JOIN p ON c.day = p.day GROUP BY c.day
"""


def call_abandonment_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abandoned-call rate per UTC hour of day, over distinct raw call rows with a parseable time."""
    calls = load_raw(spark, data_dir).calls.distinct()
    calls = calls.select(
        utc_hour(parse_utc_timestamp("fecha_llamada")).alias("hour"),
        (normalize_text("resultado") == "abandonado").alias("_abandoned"),
        "tiempo_espera_seg",
    ).where(F.col("hour").isNotNull())
    abandoned_wait = F.when(F.col("_abandoned"), F.col("tiempo_espera_seg"))
    return calls.groupBy("hour").agg(
        rows().alias("calls"),
        F.count_if(F.col("_abandoned")).alias("abandoned"),
        half_up_ratio_pct(F.count_if(F.col("_abandoned")), rows()).alias("abandon_pct"),
        half_up_mean_of(F.sum(scaled_units(abandoned_wait, 0)), F.count(abandoned_wait), 0, 2).alias(
            "mean_wait_abandoned_sec"
        ),
    )


CALL_ABANDONMENT_BY_HOUR_SQL = f"""
WITH c AS (SELECT hour({sql_parse_ts('fecha_llamada')})::INTEGER AS hour,
             coalesce(lower(trim(resultado, ' ')) = 'abandonado', false) AS ab, tiempo_espera_seg
           FROM (SELECT DISTINCT * FROM call_center_contacts) WHERE {sql_parse_ts('fecha_llamada')} IS NOT NULL)
SELECT hour, count(*) AS calls, count_if(ab) AS abandoned, {_sql_pct('count_if(ab)', 'count(*)')} AS abandon_pct,
  {sql_half_up_mean('CASE WHEN ab THEN tiempo_espera_seg END', 0, 2)} AS mean_wait_abandoned_sec
FROM c GROUP BY hour
"""


# --------------------------------------------------------------------------- cross-channel

def daily_contact_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: complaints, calls and app events, and their total."""
    t = CleanTables(spark, data_dir)
    parts = [
        t.complaints_with("fecha_apertura").select(utc_date("fecha_apertura").alias("day"), F.lit(1).alias("c"), F.lit(0).alias("k"), F.lit(0).alias("a")),
        t.calls.where(F.col("fecha_llamada").isNotNull()).select(
            utc_date("fecha_llamada").alias("day"), F.lit(0).alias("c"), F.lit(1).alias("k"), F.lit(0).alias("a")),
        t.app_logs_without_payload.select(utc_date("timestamp").alias("day"), F.lit(0).alias("c"), F.lit(0).alias("k"), F.lit(1).alias("a")),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    out = u.groupBy("day").agg(
        F.sum("c").cast("bigint").alias("complaints"), F.sum("k").cast("bigint").alias("calls"),
        F.sum("a").cast("bigint").alias("app_events"),
    )
    return out.withColumn("contacts", F.col("complaints") + F.col("calls") + F.col("app_events"))


DAILY_CONTACT_VOLUME_SQL = f"""{_Q},
u AS (SELECT fecha_apertura::DATE AS day, 1 AS c, 0 AS k, 0 AS a FROM clean_complaints
      UNION ALL SELECT fecha_llamada::DATE, 0, 1, 0 FROM clean_calls WHERE fecha_llamada IS NOT NULL
      UNION ALL SELECT timestamp::DATE, 0, 0, 1 FROM clean_app_logs)
SELECT day, sum(c)::BIGINT AS complaints, sum(k)::BIGINT AS calls, sum(a)::BIGINT AS app_events,
  (sum(c) + sum(k) + sum(a))::BIGINT AS contacts FROM u GROUP BY day
"""


def customer_contact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clean customer: complaints, calls, app events, last contact and mean satisfaction.

    Clean calls and app events hold one row per id, so they are counted per
    customer directly (partial aggregation, no shuffle of ids); only complaints,
    repeated once per raw customer row, are first reduced to distinct ids.
    """
    t = CleanTables(spark, data_dir)
    complaints = (
        t.complaints_with("id_cliente", "id_reclamo", "fecha_apertura", "csat_score").groupBy("id_cliente", "id_reclamo")
        .agg(F.max("fecha_apertura").alias("ts"), F.max("csat_score").alias("csat"))
        .groupBy("id_cliente")
        .agg(F.count("id_reclamo").alias("complaints"), F.max("ts").alias("last_complaint"),
             half_up_mean("csat", ANY_SCALE, 2).alias("csat_avg"))
    )
    calls = t.calls.groupBy("id_cliente").agg(
        F.count("id_atencion").alias("calls"), F.max("fecha_llamada").alias("last_call"))
    app = t.app_logs_without_payload.groupBy("id_cliente").agg(
        F.count("id_log").alias("app_events"), F.max("timestamp").alias("last_app"))
    zero = F.lit(0).cast("bigint")
    joined = (
        t.customers.select("id_cliente", "nombre", "tipo_plan")
        .join(complaints, "id_cliente", "left").join(calls, "id_cliente", "left").join(app, "id_cliente", "left")
    )
    return joined.select(
        "id_cliente", "nombre", "tipo_plan",
        F.coalesce("complaints", zero).alias("complaints"), F.coalesce("calls", zero).alias("calls"),
        F.coalesce("app_events", zero).alias("app_events"),
        F.greatest("last_complaint", "last_call", "last_app").alias("last_contact"), "csat_avg",
    )


CUSTOMER_CONTACT_SUMMARY_SQL = f"""{_Q},
f AS (SELECT id_cliente, 0 AS kind, id_reclamo AS id, fecha_apertura AS ts, csat_score FROM clean_complaints
      UNION ALL SELECT id_cliente, 1, id_atencion, fecha_llamada, NULL FROM clean_calls
      UNION ALL SELECT id_cliente, 2, id_log, timestamp, NULL FROM clean_app_logs),
pf AS (SELECT id_cliente, kind, id, max(ts) AS ts, max(csat_score) AS csat FROM f WHERE id_cliente IS NOT NULL GROUP BY ALL),
pc AS (SELECT id_cliente, count(id) FILTER (WHERE kind = 0) AS complaints, count(id) FILTER (WHERE kind = 1) AS calls,
         count(id) FILTER (WHERE kind = 2) AS app_events, max(ts) AS last_contact,
         {sql_half_up_mean('csat', ANY_SCALE, 2)} AS csat_avg FROM pf GROUP BY id_cliente)
SELECT c.id_cliente, c.nombre, c.tipo_plan, coalesce(pc.complaints, 0) AS complaints, coalesce(pc.calls, 0) AS calls,
  coalesce(pc.app_events, 0) AS app_events, pc.last_contact, pc.csat_avg
FROM clean_customers c LEFT JOIN pc ON c.id_cliente = pc.id_cliente
"""

SEVEN_DAYS = 7 * 86400
FAULT_HORIZON = 48 * 3600


def repeat_contact_after_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complaint: the customer's calls in the 7 days after opening, and the first one."""
    t = CleanTables(spark, data_dir)
    complaints = t.complaints_with("id_reclamo", "id_cliente", "fecha_apertura", once=True).where(F.col("id_cliente") != "")
    calls = t.calls.select("id_cliente", "fecha_llamada")
    found = count_following(
        complaints, ["id_reclamo"], calls, "id_cliente", "fecha_apertura", "fecha_llamada", SEVEN_DAYS, tasks=t.raw.tasks("complaints", "calls"),
    )
    return complaints.join(found, "id_reclamo", "left").select(
        "id_reclamo", "id_cliente",
        F.coalesce("events_in_range", F.lit(0).cast("bigint")).alias("calls_within_7d"),
        F.col("first_event_time").alias("first_call_after"),
    )


REPEAT_CONTACT_AFTER_COMPLAINT_SQL = f"""{_Q},
c AS (SELECT DISTINCT id_reclamo, id_cliente, fecha_apertura FROM clean_complaints
      WHERE id_reclamo IS NOT NULL AND id_cliente IS NOT NULL AND id_cliente <> '')
SELECT c.id_reclamo, c.id_cliente, count(k.fecha_llamada) AS calls_within_7d, min(k.fecha_llamada) AS first_call_after
FROM c LEFT JOIN clean_calls k ON k.id_cliente = c.id_cliente AND k.fecha_llamada > c.fecha_apertura
  AND k.fecha_llamada <= c.fecha_apertura + INTERVAL 604800 SECOND
GROUP BY c.id_reclamo, c.id_cliente
"""


def app_payload_fields_df(clean_app_logs: DataFrame) -> DataFrame:
    logs = clean_app_logs.where(F.col("evento").isin("reporte_falla", "consulta_saldo", "pago_factura"))
    v = parse_payload("detalle_json")
    return logs.select(
        "id_log", "id_cliente", "timestamp", "evento",
        is_object_variant(v).alias("payload_ok"),
        string_field(v, "tipo_falla").alias("tipo_falla"),
        integer_field(v, "intensidad_señal").alias("intensidad_senal"),
        number_field(v, "saldo_disponible_pen").alias("saldo_disponible_pen"),
        number_field(v, "monto_pagado_pen").alias("monto_pagado_pen"),
    )


def app_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payload fields of fault, balance and payment app events."""
    return app_payload_fields_df(CleanTables(spark, data_dir).app_logs)


def _sql_json(c: str) -> str:
    return f"(CASE WHEN json_valid({c}) THEN {c} END)"


def _sql_obj(c: str) -> str:
    return f"coalesce(json_type({_sql_json(c)}) = 'OBJECT', false)"


def _sql_field(c: str, key: str, types: tuple[str, ...], cast: str) -> str:
    path = f"'$.\"{key}\"'"
    lst = ", ".join(f"'{t}'" for t in types)
    obj = f"(CASE WHEN {_sql_obj(c)} THEN {c} END)"
    extract = "json_extract_string" if cast == "VARCHAR" else "json_extract"
    return f"CASE WHEN json_type({obj}, {path}) IN ({lst}) THEN {extract}({obj}, {path})::{cast} END"


APP_PAYLOAD_FIELDS_SQL = f"""{_Q}
SELECT id_log, id_cliente, timestamp, evento, {_sql_obj('detalle_json')} AS payload_ok,
  {_sql_field('detalle_json', 'tipo_falla', ('VARCHAR',), 'VARCHAR')} AS tipo_falla,
  {_sql_field('detalle_json', 'intensidad_señal', ('BIGINT', 'UBIGINT'), 'BIGINT')} AS intensidad_senal,
  {_sql_field('detalle_json', 'saldo_disponible_pen', ('BIGINT', 'UBIGINT', 'DOUBLE'), 'DOUBLE')} AS saldo_disponible_pen,
  {_sql_field('detalle_json', 'monto_pagado_pen', ('BIGINT', 'UBIGINT', 'DOUBLE'), 'DOUBLE')} AS monto_pagado_pen
FROM clean_app_logs WHERE evento IN ('reporte_falla', 'consulta_saldo', 'pago_factura')
"""


def fault_report_before_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complaint: the customer's latest in-app fault report in the 48 hours before opening."""
    t = CleanTables(spark, data_dir)
    complaints = t.complaints_with("id_reclamo", "id_cliente", "fecha_apertura", once=True)
    faults = app_payload_fields_df(t.app_logs).where(F.col("evento") == "reporte_falla").select(
        "id_cliente", F.col("timestamp").alias("fault_time"), "id_log", "tipo_falla"
    )
    found = latest_preceding(
        complaints, ["id_reclamo"], faults, "id_cliente", "fecha_apertura", "fault_time", FAULT_HORIZON,
        ["id_log", "tipo_falla"], tasks=t.raw.tasks("complaints", "app_logs"),
    )
    secs = F.unix_seconds(F.col("fecha_apertura")) - F.unix_seconds(F.col("fault_time"))
    return complaints.join(found, "id_reclamo", "left").select(
        "id_reclamo", "id_log", "fault_time", half_up_quotient_rowwise(secs, F.lit(3600), 2).alias("hours_before"), "tipo_falla",
    )


FAULT_REPORT_BEFORE_COMPLAINT_SQL = f"""{_Q},
c AS (SELECT DISTINCT id_reclamo, id_cliente, fecha_apertura FROM clean_complaints WHERE id_reclamo IS NOT NULL),
f AS (SELECT id_cliente, timestamp AS fault_time, id_log,
        {_sql_field('detalle_json', 'tipo_falla', ('VARCHAR',), 'VARCHAR')} AS tipo_falla
      FROM clean_app_logs WHERE evento = 'reporte_falla'),
m AS (SELECT c.id_reclamo, c.fecha_apertura, f.fault_time, f.id_log, f.tipo_falla,
        row_number() OVER (PARTITION BY c.id_reclamo ORDER BY f.fault_time DESC, f.id_log DESC, f.tipo_falla DESC NULLS LAST) AS rn
      FROM c JOIN f ON f.id_cliente = c.id_cliente AND f.fault_time <= c.fecha_apertura
        AND f.fault_time >= c.fecha_apertura - INTERVAL 172800 SECOND)
SELECT c.id_reclamo, m.id_log, m.fault_time,
  {sql_half_up_quotient('date_diff(' + "'second'" + ', m.fault_time, c.fecha_apertura)', '3600', 2)} AS hours_before, m.tipo_falla
FROM c LEFT JOIN m ON c.id_reclamo = m.id_reclamo AND m.rn = 1
"""


def fault_signal_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network fault reports per customer region and area: counts, signal strength and fault types."""
    t = CleanTables(spark, data_dir)
    faults = app_payload_fields_df(t.app_logs).where(
        (F.col("evento") == "reporte_falla") & F.col("intensidad_senal").isNotNull()
    )
    # Counted per customer before the join, so a customer with any share of all reports is one row in it.
    signal, kind = F.col("intensidad_senal"), F.col("tipo_falla")
    faults = faults.groupBy("id_cliente").agg(
        rows().alias("reports"), F.sum(scaled_units(signal, 0)).alias("signal"), F.min(signal).alias("weakest"), F.count_if(signal <= -100).alias("weak"),
        F.count_if(kind == "sin_señal").alias("sin_senal"), F.count_if(kind == "lentitud").alias("lentitud"),
        F.count_if(kind == "caída_llamada").alias("caida_llamada"),
    )
    joined = faults.join(t.customers.select("id_cliente", "region", "departamento"), "id_cliente", "inner")
    areas = t.raw.service_areas
    joined = canonicalize(joined, "region", areas, "region")
    joined = canonicalize(joined, "departamento", areas, "departamento")
    return joined.groupBy("region", "departamento").agg(
        F.sum("reports").alias("reports"),
        half_up_mean_of(F.sum("signal"), F.sum("reports"), 0, 2).alias("mean_signal_dbm"),
        F.min("weakest").alias("min_signal_dbm"),
        half_up_ratio_pct(F.sum("weak"), F.sum("reports")).alias("weak_pct"),
        F.sum("sin_senal").alias("sin_senal"), F.sum("lentitud").alias("lentitud"), F.sum("caida_llamada").alias("caida_llamada"),
    )


FAULT_SIGNAL_BY_AREA_SQL = f"""{_Q}, {sql_ref_map('rm', 'region')}, {sql_ref_map('dm', 'departamento')},
f AS (SELECT id_cliente,
        {_sql_field('detalle_json', 'intensidad_señal', ('BIGINT', 'UBIGINT'), 'BIGINT')} AS s,
        {_sql_field('detalle_json', 'tipo_falla', ('VARCHAR',), 'VARCHAR')} AS tipo_falla
      FROM clean_app_logs WHERE evento = 'reporte_falla'),
j AS (SELECT {sql_ref_value('c.region', 'rm')} AS region, {sql_ref_value('c.departamento', 'dm')} AS departamento, f.s, f.tipo_falla
      FROM f JOIN clean_customers c ON f.id_cliente = c.id_cliente
      LEFT JOIN rm ON lower(trim(c.region, ' ')) = rm.k LEFT JOIN dm ON lower(trim(c.departamento, ' ')) = dm.k
      WHERE f.s IS NOT NULL)
SELECT region, departamento, count(*) AS reports, {sql_half_up_mean('s', 0, 2)} AS mean_signal_dbm,
  min(s) AS min_signal_dbm, {_sql_pct('count_if(s <= -100)', 'count(*)')} AS weak_pct,
  count_if(tipo_falla = 'sin_señal') AS sin_senal, count_if(tipo_falla = 'lentitud') AS lentitud,
  count_if(tipo_falla = 'caída_llamada') AS caida_llamada
FROM j GROUP BY ALL
"""


def bill_payments_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-app bill payments per customer plan and month: payments, payers, total and mean amount."""
    t = CleanTables(spark, data_dir)
    pays = app_payload_fields_df(t.app_logs).where(
        (F.col("evento") == "pago_factura") & F.col("monto_pagado_pen").isNotNull()
    )
    units = scaled_units("monto_pagado_pen", ANY_SCALE)
    per_payer = pays.groupBy("id_cliente", utc_month("timestamp").alias("month")).agg(
        rows().alias("_n"), F.sum(units).alias("_units"), F.count(units).alias("_summed")
    )
    per_payer = per_payer.join(t.customers.select("id_cliente", "tipo_plan"), "id_cliente")
    return per_payer.groupBy("tipo_plan", "month").agg(
        F.sum("_n").cast("bigint").alias("payments"),
        F.count(F.lit(1)).alias("payers"),
        half_up_mean_of(F.sum("_units"), F.lit(1), ANY_SCALE, 2).alias("total_pen"),
        half_up_mean_of(F.sum("_units"), F.sum("_summed"), ANY_SCALE, 2).alias("mean_pen"),
    )


BILL_PAYMENTS_BY_PLAN_SQL = f"""{_Q},
p AS (SELECT id_cliente, timestamp,
        {_sql_field('detalle_json', 'monto_pagado_pen', ('BIGINT', 'UBIGINT', 'DOUBLE'), 'DOUBLE')} AS m
      FROM clean_app_logs WHERE evento = 'pago_factura')
SELECT c.tipo_plan, strftime(p.timestamp, '%Y-%m') AS month, count(*) AS payments, count(DISTINCT p.id_cliente) AS payers,
  {sql_half_up_quotient(sql_units('m', ANY_SCALE), str(10**ANY_SCALE), 2)} AS total_pen, {sql_half_up_mean('m', ANY_SCALE, 2)} AS mean_pen
FROM p JOIN clean_customers c ON p.id_cliente = c.id_cliente WHERE m IS NOT NULL GROUP BY ALL
"""


def app_version(c: str) -> F.Column:
    """version_app trimmed of spaces with one leading v or V removed."""
    return F.regexp_replace(trim_spaces(c), "^[vV]", "")


def app_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly events and distinct users per app version, and each version's share of the month."""
    logs = CleanTables(spark, data_dir).app_logs_without_payload.select(
        utc_month("timestamp").alias("month"), app_version("version_app").alias("version"), "id_cliente"
    )
    per_user = logs.groupBy("month", "version", "id_cliente").agg(rows().alias("_n"))
    grouped = per_user.groupBy("month", "version").agg(
        F.sum("_n").cast("bigint").alias("events"), F.count("id_cliente").alias("users")
    )
    return grouped.withColumn("share_pct", pct_of_total("events", 2, ["month"]))


APP_VERSION_ADOPTION_SQL = f"""{_Q},
g AS (SELECT strftime(timestamp, '%Y-%m') AS month, regexp_replace(trim(version_app, ' '), '^[vV]', '') AS version,
        count(*) AS events, count(DISTINCT id_cliente) AS users FROM clean_app_logs GROUP BY ALL)
SELECT month, version, events, users, {_sql_pct('events', 'sum(events) OVER (PARTITION BY month)')} AS share_pct FROM g
"""


def top_active_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the most app events and their share of all app activity."""
    logs = CleanTables(spark, data_dir).app_logs_without_payload
    counts = logs.groupBy("id_cliente").agg(rows().alias("events"))
    total = counts.select(F.sum("events")).scalar()
    top = top_k(counts, "events", ["id_cliente"], k)
    return top.select("id_cliente", "events", half_up_ratio_pct(F.col("events"), total).alias("share_pct"), "rank")


TOP_ACTIVE_CUSTOMERS_SQL = f"""{_Q},
g AS (SELECT id_cliente, count(*) AS events FROM clean_app_logs GROUP BY id_cliente),
r AS (SELECT id_cliente, events, {_sql_pct('events', '(SELECT count(*) FROM clean_app_logs)')} AS share_pct,
        row_number() OVER (ORDER BY events DESC, id_cliente ASC NULLS FIRST)::INTEGER AS rank FROM g)
SELECT * FROM r WHERE rank <= 10
"""


def payload_to_text_df(app_logs: DataFrame) -> DataFrame:
    v = parse_payload("detalle_json")
    obj = is_object_variant(v)
    return app_logs.select("id_log", F.when(obj, F.col("detalle_json")).otherwise(F.lit("{}")).alias("payload"),
                           obj.alias("is_object"))


def payload_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw app-log payload: its JSON text when it is an object, else ``{}``."""
    return payload_to_text_df(load_raw(spark, data_dir).app_logs)


PAYLOAD_TO_TEXT_SQL = f"""
SELECT id_log, CASE WHEN {_sql_obj('detalle_json')} THEN detalle_json ELSE '{{}}' END AS payload,
  {_sql_obj('detalle_json')} AS is_object
FROM app_log_events
"""


def fault_to_complaint_rate(spark: SparkSession, data_dir: str, window_days: int = 7) -> DataFrame:
    """Per fault type: in-app fault reports, and how many were followed by a complaint within 7 days.

    Shows how often a network problem seen in the app turns into a formal
    complaint. The follow-up complaint must be opened strictly after the report
    and at most ``window_days`` days later, by exactly the same customer id.
    """
    t = CleanTables(spark, data_dir)
    faults = app_payload_fields_df(t.app_logs).where(F.col("evento") == "reporte_falla").select(
        "id_log", "id_cliente", "timestamp", "tipo_falla"
    )
    complaints = t.complaints_with("id_cliente", "fecha_apertura", once=True)
    followed = count_following(
        faults, ["id_log"], complaints, "id_cliente", "timestamp", "fecha_apertura", window_days * 86400,
        tasks=t.raw.tasks("complaints", "app_logs"),
    )
    df = faults.join(followed, "id_log", "left")
    hit = F.count_if(F.coalesce(F.col("events_in_range"), F.lit(0)) > 0)
    return df.groupBy("tipo_falla").agg(
        rows().alias("reports"), hit.alias("followed_by_complaint"), half_up_ratio_pct(hit, rows()).alias("conversion_pct")
    )


FAULT_TO_COMPLAINT_RATE_SQL = f"""{_Q},
f AS (SELECT id_log, id_cliente, timestamp, {_sql_field('detalle_json', 'tipo_falla', ('VARCHAR',), 'VARCHAR')} AS tipo_falla
      FROM clean_app_logs WHERE evento = 'reporte_falla'),
c AS (SELECT DISTINCT id_reclamo, id_cliente, fecha_apertura FROM clean_complaints WHERE id_reclamo IS NOT NULL),
m AS (SELECT f.*, EXISTS (SELECT 1 FROM c WHERE c.id_cliente = f.id_cliente AND c.fecha_apertura > f.timestamp
        AND c.fecha_apertura <= f.timestamp + INTERVAL 604800 SECOND) AS hit FROM f)
SELECT tipo_falla, count(*) AS reports, count_if(hit) AS followed_by_complaint,
  {_sql_pct('count_if(hit)', 'count(*)')} AS conversion_pct
FROM m GROUP BY tipo_falla
"""


def agent_repeat_call_rate(spark: SparkSession, data_dir: str, window_hours: int = 48) -> DataFrame:
    """Per agent: calls followed by another call from the same customer within 48 hours.

    A first-contact measure for the call centre: a customer who calls again soon
    was likely not helped the first time. Calls need an agent, a customer and a
    call time; the repeat call must come strictly later and at most
    ``window_hours`` later, with exactly the same customer id.
    """
    t = CleanTables(spark, data_dir)
    calls = t.calls.where(
        F.col("agente").isNotNull() & F.col("id_cliente").isNotNull() & F.col("fecha_llamada").isNotNull()
    ).select("id_atencion", "agente", "id_cliente", "fecha_llamada")
    later = t.calls.select("id_cliente", F.col("fecha_llamada").alias("later"))
    followed = count_following(
        calls, ["id_atencion"], later, "id_cliente", "fecha_llamada", "later", window_hours * 3600, tasks=t.raw.tasks("calls")
    )
    hit = F.count_if(F.coalesce(F.col("events_in_range"), F.lit(0)) > 0)
    return calls.join(followed, "id_atencion", "left").groupBy("agente").agg(
        rows().alias("calls"), hit.alias("repeated_within_48h"), half_up_ratio_pct(hit, rows()).alias("repeat_pct")
    )


AGENT_REPEAT_CALL_RATE_SQL = f"""{_Q},
c AS (SELECT id_atencion, agente, id_cliente, fecha_llamada FROM clean_calls
      WHERE agente IS NOT NULL AND id_cliente IS NOT NULL AND fecha_llamada IS NOT NULL),
m AS (SELECT c.*, EXISTS (SELECT 1 FROM clean_calls k WHERE k.id_cliente = c.id_cliente AND k.fecha_llamada > c.fecha_llamada
        AND k.fecha_llamada <= c.fecha_llamada + INTERVAL 172800 SECOND) AS hit FROM c)
SELECT agente, count(*) AS calls, count_if(hit) AS repeated_within_48h,
  {_sql_pct('count_if(hit)', 'count(*)')} AS repeat_pct
FROM m GROUP BY agente
"""


def channel_switching(spark: SparkSession, data_dir: str, window_days: int = 7) -> DataFrame:
    """Per complaint channel: complaints followed within 7 days by a contact through another channel.

    Follow-up channels are the call centre (clean calls) and the app (clean app
    events). A complaint counts when the same customer id calls, or uses the
    app, strictly after opening and at most ``window_days`` later; pairs where
    the follow-up channel is the complaint's own channel are left out.
    """
    t = CleanTables(spark, data_dir)
    complaints = t.complaints_with("id_reclamo", "id_cliente", "fecha_apertura", "canal_ingreso", once=True).where(F.col("id_cliente") != "")
    tasks = t.raw.tasks("complaints", "calls", "app_logs")
    sources = {
        "call_center": t.calls.select("id_cliente", F.col("fecha_llamada").alias("t")),
        "app_movil": t.app_logs_without_payload.select("id_cliente", F.col("timestamp").alias("t")),
    }
    frames = []
    for channel, events in sources.items():
        points = complaints.where(F.col("canal_ingreso") != channel)
        found = count_following(points, ["id_reclamo"], events, "id_cliente", "fecha_apertura", "t", window_days * 86400, tasks=tasks)
        frames.append(points.join(found, "id_reclamo", "left").select(
            "canal_ingreso", F.lit(channel).alias("followup_channel"),
            (F.coalesce(F.col("events_in_range"), F.lit(0)) > 0).alias("hit"),
        ))
    hit = F.count_if(F.col("hit"))
    return frames[0].unionByName(frames[1]).groupBy("canal_ingreso", "followup_channel").agg(
        rows().alias("complaints"), hit.alias("followed"), half_up_ratio_pct(hit, rows()).alias("followed_pct")
    )


CHANNEL_SWITCHING_SQL = f"""{_Q},
c AS (SELECT DISTINCT id_reclamo, id_cliente, fecha_apertura, canal_ingreso FROM clean_complaints
      WHERE id_reclamo IS NOT NULL AND id_cliente <> ''),
e AS (SELECT 'call_center' AS ch, id_cliente, fecha_llamada AS t FROM clean_calls WHERE fecha_llamada IS NOT NULL
      UNION ALL SELECT 'app_movil', id_cliente, timestamp FROM clean_app_logs),
p AS (SELECT c.*, ch.ch AS followup_channel FROM c, (VALUES ('call_center'), ('app_movil')) ch(ch)
      WHERE c.canal_ingreso <> ch.ch),
m AS (SELECT p.*, EXISTS (SELECT 1 FROM e WHERE e.ch = p.followup_channel AND e.id_cliente = p.id_cliente
        AND e.t > p.fecha_apertura AND e.t <= p.fecha_apertura + INTERVAL 604800 SECOND) AS hit FROM p)
SELECT canal_ingreso, followup_channel, count(*) AS complaints, count_if(hit) AS followed,
  {_sql_pct('count_if(hit)', 'count(*)')} AS followed_pct
FROM m GROUP BY ALL
"""
