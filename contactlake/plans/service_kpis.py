"""Service KPIs and complaint reports over the clean complaints.

Every report reads the raw tables of ``data_dir`` and derives the clean
tables lazily, so Catalyst prunes each report down to the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactlake.functions.numeric import (
    ANY_SCALE,
    half_up_mean,
    half_up_quotient,
    half_up_ratio_pct,
    sql_half_up_mean,
    sql_half_up_quotient,
)
from contactlake.functions.timeparse import utc_date, utc_month
from contactlake.functions.text import trim_spaces
from contactlake.operators.aggregates import (
    KPI_COLUMNS,
    nearest_rank_percentiles,
    pct_of_total,
    rows,
    service_kpi_columns,
    share_of_total,
    top_k,
)
from contactlake.operators.lookup import canonicalize, reference_spelling_map
from contactlake.plans.cleaning import CLEAN_TABLES_CTE, CleanTables
from contactlake.session import read_table

_Q = CLEAN_TABLES_CTE


def _sql_pct(hits: str, total: str, digits: int = 2) -> str:
    return sql_half_up_quotient(f"({hits}) * 100", total, digits)


# --------------------------------------------------------------------------- KPIs

def kpi_summary_df(clean_complaints: DataFrame) -> DataFrame:
    """One row: complaints, mean resolution hours, first-contact %, mean satisfaction (0 when empty)."""
    n = rows()
    return clean_complaints.agg(
        n.alias("complaints"),
        F.coalesce(half_up_mean("duracion_horas", 2, 2), F.lit(0.0)).alias("ttr_hours"),
        F.coalesce(half_up_ratio_pct(F.count_if(F.col("resuelto_primer_contacto")), n), F.lit(0.0)).alias("fcr_pct"),
        F.coalesce(half_up_mean("csat_score", ANY_SCALE, 2), F.lit(0.0)).alias("csat_avg"),
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service KPIs: time to resolution, first-contact resolution rate and satisfaction."""
    return kpi_summary_df(CleanTables(spark, data_dir).complaints_with(*KPI_COLUMNS[:3]))


KPI_SUMMARY_SQL = f"""{_Q}
SELECT count(*) AS complaints,
  coalesce({sql_half_up_mean('duracion_horas', 2, 2)}, 0.0) AS ttr_hours,
  coalesce({_sql_pct('count_if(resuelto_primer_contacto)', 'count(*)')}, 0.0) AS fcr_pct,
  coalesce({sql_half_up_mean('csat_score', ANY_SCALE, 2)}, 0.0) AS csat_avg
FROM clean_complaints
"""


def top_channels_df(clean_complaints: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest intake channels with their count and share (1 decimal) of all complaints."""
    grouped = clean_complaints.groupBy("canal_ingreso").agg(rows().alias("complaints"))
    grouped = grouped.withColumn("pct", half_up_ratio_pct(F.col("complaints"), grouped.select(F.sum("complaints")).scalar(), 1))
    return top_k(grouped, "complaints", ["canal_ingreso"], k).select("canal_ingreso", "complaints", "pct", "rank")


def top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three intake channels with the most clean complaints."""
    return top_channels_df(CleanTables(spark, data_dir).complaints_with("canal_ingreso"))


TOP_CHANNELS_SQL = f"""{_Q},
g AS (SELECT canal_ingreso, count(*) AS complaints FROM clean_complaints GROUP BY canal_ingreso),
r AS (SELECT canal_ingreso, complaints, {_sql_pct('complaints', 'sum(complaints) OVER ()', 1)} AS pct,
        row_number() OVER (ORDER BY complaints DESC, canal_ingreso ASC NULLS FIRST)::INTEGER AS rank FROM g)
SELECT canal_ingreso, complaints, pct, rank FROM r WHERE rank <= 3
"""


def monthly_service_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume, resolution time, first-contact rate, satisfaction and reopen rate."""
    df = CleanTables(spark, data_dir).complaints_with("fecha_apertura", *KPI_COLUMNS).withColumn("month", utc_month("fecha_apertura"))
    return df.groupBy("month").agg(*service_kpi_columns())


def _sql_kpis() -> str:
    return (
        f"count(*) AS complaints, {sql_half_up_mean('duracion_horas', 2, 2)} AS ttr_hours, "
        f"{_sql_pct('count_if(resuelto_primer_contacto)', 'count(*)')} AS fcr_pct, "
        f"{sql_half_up_mean('csat_score', ANY_SCALE, 2)} AS csat_avg, "
        f"{_sql_pct('count_if(reabierto_7dias)', 'count(reabierto_7dias)')} AS reopen_pct"
    )


MONTHLY_SERVICE_KPIS_SQL = f"""{_Q}
SELECT strftime(fecha_apertura, '%Y-%m') AS month, {_sql_kpis()}
FROM clean_complaints GROUP BY 1
"""


def channel_service_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake channels compared on resolution time, first contact, satisfaction and reopening."""
    return CleanTables(spark, data_dir).complaints_with("canal_ingreso", *KPI_COLUMNS).groupBy("canal_ingreso").agg(*service_kpi_columns())


CHANNEL_SERVICE_KPIS_SQL = f"""{_Q}
SELECT canal_ingreso, {_sql_kpis()} FROM clean_complaints GROUP BY 1
"""


def channel_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each intake channel within each region, regions spelled as in the area reference."""
    t = CleanTables(spark, data_dir)
    df = canonicalize(t.complaints_with("region", "canal_ingreso"), "region", t.raw.service_areas, "region")
    grouped = df.groupBy("region", "canal_ingreso").agg(rows().alias("complaints"))
    return grouped.withColumn("share_pct", pct_of_total("complaints", 1, ["region"]))


def sql_ref_map(name: str, ref_col: str) -> str:
    """A CTE mapping lower-cased, space-trimmed reference spellings to the smallest spelling."""
    return f"{name} AS (SELECT lower(trim({ref_col}, ' ')) AS k, min({ref_col}) AS v FROM service_areas GROUP BY 1)"


def sql_ref_value(col: str, alias: str) -> str:
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE coalesce({alias}.v, trim({col}, ' ')) END"


CHANNEL_MIX_BY_REGION_SQL = f"""{_Q}, {sql_ref_map('rm', 'region')},
g AS (SELECT {sql_ref_value('c.region', 'rm')} AS region, canal_ingreso, count(*) AS complaints
      FROM clean_complaints c LEFT JOIN rm ON lower(trim(c.region, ' ')) = rm.k GROUP BY ALL)
SELECT region, canal_ingreso, complaints,
  {_sql_pct('complaints', 'sum(complaints) OVER (PARTITION BY region)', 1)} AS share_pct
FROM g
"""


def resolution_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank p50, p90 and p99 of resolution hours per complaint type."""
    df = CleanTables(spark, data_dir).complaints_with("tipo_reclamo", "duracion_horas")
    stats = df.groupBy("tipo_reclamo").agg(
        rows().alias("complaints"),
        half_up_mean("duracion_horas", 2, 2).alias("mean_hours"),
        F.max("duracion_horas").alias("max_hours"),
    )
    pcts = nearest_rank_percentiles(
        df, ["tipo_reclamo"], "duracion_horas", {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    )
    return stats.join(pcts, "tipo_reclamo", "left").select(
        "tipo_reclamo", "complaints", "p50_hours", "p90_hours", "p99_hours", "mean_hours", "max_hours"
    )


def _sql_nearest_rank(p_num: int, p_den: int) -> str:
    return f"min(CASE WHEN _cum * {p_den} >= _tot * {p_num} THEN duracion_horas END)"


RESOLUTION_TIME_PERCENTILES_SQL = f"""{_Q},
c AS (SELECT tipo_reclamo, duracion_horas, count(*) AS _n FROM clean_complaints GROUP BY ALL),
r AS (SELECT *, sum(_n) OVER (PARTITION BY tipo_reclamo ORDER BY duracion_horas ROWS UNBOUNDED PRECEDING) AS _cum,
        sum(_n) OVER (PARTITION BY tipo_reclamo) AS _tot FROM c),
p AS (SELECT tipo_reclamo, {_sql_nearest_rank(1, 2)} AS p50_hours, {_sql_nearest_rank(9, 10)} AS p90_hours,
        {_sql_nearest_rank(99, 100)} AS p99_hours FROM r GROUP BY tipo_reclamo),
s AS (SELECT tipo_reclamo, count(*) AS complaints, {sql_half_up_mean('duracion_horas', 2, 2)} AS mean_hours,
        max(duracion_horas) AS max_hours FROM clean_complaints GROUP BY tipo_reclamo)
SELECT s.tipo_reclamo, complaints, p50_hours, p90_hours, p99_hours, mean_hours, max_hours
FROM s LEFT JOIN p ON s.tipo_reclamo IS NOT DISTINCT FROM p.tipo_reclamo
"""


def reopen_by_type_and_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reopen-within-7-days rate per complaint type and escalation count."""
    df = CleanTables(spark, data_dir).complaints_with("tipo_reclamo", "num_reescalamientos", "reabierto_7dias")
    return df.groupBy("tipo_reclamo", "num_reescalamientos").agg(
        rows().alias("complaints"),
        F.count("reabierto_7dias").alias("labelled"),
        F.count_if(F.col("reabierto_7dias")).alias("reopened"),
        half_up_ratio_pct(F.count_if(F.col("reabierto_7dias")), F.count("reabierto_7dias")).alias("reopen_pct"),
    )


REOPEN_BY_TYPE_AND_ESCALATION_SQL = f"""{_Q}
SELECT tipo_reclamo, num_reescalamientos, count(*) AS complaints, count(reabierto_7dias) AS labelled,
  count_if(reabierto_7dias) AS reopened, {_sql_pct('count_if(reabierto_7dias)', 'count(reabierto_7dias)')} AS reopen_pct
FROM clean_complaints GROUP BY ALL
"""


def day_spine(bounds: DataFrame, first_col: str, last_col: str) -> DataFrame:
    """One row per day from ``first_col`` to ``last_col`` of a one-row DataFrame, as column ``day``."""
    return bounds.select(F.explode(F.sequence(F.col(first_col), F.col(last_col))).alias("day"))


def complaint_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: complaints opened, closed, and still open at the end of the day.

    Still-open counts are running sums over the day spine: closing never
    precedes opening in clean data, so open_at_end = opened so far - closed so far.
    """
    df = CleanTables(spark, data_dir).complaints_with("fecha_apertura", "fecha_cierre").select(
        utc_date("fecha_apertura").alias("open_day"), utc_date("fecha_cierre").alias("close_day")
    )
    opened = df.groupBy(F.col("open_day").alias("day")).agg(rows().alias("opened"))
    closed = df.groupBy(F.col("close_day").alias("day")).agg(rows().alias("closed"))
    spine = day_spine(df.agg(F.min("open_day").alias("a"), F.max("open_day").alias("b")), "a", "b")
    daily = (
        spine.join(opened, "day", "left").join(closed, "day", "left")
        .select("day", F.coalesce("opened", F.lit(0)).alias("opened"), F.coalesce("closed", F.lit(0)).alias("closed"))
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("open_at_end", F.sum("opened").over(running) - F.sum("closed").over(running))


COMPLAINT_BACKLOG_DAILY_SQL = f"""{_Q},
d AS (SELECT fecha_apertura::DATE AS open_day, fecha_cierre::DATE AS close_day, fecha_apertura, fecha_cierre FROM clean_complaints),
spine AS (SELECT unnest(generate_series(min(open_day), max(open_day), INTERVAL 1 DAY))::DATE AS day FROM d)
SELECT spine.day,
  (SELECT count(*) FROM d WHERE open_day = spine.day) AS opened,
  (SELECT count(*) FROM d WHERE close_day = spine.day) AS closed,
  (SELECT count(*) FROM d WHERE fecha_apertura < spine.day + INTERVAL 1 DAY AND fecha_cierre >= spine.day + INTERVAL 1 DAY) AS open_at_end
FROM spine
"""


def complaints_per_thousand_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per thousand customers in each reference region."""
    t = CleanTables(spark, data_dir)
    regions = reference_spelling_map(t.raw.service_areas, "region")
    key = F.lower(trim_spaces("region"))
    customers = t.customers.groupBy(key.alias("_ref_key")).agg(rows().alias("customers"))
    complaints = (
        t.complaints_with("id_reclamo", "region").where(F.col("id_reclamo").isNotNull())
        .select(key.alias("_ref_key"), "id_reclamo").distinct()
        .groupBy("_ref_key").agg(rows().alias("complaints"))
    )
    out = regions.join(customers, "_ref_key", "left").join(complaints, "_ref_key", "left")
    cust = F.coalesce("customers", F.lit(0))
    comp = F.coalesce("complaints", F.lit(0))
    return out.select(
        F.col("_ref_value").alias("region"), cust.alias("customers"), comp.alias("complaints"),
        half_up_quotient(comp * 1000, cust, 2).alias("per_thousand"),
    )


COMPLAINTS_PER_THOUSAND_CUSTOMERS_SQL = f"""{_Q},
reg AS (SELECT lower(trim(region, ' ')) AS k, min(region) AS region FROM service_areas GROUP BY 1),
cu AS (SELECT lower(trim(region, ' ')) AS k, count(*) AS customers FROM clean_customers GROUP BY 1),
co AS (SELECT lower(trim(region, ' ')) AS k, count(DISTINCT id_reclamo) AS complaints FROM clean_complaints GROUP BY 1)
SELECT reg.region, coalesce(customers, 0) AS customers, coalesce(complaints, 0) AS complaints,
  {sql_half_up_quotient('coalesce(complaints, 0) * 1000', 'coalesce(customers, 0)', 2)} AS per_thousand
FROM reg LEFT JOIN cu ON reg.k = cu.k LEFT JOIN co ON reg.k = co.k
"""


def signup_cohort(c) -> F.Column:
    """yyyy-MM of a sign-up date written yyyy-MM-dd or dd/MM/yyyy; null for anything else."""
    col = F.col(c)
    iso = F.regexp_extract(col, r"^(\d{4})-(\d{2})-(\d{2})$", 0) != ""
    dmy = F.regexp_extract(col, r"^(\d{2})/(\d{2})/(\d{4})$", 0) != ""
    y = F.when(iso, F.substring(col, 1, 4)).when(dmy, F.substring(col, 7, 4))
    m = F.when(iso, F.substring(col, 6, 2)).when(dmy, F.substring(col, 4, 2))
    d = F.when(iso, F.substring(col, 9, 2)).when(dmy, F.substring(col, 1, 2))
    valid = F.try_make_timestamp(y.cast("int"), m.cast("int"), d.cast("int"), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return F.when(valid.isNotNull(), F.concat_ws("-", y, m))


def customer_signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint behaviour of customers grouped by sign-up month."""
    t = CleanTables(spark, data_dir)
    per_customer = (
        t.complaints_with("id_cliente", "id_reclamo").distinct()
        .groupBy("id_cliente").agg(F.count("id_reclamo").alias("_ids"), rows().alias("_rows"))
    )
    df = t.customers.select("id_cliente", signup_cohort("fecha_alta").alias("cohort")).join(
        per_customer, "id_cliente", "left"
    )
    out = df.groupBy("cohort").agg(
        rows().alias("customers"),
        F.count("_rows").alias("with_complaint"),
        F.coalesce(F.sum("_ids"), F.lit(0)).alias("complaints"),
    )
    return out.withColumn("complaints_per_customer", half_up_quotient(F.col("complaints"), F.col("customers"), 4))


def _sql_cohort(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL "
        f"THEN substr({c}, 1, 7) "
        f"WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') AND try_strptime({c}, '%d/%m/%Y') IS NOT NULL "
        f"THEN substr({c}, 7, 4) || '-' || substr({c}, 4, 2) END"
    )


CUSTOMER_SIGNUP_COHORTS_SQL = f"""{_Q},
pc AS (SELECT id_cliente, count(DISTINCT id_reclamo) AS ids FROM clean_complaints GROUP BY id_cliente),
g AS (SELECT {_sql_cohort('c.fecha_alta')} AS cohort, count(*) AS customers, count(pc.id_cliente) AS with_complaint,
        coalesce(sum(pc.ids), 0) AS complaints
      FROM clean_customers c LEFT JOIN pc ON c.id_cliente = pc.id_cliente GROUP BY 1)
SELECT cohort, customers, with_complaint, complaints,
  {sql_half_up_quotient('complaints', 'customers', 4)} AS complaints_per_customer FROM g
"""

CATEGORICAL_COLUMNS = ["tipo_reclamo", "canal_ingreso", "estado", "region", "departamento"]


def _long_format(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns).unpivot([], columns, "column_name", "value")


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per value of each categorical column, with each value's share."""
    long = _long_format(CleanTables(spark, data_dir).complaints_with(*CATEGORICAL_COLUMNS), CATEGORICAL_COLUMNS)
    grouped = long.groupBy("column_name", "value").agg(rows().alias("rows"))
    return grouped.withColumn("share", share_of_total("rows", ["column_name"]))


VALUE_FREQUENCIES_SQL = f"""{_Q},
l AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS value FROM clean_complaints" for c in CATEGORICAL_COLUMNS)}),
g AS (SELECT column_name, value, count(*) AS rows FROM l GROUP BY ALL)
SELECT column_name, value, rows, rows / sum(rows) OVER (PARTITION BY column_name) AS share FROM g
"""

DOMAIN_COLUMNS = ["tipo_reclamo", "canal_ingreso", "estado"]


def column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct values observed in the categorical columns of clean complaints."""
    long = _long_format(CleanTables(spark, data_dir).complaints_with(*DOMAIN_COLUMNS), DOMAIN_COLUMNS)
    distinct = long.distinct()
    return distinct.groupBy("column_name").agg(
        F.sort_array(F.collect_list("value")).alias("observed"),
        F.max(F.col("value").isNull()).alias("has_null"),
        F.count("value").alias("n_values"),
    )


COLUMN_DOMAINS_SQL = f"""{_Q},
l AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS value FROM clean_complaints" for c in DOMAIN_COLUMNS)}),
d AS (SELECT DISTINCT column_name, value FROM l)
SELECT column_name, coalesce(list(value ORDER BY value) FILTER (WHERE value IS NOT NULL), []) AS observed,
  bool_or(value IS NULL) AS has_null, count(value) AS n_values
FROM d GROUP BY column_name
"""


REPEAT_WINDOW_DAYS = 30


def repeat_complaint_rate(spark: SparkSession, data_dir: str, window_days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Per opening month: complaints followed by another complaint of the same customer within 30 days.

    A standard service-quality indicator: a repeat complaint means the first one
    was not really solved. Each complaint id counts once; the follow-up must be
    opened strictly after it and at most ``window_days`` days later. The lookup
    uses the bucketed range count, so no customer's complaints are paired.
    """
    from contactlake.operators.temporal import count_following

    t = CleanTables(spark, data_dir)
    complaints = t.complaints_with("id_reclamo", "id_cliente", "fecha_apertura", once=True)
    followed = count_following(
        complaints, ["id_reclamo"], complaints.select("id_cliente", F.col("fecha_apertura").alias("later")),
        "id_cliente", "fecha_apertura", "later", window_days * 86400, tasks=t.raw.tasks("complaints"),
    )
    df = complaints.join(followed, "id_reclamo", "left").withColumn("month", utc_month("fecha_apertura"))
    repeated = F.count_if(F.coalesce(F.col("events_in_range"), F.lit(0)) > 0)
    return df.groupBy("month").agg(
        rows().alias("complaints"),
        repeated.alias("repeated"),
        half_up_ratio_pct(repeated, rows()).alias("repeat_pct"),
    )


REPEAT_COMPLAINT_RATE_SQL = f"""{_Q},
c AS (SELECT DISTINCT id_reclamo, id_cliente, fecha_apertura FROM clean_complaints WHERE id_reclamo IS NOT NULL),
f AS (SELECT c.id_reclamo, c.fecha_apertura,
        EXISTS (SELECT 1 FROM c AS l WHERE l.id_cliente = c.id_cliente AND l.fecha_apertura > c.fecha_apertura
                AND l.fecha_apertura <= c.fecha_apertura + INTERVAL 2592000 SECOND) AS rep FROM c)
SELECT strftime(fecha_apertura, '%Y-%m') AS month, count(*) AS complaints, count_if(rep) AS repeated,
  {_sql_pct('count_if(rep)', 'count(*)')} AS repeat_pct
FROM f GROUP BY 1
"""


# Age bands of open complaints, as [lower, upper) in days; the last has no upper bound.
AGE_BANDS = (("<1d", 0, 1), ("1-7d", 1, 7), ("7-30d", 7, 30), (">30d", 30, None))


def complaint_backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints still open at each day's end, split by age band, for every day of the history.

    A complaint is open at the end of day D when it was opened before the next
    midnight M and closed at or after M; its age is M minus the opening time.
    Each complaint is open over one run of days per band, so it contributes at
    most four intervals, turned into +1/-1 events. One pass over the complaints
    sums these per band and day; running totals then hold until the next day
    with an event.
    """
    df = CleanTables(spark, data_dir).complaints_with("fecha_apertura", "fecha_cierre").select(
        F.unix_seconds("fecha_apertura").alias("o"), F.unix_seconds("fecha_cierre").alias("c")
    )
    day = F.lit(86400)
    first_m = F.floor(F.col("o") / day) + 1
    last_m = F.floor(F.col("c") / day)
    event = lambda band, d, delta: F.struct(F.lit(band).cast("string").alias("band"), d.alias("d"), F.lit(delta).alias("delta"))
    # The day of opening, without a band, says which days are reported.
    events = [event(None, first_m - 1, 0)]
    for band, lo, hi in AGE_BANDS:
        start = first_m if lo == 0 else F.greatest(first_m, F.ceil((F.col("o") + lo * 86400) / day))
        end = last_m if hi is None else F.least(last_m, F.ceil((F.col("o") + hi * 86400) / day) - 1)
        # midnights start..end (as day numbers + 1) belong to the band; day D = midnight - 1
        events += [F.when(start <= end, event(band, start - 1, 1)), F.when(start <= end, event(band, end, -1))]
    deltas = df.select(F.explode(F.array(*events)).alias("e")).where("e is not null").groupBy("e.band", "e.d").agg(F.sum("e.delta").alias("delta"))
    # From here on there are only a few rows for each day of the history.
    bands = F.array(*[F.lit(b) for b, _, _ in AGE_BANDS])
    each = F.explode(F.when(F.col("band").isNull(), bands).otherwise(F.array("band"))).alias("band")
    cells = deltas.select("d", "delta", F.col("band").isNull().alias("opening"), each).groupBy("band", "d").agg(
        F.sum("delta").alias("delta"), F.bool_or("opening").alias("opening")
    )
    by_day = Window.partitionBy("band").orderBy("d")
    last_day = F.max(F.when(F.col("opening"), F.col("d"))).over(Window.partitionBy("band"))
    out = cells.select(
        "band", "d", F.sum("delta").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("open_complaints"),
        F.lead("d").over(by_day).alias("next"), last_day.alias("last"),
    ).where(F.col("d") <= F.col("last"))
    held = F.explode(F.sequence("d", F.least(F.coalesce(F.col("next") - 1, F.col("last")), F.col("last")))).alias("d")
    return out.select("band", "open_complaints", held).select(
        F.date_from_unix_date(F.col("d").cast("int")).alias("day"), F.col("band").alias("age_band"), "open_complaints")


COMPLAINT_BACKLOG_AGING_SQL = f"""{_Q},
d AS (SELECT fecha_apertura AS o, fecha_cierre AS c FROM clean_complaints),
spine AS (SELECT unnest(generate_series(min(o)::DATE, max(o)::DATE, INTERVAL 1 DAY))::DATE AS day FROM d),
bands AS (SELECT band, lo::BIGINT AS lo, hi::BIGINT AS hi FROM (VALUES ('<1d', 0, 1), ('1-7d', 1, 7), ('7-30d', 7, 30), ('>30d', 30, 1000000)) v(band, lo, hi))
SELECT spine.day, bands.band AS age_band,
  (SELECT count(*) FROM d WHERE d.o < spine.day + INTERVAL 1 DAY AND d.c >= spine.day + INTERVAL 1 DAY
     AND date_diff('second', d.o, spine.day + INTERVAL 1 DAY) >= bands.lo * 86400
     AND date_diff('second', d.o, spine.day + INTERVAL 1 DAY) < bands.hi * 86400) AS open_complaints
FROM spine, bands
"""


# Resolution-time bands in hours, as [lower, upper); the last has no upper bound.
RESOLUTION_BANDS = (("<24h", 0, 24), ("24-72h", 24, 72), ("72-168h", 72, 168), ("168-720h", 168, 720), (">720h", 720, None))


def resolution_band(c: str):
    expr = None
    for name, lo, hi in RESOLUTION_BANDS:
        cond = F.col(c) >= lo if hi is None else (F.col(c) >= lo) & (F.col(c) < hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def csat_by_resolution_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean satisfaction per resolution-time band and escalation count: where slow handling costs satisfaction."""
    df = CleanTables(spark, data_dir).complaints_with("duracion_horas", "num_reescalamientos", "csat_score").select(
        resolution_band("duracion_horas").alias("resolution_band"), "num_reescalamientos", "csat_score"
    )
    return df.groupBy("resolution_band", "num_reescalamientos").agg(
        rows().alias("complaints"),
        F.count("csat_score").alias("scored"),
        half_up_mean("csat_score", ANY_SCALE, 2).alias("csat_avg"),
    )


CSAT_BY_RESOLUTION_BAND_SQL = f"""{_Q}
SELECT CASE WHEN duracion_horas < 24 THEN '<24h' WHEN duracion_horas < 72 THEN '24-72h'
            WHEN duracion_horas < 168 THEN '72-168h' WHEN duracion_horas < 720 THEN '168-720h' ELSE '>720h' END AS resolution_band,
  num_reescalamientos, count(*) AS complaints, count(csat_score) AS scored,
  {sql_half_up_mean('csat_score', ANY_SCALE, 2)} AS csat_avg
FROM clean_complaints GROUP BY ALL
"""


def sla_breach_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per opening month and type, the share of complaints resolved after the regulator's deadline.

    A complaint counts once; types without a deadline are left out.
    """
    own = ["id_reclamo", "tipo_reclamo", "fecha_apertura", "fecha_cierre"]
    deadlines = read_table(spark, data_dir, "complaint_deadlines").withColumnRenamed("canonical_type", "tipo_reclamo")
    taken = F.unix_micros("fecha_cierre") - F.unix_micros("fecha_apertura")
    late = taken > F.col("deadline_hours") * 3_600_000_000
    complaints = CleanTables(spark, data_dir).complaints_with(*own).distinct().join(deadlines, "tipo_reclamo")
    return complaints.groupBy(utc_month("fecha_apertura").alias("month"), "tipo_reclamo", "deadline_hours").agg(
        F.count(F.lit(1)).alias("complaints"), F.count_if(late).alias("breached"),
        half_up_ratio_pct(F.count_if(late), F.count(F.lit(1))).alias("breach_pct"),
    )


SLA_BREACH_BY_TYPE_SQL = f"""{_Q},
c AS (SELECT DISTINCT id_reclamo, tipo_reclamo, fecha_apertura, fecha_cierre FROM clean_complaints),
l AS (SELECT strftime(fecha_apertura, '%Y-%m') AS month, tipo_reclamo, deadline_hours,
        epoch(fecha_cierre) - epoch(fecha_apertura) > deadline_hours * 3600 AS late
      FROM c JOIN complaint_deadlines ON tipo_reclamo = canonical_type)
SELECT month, tipo_reclamo, deadline_hours, count(*) AS complaints, count_if(late) AS breached,
  {_sql_pct('count_if(late)', 'count(*)')} AS breach_pct
FROM l GROUP BY month, tipo_reclamo, deadline_hours
"""
