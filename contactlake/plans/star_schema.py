"""The clean tables as a star schema for dashboards: five dimensions around three fact tables.

Every dimension has a numeric key and one unknown member, key 0, to which facts refer whose value is
null or matches nothing. Dimensions are written first, and facts look their keys up in what was written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.functions.text import normalize_text
from contactlake.functions.timeparse import utc_date
from contactlake.plans.cleaning import CLEAN_TABLES_CTE, CleanTables, complaint_rows
from contactlake.session import work_dir
from contactlake.sources.files import write_parquet

UNKNOWN = 0


def with_keys(members: DataFrame, key: str) -> DataFrame:
    """Number the members from 1 (unique, with gaps) and add the unknown member, whose columns are null.

    Numbers depend on how Spark deals the rows, so the result must be written once and looked up there.
    """
    numbered = members.select((F.monotonically_increasing_id() + 1).alias(key), "*")
    unknown = members.sparkSession.range(1).select(F.lit(UNKNOWN).cast("long").alias(key), *[F.lit(None).cast(f.dataType).alias(f.name) for f in members.schema.fields])
    return numbered.unionByName(unknown)


def date_key(day) -> F.Column:
    """A day as the number yyyymmdd, the unknown member's key for null."""
    return F.coalesce(F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day), F.lit(UNKNOWN)).cast("long")


def date_dimension(first: DataFrame) -> DataFrame:
    """All days between the smallest and the largest ``day`` of a table, and the unknown member."""
    days = first.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = days.select(F.explode(F.sequence("first", "last")).alias("day")).select(date_key(F.col("day")).alias("date_key"), "day")
    unknown = first.sparkSession.range(1).select(F.lit(UNKNOWN).cast("long").alias("date_key"), F.lit(None).cast("date").alias("day"))
    return days.unionByName(unknown).select("*", F.year("day").alias("year"), F.month("day").alias("month"), F.weekday("day").alias("weekday"))


def look_up(facts: DataFrame, dimension: DataFrame, key: str, on: Sequence[str]) -> DataFrame:
    """Replace the columns ``on`` of the facts by the key of the member that equals them."""
    members = dimension.where(F.col(key) != UNKNOWN).select(key, *on)
    joined = facts.join(members, list(on), "left").withColumn(key, F.coalesce(key, F.lit(UNKNOWN)))
    return joined.drop(*on)


def dashboard_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight tables, replacing earlier ones, and report the rows of each."""
    t = CleanTables(spark, data_dir)
    complaints = complaint_rows(t.raw.complaints, t.raw.type_catalog)
    app_events = t.app_logs_without_payload
    report = []

    def write(name: str, table: DataFrame) -> DataFrame:
        path = work_dir(spark, data_dir, "star", name)
        rows = write_parquet(table, path)
        written = spark.read.parquet(path)
        unknown = written.where(F.col("customer_key") == UNKNOWN).count() if name.startswith("fact_") else None
        report.append((name, rows, unknown))
        return written

    areas = t.raw.service_areas.select("region", "departamento", normalize_text("region").alias("region_match"), normalize_text("departamento").alias("area_match"))
    customers = write("dim_customer", with_keys(t.customers.select("id_cliente", "nombre", "region", "departamento", "tipo_plan", "fecha_alta"), "customer_key"))
    areas = write("dim_area", with_keys(areas, "area_key"))
    types = write("dim_type", with_keys(complaints.select("tipo_reclamo").distinct(), "type_key"))
    channels = write("dim_channel", with_keys(complaints.select("canal_ingreso").distinct(), "channel_key"))

    fact = complaints.select(
        "id_reclamo", "id_cliente", "tipo_reclamo", "canal_ingreso", normalize_text("region").alias("region_match"),
        normalize_text("departamento").alias("area_match"), date_key(utc_date("fecha_apertura")).alias("date_key"), "estado",
        "num_reescalamientos", "duracion_horas", "resuelto_primer_contacto", "reabierto_7dias", "csat_score",
    )
    fact = look_up(look_up(fact, types, "type_key", ["tipo_reclamo"]), channels, "channel_key", ["canal_ingreso"])
    fact = look_up(fact, areas, "area_key", ["region_match", "area_match"])
    facts = [
        write("fact_complaint", look_up(fact, customers, "customer_key", ["id_cliente"])),
        write("fact_call", look_up(
            t.calls.select("id_atencion", "id_cliente", date_key(utc_date("fecha_llamada")).alias("date_key"), "agente", "resultado",
                           "tiempo_espera_seg", "tiempo_atencion_seg", "tiempo_total_min"), customers, "customer_key", ["id_cliente"])),
        write("fact_app_event", look_up(
            app_events.select("id_log", "id_cliente", date_key(utc_date("timestamp")).alias("date_key"), "evento", "version_app", "sistema_operativo"),
            customers, "customer_key", ["id_cliente"])),
    ]
    used = facts[0].select("date_key").unionByName(facts[1].select("date_key")).unionByName(facts[2].select("date_key"))
    used = used.where(F.col("date_key") != UNKNOWN)
    number = F.col("date_key").cast("int")
    write("dim_date", date_dimension(used.select(F.make_date((number / 10_000).cast("int"), (number / 100).cast("int") % 100, number % 100).alias("day"))))
    return spark.createDataFrame(report, "table_name string, rows long, unknown_customers long")


DASHBOARD_STAR_SCHEMA_SQL = f"""{CLEAN_TABLES_CTE},
cases AS (SELECT DISTINCT id_reclamo, id_cliente, fecha_apertura FROM clean_complaints),
facts AS (SELECT 'fact_complaint' AS table_name, id_cliente, fecha_apertura AS t FROM cases
  UNION ALL SELECT 'fact_call', id_cliente, fecha_llamada FROM clean_calls UNION ALL SELECT 'fact_app_event', id_cliente, timestamp FROM clean_app_logs)
SELECT 'dim_customer' AS table_name, count(*) + 1 AS rows, NULL::BIGINT AS unknown_customers FROM clean_customers
UNION ALL SELECT 'dim_area', count(*) + 1, NULL FROM service_areas
UNION ALL SELECT 'dim_type', count(DISTINCT tipo_reclamo) + 1, NULL FROM clean_complaints
UNION ALL SELECT 'dim_channel', count(DISTINCT canal_ingreso) + 1, NULL FROM clean_complaints
UNION ALL SELECT 'dim_date', coalesce(max(t)::DATE - min(t)::DATE + 1, 0) + 1, NULL FROM facts
UNION ALL SELECT f.table_name, count(*), count_if(c.id_cliente IS NULL) FROM facts f LEFT JOIN clean_customers c USING (id_cliente) GROUP BY 1
"""
