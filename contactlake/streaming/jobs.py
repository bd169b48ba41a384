"""Streaming jobs over the raw tables read as streams.

* app-log ingest: clean and deduplicate arriving rows into an append-only table;
* hourly event counts and 15-minute call load: windowed counts kept in state
  and emitted as updates, so rows that arrive late (even days late) still
  update their window; no watermark drops them;
* app sessions: sessions of the ingested events, late rows included;
* complaint upsert: arriving complaints merged into a table keyed by id;
* KPI summary: the service KPIs over all complaints seen so far.

Each call processes everything that arrived since the previous call
(``availableNow``) and stops, so a scheduler can run the jobs every few
minutes; progress lives in the checkpoint, never in the caller.

Deduplication across micro-batches keeps the first arrival of each id in
streaming state. State has no watermark, so no row is ever dropped as late;
on a large cluster use the RocksDB state store provider so this state lives
on local disk of executors rather than in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contactlake import schemas
from contactlake.functions.numeric import ANY_SCALE, half_up_mean_of, half_up_ratio_pct, scaled_units
from contactlake.operators.temporal import sessionize
from contactlake.plans.cleaning import (
    CLEAN_COMPLAINT_COLUMNS,
    app_log_rows,
    call_rows,
    complaint_rows,
    enrich_with_customers,
)
from contactlake.plans.inputs import load_raw
from contactlake.session import work_dir
from contactlake.sources.files import write_parquet
from contactlake.streaming.runner import EPOCH, committed, latest, read_sink, read_stream, run_to_sink

APP_LOG_COLUMNS = [f.name for f in schemas.APP_LOGS_RAW.fields]
COMPLAINT_ROW_COLUMNS = [f.name for f in schemas.COMPLAINTS_RAW.fields]


def clean_app_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_stream(spark, data_dir, "app_log_events", schemas.APP_LOGS_RAW)
    return app_log_rows(raw.dropDuplicates(["id_log"])).select(*APP_LOG_COLUMNS)


def _schema_of(df: DataFrame) -> StructType:
    return StructType(list(df.schema.fields))


def stream_app_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingested app-log table after processing every arrived row."""
    stream = clean_app_log_stream(spark, data_dir)
    sink = run_to_sink(stream, spark, data_dir, "app_log_ingest")
    return read_sink(spark, sink, _schema_of(stream)).select(*APP_LOG_COLUMNS)


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per UTC hour and event type over the app-log stream, late rows included."""
    stream = clean_app_log_stream(spark, data_dir)
    counts = stream.groupBy(F.window("timestamp", "1 hour").start.alias("window_start"), "evento").agg(
        F.count(F.lit(1)).alias("events")
    )
    sink = run_to_sink(counts, spark, data_dir, "hourly_event_counts", output_mode="update")
    return latest(read_sink(spark, sink, _schema_of(counts)), ["window_start", "evento"])


def stream_app_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each customer's app events, over everything ingested from the stream."""
    stream = clean_app_log_stream(spark, data_dir)
    sink = run_to_sink(stream, spark, data_dir, "app_sessions_events")
    events = read_sink(spark, sink, _schema_of(stream))
    return sessionize(events, "id_cliente", "timestamp", gap_minutes * 60, distinct_col="evento")


def stream_call_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and waiting times per 15-minute UTC window over the call stream."""
    raw = read_stream(spark, data_dir, "call_center_contacts", schemas.CALLS_RAW)
    calls = call_rows(raw.dropDuplicates(["id_atencion"])).where(F.col("fecha_llamada").isNotNull())
    load = calls.groupBy(F.window("fecha_llamada", "15 minutes").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(scaled_units("tiempo_espera_seg", 0)).alias("wait_units"),
        F.count("tiempo_espera_seg").alias("waits"),
        F.max("tiempo_espera_seg").alias("max_wait_sec"),
    )
    sink = run_to_sink(load, spark, data_dir, "call_load_windows", output_mode="update")
    final = latest(read_sink(spark, sink, _schema_of(load)), ["window_start"])
    return final.select(
        "window_start", "calls", half_up_mean_of(F.col("wait_units"), F.col("waits"), 0, 2).alias("mean_wait_sec"),
        "max_wait_sec",
    )


#: When a row arrived: by the time of its file, then by its place in the file.
ARRIVAL = ("file_modification_time", "file_path", "row_index")
#: Files that one micro-batch of complaints merges.
FILES_PER_BATCH = 100


def _last_arrivals(batch: DataFrame) -> DataFrame:
    """Within one micro-batch, keep the last arrival of each complaint id."""
    best = batch.groupBy("id_reclamo").agg(F.max_by(F.struct(*COMPLAINT_ROW_COLUMNS), F.col("arrival")).alias("_v"))
    return best.select(*[F.col(f"_v.{c}").alias(c) for c in COMPLAINT_ROW_COLUMNS])


def stream_complaint_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complaint serving table keyed by id_reclamo after merging every arrival.

    Micro-batches land as epoch folders (merge on read: the latest epoch of an
    id wins); after the run the merged view is compacted into a serving
    snapshot named by the last epoch it includes. A snapshot is written once
    and never replaced, so readers of an earlier snapshot are never disturbed.
    """
    raw = read_stream(spark, data_dir, "complaint_tickets", schemas.COMPLAINTS_RAW, files_per_trigger=FILES_PER_BATCH)
    # A complaint in a later file replaces the one in an earlier file, also when both are in one batch.
    raw = raw.select("*", F.struct(*[F.col(f"_metadata.{c}") for c in ARRIVAL]).alias("arrival"))
    catalog = load_raw(spark, data_dir).type_catalog
    rows = complaint_rows(raw, catalog, deduplicate=False).where(F.col("id_reclamo").isNotNull())
    sink = run_to_sink(rows, spark, data_dir, "complaint_upsert", prepare=_last_arrivals)
    landed = read_sink(spark, sink, _schema_of(rows.select(*COMPLAINT_ROW_COLUMNS)))
    last_epoch = landed.agg(F.max(EPOCH)).first()[0]
    snapshot = work_dir(spark, data_dir, "streams", "complaint_upsert", "serving", f"{EPOCH}={last_epoch}")
    if not committed(spark, snapshot):
        merged = latest(landed, ["id_reclamo"], EPOCH).select(*COMPLAINT_ROW_COLUMNS)
        write_parquet(merged, snapshot)
    return spark.read.parquet(snapshot)


def stream_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service KPIs over the clean complaints seen so far, maintained as the stream arrives."""
    raw_static = load_raw(spark, data_dir)
    raw = read_stream(spark, data_dir, "complaint_tickets", schemas.COMPLAINTS_RAW)
    rows = complaint_rows(raw.dropDuplicates(["id_reclamo"]), raw_static.type_catalog, deduplicate=False)
    clean = enrich_with_customers(rows, raw_static.customers).select(*CLEAN_COMPLAINT_COLUMNS)
    totals = clean.agg(
        F.count(F.lit(1)).alias("complaints"),
        F.sum(scaled_units("duracion_horas", 2)).alias("hour_units"),
        F.count("duracion_horas").alias("hours"),
        F.count_if(F.col("resuelto_primer_contacto")).alias("first_contact"),
        F.sum(scaled_units("csat_score", ANY_SCALE)).alias("csat_units"),
        F.count("csat_score").alias("scores"),
    )
    sink = run_to_sink(totals, spark, data_dir, "kpi_totals", output_mode="complete")
    df = read_sink(spark, sink, _schema_of(totals))
    last = df.agg(F.max_by(F.struct(*totals.columns), F.col(EPOCH)).alias("_v")).select("_v.*")
    return last.select(
        F.coalesce("complaints", F.lit(0).cast("bigint")).alias("complaints"),
        F.coalesce(half_up_mean_of(F.col("hour_units"), F.col("hours"), 2, 2), F.lit(0.0)).alias("ttr_hours"),
        F.coalesce(half_up_ratio_pct(F.col("first_contact"), F.col("complaints")), F.lit(0.0)).alias("fcr_pct"),
        F.coalesce(half_up_mean_of(F.col("csat_units"), F.col("scores"), ANY_SCALE, 2), F.lit(0.0)).alias("csat_avg"),
    )
