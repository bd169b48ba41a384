"""Streams stopped and restarted as files arrive end with the same tables as one pass."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from contactlake import schemas
from contactlake.plans.cleaning import app_log_rows, complaint_rows
from contactlake.streaming import jobs


def _split(src: str, dest_dir: str, table: str, parts: int) -> list[str]:
    """Write a table as ``parts`` files in arrival order; returns their paths (not yet visible)."""
    data = pq.read_table(src)
    step = (data.num_rows + parts - 1) // parts
    staged = []
    os.makedirs(os.path.join(dest_dir, "_staged", table), exist_ok=True)
    for i in range(parts):
        path = os.path.join(dest_dir, "_staged", table, f"part-{i:02d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        staged.append(path)
    os.makedirs(os.path.join(dest_dir, f"{table}.parquet"), exist_ok=True)
    return staged


def _arrive(path: str, dest_dir: str, table: str) -> None:
    shutil.copy(path, os.path.join(dest_dir, f"{table}.parquet", os.path.basename(path)))


def _first_arrivals(spark, files, key, schema):
    """The first arrival of each key (null keys as one key), in file order."""
    import pyarrow as pa
    from pyspark.sql import Window

    whole = pa.concat_tables([pq.read_table(f) for f in files])
    whole = whole.append_column("arrival", pa.array(range(whole.num_rows), pa.int64()))
    path = os.path.join(os.path.dirname(os.path.dirname(files[0])), f"first_arrivals_{key}.parquet")
    pq.write_table(whole, path)
    df = spark.read.parquet(path)
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy("arrival")))
    return ranked.where(F.col("rank") == 1).select(*[f.name for f in schema.fields])


def test_app_log_ingest_and_hourly_counts_survive_restart(spark, sf_small, scratch_dir):
    files = _split(f"{sf_small}/app_log_events.parquet", scratch_dir, "app_log_events", 3)
    _arrive(files[0], scratch_dir, "app_log_events")
    jobs.stream_app_log_ingest(spark, scratch_dir).count()
    jobs.stream_hourly_event_counts(spark, scratch_dir).count()
    for f in files[1:]:
        _arrive(f, scratch_dir, "app_log_events")
    ingested = jobs.stream_app_log_ingest(spark, scratch_dir)
    hourly = jobs.stream_hourly_event_counts(spark, scratch_dir)
    expected = app_log_rows(_first_arrivals(spark, files, "id_log", schemas.APP_LOGS_RAW))
    assert ingested.count() == ingested.select("id_log").distinct().count()
    assert ingested.exceptAll(expected.select(*ingested.columns)).count() == 0
    assert expected.select(*ingested.columns).exceptAll(ingested).count() == 0
    exp_hourly = expected.groupBy(F.window("timestamp", "1 hour").start.alias("window_start"), "evento").count()
    assert sorted(map(tuple, hourly.collect()), key=str) == sorted(map(tuple, exp_hourly.collect()), key=str)
    # a rerun with nothing new changes nothing
    assert jobs.stream_app_log_ingest(spark, scratch_dir).count() == ingested.count()


def test_complaint_upsert_keeps_latest_passing_version(spark, sf_small, scratch_dir):
    for name in ("type_catalog", "customer_profiles", "service_areas"):
        os.symlink(f"{sf_small}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    files = _split(f"{sf_small}/complaint_tickets.parquet", scratch_dir, "complaint_tickets", 2)
    _arrive(files[0], scratch_dir, "complaint_tickets")
    jobs.stream_complaint_upsert(spark, scratch_dir).count()
    _arrive(files[1], scratch_dir, "complaint_tickets")
    final = jobs.stream_complaint_upsert(spark, scratch_dir)
    import pyarrow as pa

    whole = pa.concat_tables([pq.read_table(f) for f in files])
    whole = whole.append_column("arrival", pa.array(range(whole.num_rows), pa.int64()))
    pq.write_table(whole, os.path.join(scratch_dir, "expected_rows.parquet"))
    raw = spark.read.parquet(os.path.join(scratch_dir, "expected_rows.parquet"))
    catalog = spark.read.parquet(f"{sf_small}/type_catalog.parquet")
    passing = complaint_rows(raw, catalog, deduplicate=False).where(F.col("id_reclamo").isNotNull())
    latest = passing.groupBy("id_reclamo").agg(F.max_by(F.struct(*final.columns), "arrival").alias("v")).select("v.*")
    assert final.count() == final.select("id_reclamo").distinct().count() == latest.count()
    assert final.exceptAll(latest).count() == 0
    assert jobs.stream_complaint_upsert(spark, scratch_dir).count() == final.count()


def test_later_file_of_one_batch_replaces_the_earlier(spark, sf_small, scratch_dir):
    """Made-up complaints in three files; the one that arrived last has the first name."""
    os.symlink(f"{sf_small}/type_catalog.parquet", f"{scratch_dir}/type_catalog.parquet")
    for seconds, (name, channel) in enumerate([("b", "tienda_fisica"), ("c", "app_movil"), ("a", "portal_web")]):
        row = ("REC0000001", "CLI000001", "2024-01-01 08:00:00", "2024-01-01 10:00:00", "otro", channel, None, None, "cerrado", 0, 2.0, True, False, None)
        path = f"{scratch_dir}/complaint_tickets.parquet/{name}.parquet"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(spark.createDataFrame([row], schemas.COMPLAINTS_RAW).toArrow(), path)
        os.utime(path, (1_700_000_000 + seconds,) * 2)
    final = jobs.stream_complaint_upsert(spark, scratch_dir)
    assert [r.canal_ingreso for r in final.collect()] == ["portal_web"]
    # All three came in one batch.
    assert final.inputFiles()[0].rsplit("/", 2)[1] == "epoch=0"


def test_call_windows_sessions_and_kpis_after_restart(spark, sf_small, scratch_dir):
    from contactlake.functions.numeric import half_up_mean
    from contactlake.operators.temporal import sessionize
    from contactlake.plans.cleaning import call_rows, enrich_with_customers
    from contactlake.plans.service_kpis import kpi_summary_df

    for name in ("type_catalog", "customer_profiles", "service_areas"):
        os.symlink(f"{sf_small}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    staged = {t: _split(f"{sf_small}/{t}.parquet", scratch_dir, t, 2)
              for t in ("call_center_contacts", "app_log_events", "complaint_tickets")}
    for t, files in staged.items():
        _arrive(files[0], scratch_dir, t)
    jobs.stream_call_load_windows(spark, scratch_dir).count()
    jobs.stream_app_sessions(spark, scratch_dir).count()
    jobs.stream_kpi_summary(spark, scratch_dir).count()
    for t, files in staged.items():
        _arrive(files[1], scratch_dir, t)

    calls = call_rows(_first_arrivals(spark, staged["call_center_contacts"], "id_atencion", schemas.CALLS_RAW))
    calls = calls.where(F.col("fecha_llamada").isNotNull())
    expected = calls.groupBy(F.window("fecha_llamada", "15 minutes").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("calls"), half_up_mean("tiempo_espera_seg", 0, 2).alias("mean_wait_sec"),
        F.max("tiempo_espera_seg").alias("max_wait_sec"))
    got = jobs.stream_call_load_windows(spark, scratch_dir)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0

    events = app_log_rows(_first_arrivals(spark, staged["app_log_events"], "id_log", schemas.APP_LOGS_RAW))
    expected = sessionize(events, "id_cliente", "timestamp", 1800, distinct_col="evento")
    got = jobs.stream_app_sessions(spark, scratch_dir)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0

    catalog = spark.read.parquet(f"{sf_small}/type_catalog.parquet")
    customers = spark.read.schema(schemas.CUSTOMERS_RAW).parquet(f"{sf_small}/customer_profiles.parquet")
    first = _first_arrivals(spark, staged["complaint_tickets"], "id_reclamo", schemas.COMPLAINTS_RAW)
    clean = enrich_with_customers(complaint_rows(first, catalog, deduplicate=False), customers)
    assert tuple(jobs.stream_kpi_summary(spark, scratch_dir).first()) == tuple(kpi_summary_df(clean).first())
