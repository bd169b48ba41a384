"""Exchange formats: CSV and JSON round trips, document export, batched sink, clustered layout."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from contactlake import schemas
from contactlake.plans.cleaning import CLEAN_COMPLAINT_COLUMNS, CLEAN_TABLES_CTE, CleanTables
from contactlake.plans.inputs import load_raw
from contactlake.session import work_dir
from contactlake.sources.files import (
    mismatched_rows,
    read_csv,
    read_json,
    write_csv,
    write_json_array,
    write_json_lines,
)
from contactlake.sources.serving import (
    MONTH_COLUMN,
    SERVING_LAYOUT,
    JsonFolderStore,
    batched_insert,
    clustered,
    to_documents,
)
from contactlake.sources.files import write_parquet

ROUND_TRIP_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("rows_written", LongType()),
    StructField("rows_read", LongType()), StructField("mismatched_rows", LongType()),
])


def _empty_as_null(df: DataFrame) -> DataFrame:
    """Empty strings as null, since CSV cannot tell an empty value from a missing one."""
    return df.select(*[
        F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw customers and calls as headered UTF-8 CSV, read them back with declared schemas."""
    raw = load_raw(spark, data_dir)
    report = []
    for name, df, schema in (("customers", raw.customers, schemas.CUSTOMERS_RAW), ("calls", raw.calls, schemas.CALLS_RAW)):
        path = work_dir(spark, data_dir, "exchange", "csv", name)
        written = write_csv(df, path)
        back = read_csv(spark, path, schema)
        report.append((name, written, back.count(), mismatched_rows(_empty_as_null(df), _empty_as_null(back))))
    return spark.createDataFrame(report, ROUND_TRIP_SCHEMA)


def json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw app logs as JSON arrays and as JSON Lines, read both back with the declared schema."""
    logs = load_raw(spark, data_dir).app_logs
    report = []
    for layout, writer, is_array in (("array", write_json_array, True), ("lines", write_json_lines, False)):
        path = work_dir(spark, data_dir, "exchange", "json", layout)
        written = writer(logs, path)
        back = read_json(spark, path, schemas.APP_LOGS_RAW, is_array)
        report.append((layout, written, back.count(), mismatched_rows(logs, back)))
    return spark.createDataFrame(report, ROUND_TRIP_SCHEMA).withColumnRenamed("table_name", "layout")


def document_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean complaint as a flat JSON document with every column present."""
    return to_documents(CleanTables(spark, data_dir).complaints.select(*CLEAN_COMPLAINT_COLUMNS), "id_reclamo")


DOCUMENT_KEYS = {"complaints": "id_reclamo", "customers": "id_cliente", "app_logs": "id_log", "calls": "id_atencion"}


def batched_sink(spark: SparkSession, data_dir: str, batch_size: int = 5000) -> DataFrame:
    """Insert the clean tables as documents into a file-backed store in unordered batches.

    One row per table: batches sent, documents attempted, inserted and rejected
    (documents without their key are rejected by the store). Each run fills a new folder of the
    store, so documents of an earlier run never mix with it.
    """
    t, run = CleanTables(spark, data_dir), uuid.uuid4().hex
    frames = []
    for name, key in DOCUMENT_KEYS.items():
        docs = to_documents(t.by_name(name), key)
        store = JsonFolderStore(work_dir(spark, data_dir, "document_store", name, run), key)
        per_batch = batched_insert(docs, store, batch_size)
        frames.append(per_batch.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("batches"),
            F.coalesce(F.sum("attempted"), F.lit(0)).cast("bigint").alias("attempted"),
            F.coalesce(F.sum("inserted"), F.lit(0)).cast("bigint").alias("inserted"),
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("rejected", F.col("attempted") - F.col("inserted"))


def clustered_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean complaints partitioned by opening month and sorted by channel, region, time desc.

    Returns the rows per month folder, read back from the written table.
    """
    layout = SERVING_LAYOUT["complaints"]
    path = work_dir(spark, data_dir, "exchange", "complaints_by_month")
    df = clustered(CleanTables(spark, data_dir).complaints, layout["time"], layout["sort"])
    write_parquet(df, path, [MONTH_COLUMN])
    back = spark.read.parquet(path)
    return back.groupBy(F.col(MONTH_COLUMN).cast("string").alias("mes")).agg(F.count(F.lit(1)).alias("rows"))


CLUSTERED_LAYOUT_SQL = f"""{CLEAN_TABLES_CTE}
SELECT strftime(fecha_apertura, '%Y-%m') AS mes, count(*) AS rows FROM clean_complaints GROUP BY 1
"""
