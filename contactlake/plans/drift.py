"""Delivered files beside the raw tables: the signs of a broken export, before anything is merged."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from contactlake import schemas
from contactlake.session import read_table, work_dir
from contactlake.sources.exports import PAYLOAD, parse_exports, typed_records
from contactlake.sources.files import write_parquet


def _as_text(field: StructField) -> Column:
    """A value as text that only equal values share; empty text and not-a-number are null."""
    value = F.col(field.name)
    if isinstance(field.dataType, DoubleType):
        # Adding 0 turns minus zero into zero.
        value = F.when(~F.isnan(value), value + F.lit(0.0))
    return F.nullif(value.cast("string"), F.lit(""))


def file_drift(records: DataFrame, raw: DataFrame, source: str) -> DataFrame:
    """One row per column of every file of a source, and per column of its raw table that the file lacks.

    ``records`` comes from :func:`contactlake.sources.exports.parse_exports`. Only landed records count. The raw
    table is matched against the distinct delivered values, which are few beside it, so its own values are
    never all brought together. Payloads and unknown columns are listed without shares.
    """
    fields = [f for f in schemas.RAW_TABLES[source][1].fields if f.name != PAYLOAD]
    cells = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), _as_text(f).alias("value")) for f in fields]))
    expected = F.array(*[F.lit(f.name) for f in schemas.RAW_TABLES[source][1].fields])

    files = records.where(F.col("source") == source).groupBy("file_name").agg(
        F.max(F.when(F.col("record") == 0, F.array_sort(F.map_keys("fields")))).alias("names"),
        F.count_if((F.col("record") > 0) & F.col("reason").isNull()).alias("records"),
    ).withColumn("names", F.coalesce("names", F.array().cast("array<string>")))
    status = F.when(~F.array_contains("names", F.col("column_name")), "missing").when(~F.array_contains(expected, F.col("column_name")), "extra").otherwise("known")
    columns = files.withColumn("column_name", F.explode(F.array_union("names", expected))).withColumn("status", status)

    values = typed_records(records, source).select("file_name", cells.alias("cell")).groupBy("file_name", "cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    asked = values.where("value is not null").select("column_name", "value").distinct()
    seen = raw.select(cells.alias("cell")).select("cell.*").join(asked, ["column_name", "value"], "left_semi").distinct()
    empty = F.col("value").isNull()
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    shares = values.join(seen.withColumn("seen", F.lit(True)), ["column_name", "value"], "left").groupBy("file_name", "column_name").agg(
        F.try_divide(total(empty), F.sum("n")).alias("null_share"),
        F.try_divide(total(~empty & F.col("seen").isNull()), total(~empty)).alias("unseen_share"),
    )
    usual = raw.agg(*[F.try_divide(F.count_if(_as_text(f).isNull()), F.count(F.lit(1))).alias(f.name) for f in fields])
    usual = usual.select(F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("usual_null_share")) for f in fields])).alias("u")).select("u.*")
    return columns.join(shares, ["file_name", "column_name"], "left").join(usual, "column_name", "left").select(
        "file_name", F.lit(source).alias("source"), "column_name", "status", "records", "null_share", "usual_null_share", "unseen_share"
    )


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and new columns, unusual shares of nulls, and values never seen before, for every delivered file."""
    files = read_table(spark, data_dir, schemas.EXPORT_FILES_TABLE, schemas.EXPORT_FILES)
    path = work_dir(spark, data_dir, "drift", "records")
    write_parquet(parse_exports(files.where(F.col("source").isin(*schemas.RAW_TABLES))), path)
    records = spark.read.parquet(path)
    reports = [file_drift(records, read_table(spark, data_dir, table, schema), source) for source, (table, schema) in schemas.RAW_TABLES.items()]
    return reduce(DataFrame.unionByName, reports)
