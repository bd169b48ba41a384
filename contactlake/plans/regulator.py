"""Regulator indicator files: encoding detection, landing as typed rows, and a summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from contactlake.functions.numeric import ANY_SCALE, half_up_mean_of, scaled_units
from contactlake.plans.stages import read_regulator_lines
from contactlake.session import work_dir
from contactlake.sources.files import write_parquet
from contactlake.sources.regulator import decode_files, parse_records

RECORD_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("line_no", LongType()),
    StructField("region", StringType()), StructField("departamento", StringType()),
    StructField("periodo", StringType()), StructField("indicador", StringType()),
    StructField("valor", DoubleType()), StructField("observacion", StringType()),
])

DECODE_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("encoding", StringType()),
    StructField("lines", LongType()), StructField("data_lines", LongType()), StructField("header", StringType()),
])


def decode_regulator_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per regulator file: UTF-8 or ISO-8859-1, line counts and the decoded header."""
    lines = read_regulator_lines(spark, data_dir)
    if lines is None:
        return spark.createDataFrame([], DECODE_SCHEMA)
    return decode_files(lines)


def land_regulator_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the regulator files as typed rows (no rows, and a logged skip, when the source is absent)."""
    lines = read_regulator_lines(spark, data_dir)
    records = spark.createDataFrame([], RECORD_SCHEMA) if lines is None else parse_records(lines)
    path = work_dir(spark, data_dir, "landing", "regulator")
    write_parquet(records, path)
    return spark.read.parquet(path)


def regulator_indicator_summary_df(records: DataFrame) -> DataFrame:
    units = scaled_units("valor", ANY_SCALE)
    return records.groupBy("indicador", "periodo").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("file_name").alias("files"),
        half_up_mean_of(F.sum(units), F.count(units), ANY_SCALE, 4).alias("mean_valor"),
        F.min("valor").alias("min_valor"),
        F.max("valor").alias("max_valor"),
    )


def regulator_indicator_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicator and period: lines, files, mean, minimum and maximum reported value."""
    lines = read_regulator_lines(spark, data_dir)
    records = spark.createDataFrame([], RECORD_SCHEMA) if lines is None else parse_records(lines)
    return regulator_indicator_summary_df(records)
