"""The regulator's indicator files, delivered as raw lines of bytes.

Files come in UTF-8 (some with a byte-order mark) or Latin-1. A file is UTF-8
only when every one of its lines is valid UTF-8; one invalid byte anywhere
sends the whole file to ISO-8859-1. Each data line is one CSV record whose
last field may be quoted and contain commas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UTF8, LATIN1 = "UTF-8", "ISO-8859-1"
BOM = "\ufeff"

# Columns of the regulator's CSV layout, in file order.
REGULATOR_FIELDS = "region STRING, departamento STRING, periodo STRING, indicador STRING, valor STRING, observacion STRING"


def file_encodings(lines: DataFrame) -> DataFrame:
    """One row per file: encoding, line count, data lines."""
    return lines.groupBy("file_name").agg(
        F.when(F.bool_and(F.is_valid_utf8(F.col("raw_line"))), F.lit(UTF8)).otherwise(F.lit(LATIN1)).alias("encoding"),
        F.count(F.lit(1)).alias("lines"),
    ).withColumn("data_lines", F.col("lines") - 1)


def decoded_lines(lines: DataFrame) -> DataFrame:
    """Every line decoded with its file's encoding: file_name, line_no, text, encoding."""
    enc = file_encodings(lines).select("file_name", "encoding")
    text = F.when(F.col("encoding") == UTF8, F.decode(F.col("raw_line"), UTF8)).otherwise(
        F.decode(F.col("raw_line"), LATIN1)
    )
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^" + BOM, "")).otherwise(text)
    return lines.join(enc, "file_name").select("file_name", "line_no", text.alias("text"), "encoding")


def decode_files(lines: DataFrame) -> DataFrame:
    """Per file: chosen encoding, lines, data lines and the decoded header without BOM."""
    headers = decoded_lines(lines).where(F.col("line_no") == 1).select("file_name", F.col("text").alias("header"))
    return file_encodings(lines).join(headers, "file_name", "left").select(
        "file_name", "encoding", "lines", "data_lines", "header"
    )


def _blank(c: str):
    return F.when(F.col(c) != "", F.col(c))


def parse_records(lines: DataFrame) -> DataFrame:
    """Data lines (after the header) split into typed fields; empty fields are null."""
    data = decoded_lines(lines).where(F.col("line_no") > 1)
    rec = F.from_csv(F.col("text"), REGULATOR_FIELDS, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    parsed = data.select("file_name", "line_no", rec.alias("r")).select("file_name", "line_no", "r.*")
    return parsed.select(
        "file_name", "line_no", _blank("region").alias("region"), _blank("departamento").alias("departamento"),
        _blank("periodo").alias("periodo"), _blank("indicador").alias("indicador"),
        F.nanvl(F.col("valor").try_cast("double"), F.lit(None).cast("double")).alias("valor"), _blank("observacion").alias("observacion"),
    )
