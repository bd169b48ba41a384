"""Sources and sinks: round trips, regulator decoding, documents, batches and layouts."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from contactlake import schemas
from contactlake.sources.files import (
    mismatched_rows,
    read_csv,
    read_json,
    write_csv,
    write_json_array,
    write_json_lines,
)
from contactlake.sources.regulator import decode_files, parse_records

# Made-up customer rows with the awkward values CSV must keep.
TRICKY_CUSTOMERS = [
    ("CLI000001", 'Ana "la jefa", Pérez', "00123456", "9 1234 5678", "ANA@MAIL.TEST", "  Capital ", "Capital\nNorte", "PREPAGO", "01/02/2024"),
    ("CLI000002", "Junín Ñandú", "01234567", None, "", "Región", "Área", "hogar", "2024-02-01"),
    ("CLI000002", "Junín Ñandú", "01234567", None, "", "Región", "Área", "hogar", "2024-02-01"),
    (None, None, None, None, None, None, None, None, None),
]


def test_csv_round_trip_keeps_every_value(spark, scratch_dir):
    df = spark.createDataFrame(TRICKY_CUSTOMERS, schemas.CUSTOMERS_RAW)
    path = os.path.join(scratch_dir, "customers_csv")
    assert write_csv(df, path) == 4
    back = read_csv(spark, path, schemas.CUSTOMERS_RAW)
    assert back.count() == 4

    def blank_null(d):
        return d.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in d.columns])

    assert mismatched_rows(blank_null(df), blank_null(back)) == 0
    row = back.where(F.col("dni") == "00123456").first()
    assert row.nombre == 'Ana "la jefa", Pérez' and row.region == "  Capital " and row.departamento == "Capital\nNorte"


def test_json_layouts_round_trip(spark, scratch_dir):
    # made-up app-log rows, including a multi-line payload and nulls
    rows = [("LOG1", "CLI1", "2024-01-01 00:00:00", "login", '{\n  "a": "señal"\n}', "app_movil", "3.1.0", "iOS"),
            ("LOG2", None, None, None, None, None, None, None),
            ("LOG2", None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, schemas.APP_LOGS_RAW).repartition(2)
    for layout, writer in (("array", write_json_array), ("lines", write_json_lines)):
        path = os.path.join(scratch_dir, layout)
        assert writer(df, path) == 3
        back = read_json(spark, path, schemas.APP_LOGS_RAW, layout == "array")
        assert back.count() == 3 and mismatched_rows(df, back) == 0
    files = [f for f in os.listdir(os.path.join(scratch_dir, "array")) if f.startswith("part-")]
    texts = [open(os.path.join(scratch_dir, "array", f), encoding="utf-8").read() for f in files]
    assert all(isinstance(json.loads(t), list) for t in texts)
    assert any("señal" in t for t in texts)


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.REGULATOR_LINES)


def test_regulator_encodings_and_records(spark):
    header = "región,departamento,periodo,indicador,valor,observación"
    files = {
        "utf8.csv": [("﻿" + header).encode("utf-8"), "Junín,Tarma,2024-01,ind,1.5,\"a, b\"".encode("utf-8")],
        "latin.csv": [header.encode("latin-1"), "Junín,Tarma,2024-02,ind,,".encode("latin-1")],
        "stray.csv": [header.encode("utf-8"), "Cusco,Ñ\xf1,2024-03,ind,2,x".encode("utf-8").replace(b"\xc3\xb1", b"\xf1")],
    }
    lines = _lines(spark, files)
    dec = {r.file_name: r for r in decode_files(lines).collect()}
    assert dec["utf8.csv"].encoding == "UTF-8" and dec["utf8.csv"].header == header
    assert dec["latin.csv"].encoding == "ISO-8859-1" and dec["latin.csv"].header == header
    assert dec["stray.csv"].encoding == "ISO-8859-1" and dec["stray.csv"].data_lines == 1
    recs = {r.file_name: r for r in parse_records(lines).collect()}
    assert recs["utf8.csv"].region == "Junín" and recs["utf8.csv"].observacion == "a, b" and recs["utf8.csv"].valor == 1.5
    assert recs["latin.csv"].region == "Junín" and recs["latin.csv"].valor is None and recs["latin.csv"].observacion is None
