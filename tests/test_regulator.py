"""The regulator chain against a plain-Python decoding of the same lines."""

from __future__ import annotations

import csv
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from contactlake.plans import regulator


def _python_records(path: str):
    table = pq.read_table(path).to_pylist()
    files = defaultdict(list)
    for r in table:
        files[r["file_name"]].append((r["line_no"], r["raw_line"]))
    out, encodings, headers = [], {}, {}
    for name, lines in files.items():
        try:
            for _, raw in lines:
                raw.decode("utf-8")
            enc = "UTF-8"
        except UnicodeDecodeError:
            enc = "ISO-8859-1"
        encodings[name] = enc
        for no, raw in sorted(lines):
            text = raw.decode("utf-8" if enc == "UTF-8" else "latin-1")
            if no == 1:
                headers[name] = text.removeprefix("\ufeff")
                continue
            fields = next(csv.reader([text]))
            fields += [""] * (6 - len(fields))
            out.append((name, no, *[f or None for f in fields[:6]]))
    return out, encodings, headers


def test_decoding_and_summary_match_python(spark, sf_mid):
    path = f"{sf_mid}/regulator_file_lines.parquet"
    records, encodings, headers = _python_records(path)
    decoded = regulator.decode_regulator_files(spark, sf_mid).collect()
    assert {r.file_name: r.encoding for r in decoded} == encodings
    assert {r.file_name: r.header for r in decoded} == headers
    landed = {(r.file_name, r.line_no): r for r in regulator.land_regulator_file(spark, sf_mid).collect()}
    assert len(landed) == len(records)
    groups = defaultdict(list)
    for name, no, region, area, period, indicator, value, note in records:
        got = landed[(name, no)]
        assert (got.region, got.departamento, got.periodo, got.indicador, got.observacion) == (region, area, period, indicator, note)
        groups[(indicator, period)].append((name, float(value) if value else None))
    summary = {(r.indicador, r.periodo): r for r in regulator.regulator_indicator_summary(spark, sf_mid).collect()}
    assert set(summary) == set(groups)
    for key, items in groups.items():
        vals = [v for _, v in items if v is not None]
        r = summary[key]
        assert r.rows == len(items) and r.files == len({n for n, _ in items})
        if vals:
            mean = sum(Decimal(repr(v)) for v in vals) / len(vals)
            assert r.mean_valor == float(mean.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))
            assert (r.min_valor, r.max_valor) == (min(vals), max(vals))


def test_means_leave_out_what_is_no_number(spark):
    rows = [("f", "i", "p", v) for v in (2.0, float("nan"), None, 1e21)]
    df = spark.createDataFrame(rows, "file_name string, indicador string, periodo string, valor double")
    row = regulator.regulator_indicator_summary_df(df).first()
    assert (row["mean_valor"], row["rows"], row["max_valor"] != row["max_valor"]) == (2.0, 4, True)
