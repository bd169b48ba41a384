"""Laws the jobs promise, checked on the smallest tables and on the dirty copy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contactlake.plans import exchange, profiling, service_kpis
from contactlake.plans.cleaning import CLEAN_COMPLAINT_COLUMNS, CleanTables, clean_customers_df


@pytest.fixture(params=["small", "odd"])
def data(request, sf_small, odd_dir):
    return sf_small if request.param == "small" else odd_dir


def test_clean_customers_is_idempotent(spark, data):
    once = CleanTables(spark, data).customers
    twice = clean_customers_df(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_value_shares_sum_to_one(spark, data):
    sums = service_kpis.value_frequencies(spark, data).groupBy("column_name").agg(F.sum("share").alias("s")).collect()
    assert len(sums) == 5 and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_repetition_and_funnel_add_up(spark, data):
    for r in profiling.duplicate_key_count(spark, data).collect():
        assert r.exact_copy_rows <= r.surplus_rows and r.duplicate_keys <= r.surplus_rows
    for r in profiling.cleaning_funnel(spark, data).collect():
        assert r.removed_total == r.rows_in - r.rows_out >= 0
        if r.table_name == "complaints":
            assert r.duplicates_removed + r.incomplete_removed <= r.removed_total


def test_type_mapping_covers_every_row(spark, data):
    mapping = profiling.complaint_type_mapping(spark, data)
    total = spark.read.parquet(f"{data}/complaint_tickets.parquet").count()
    assert mapping.agg(F.sum("rows")).first()[0] == total
    catalog = spark.read.parquet(f"{data}/type_catalog.parquet").select("canonical_type").distinct()
    mapped = {r.tipo_raw: r.tipo_canonico for r in mapping.collect()}
    for r in catalog.collect():
        if r.canonical_type in mapped:
            assert mapped[r.canonical_type] == r.canonical_type


def test_top_channels_and_layout_totals(spark, data):
    top = service_kpis.top_channels(spark, data).collect()
    assert len(top) <= 3 and [r.rank for r in top] == list(range(1, len(top) + 1))
    clean_rows = CleanTables(spark, data).complaints.count()
    assert exchange.clustered_layout(spark, data).agg(F.sum("rows")).first()[0] == clean_rows


def test_documents_parse_back_to_the_clean_table(spark, data):
    clean = CleanTables(spark, data).complaints.select(*CLEAN_COMPLAINT_COLUMNS)
    docs = exchange.document_export(spark, data)
    parsed = docs.select(F.from_json("documento", clean.schema, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX"}).alias("d")).select("d.*")
    assert parsed.exceptAll(clean).count() == 0 and clean.exceptAll(parsed).count() == 0
    keys = docs.select(F.size(F.json_object_keys("documento")).alias("n")).distinct().collect()
    assert [r.n for r in keys] == [len(CLEAN_COMPLAINT_COLUMNS)]


def test_aging_bands_add_up_to_the_daily_backlog(spark, data):
    aging = service_kpis.complaint_backlog_aging(spark, data).groupBy("day").agg(F.sum("open_complaints").alias("n"))
    daily = service_kpis.complaint_backlog_daily(spark, data).select("day", F.col("open_at_end").alias("n"))
    assert aging.exceptAll(daily).count() == 0 and daily.exceptAll(aging).count() == 0
