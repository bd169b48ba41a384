"""The star schema's keys and the customer master's laws, on the dirty copy of the tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from contactlake.plans import identity, star_schema
from contactlake.plans.cleaning import CleanTables
from contactlake.session import work_dir

FACT_KEYS = {
    "fact_complaint": ["customer", "area", "type", "channel", "date"],
    "fact_call": ["customer", "date"],
    "fact_app_event": ["customer", "date"],
}


def test_every_fact_key_exists_in_its_dimension(spark, odd_dir):
    report = {r["table_name"]: r["rows"] for r in star_schema.dashboard_star_schema(spark, odd_dir).collect()}
    tables = {name: spark.read.parquet(work_dir(spark, odd_dir, "star", name)) for name in report}
    assert {name: t.count() for name, t in tables.items()} == report
    for fact, dimensions in FACT_KEYS.items():
        for name in dimensions:
            key, members = f"{name}_key", tables[f"dim_{name}"]
            assert members.select(key).where(F.col(key).isNotNull()).distinct().count() == members.count()
            assert tables[fact].join(members, key, "left_anti").count() == 0
    days = tables["dim_date"].where("day is not null").agg(F.datediff(F.max("day"), F.min("day")) + 1, F.count("*")).first()
    assert days[0] == days[1]
    # Members carry the value of the complaint that refers to them.
    one = tables["fact_complaint"].join(tables["dim_customer"], "customer_key").where("customer_key != 0").first()
    source = CleanTables(spark, odd_dir).complaints.where(F.col("id_reclamo") == one["id_reclamo"]).first()
    assert source["id_cliente"] == one["id_cliente"]


def test_each_known_contact_counts_for_one_person(spark, odd_dir):
    master = identity.customer_master(spark, odd_dir)
    t = CleanTables(spark, odd_dir)
    totals = master.agg(F.sum("ids"), F.sum("calls"), F.sum("app_events"), F.count("*")).first()
    customers = t.customers.select("id_cliente")
    assert totals[0] == customers.count() > totals[3]
    assert totals[1] == t.calls.join(customers, "id_cliente", "left_semi").count()
    assert totals[2] == t.app_logs.join(customers, "id_cliente", "left_semi").count()
    ids = spark.read.parquet(work_dir(spark, odd_dir, "master", "customer_ids"))
    assert ids.count() == ids.select("id_cliente").distinct().count() == totals[0]
    assert ids.join(master, "master_id", "left_anti").count() == 0
