"""Customers registered more than once under different ids.

Two clean customers are linked when they share a national id (exact text), a
phone number (spaces removed, non-empty) or an email (trimmed, lower-cased,
non-empty). Groups are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.functions.text import strip_all_spaces
from contactlake.operators.graph import connected_components
from contactlake.plans.cleaning import CLEAN_TABLES_CTE, CleanTables, complaint_rows
from contactlake.session import work_dir
from contactlake.sources.files import write_parquet


def identity_links(customers: DataFrame) -> DataFrame:
    """Star-shaped edges (a, b): each customer to the smallest id sharing one of its identity keys.

    A key shared by k customers yields k - 1 edges, never k^2 pairs.
    """
    phone = strip_all_spaces("telefono")
    email = F.lower(F.btrim(F.col("email"), F.lit(" ")))
    keyed = (
        customers.select("id_cliente", F.lit("dni").alias("kind"), F.col("dni").alias("value"))
        .unionByName(customers.select("id_cliente", F.lit("tel").alias("kind"), phone.alias("value")))
        .unionByName(customers.select("id_cliente", F.lit("mail").alias("kind"), email.alias("value")))
        .where(F.col("value").isNotNull() & ((F.col("kind") == "dni") | (F.col("value") != "")) & F.col("id_cliente").isNotNull())
    )
    hubs = keyed.groupBy("kind", "value").agg(F.min("id_cliente").alias("hub"))
    return keyed.join(hubs, ["kind", "value"]).where(F.col("id_cliente") != F.col("hub")).select(
        F.col("hub").alias("a"), F.col("id_cliente").alias("b")
    )


def identity_groups(customers: DataFrame) -> DataFrame:
    comp = connected_components(identity_links(customers))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("id_cliente"), F.col("component").alias("group_id"), "group_size"
    )


def identity_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in groups of two or more linked by national id, phone or email."""
    return identity_groups(CleanTables(spark, data_dir).customers)


_GROUPS_CTE = CLEAN_TABLES_CTE.replace("WITH ", "WITH RECURSIVE ", 1) + f""",
k AS (SELECT id_cliente, 'dni' AS kind, dni AS value FROM clean_customers
      UNION ALL SELECT id_cliente, 'tel', replace(telefono, ' ', '') FROM clean_customers
      UNION ALL SELECT id_cliente, 'mail', lower(trim(email, ' ')) FROM clean_customers),
e AS (SELECT DISTINCT x.id_cliente AS a, y.id_cliente AS b FROM k x JOIN k y ON x.kind = y.kind AND x.value = y.value
      WHERE x.value IS NOT NULL AND (x.kind = 'dni' OR x.value <> '') AND x.id_cliente <> y.id_cliente),
r(node, reach) AS (SELECT DISTINCT a, a FROM e UNION SELECT r.node, e.b FROM r JOIN e ON r.reach = e.a),
g AS (SELECT node, min(reach) AS group_id FROM r GROUP BY node)"""

IDENTITY_DUPLICATE_GROUPS_SQL = f"""{_GROUPS_CTE}
SELECT node AS id_cliente, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""


def master_ids(customers: DataFrame) -> DataFrame:
    """Every customer id with its person's master id, the smallest id of its group or its own."""
    groups = identity_groups(customers).select("id_cliente", "group_id")
    return customers.select("id_cliente").join(groups, "id_cliente", "left").select(
        "id_cliente", F.coalesce("group_id", "id_cliente").alias("master_id")
    )


def contacts_by_customer(complaints: DataFrame, calls: DataFrame, app_events: DataFrame) -> DataFrame:
    """Complaints, calls and app events per customer id, counted before anything is joined to them."""
    kinds = {"complaints": complaints.where("id_reclamo is not null"), "calls": calls, "app_events": app_events}
    counted = [
        table.groupBy("id_cliente").agg(F.count(F.lit(1)).alias(kind)).select("id_cliente", *[F.col(k) if k == kind else F.lit(0).cast("long").alias(k) for k in kinds])
        for kind, table in kinds.items()
    ]
    return counted[0].unionByName(counted[1]).unionByName(counted[2]).groupBy("id_cliente").agg(*[F.sum(k).alias(k) for k in kinds])


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One master record per person, with the contacts of all ids that the person is registered under.

    Also writes the table from every customer id to its master id. Contacts without a known customer belong
    to nobody. Name and email are the smallest that the person's records have.
    """
    t = CleanTables(spark, data_dir)
    ids_path = work_dir(spark, data_dir, "master", "customer_ids")
    write_parquet(master_ids(t.customers), ids_path)
    contacts = contacts_by_customer(complaint_rows(t.raw.complaints, t.raw.type_catalog), t.calls, t.app_logs_without_payload)
    people = t.customers.select("id_cliente", "nombre", "email").join(spark.read.parquet(ids_path), "id_cliente").join(contacts, "id_cliente", "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    master = people.groupBy("master_id").agg(
        F.count(F.lit(1)).alias("ids"), F.min("nombre").alias("nombre"), F.min("email").alias("email"),
        total("complaints"), total("calls"), total("app_events"),
    )
    path = work_dir(spark, data_dir, "master", "customers")
    write_parquet(master, path)
    return spark.read.parquet(path)


CUSTOMER_MASTER_SQL = f"""{_GROUPS_CTE},
p AS (SELECT id_cliente, coalesce(group_id, id_cliente) AS master_id, nombre, email FROM clean_customers LEFT JOIN g ON id_cliente = node),
c AS (SELECT master_id, count(DISTINCT id_reclamo) AS n FROM clean_complaints JOIN p USING (id_cliente) GROUP BY 1),
l AS (SELECT master_id, count(*) AS n FROM clean_calls JOIN p USING (id_cliente) GROUP BY 1),
a AS (SELECT master_id, count(*) AS n FROM clean_app_logs JOIN p USING (id_cliente) GROUP BY 1)
SELECT p.master_id, count(*) AS ids, min(nombre) AS nombre, min(email) AS email,
  coalesce(any_value(c.n), 0) AS complaints, coalesce(any_value(l.n), 0) AS calls, coalesce(any_value(a.n), 0) AS app_events
FROM p LEFT JOIN c ON c.master_id = p.master_id LEFT JOIN l ON l.master_id = p.master_id LEFT JOIN a ON a.master_id = p.master_id
GROUP BY 1
"""
