"""Complaint data for outside analysts, without personal data."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactlake import schemas
from contactlake.functions.text import normalize_text
from contactlake.functions.timeparse import utc_month
from contactlake.plans.cleaning import CleanTables, complaint_rows
from contactlake.session import path_exists, work_dir
from contactlake.sources.files import write_parquet

#: The attributes of a customer that may tell who it is, and the order in which they are hidden.
ATTRIBUTES, HIDDEN_FIRST = ("region", "departamento", "tipo_plan"), ("departamento", "tipo_plan", "region")


def pseudonym(c: Column | str, secret: str) -> Column:
    """HMAC-SHA-256 of a text: equal texts stay equal, and nobody without the secret can compute it."""
    key = secret.encode("utf-8")
    if not 0 < len(key) <= 64:
        raise ValueError("the secret must have 1 to 64 bytes")
    inner, outer = (F.lit(bytes(k ^ pad for k in key.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    text = (F.col(c) if isinstance(c, str) else c).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def hide_rare(customers: DataFrame, k: int) -> DataFrame:
    """Customers (id_cliente, region, departamento, tipo_plan) with attributes null where fewer than k share them.

    All are grouped anew after each attribute; nulls are equal. Customers in a group that is still too small at
    the end are left out. Groups are counted once and then only their counts are added up. ``id_cliente`` is unique.
    """
    shown = [F.col(c).alias(f"shown_{c}") for c in ATTRIBUTES]
    groups = customers.groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("n")).select(*ATTRIBUTES, "n", *shown)
    together = F.sum("n").over(Window.partitionBy(*[f"shown_{c}" for c in ATTRIBUTES]))
    for name in HIDDEN_FIRST:
        groups = groups.withColumn("together", together).withColumn(f"shown_{name}", F.when(F.col("together") >= k, F.col(f"shown_{name}")))
    groups = groups.withColumn("together", together).where(F.col("together") >= k)
    same = [F.col(f"c.{c}").eqNullSafe(F.col(f"g.{c}")) for c in ATTRIBUTES]
    return customers.alias("c").join(groups.alias("g"), same).select("c.id_cliente", *[F.col(f"g.shown_{c}").alias(c) for c in ATTRIBUTES])


def anonymised_complaints(complaints: DataFrame, customers: DataFrame, areas: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """Clean complaints with pseudonyms for ids, and attributes of their customers that at least k share.

    Complaints without an id are left out, as are those whose customer stays too easy to tell.
    """
    complaints = complaints.where("id_reclamo is not null")
    match = [normalize_text(c).alias(f"match_{c}") for c in ("region", "departamento")]
    known = customers.select("id_cliente", "tipo_plan", *match).join(F.broadcast(areas.select("region", "departamento", *match)), ["match_region", "match_departamento"], "left")
    filed = complaints.select("id_cliente").distinct().join(known, "id_cliente", "left").select("id_cliente", *ATTRIBUTES)
    channel = F.when(F.col("canal_ingreso").isin(*schemas.CHANNELS, schemas.UNKNOWN_CHANNEL), F.col("canal_ingreso"))
    return complaints.join(hide_rare(filed, k), "id_cliente").select(
        pseudonym("id_reclamo", secret).alias("complaint_key"), pseudonym("id_cliente", secret).alias("customer_key"),
        utc_month("fecha_apertura").alias("month"), "tipo_reclamo", channel.alias("canal_ingreso"),
        F.ceil(F.col("duracion_horas") / 24).alias("days"), F.col("csat_score").cast("double").alias("csat_score"), *ATTRIBUTES,
    )


def release_secret(spark: SparkSession, data_dir: str) -> str:
    """The secret kept in the work folder for releases, made up at random the first time."""
    path = work_dir(spark, data_dir, "release", "secret")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([(secrets.token_hex(32),)], "secret string").write.parquet(path, mode="overwrite")
    return spark.read.parquet(path).first()["secret"]


def anonymised_complaint_release(spark: SparkSession, data_dir: str, k: int = 5, secret: str | None = None) -> DataFrame:
    """Write the release table, replacing the earlier one, and return it.

    Without a ``secret`` the one in the work folder is used, so later releases have the same pseudonyms.
    """
    t = CleanTables(spark, data_dir)
    columns = ["id_reclamo", "id_cliente", "fecha_apertura", "fecha_cierre", "duracion_horas", "tipo_reclamo", "csat_score", "canal_ingreso"]
    complaints = complaint_rows(t.raw.complaints, t.raw.type_catalog, columns=columns)
    path = work_dir(spark, data_dir, "release", "complaints")
    write_parquet(anonymised_complaints(complaints, t.customers, t.raw.service_areas, secret or release_secret(spark, data_dir), k), path)
    return spark.read.parquet(path)
