"""The regulator's published indicators beside the company's own figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.functions.text import normalize_text
from contactlake.functions.timeparse import utc_month
from contactlake.plans.cleaning import CleanTables, complaint_rows
from contactlake.plans.exports import regulator_indicator_versions

COMPLAINT_RATE, RESOLUTION_TIME = "reclamos_por_mil", "tiempo_medio_atencion"
AREA = ["area_region", "area_departamento"]


def _with_area(df: DataFrame) -> DataFrame:
    """Add the area in the form in which spellings are compared."""
    return df.withColumns({f"area_{c}": normalize_text(c) for c in ("region", "departamento")})


def reconcile(versions: DataFrame, complaints: DataFrame, customers: DataFrame, areas: DataFrame) -> DataFrame:
    """Reported and own value of both indicators for every area and every month that the regulator reports.

    ``complaints`` has one row per complaint. Of several spellings of an area, the value delivered last counts,
    then the greatest. A month is one written yyyy-MM. The own rate is null in an area without customers, the own
    resolution time in one without complaints that month. Only totals per area and month meet in joins.
    """
    figures = _with_area(versions.where(F.col("indicador").isin(COMPLAINT_RATE, RESOLUTION_TIME) & F.col("periodo").rlike(r"\A\d{4}-(0[1-9]|1[0-2])\z")))
    reported = figures.groupBy(*AREA, "periodo", "indicador").agg(F.max(F.struct("delivered_at", "valor"))["valor"].alias("reported"))
    filed = _with_area(complaints).groupBy(*AREA, utc_month("fecha_apertura").alias("periodo")).agg(
        F.count(F.lit(1)).alias("filed"), F.avg("duracion_horas").alias("hours")
    )
    living = _with_area(customers).groupBy(*AREA).agg(F.count(F.lit(1)).alias("customers"))
    # Every area has a row for every month: the months travel along with the areas as one short list.
    months = figures.agg(F.collect_set("periodo").alias("months")).first()["months"]
    wanted = _with_area(areas).withColumn("periodo", F.explode(F.lit(months).cast("array<string>")))
    wanted = wanted.withColumn("indicador", F.explode(F.array(F.lit(COMPLAINT_RATE), F.lit(RESOLUTION_TIME))))
    found = wanted.join(reported, [*AREA, "periodo", "indicador"], "left").join(filed, [*AREA, "periodo"], "left").join(living, AREA, "left")
    rate = F.try_divide(1000 * F.coalesce("filed", F.lit(0)), F.col("customers"))
    own = F.when(F.col("indicador") == COMPLAINT_RATE, rate).otherwise(F.col("hours"))
    return found.select("region", "departamento", "periodo", "indicador", "reported", own.alias("own"), (F.col("reported") - own).alias("difference"))


def regulator_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the regulator's complaint rate and mean resolution time differ from the company's own."""
    t = CleanTables(spark, data_dir)
    complaints = complaint_rows(t.raw.complaints, t.raw.type_catalog, columns=["id_reclamo", "region", "departamento", "fecha_apertura", "duracion_horas"])
    return reconcile(regulator_indicator_versions(spark, data_dir), complaints, t.customers, t.raw.service_areas)
