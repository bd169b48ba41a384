"""Days on which a region receives far more complaints of one type than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactlake.functions.numeric import half_up_quotient, sql_half_up_quotient
from contactlake.functions.text import normalize_text
from contactlake.functions.timeparse import utc_date
from contactlake.operators.lookup import reference_spelling_map
from contactlake.plans.cleaning import CLEAN_TABLES_CTE, CleanTables, complaint_rows

BASELINE_DAYS, FACTOR, MINIMUM = 28, 3, 3


def spikes(counts: DataFrame, groups: list[str], days: int = BASELINE_DAYS, factor: int = FACTOR, minimum: int = MINIMUM) -> DataFrame:
    """Days whose count is above the mean of the ``days`` before plus ``factor`` standard deviations.

    ``counts`` has rows of (day, groups, n) for days with n above 0; all other days count as 0. The test
    is made in whole numbers, so a day exactly at the limit gives no alert. Days for which the table doesn't
    reach back far enough give none either.
    """
    first = counts.agg(F.min("day")).first()[0]
    before = Window.partitionBy(*groups).orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    total, squares = (F.coalesce(F.sum(value).over(before), F.lit(0)) for value in (F.col("n"), F.col("n") * F.col("n")))
    summed = counts.select("day", *groups, "n", total.alias("total"), squares.alias("squares"))
    above = F.col("n") * days - F.col("total")
    spread = F.col("squares") * days - F.col("total") * F.col("total")
    late_enough = F.datediff("day", F.lit(first).cast("date")) >= days
    return summed.where(late_enough & (F.col("n") >= minimum) & (above > 0) & (above * above > spread * factor**2)).select(
        "day", *groups, F.col("n").alias("complaints"), half_up_quotient(F.col("total"), F.lit(days), 2).alias("expected")
    )


def complaint_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per day, region and complaint type; complaints of unknown regions don't count."""
    t = CleanTables(spark, data_dir)
    complaints = complaint_rows(t.raw.complaints, t.raw.type_catalog).select("region", "tipo_reclamo", utc_date("fecha_apertura").alias("day"))
    regions = reference_spelling_map(t.raw.service_areas, "region")
    placed = complaints.join(regions, normalize_text("region") == F.col("_ref_key"))
    counts = placed.groupBy("day", F.col("_ref_value").alias("region"), "tipo_reclamo").agg(F.count(F.lit(1)).alias("n"))
    return spikes(counts, ["region", "tipo_reclamo"])


COMPLAINT_SPIKE_ALERTS_SQL = f"""{CLEAN_TABLES_CTE},
regions AS (SELECT lower(trim(region, ' ')) AS k, min(region) AS region FROM service_areas GROUP BY 1),
cases AS (SELECT DISTINCT id_reclamo, fecha_apertura::DATE AS day, regions.region, tipo_reclamo
  FROM clean_complaints c JOIN regions ON lower(trim(c.region, ' ')) = k),
counts AS (SELECT day, region, tipo_reclamo, count(*) AS n FROM cases GROUP BY ALL),
spine AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM counts),
filled AS (SELECT s.day, g.region, g.tipo_reclamo, coalesce(n, 0) AS n
  FROM spine s CROSS JOIN (SELECT DISTINCT region, tipo_reclamo FROM counts) g LEFT JOIN counts USING (day, region, tipo_reclamo)),
usual AS (SELECT *, sum(n) OVER w AS total, sum(n * n) OVER w AS squares, row_number() OVER (PARTITION BY region, tipo_reclamo ORDER BY day) AS place
  FROM filled WINDOW w AS (PARTITION BY region, tipo_reclamo ORDER BY day ROWS BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING))
SELECT day, region, tipo_reclamo, n AS complaints, {sql_half_up_quotient('total', str(BASELINE_DAYS), 2)} AS expected
FROM usual WHERE place > {BASELINE_DAYS} AND n >= {MINIMUM} AND {BASELINE_DAYS} * n > total
  AND ({BASELINE_DAYS} * n - total) ** 2 > {FACTOR**2} * ({BASELINE_DAYS} * squares - total ** 2)
"""
