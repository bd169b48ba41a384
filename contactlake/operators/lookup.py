"""Joins to small reference tables.

Reference tables read from files (the type catalogue, the service areas) are
joined plainly: Spark's planner knows their file size and broadcasts them only
while that size is under ``spark.sql.autoBroadcastJoinThreshold``, falling back
to a shuffle join beyond it, and adaptive execution re-checks the size at run
time. ``bounded_broadcast`` is for derived tables whose size Spark cannot
estimate: it counts rows first and broadcasts only under a fixed bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 100_000


def bounded_broadcast(ref: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``ref`` with a broadcast hint if it has at most ``max_rows`` rows."""
    if ref.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(ref)
    return ref


def map_through_catalog(
    df: DataFrame,
    column: str,
    catalog: DataFrame,
    key_col: str,
    value_col: str,
    match_key,
    default: str,
    out_col: str | None = None,
) -> DataFrame:
    """Replace ``column`` by the catalogue value of ``match_key(column)``, else ``default``.

    ``catalog`` must hold each key at most once. The lookup is a left join, so
    rows are never multiplied or lost.
    """
    out_col = out_col or column
    cat = catalog.select(F.col(key_col).alias("_cat_key"), F.col(value_col).alias("_cat_value"))
    joined = df.withColumn("_match_key", match_key(F.col(column))).join(
        cat, F.col("_match_key") == F.col("_cat_key"), "left"
    )
    mapped = F.coalesce(F.col("_cat_value"), F.lit(default))
    cols = [mapped.alias(out_col) if c == out_col else F.col(c) for c in df.columns]
    if out_col not in df.columns:
        cols.append(mapped.alias(out_col))
    return joined.select(*cols)


def reference_spelling_map(ref: DataFrame, column: str) -> DataFrame:
    """Distinct reference spellings keyed by their case-insensitive, space-trimmed form.

    When two spellings share a key, the smallest one is kept so the map is a function.
    """
    key = F.lower(F.btrim(F.col(column), F.lit(" ")))
    return ref.where(F.col(column).isNotNull()).groupBy(key.alias("_ref_key")).agg(F.min(column).alias("_ref_value"))


def canonicalize(df: DataFrame, column: str, ref: DataFrame, ref_column: str, out_col: str | None = None) -> DataFrame:
    """Reference spelling of ``column`` matched ignoring case and edge spaces, else the trimmed value."""
    out_col = out_col or column
    m = reference_spelling_map(ref, ref_column)
    key = F.lower(F.btrim(F.col(column), F.lit(" ")))
    joined = df.withColumn("_val_key", key).join(m, F.col("_val_key") == F.col("_ref_key"), "left")
    value = F.when(F.col(column).isNotNull(), F.coalesce(F.col("_ref_value"), F.btrim(F.col(column), F.lit(" "))))
    cols = [value.alias(out_col) if c == out_col else F.col(c) for c in df.columns]
    if out_col not in df.columns:
        cols.append(value.alias(out_col))
    return joined.select(*cols)
