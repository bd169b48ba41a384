"""Synthetic raw tables shaped like the operator's exports.

By default each generator produces as many rows as the corresponding raw
table of ``data_dir`` and draws customers and service areas from it, so the
synthetic tables grow with the real ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contactlake.plans.inputs import load_raw
from contactlake.sources.synthetic import (
    generate_app_logs_df,
    generate_calls_df,
    generate_complaints_df,
    generate_customers_df,
)

DEFAULT_SEED = 42
DEFAULT_AS_OF = "2026-01-01"


def generate_customers(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = DEFAULT_SEED,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """n synthetic customers (default: as many as the raw customer table)."""
    raw = load_raw(spark, data_dir)
    n = raw.customers.count() if n is None else n
    return generate_customers_df(spark, raw.service_areas, n, seed, as_of)


def generate_complaints(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = DEFAULT_SEED,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """n synthetic complaints over the raw table's customers (default n: raw complaint rows)."""
    raw = load_raw(spark, data_dir)
    n = raw.complaints.count() if n is None else n
    return generate_complaints_df(spark, raw.customers, raw.service_areas, n, seed, as_of)


def generate_app_logs(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = DEFAULT_SEED,
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """n synthetic app events with event-dependent JSON payloads (default n: raw app-log rows)."""
    raw = load_raw(spark, data_dir)
    n = raw.app_logs.count() if n is None else n
    return generate_app_logs_df(spark, raw.customers, n, seed, as_of)


def generate_calls(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = DEFAULT_SEED,
                   as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """n synthetic call-centre contacts (default n: raw call rows)."""
    raw = load_raw(spark, data_dir)
    n = raw.calls.count() if n is None else n
    return generate_calls_df(spark, raw.customers, n, seed, as_of)
