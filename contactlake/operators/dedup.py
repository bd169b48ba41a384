"""Keeping one row per key.

``dedup_by_key`` keeps, for every key value (null is one value), the row whose
remaining columns are smallest in order, comparing column by column with nulls
first. The survivor therefore does not depend on partitioning or task timing.

It is a ``groupBy(key).agg(min(struct(...)))``: Spark aggregates partially on
each map task before the shuffle, so a key held by a third of all rows still
sends at most one row per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per key, keeping the smallest row by ``order`` (default: all other columns)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = list(order) if order is not None else rest
    tail = [c for c in rest if c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"_t{i}") for i, c in enumerate(tail)])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    names = {c: f"_best._o{i}" for i, c in enumerate(order)}
    names.update({c: f"_best._t{i}" for i, c in enumerate(tail)})
    return best.select(*[F.col(c) if c in keys else F.col(names[c]).alias(c) for c in df.columns])


def distinct_key_count(df: DataFrame, key: str) -> DataFrame:
    """One row: the number of distinct key values, null counted as one value."""
    return df.select(key).distinct().agg(F.count(F.lit(1)).alias("distinct_keys"))
