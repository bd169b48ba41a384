"""Dealing rows to as many tasks as their volume needs.

``spark.sql.shuffle.partitions`` is one number for every table, and adaptive execution only merges partitions
that are too small. Shuffles of large tables therefore name their own number of tasks, so that what one task
reads and sorts stays the same as tables grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contactlake.session import stored_bytes

#: Bytes of stored tables whose rows one task takes.
TASK_BYTES = 8 * 2**20


def tasks_for(spark: SparkSession, *paths: str) -> int | None:
    """How many tasks the rows of these tables need; None while the session's own number is enough."""
    tasks = -(-sum(stored_bytes(spark, p) for p in paths) // TASK_BYTES)
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def deal(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Rows of equal ``keys`` brought together in ``tasks`` tasks; with None Spark deals them where it needs to."""
    return df.repartition(tasks, *keys) if tasks else df
