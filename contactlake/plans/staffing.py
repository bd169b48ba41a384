"""How many call-centre agents each half hour of the week needs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.functions.timeparse import epoch_seconds, parse_utc_timestamp, utc_date
from contactlake.plans.inputs import load_raw

SLOT_SECONDS = 1800


def agents_needed(calls: float, handling: float | None, within: int = 60, served: float = 0.8) -> int | None:
    """The fewest agents with which a share ``served`` of a slot's callers wait ``within`` seconds at most.

    Calls come at random, and callers queue until one of the agents is free (Erlang C). ``handling`` is the mean
    length of a call in seconds; without it the answer is null.
    """
    if handling is None:
        return None
    load = calls * handling / SLOT_SECONDS
    # The inverse probability that all agents are busy if nobody queues, built up agent by agent.
    agents, inverse = 0, 1.0
    while True:
        agents += 1
        inverse = 1 + inverse * agents / load
        if agents > load:
            waits = 1 / (inverse * (1 - load / agents) + load / agents)
            if 1 - waits * math.exp(-(agents - load) * within / handling) >= served:
                return agents


def staffing_plan(calls: DataFrame) -> DataFrame:
    """Calls, their mean length and the agents needed per weekday (1 is Monday) and half hour, in UTC.

    Repeated rows count once, and rows without a readable time are left out. Handling times outside 1 second to
    1 day tell nothing about the mean. Calls are added up per day and half hour first, so all later steps and the
    per-row function see at most 336 slots.
    """
    rows = calls.distinct().withColumn("at", parse_utc_timestamp("fecha_llamada")).where("at is not null")
    handled = F.when(F.col("tiempo_atencion_seg").between(1, 86400), F.col("tiempo_atencion_seg"))
    slot = F.floor(F.pmod(epoch_seconds("at"), F.lit(86400)) / SLOT_SECONDS)
    daily = rows.groupBy(utc_date("at").alias("day"), slot.alias("slot")).agg(
        F.count(F.lit(1)).alias("calls"), F.sum(handled).alias("seconds"), F.count(handled).alias("handled")
    ).withColumn("weekday", F.weekday("day").cast("long") + 1)
    days = daily.groupBy("weekday").agg(F.count_distinct("day").alias("days"))
    slots = daily.groupBy("weekday", "slot").agg(*[F.sum(c).alias(c) for c in ("calls", "seconds", "handled")]).join(days, "weekday")
    needed = F.udf(agents_needed, "long", useArrow=False)
    return slots.select(
        "weekday", F.format_string("%02d:%02d", F.floor(F.col("slot") / 2), F.col("slot") % 2 * 30).alias("slot_start"), "calls",
        (F.col("calls") / F.col("days")).alias("calls_per_day"), F.try_divide("seconds", "handled").alias("mean_handling_sec"),
    ).withColumn("agents", needed("calls_per_day", "mean_handling_sec"))


def call_staffing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agents needed in each half hour of the week so that 80% of callers wait a minute at most."""
    return staffing_plan(load_raw(spark, data_dir).calls)
