"""Time-range lookups between two tables that share a key (for example a customer).

Spark has no native as-of or range join. Joining on the key alone would pair
every left row with every right row of the same key, which explodes for a key
that holds a large share of the rows. These operators instead cut time into
buckets of ``bucket_seconds``:

* inside one (key, bucket), left and right rows are unioned and ordered by
  time, and a running window answers "events so far" or "latest event so far";
  a window partition therefore holds one key's rows of one bucket only;
* across buckets, a small table with one row per (key, bucket) carries running
  totals and the latest/earliest event, computed with a window over buckets;
  its size is bounded by the time span, not by the number of rows;
* left rows are then matched to that table on the exact (key, bucket), a join
  with one right row per key, so no pair of rows is ever formed.

All times are whole epoch seconds (``unix_seconds``). Buckets default to one
hour: a window partition then holds one key's rows of one hour, which stays
small even for a key with a third of all rows, while the per-(key, bucket)
table never has more rows than the inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactlake.operators.dealing import deal

DAY = 86400
HOUR = 3600


def _bucket(c: str, bucket_seconds: int):
    return F.floor(F.col(c) / F.lit(bucket_seconds))


def _bucket_table(events: DataFrame, points: DataFrame, key: str, bucket_seconds: int, event_aggs, tasks: int | None) -> DataFrame:
    """One row per (key, bucket) seen on either side, with aggregates of its events."""
    ev = events.select(key, _bucket("_e", bucket_seconds).alias("_b"), F.lit(True).alias("_is_event"), *[
        F.col(c) for c in events.columns if c not in (key,)
    ])
    filler = points.select(key, _bucket("_t", bucket_seconds).alias("_b"), F.lit(False).alias("_is_event"), *[
        F.lit(None).cast(events.schema[c].dataType).alias(c) for c in events.columns if c not in (key,)
    ])
    buckets = deal(ev.unionByName(filler), tasks, key, "_b").groupBy(key, "_b").agg(*event_aggs)
    return deal(buckets, tasks, key)


def count_following(
    points: DataFrame,
    point_id: Sequence[str],
    events: DataFrame,
    key: str,
    point_time: str,
    event_time: str,
    horizon_seconds: int,
    bucket_seconds: int = HOUR,
    tasks: int | None = None,
) -> DataFrame:
    """For each point: events of the same key with time in (t, t + horizon], and the first such time.

    Returns ``point_id`` columns plus ``events_in_range`` (BIGINT) and ``first_event_time`` (TIMESTAMP).
    Points and events with a null key or time never match. ``tasks`` says how many tasks each
    shuffle deals rows to, by default the session's number.
    """
    ids = list(point_id)
    p = points.where(F.col(key).isNotNull() & F.col(point_time).isNotNull()).select(
        *ids, key, F.unix_seconds(F.col(point_time)).alias("_p")
    )
    e = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        key, F.unix_seconds(F.col(event_time)).alias("_e")
    )
    # Two query instants per point: its own time (start) and the end of the horizon.
    q = p.select(*ids, key, F.col("_p").alias("_t"), F.lit(0).alias("_role")).unionByName(
        p.select(*ids, key, (F.col("_p") + F.lit(horizon_seconds)).alias("_t"), F.lit(1).alias("_role"))
    )
    bt = _bucket_table(e, q, key, bucket_seconds, [
        F.count_if(F.col("_is_event")).alias("_n"), F.min("_e").alias("_first"),
    ], tasks)
    by_bucket, later_first = Window.partitionBy(key).orderBy("_b"), Window.partitionBy(key).orderBy(F.desc("_b"))
    bt = bt.select(
        key, "_b",
        F.coalesce(F.sum("_n").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.min("_first").over(later_first.rowsBetween(Window.unboundedPreceding, -1)).alias("_next_first"),
    )
    # Within a bucket, events sort before query instants at the same second, so a
    # running count includes events at exactly t and the "next" event is strictly later.
    rows = e.select(
        *[F.lit(None).cast(points.schema[c].dataType).alias(c) for c in ids], key,
        F.col("_e").alias("_t"), F.lit(None).cast("int").alias("_role"), F.lit(0).alias("_kind"), F.col("_e"),
    ).unionByName(q.select(*ids, key, "_t", "_role", F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_e")))
    rows = deal(rows.withColumn("_b", _bucket("_t", bucket_seconds)), tasks, key, "_b")
    # Both windows only ever grow from their start, so their cost is linear in the bucket's rows.
    w = Window.partitionBy(key, "_b").orderBy("_t", "_kind")
    backwards = Window.partitionBy(key, "_b").orderBy(F.desc("_t"), F.desc("_kind"))
    within = rows.select(
        *ids, key, "_b", "_t", "_role", "_kind",
        F.count("_e").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
        F.min("_e").over(backwards.rowsBetween(Window.unboundedPreceding, -1)).alias("_next"),
    ).where(F.col("_kind") == 1)
    joined = within.join(bt, [key, "_b"], "left").select(
        *ids, "_role", "_t",
        (F.col("_before") + F.col("_upto")).alias("_count_upto"),
        F.coalesce("_next", "_next_first").alias("_next_after"),
    )
    out = deal(joined, tasks, *ids).groupBy(*ids).agg(
        (F.sum(F.when(F.col("_role") == 1, F.col("_count_upto")))
         - F.sum(F.when(F.col("_role") == 0, F.col("_count_upto")))).alias("events_in_range"),
        F.max(F.when(F.col("_role") == 0, F.col("_t"))).alias("_start"),
        F.max(F.when(F.col("_role") == 0, F.col("_next_after"))).alias("_next"),
    )
    first = F.when(F.col("_next") <= F.col("_start") + F.lit(horizon_seconds), F.timestamp_seconds(F.col("_next")))
    return out.select(*ids, F.col("events_in_range").cast("bigint"), first.alias("first_event_time"))


def latest_preceding(
    points: DataFrame,
    point_id: Sequence[str],
    events: DataFrame,
    key: str,
    point_time: str,
    event_time: str,
    horizon_seconds: int,
    payload: Sequence[str],
    bucket_seconds: int = HOUR,
    tasks: int | None = None,
) -> DataFrame:
    """For each point: the latest event of the same key with time in [t - horizon, t].

    Returns ``point_id`` columns, ``event_time`` (TIMESTAMP) and the ``payload``
    columns of that event, all null when there is none. Among events at the same
    latest second, the one with the largest payload tuple is taken. ``tasks`` as in ``count_following``.
    """
    ids = list(point_id)
    pay = list(payload)
    p = points.where(F.col(key).isNotNull() & F.col(point_time).isNotNull()).select(
        *ids, key, F.unix_seconds(F.col(point_time)).alias("_t")
    )
    e = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        key, F.unix_seconds(F.col(event_time)).alias("_e"), *pay
    )
    packed = F.struct(F.col("_e").alias("e"), *[F.col(c).alias(c) for c in pay])
    bt = _bucket_table(e, p, key, bucket_seconds, [F.max(F.when(F.col("_is_event"), packed)).alias("_last")], tasks)
    by_bucket = Window.partitionBy(key).orderBy("_b")
    bt = bt.select(
        key, "_b",
        F.last("_last", ignorenulls=True).over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"),
    )
    rows = e.select(
        *[F.lit(None).cast(points.schema[c].dataType).alias(c) for c in ids], key,
        F.col("_e").alias("_t"), F.lit(0).alias("_kind"), packed.alias("_ev"),
    ).unionByName(p.select(*ids, key, "_t", F.lit(1).alias("_kind"), F.lit(None).cast(e.select(packed).schema[0].dataType).alias("_ev")))
    rows = deal(rows.withColumn("_b", _bucket("_t", bucket_seconds)), tasks, key, "_b")
    # Events sort before points at the same second (the window is inclusive) and,
    # among themselves, by payload so the last one is the largest.
    w = Window.partitionBy(key, "_b").orderBy("_t", "_kind", "_ev")
    within = rows.select(
        *ids, key, "_b", "_t", "_kind",
        F.last("_ev", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_in"),
    ).where(F.col("_kind") == 1)
    best = within.join(bt, [key, "_b"], "left").select(*ids, "_t", F.coalesce("_in", "_prev").alias("_m"))
    hit = F.col("_m.e") >= F.col("_t") - F.lit(horizon_seconds)
    return best.select(
        *ids,
        F.when(hit, F.timestamp_seconds(F.col("_m.e"))).alias(event_time),
        *[F.when(hit, F.col(f"_m.{c}")).alias(c) for c in pay],
    )


def sessionize(
    events: DataFrame,
    key: str,
    time_col: str,
    gap_seconds: int,
    bucket_seconds: int = HOUR,
    distinct_col: str | None = None,
) -> DataFrame:
    """Sessions: maximal runs of a key's events where each follows the previous by at most the gap.

    Sessions are first cut inside each (key, bucket); a bucket's first local
    session continues the previous non-empty bucket's last one when the gap
    between them is small enough. Global session numbers come from a running
    sum over the small per-(key, bucket) table, so a key with a third of all
    events is still spread over its buckets. Returns key, session_start,
    session_end, events and (if ``distinct_col``) distinct_events.
    """
    e = events.where(F.col(key).isNotNull() & F.col(time_col).isNotNull()).select(
        key, F.unix_seconds(F.col(time_col)).alias("_t"), *([F.col(distinct_col).alias("_d")] if distinct_col else [])
    ).withColumn("_b", _bucket("_t", bucket_seconds))
    w = Window.partitionBy(key, "_b").orderBy("_t")
    prev = F.lag("_t").over(w)
    starts = F.when(prev.isNull() | (F.col("_t") - prev > gap_seconds), 1).otherwise(0)
    local = e.withColumn("_new", starts).withColumn(
        "_i", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1
    )
    per_bucket = local.groupBy(key, "_b").agg(
        F.max("_i").alias("_last_i"), F.min("_t").alias("_first_t"), F.max("_t").alias("_last_t")
    )
    wb = Window.partitionBy(key).orderBy("_b")
    prev_last = F.lag("_last_t").over(wb)
    cont = F.when(prev_last.isNotNull() & (F.col("_first_t") - prev_last <= gap_seconds), 1).otherwise(0)
    n_b = F.col("_last_i") + 1
    per_bucket = per_bucket.withColumn("_c", cont).withColumn(
        "_total", F.sum(n_b - F.col("_c")).over(wb.rowsBetween(Window.unboundedPreceding, 0))
    ).select(key, "_b", (F.col("_total") - n_b).alias("_base"))
    numbered = local.join(per_bucket, [key, "_b"]).withColumn("_sid", F.col("_base") + F.col("_i"))
    aggs = [F.min("_t").alias("_s"), F.max("_t").alias("_e"), F.count(F.lit(1)).alias("events")]
    if distinct_col:
        aggs.append(F.count_distinct("_d").alias("distinct_events"))
    out = numbered.groupBy(key, "_sid").agg(*aggs)
    cols = [key, F.timestamp_seconds("_s").alias("session_start"), F.timestamp_seconds("_e").alias("session_end"), "events"]
    return out.select(*cols, *(["distinct_events"] if distinct_col else []))
