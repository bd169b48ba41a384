"""Complaints past the regulator's deadline, watched over the stream of status updates.

The stream's state holds the last word on every moment at which a complaint's status changed. An update
of a moment sends its last word on again, and opening and resolution are taken from the newest words, so a
late or corrected update adds, changes or withdraws a flag. Deadlines are applied when flags are read: a complaint
becomes overdue by time alone, without an update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake import schemas
from contactlake.functions.text import normalize_text
from contactlake.functions.timeparse import parse_utc_timestamp
from contactlake.operators.lookup import map_through_catalog
from contactlake.plans.case_history import status_changes
from contactlake.plans.inputs import load_raw
from contactlake.session import read_table
from contactlake.streaming.runner import read_sink, read_stream, run_to_sink

RESOLVED = ("resuelto", "cerrado")


def last_words(updates: DataFrame) -> DataFrame:
    """The last word on each moment of each complaint in a stream of status updates, sent on again at each update."""
    return status_changes(updates).groupBy("id_reclamo", "changed_at").agg(F.max(F.struct("exported_at", "estado")).alias("last"))


def complaint_times(words: DataFrame) -> DataFrame:
    """When each complaint was opened and first resolved, by the latest of the last words on each moment."""
    # A later word is never smaller, so the greatest one is the latest. One shuffle brings a complaint's words together.
    moments = words.repartition("id_reclamo").groupBy("id_reclamo", "changed_at").agg(F.max("last").alias("last"))
    resolved = F.when(F.col("last.estado").isin(*RESOLVED), F.col("changed_at"))
    return moments.groupBy("id_reclamo").agg(F.min("changed_at").alias("opened_at"), F.min(resolved).alias("first_resolved"))


def overdue(times: DataFrame, complaints: DataFrame, type_catalog: DataFrame, deadlines: DataFrame, as_of: str) -> DataFrame:
    """The complaints that by ``as_of`` were not resolved in the hours allowed for their type."""
    typed = map_through_catalog(
        complaints.select("id_reclamo", "tipo_reclamo"), "tipo_reclamo", type_catalog, "raw_spelling", "canonical_type",
        normalize_text, schemas.DEFAULT_COMPLAINT_TYPE,
    ).groupBy("id_reclamo").agg(F.min("tipo_reclamo").alias("tipo_reclamo"))
    limits = deadlines.select(F.col("canonical_type").alias("tipo_reclamo"), "deadline_hours")
    now = parse_utc_timestamp(F.lit(as_of))
    timed = times.join(typed, "id_reclamo").join(limits, "tipo_reclamo").select(
        "id_reclamo", "tipo_reclamo", "opened_at",
        F.timestamp_micros(F.unix_micros("opened_at") + F.col("deadline_hours") * 3_600_000_000).alias("deadline_at"),
        F.when(F.col("first_resolved") <= now, F.col("first_resolved")).alias("resolved_at"),
    )
    return timed.where((F.col("deadline_at") < now) & (F.col("resolved_at").isNull() | (F.col("resolved_at") > F.col("deadline_at"))))


def stream_overdue_complaints(spark: SparkSession, data_dir: str, as_of: str = schemas.DEFAULT_AS_OF) -> DataFrame:
    """Complaints past their deadline at ``as_of``, after following every status update that has arrived."""
    words = last_words(read_stream(spark, data_dir, schemas.STATUS_UPDATES_TABLE, schemas.STATUS_UPDATES))
    sink = run_to_sink(words, spark, data_dir, "complaint_moments", output_mode="update")
    raw = load_raw(spark, data_dir)
    deadlines = read_table(spark, data_dir, schemas.DEADLINES_TABLE, schemas.DEADLINES)
    return overdue(complaint_times(read_sink(spark, sink, words.schema)), raw.complaints, raw.type_catalog, deadlines, as_of)
