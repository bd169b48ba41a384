"""What happened to each complaint: its states over time, and one log of all its events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactlake import schemas
from contactlake.functions.numeric import half_up_quotient_rowwise, sql_half_up_quotient
from contactlake.functions.text import normalize_text
from contactlake.functions.timeparse import epoch_seconds, parse_utc_timestamp
from contactlake.operators.dealing import deal, tasks_for
from contactlake.plans.cleaning import CLEAN_TABLES_CTE, CleanTables, complaint_rows, sql_parse_ts
from contactlake.session import read_table, table_path

#: Events of one moment in the order in which they are listed.
EVENTS = ("apertura", "estado", "llamada", "cierre")


def status_changes(updates: DataFrame) -> DataFrame:
    """Status updates with parsed times; those without a complaint or a readable time of change are left out."""
    return updates.select(
        "id_reclamo", parse_utc_timestamp("fecha_cambio").alias("changed_at"), parse_utc_timestamp("fecha_exportacion").alias("exported_at"),
        normalize_text("estado").alias("estado"), "num_reescalamientos",
    ).where("id_reclamo is not null and changed_at is not null")


def state_versions(updates: DataFrame, tasks: int | None = None) -> DataFrame:
    """The states of every complaint with the period in which each was valid.

    Of updates about the same moment, the one exported last counts (unreadable export times first; of
    several, the greatest state and escalation count). An update that changes nothing starts no version.
    Input order and repeated rows don't matter. One shuffle brings a complaint's updates together, in ``tasks``
    tasks or the session's number.
    """
    changes = status_changes(updates)
    together = deal(changes, tasks, "id_reclamo") if tasks else changes.repartition("id_reclamo")
    moments = together.groupBy("id_reclamo", "changed_at").agg(
        F.max(F.struct("exported_at", "estado", "num_reescalamientos")).alias("last")
    )
    order = Window.partitionBy("id_reclamo").orderBy("changed_at")
    state = F.struct("last.estado", "last.num_reescalamientos")
    changes = moments.withColumn("before", F.lag(state).over(order)).where(
        F.col("before").isNull() | ~F.col("last.estado").eqNullSafe(F.col("before.estado"))
        | ~F.col("last.num_reescalamientos").eqNullSafe(F.col("before.num_reescalamientos"))
    )
    return changes.select(
        "id_reclamo", F.row_number().over(order).cast("long").alias("version"), "last.estado", "last.num_reescalamientos",
        F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(order).alias("valid_to"),
    )


def complaint_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complaint's history of states and escalations, from late, repeated and corrected exports."""
    updates = read_table(spark, data_dir, schemas.STATUS_UPDATES_TABLE, schemas.STATUS_UPDATES)
    return state_versions(updates, tasks_for(spark, table_path(data_dir, schemas.STATUS_UPDATES_TABLE)))


STATE_HISTORY_CTE = f"""
moments AS (
  SELECT id_reclamo, {sql_parse_ts('fecha_cambio')} AS changed_at, lower(trim(estado, ' ')) AS estado, num_reescalamientos,
    {sql_parse_ts('fecha_exportacion')} AS exported_at
  FROM complaint_status_updates),
last_word AS (
  SELECT id_reclamo, changed_at, estado, num_reescalamientos FROM moments WHERE id_reclamo IS NOT NULL AND changed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_reclamo, changed_at
    ORDER BY exported_at DESC NULLS LAST, estado DESC NULLS LAST, num_reescalamientos DESC NULLS LAST) = 1),
changed AS (
  SELECT * FROM last_word WINDOW w AS (PARTITION BY id_reclamo ORDER BY changed_at)
  QUALIFY row_number() OVER w = 1 OR estado IS DISTINCT FROM lag(estado) OVER w
    OR num_reescalamientos IS DISTINCT FROM lag(num_reescalamientos) OVER w),
state_history AS (
  SELECT id_reclamo, row_number() OVER w AS version, estado, num_reescalamientos, changed_at AS valid_from, lead(changed_at) OVER w AS valid_to
  FROM changed WINDOW w AS (PARTITION BY id_reclamo ORDER BY changed_at))"""

COMPLAINT_STATE_HISTORY_SQL = f"WITH {STATE_HISTORY_CTE.strip()}\nSELECT * FROM state_history"


def case_events(cases: DataFrame, history: DataFrame, calls: DataFrame, links: DataFrame, tasks: int | None = None) -> DataFrame:
    """All events of the given complaints in order of time, with the hours since the event before.

    ``cases`` has one row per complaint. Opening, states, calls and closing meet in one shuffle by complaint;
    events of complaints that aren't among the cases are dropped there. Rows are dealt to ``tasks`` tasks,
    or the session's number.
    """
    event = lambda name, time, detail: F.struct(F.col(time).alias("event_time"), F.lit(EVENTS.index(name)).alias("place"), detail.alias("detail"))
    nothing = F.lit(None).cast("string")
    ends = cases.select("id_reclamo", F.explode(F.array(event("apertura", "fecha_apertura", nothing), event("cierre", "fecha_cierre", nothing))).alias("e"))
    states = history.select("id_reclamo", event("estado", "valid_from", F.col("estado")).alias("e"))
    linked = deal(links.where("id_reclamo is not null"), tasks, "id_atencion").distinct().join(calls.where("fecha_llamada is not null"), "id_atencion")
    contacts = linked.select("id_reclamo", event("llamada", "fecha_llamada", F.col("resultado")).alias("e"))
    own = Window.partitionBy("id_reclamo")
    events = ends.unionByName(states).unionByName(contacts).where("id_reclamo is not null")
    known = deal(events, tasks, "id_reclamo").withColumn("known", F.min("e.place").over(own) == 0).where("known")
    order = own.orderBy("e")
    seconds = epoch_seconds("e.event_time") - F.lag(epoch_seconds("e.event_time")).over(order)
    return known.select(
        "id_reclamo", F.row_number().over(order).cast("long").alias("position"), "e.event_time",
        F.element_at(F.array(*[F.lit(e) for e in EVENTS]), F.col("e.place") + 1).alias("event"), "e.detail",
        half_up_quotient_rowwise(seconds, F.lit(3600), 2).alias("hours_since_previous"),
    )


def complaint_case_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One log of every clean complaint: opening, state changes, the calls about it, and closing."""
    t = CleanTables(spark, data_dir)
    links = read_table(spark, data_dir, schemas.CALL_LINKS_TABLE, schemas.CALL_LINKS)
    cases = complaint_rows(t.raw.together("complaints", "id_reclamo"), t.raw.type_catalog, columns=["id_reclamo", "fecha_apertura", "fecha_cierre"])
    return case_events(cases, complaint_state_history(spark, data_dir), t.calls, links, t.raw.tasks("complaints"))


COMPLAINT_CASE_TIMELINE_SQL = f"""{CLEAN_TABLES_CTE},
{STATE_HISTORY_CTE.strip()},
cases AS (SELECT DISTINCT id_reclamo, fecha_apertura, fecha_cierre FROM clean_complaints WHERE id_reclamo IS NOT NULL),
events AS (
  SELECT id_reclamo, fecha_apertura AS event_time, 0 AS place, 'apertura' AS event, NULL AS detail FROM cases
  UNION ALL SELECT id_reclamo, fecha_cierre, 3, 'cierre', NULL FROM cases
  UNION ALL SELECT id_reclamo, valid_from, 1, 'estado', estado FROM state_history SEMI JOIN cases USING (id_reclamo)
  UNION ALL SELECT id_reclamo, fecha_llamada, 2, 'llamada', resultado
    FROM (SELECT DISTINCT id_atencion, id_reclamo FROM call_complaint_links) JOIN clean_calls USING (id_atencion) SEMI JOIN cases USING (id_reclamo)
    WHERE fecha_llamada IS NOT NULL)
SELECT id_reclamo, row_number() OVER w AS position, event_time, event, detail,
  {sql_half_up_quotient('epoch(event_time)::BIGINT - epoch(lag(event_time) OVER w)::BIGINT', '3600', 2)} AS hours_since_previous
FROM events WINDOW w AS (PARTITION BY id_reclamo ORDER BY event_time, place, detail NULLS FIRST)
"""


def process_steps(timeline: DataFrame) -> DataFrame:
    """How often each step of a case follows another, in how many cases, and how long that takes.

    A step is an event with, for state changes, its state; after the last one comes ``fin``. ``timeline`` has rows
    of (id_reclamo, position, event, detail, hours_since_previous). A case's steps are already together there, so
    only counts per pair of steps and waiting time are shuffled.
    """
    case = Window.partitionBy("id_reclamo").orderBy("position")
    state = F.when(F.col("event") == "estado", F.col("detail"))
    after = lambda c: F.lead(c).over(case)
    moves = timeline.withColumn("state", state).select(
        "id_reclamo", F.col("event").alias("from_event"), F.col("state").alias("from_state"),
        F.coalesce(after("event"), F.lit("fin")).alias("to_event"), after("state").alias("to_state"), after("hours_since_previous").alias("hours"),
    )
    pair = ["from_event", "from_state", "to_event", "to_state"]
    # The smallest waiting time of a pair in a case stands for that case.
    per_case = moves.groupBy("id_reclamo", *pair, "hours").agg(F.count(F.lit(1)).alias("n"))
    first = F.row_number().over(Window.partitionBy("id_reclamo", *pair).orderBy("hours")) == 1
    waits = per_case.withColumn("first", first).groupBy(*pair, "hours").agg(F.sum("n").alias("n"), F.count_if("first").alias("cases"))
    reached, total = F.sum("n").over(Window.partitionBy(*pair).orderBy("hours")), F.sum("n").over(Window.partitionBy(*pair))
    ranked = waits.select("*", reached.alias("reached"), total.alias("total"))
    rank = lambda percent: F.min(F.when(100 * F.col("reached") >= percent * F.col("total"), F.col("hours")))
    steps = ranked.groupBy(*pair).agg(F.sum("n").alias("transitions"), F.sum("cases").alias("complaints"), rank(50).alias("median_hours"), rank(90).alias("p90_hours"))
    share = F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_event", "from_state"))
    return steps.select(*pair, "transitions", "complaints", share.alias("share"), "median_hours", "p90_hours")


def complaint_process_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complaints move from step to step: where they wait, and where they go round in circles."""
    return process_steps(complaint_case_timeline(spark, data_dir))


COMPLAINT_PROCESS_MAP_SQL = f"""WITH timeline AS ({COMPLAINT_CASE_TIMELINE_SQL}),
steps AS (SELECT *, CASE WHEN event = 'estado' THEN detail END AS state FROM timeline),
moves AS (
  SELECT id_reclamo, event AS from_event, state AS from_state, coalesce(lead(event) OVER w, 'fin') AS to_event,
    lead(state) OVER w AS to_state, lead(hours_since_previous) OVER w AS hours
  FROM steps WINDOW w AS (PARTITION BY id_reclamo ORDER BY position)),
pairs AS (
  SELECT from_event, from_state, to_event, to_state, count(*) AS transitions, count(DISTINCT id_reclamo) AS complaints,
    list_sort(list(hours)) AS waits FROM moves GROUP BY ALL)
SELECT from_event, from_state, to_event, to_state, transitions, complaints,
  transitions / sum(transitions) OVER (PARTITION BY from_event, from_state) AS share,
  waits[(transitions * 50 + 99) // 100] AS median_hours, waits[(transitions * 90 + 99) // 100] AS p90_hours
FROM pairs
"""
