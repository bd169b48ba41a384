"""State history, overdue flags and spike alerts, against plain Python on made-up updates."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from contactlake import schemas
from contactlake.plans import alerts, case_history
from contactlake.streaming import overdue

STATES = ["resuelto", " En_Proceso", "escalado", "CERRADO ", None]


def made_up_updates(seed, complaints=40, rows=400):
    """Late, repeated and corrected updates, some without an id or with an unreadable time."""
    rng = random.Random(seed)
    time = lambda hours: (dt.datetime(2025, 10, 1) + dt.timedelta(hours=hours)).strftime("%Y-%m-%d %H:%M:%S")
    out = []
    for _ in range(rows):
        hour = rng.randrange(0, 600, 24)
        exported = rng.choice([time(hour + 24 * rng.randrange(1, 9)), "junk"])
        out.append((rng.choice([None, *(f"R{i}" for i in range(complaints))]), rng.choice([time(hour)] * 9 + ["soon"]), exported, rng.choice(STATES), rng.choice([0, 1, None])))
    return out + rng.sample(out, 40)


def plain_history(updates):
    """{complaint: [(estado, count, valid_from, valid_to)]} by the rules, one complaint at a time."""
    last = {}
    readable = lambda t: t if t[:2] == "20" else ""
    for i, changed, exported, estado, n in updates:
        if i is None or not readable(changed):
            continue
        estado = estado and estado.strip(" ").lower()
        word = (readable(exported), (estado is not None, estado or ""), (n is not None, n or 0), estado, n)
        last[i, changed] = max(last.get((i, changed), word), word, key=lambda w: w[:3])
    history = {}
    for (i, changed), (*_, estado, n) in sorted(last.items()):
        versions = history.setdefault(i, [])
        if versions and versions[-1][:2] == [estado, n]:
            continue
        if versions:
            versions[-1][3] = changed
        versions.append([estado, n, changed, None])
    return history


@pytest.mark.parametrize("seed", [1, 2])
def test_state_history_matches_plain_python(spark, seed):
    updates = made_up_updates(seed)
    expected = {(i, v + 1, *row) for i, rows in plain_history(updates).items() for v, row in enumerate(rows)}
    for order in (updates, random.Random(0).sample(updates, len(updates)) + updates[:50]):
        found = case_history.state_versions(spark.createDataFrame(order, schemas.STATUS_UPDATES).repartition(5))
        rows = found.selectExpr("id_reclamo", "version", "estado", "num_reescalamientos", "string(valid_from)", "string(valid_to)").collect()
        assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_flags_follow_late_and_corrected_updates(spark, scratch_dir):
    updates = made_up_updates(5)
    complaints = [(f"R{i}", ["cobro", "Velocidad ", None][i % 3]) for i in range(38)]
    hours = {"facturación": 72, "velocidad": 240}
    catalog = [("cobro", "facturación"), ("velocidad", "velocidad")]
    blank = dict.fromkeys(f.name for f in schemas.COMPLAINTS_RAW.fields)
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet", mode="append")
    write([tuple((blank | {"id_reclamo": i, "tipo_reclamo": t}).values()) for i, t in complaints], schemas.COMPLAINTS_RAW, "complaint_tickets")
    write(catalog, schemas.TYPE_CATALOG, "type_catalog")
    write(list(hours.items()), schemas.DEADLINES, "complaint_deadlines")
    as_of = "2025-10-20 00:00:00"
    kinds = {i: dict(catalog).get((t or "").strip().lower()) for i, t in complaints}
    text = lambda t: t.strftime("%Y-%m-%d %H:%M:%S")
    flags = []
    # Updates arrive in four deliveries; the job is stopped after each and started again.
    for upto in (100, 200, 300, len(updates)):
        write(updates[upto - 100 if upto <= 300 else 300 : upto], schemas.STATUS_UPDATES, "complaint_status_updates")
        expected = set()
        for i, versions in plain_history(updates[:upto]).items():
            if kinds.get(i) not in hours:
                continue
            opened = versions[0][2]
            deadline = text(dt.datetime.fromisoformat(opened) + dt.timedelta(hours=hours[kinds[i]]))
            resolved = next((v[2] for v in versions if v[0] in overdue.RESOLVED and v[2] <= as_of), None)
            if deadline < as_of and (resolved is None or resolved > deadline):
                expected.add((i, kinds[i], opened, deadline, resolved))
        for _ in range(2):
            found = overdue.stream_overdue_complaints(spark, scratch_dir, as_of)
            rows = found.selectExpr("id_reclamo", "tipo_reclamo", "string(opened_at)", "string(deadline_at)", "string(resolved_at)").collect()
            assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
        flags.append({r[0] for r in expected})
    assert any(a - b for a, b in zip(flags, flags[1:])) and any(b - a for a, b in zip(flags, flags[1:]))


def test_spikes_match_plain_python(spark):
    rng = random.Random(3)
    start = dt.date(2025, 1, 1)
    counts = {(g, d): rng.choice([0, 0, 0, 1, 2, 3, 9]) for g in "ab" for d in range(90)}
    # Exactly at the limit: 28 quiet days of 1 have no deviation, so 1 is the limit and 3 is above it.
    counts |= {("c", d): 1 for d in range(60)} | {("c", 40): 3, ("d", 50): 3, ("d", 51): 2}
    # 24 days of 0 and 4 of 7: mean 1, deviation square root of 6; factor 3 gives a limit of 8.35.
    counts |= {("e", d): 7 for d in (30, 31, 32, 33)} | {("e", 57): 8, ("e", 58): 30}
    expected = set()
    for (g, d), n in counts.items():
        before = [counts.get((g, e), 0) for e in range(d - 28, d)]
        mean = sum(before) / 28
        if d >= 28 and n >= 3 and n > mean + 3 * statistics.pstdev(before) + 1e-9:
            expected.add((start + dt.timedelta(d), g, n))
    rows = [(start + dt.timedelta(d), g, n) for (g, d), n in counts.items() if n]
    df = spark.createDataFrame(rows, "day date, kind string, n long")
    found = alerts.spikes(df, ["kind"]).collect()
    assert {(r["day"], r["kind"], r["complaints"]) for r in found} == expected and expected
    assert all(r["expected"] is not None for r in found)
    assert alerts.spikes(df.limit(0), ["kind"]).count() == 0


def test_a_day_at_the_limit_gives_no_alert(spark):
    # Of the 28 days before, 14 have 2 and 14 have 4: mean 3, deviation 1, so the limit is 6.
    rows = [(dt.date(2025, 1, 1) + dt.timedelta(d), "x", 2 + 2 * (d % 2)) for d in range(28)]
    for n, alerted in ((6, 0), (7, 1)):
        df = spark.createDataFrame([*rows, (dt.date(2025, 1, 29), "x", n)], "day date, kind string, n long")
        assert alerts.spikes(df, ["kind"]).count() == alerted


def test_times_follow_the_newest_word_on_each_moment(spark):
    """Made-up words of two batches: a resolution is corrected, and an earlier opening arrives late."""
    at = lambda day: dt.datetime(2024, 1, day)
    words = [("R1", at(5), (at(6), "resuelto")), ("R1", at(5), (at(8), "en_proceso")), ("R1", at(7), (at(8), "cerrado")),
             ("R1", at(2), (at(9), "abierto")), ("R2", at(3), (None, None))]
    df = spark.createDataFrame(words, "id_reclamo string, changed_at timestamp, last struct<exported_at: timestamp, estado: string>")
    assert sorted(map(tuple, overdue.complaint_times(df).collect())) == [("R1", at(2), at(7)), ("R2", at(3), None)]
