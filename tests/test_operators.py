"""Operators checked against brute-force Python on small rows built here, odd rows included."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict


from contactlake.operators.aggregates import nearest_rank_percentiles, top_k
from contactlake.operators.dedup import dedup_by_key
from contactlake.operators.graph import _large_star, _small_star, connected_components
from contactlake.operators.temporal import count_following, latest_preceding, sessionize

EPOCH = datetime.datetime(2024, 1, 1)


def ts(sec: int) -> datetime.datetime:
    return EPOCH + datetime.timedelta(seconds=sec)


def test_dedup_keeps_one_row_per_key_including_null(spark):
    df = spark.createDataFrame(
        [("a", "x", 2), ("a", None, 1), (None, "p", 1), (None, "q", 0), ("b", "y", None), ("b", "y", 3)],
        "k string, v string, w int",
    )
    got = {r.k: (r.v, r.w) for r in dedup_by_key(df, "k").collect()}
    assert got == {"a": (None, 1), None: ("p", 1), "b": ("y", None)}
    again = dedup_by_key(dedup_by_key(df, "k"), "k")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, dedup_by_key(df, "k").collect()), key=str)


def test_dedup_ignores_partitioning(spark):
    rows = [(f"k{i % 7}", i % 5, f"v{i % 3}") for i in range(200)]
    df = spark.createDataFrame(rows, "k string, a int, b string")
    one = sorted(dedup_by_key(df.repartition(1), "k").collect())
    many = sorted(dedup_by_key(df.repartition(13), "k").collect())
    assert one == many


def test_nearest_rank_percentiles(spark):
    random.seed(3)
    rows = [("a" if i % 3 else "b", float(random.randint(1, 40))) for i in range(301)] + [("c", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.p50, r.p90, r.p99) for r in nearest_rank_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9, "p99": 0.99}).collect()}
    for g in ("a", "b", "c"):
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)

        def rank(p):
            return next(v for i, v in enumerate(vals, 1) if i >= p * n)

        assert got[g] == (rank(0.5), rank(0.9), rank(0.99))


def test_top_k_ties_broken_by_key(spark):
    df = spark.createDataFrame([("x", 5), ("a", 5), ("m", 7), ("z", 1)], "k string, n long")
    got = [(r.k, r.rank) for r in top_k(df, "n", ["k"], 3).collect()]
    assert got == [("m", 1), ("a", 2), ("x", 3)]


def _events(n_keys=6, per_key=120, hot="HOT", hot_n=900, span=20 * 86400, seed=11):
    random.seed(seed)
    out = []
    for k in range(n_keys):
        for _ in range(per_key):
            out.append((f"C{k}", random.randint(0, span)))
    for _ in range(hot_n):
        out.append((hot, random.randint(0, span)))
    out.append((None, 100))
    return out


def test_count_following_matches_brute_force(spark):
    events = _events()
    random.seed(5)
    points = [(f"P{i}", random.choice(["C0", "C1", "C5", "HOT", "NONE"]), random.randint(0, 20 * 86400)) for i in range(150)]
    points += [("PE", "C0", events[0][1]), ("PN", None, 50)]
    horizon = 3 * 86400
    ev = spark.createDataFrame([(k, ts(t)) for k, t in events], "k string, t timestamp")
    pt = spark.createDataFrame([(p, k, ts(t)) for p, k, t in points], "pid string, k string, t timestamp")
    got = {r.pid: (r.events_in_range, r.first_event_time) for r in
           count_following(pt, ["pid"], ev, "k", "t", "t", horizon, bucket_seconds=86400).collect()}
    for pid, k, t in points:
        if k is None:
            assert pid not in got
            continue
        hits = sorted(e for kk, e in events if kk == k and t < e <= t + horizon)
        assert got[pid] == (len(hits), ts(hits[0]) if hits else None), pid


def test_latest_preceding_matches_brute_force(spark):
    events = _events(seed=12)
    random.seed(6)
    ev_rows = [(k, ts(t), f"L{i:05d}") for i, (k, t) in enumerate(events)]
    ev_rows.append(("C2", ts(events[10][1]) if events[10][0] == "C2" else ts(5000), "L99999"))
    points = [(f"P{i}", random.choice(["C0", "C2", "HOT", "NONE"]), random.randint(0, 20 * 86400)) for i in range(150)]
    points.append(("EXACT", ev_rows[3][0], events[3][1]))
    horizon = 48 * 3600
    ev = spark.createDataFrame(ev_rows, "k string, t timestamp, id_log string")
    pt = spark.createDataFrame([(p, k, ts(t)) for p, k, t in points], "pid string, k string, t timestamp")
    got = {r.pid: (r.t, r.id_log) for r in
           latest_preceding(pt, ["pid"], ev, "k", "t", "t", horizon, ["id_log"], bucket_seconds=6 * 3600).collect()}
    for pid, k, t in points:
        cands = [(e, lid) for kk, e, lid in ev_rows if kk == k and ts(t) - datetime.timedelta(seconds=horizon) <= e <= ts(t)]
        best = max(cands) if cands else (None, None)
        assert got[pid] == best, pid


def test_sessionize_matches_brute_force(spark):
    random.seed(9)
    rows = []
    for k in ["A", "B", "HOT"]:
        t = 0
        for _ in range(400 if k == "HOT" else 60):
            t += random.choice([5, 60, 600, 1799, 1800, 1801, 7200, 86000])
            rows.append((k, t, random.choice(["login", "logout", "recarga"])))
    rows.append(("A", rows[0][1], "login"))  # same second twice
    df = spark.createDataFrame([(k, ts(t), e) for k, t, e in rows], "k string, t timestamp, e string")
    got = sorted((r.k, r.session_start, r.session_end, r.events, r.distinct_events)
                 for r in sessionize(df, "k", "t", 1800, bucket_seconds=3600, distinct_col="e").collect())
    expected = []
    by_key = defaultdict(list)
    for k, t, e in rows:
        by_key[k].append((t, e))
    for k, evs in by_key.items():
        evs.sort()
        cur = [evs[0]]
        for t, e in evs[1:]:
            if t - cur[-1][0] <= 1800:
                cur.append((t, e))
            else:
                expected.append((k, ts(cur[0][0]), ts(cur[-1][0]), len(cur), len({x[1] for x in cur})))
                cur = [(t, e)]
        expected.append((k, ts(cur[0][0]), ts(cur[-1][0]), len(cur), len({x[1] for x in cur})))
    assert got == sorted(expected)


def test_connected_components_match_union_find(spark):
    random.seed(4)
    nodes = [f"N{i:03d}" for i in range(120)]
    edges = [(random.choice(nodes), random.choice(nodes)) for _ in range(90)]
    edges += [(nodes[i], nodes[i + 1]) for i in range(30, 60)]  # a long chain
    edges += [("HUB", n) for n in nodes[80:110]]  # a hub with many neighbours
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(set)
    for a, b in edges:
        if a != b:
            members[find(a)].update([a, b])
    expected = {n: min(ms) for ms in members.values() for n in ms}
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == expected


def test_a_round_of_components_has_a_small_plan(spark):
    """Every round is planned anew, which costs the driver memory for each step."""
    edges = spark.createDataFrame([(1, 2), (2, 3)], "a long, b long")
    plan = _small_star(_large_star(edges))._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.count("Exchange hashpartitioning") <= 8


def test_connected_components_without_edges_and_with_loops(spark):
    edges = spark.createDataFrame([(1, 1), (None, 2), (3, None)], "a long, b long")
    assert connected_components(edges).collect() == []
