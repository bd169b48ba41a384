"""Staffing, and complaint data without personal data, against plain Python."""

from __future__ import annotations

import hashlib
import hmac
import math
import random
from collections import Counter, defaultdict

from contactlake import schemas
from contactlake.plans import release, staffing


def served_in_time(agents: int, load: float, handling: float) -> float:
    """Share of callers that wait a minute at most, by the textbook sums."""
    busy = load**agents / math.factorial(agents) * agents / (agents - load)
    waits = busy / (sum(load**i / math.factorial(i) for i in range(agents)) + busy)
    return 1 - waits * math.exp(-(agents - load) * 60 / handling)


def test_fewest_agents_that_serve_in_time():
    for calls, handling in [(1, 1), (0.1, 300), (12, 240.5), (30, 600), (90, 900), (0.5, 86400)]:
        load = calls * handling / 1800
        fewest = next(n for n in range(math.floor(load) + 1, 200) if served_in_time(n, load, handling) >= 0.8)
        assert staffing.agents_needed(calls, handling) == fewest
    assert staffing.agents_needed(5, None) is None


def test_staffing_plan_by_weekday_and_half_hour(spark):
    # Made-up calls: 2025-06-02 and 2025-06-09 are Mondays, 2025-06-08 is a Sunday.
    calls = [
        ("a", "2025-06-02 09:10:00", 100), ("a", "2025-06-02 09:10:00", 100), ("b", "2025-06-02 09:29:59", 300),
        ("c", "2025-06-09 09:30:00", 0), ("d", "2025-06-08 23:59:59", 90000), ("e", "not a time", 50), ("f", None, 50),
    ]
    blank = dict.fromkeys(f.name for f in schemas.CALLS_RAW.fields)
    rows = [tuple((blank | {"id_atencion": i, "fecha_llamada": t, "tiempo_atencion_seg": s}).values()) for i, t, s in calls]
    df = spark.createDataFrame(rows, schemas.CALLS_RAW)
    found = {tuple(r) for r in staffing.staffing_plan(df).collect()}
    assert found == {(1, "09:00", 2, 1.0, 200.0, staffing.agents_needed(1, 200)), (1, "09:30", 1, 0.5, None, None), (7, "23:30", 1, 1.0, None, None)}
    assert staffing.staffing_plan(df.limit(0)).count() == 0


def test_rare_attributes_are_hidden_step_by_step(spark):
    rng = random.Random(4)
    pick = lambda values: rng.choices(values, range(len(values), 0, -1))[0]
    customers = {f"C{i}": (pick(["Lima", "Cusco", "Puno", None]), pick(["a", "b", "c", "d", None]), pick(["pre", "post", "x", None])) for i in range(90)}
    customers["alone"] = ("Tacna", "z", "y")
    for k in (2, 5, 12, 200):
        shown = dict(customers)
        for place in (1, 2, 0):
            sizes = Counter(shown.values())
            shown = {i: tuple(None if p == place and sizes[v] < k else x for p, x in enumerate(v)) for i, v in shown.items()}
        sizes = Counter(shown.values())
        df = spark.createDataFrame([(i, *v) for i, v in customers.items()], "id_cliente string, region string, departamento string, tipo_plan string")
        found = {r[0]: tuple(r)[1:] for r in release.hide_rare(df, k).collect()}
        assert found == {i: v for i, v in shown.items() if sizes[v] >= k}


def test_release_hides_ids_and_small_groups(spark, odd_dir):
    found = release.anonymised_complaint_release(spark, odd_dir, secret="made up for this test").collect()
    again = release.anonymised_complaint_release(spark, odd_dir, secret="made up for this test").collect()
    assert found and sorted(map(str, found)) == sorted(map(str, again))
    assert len({r["complaint_key"] for r in found}) == len(found)
    groups = defaultdict(set)
    for r in found:
        groups[r["region"], r["departamento"], r["tipo_plan"]].add(r["customer_key"])
    assert min(map(len, groups.values())) >= 5
    key = spark.createDataFrame([("R1",)], "id string").select(release.pseudonym("id", "k")).first()[0]
    assert key == hmac.new(b"k", b"R1", hashlib.sha256).hexdigest()
    kept = [release.release_secret(spark, odd_dir) for _ in range(2)]
    assert kept[0] == kept[1] and len(kept[0]) == 64
