"""Mixing sources to target weights, against a plain version on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from contactlake.llm import mixing

ROWS = "doc_id long, source string, size long, text string, target string, key string"


def expected_targets(sizes, weights, share, most):
    """Deal out by weight, stop sources at their limits, deal the excess out again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, open_ = dict.fromkeys(order, 0.0), share * sum(sizes.values()), set(order)
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            targets[s] += left * weight[s] / total
        left = sum(max(0.0, targets[s] - most * sizes[s]) for s in open_)
        for s in list(open_):
            if targets[s] >= most * sizes[s]:
                targets[s] = most * sizes[s]
                open_.discard(s)
    return targets


@pytest.mark.parametrize("share,most,per_range", [(1.5, 2.0, 50), (0.3, 1.0, 10_000), (1.9, 2.0, 10), (3.0, 2.0, 100)])
def test_sources_meet_their_targets(spark, monkeypatch, share, most, per_range):
    monkeypatch.setattr(mixing, "ROWS_PER_RANGE", per_range)
    rng = random.Random(8)
    names = [None, "", "a", "b", "é", "z"]
    # One source holds most rows; some rows are repeated, without an id or without a size.
    rows = [(i, rng.choice(names + ["b"] * 9), rng.choice([0, 1, 7, 30, 400]), "x", "old", "kept") for i in range(900)]
    rows += rows[:20] + [(None, "a", 5, "x", "old", "kept"), (None, "a", None, None, None, None)]
    df = spark.createDataFrame(rows, ROWS)
    mix = lambda df: mixing.mix_sources(df, "doc_id", "source", "size", share=share, most_repeats=most)
    out = mix(df).collect()
    assert len(out) == len(rows) and all(r["key"] in ("kept", None) for r in out)
    sizes = {s: sum(r[2] or 0 for r in rows if r[1] == s) for s in {r[1] for r in rows}}
    targets = expected_targets(sizes, mixing.WEIGHTS, min(share, most), most)
    for source, size in sizes.items():
        own = [r for r in out if r["source"] == source]
        assert {r["source_size"] for r in own} == {size}
        assert own[0]["target"] == pytest.approx(targets[source])
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 0.5
        repeats = int(targets[source] // size)
        # Every row is taken equally often, give or take one, and only one row is cut.
        assert all(repeats * (r["size"] or 0) <= r["taken"] <= min(repeats + 1, most) * (r["size"] or 0) for r in own)
        assert sum(r["taken"] % r["size"] != 0 for r in own if r["size"]) <= 1
    again = mix(df.repartition(7)).collect()
    assert sorted(map(str, out)) == sorted(map(str, again))


def test_mixed_texts(spark):
    rows = [(1, 3, 7, "one  two\nthree"), (2, 2, 0, "left out"), (3, 0, 0, None), (4, 2, 2, "just once")]
    mixed = spark.createDataFrame(rows, "doc_id long, size long, taken long, text string")
    texts = [tuple(r) for r in mixing.mixed_texts(mixed).orderBy("doc_id", "repetition").select("doc_id", "repetition", "text").collect()]
    assert texts == [(1, 0, "one  two\nthree"), (1, 1, "one  two\nthree"), (1, 2, "one"), (4, 0, "just once")]


def test_no_rows_and_no_words(spark):
    df = spark.createDataFrame([(1, "a", 0, "", "", "")], ROWS)
    assert [r["taken"] for r in mixing.mix_sources(df, "doc_id", "source", "size").collect()] == [0]
    assert mixing.mix_sources(df.limit(0), "doc_id", "source", "size").count() == 0


def test_the_mix_of_the_documents(spark, sf_small):
    found = mixing.document_mix(spark, sf_small)
    texts = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    sizes = {r["doc_id"]: len((r["text"] or "").encode().split()) for r in texts}
    assert {r["doc_id"]: r["size"] for r in found.collect()} == sizes
    assert found.agg(F.sum("taken")).first()[0] == pytest.approx(1.5 * sum(sizes.values()), rel=1e-4)
