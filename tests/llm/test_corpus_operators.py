"""Operators that compare or place whole collections of documents, against brute-force versions."""

from __future__ import annotations

import random
import tracemalloc
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from contactlake.llm import packing, repeats, sharding, similarity
from contactlake.llm.words import planes

SCHEMA = "doc_id long, text string, source string, n_words string"


def corpus(seed: int, size: int = 160) -> list[tuple]:
    """Made-up documents with copies, edited copies, shared passages, short and empty texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefg", k=rng.randrange(1, 6))) for _ in range(300)]
    passage = rng.choices(vocabulary, k=45)
    texts = [None, "", " ", "one", "ONE", "one two", "one Two three", "\x1c one"]
    while len(texts) < size:
        kind = rng.random()
        if kind < 0.35 and len(texts) > 20:
            words = (rng.choice(texts[8:]) or "x").split()
            for _ in range(rng.randrange(0, 1 + len(words) // 25)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        else:
            words = rng.choices(vocabulary, k=rng.choice([3, 8, 19, 20, 21, 60, 150, 400]))
            if kind > 0.7:
                at = rng.randrange(len(words))
                words[at:at] = passage[: rng.randrange(15, 45)]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    ids = rng.sample(range(-50, 10 * size), size)
    return [(i, t, rng.choice(["hot", "hot", f"s{i % 7}", None]), "extra") for i, t in zip(ids, texts)]


def words_of(text):
    return [w.decode() for w in (text or "").encode().split()]


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages_go(spark, seed):
    rows = corpus(seed)
    first, words = {}, {i: words_of(t) for i, t, *_ in rows}
    for i in sorted(words):
        for s in range(len(words[i]) - 19):
            first.setdefault(tuple(words[i][s : s + 20]), (i, s))
    found = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert found.columns == ["doc_id", "text", "source", "n_words", "n_removed"]
    seen = {r["doc_id"]: r for r in found.collect()}
    assert len(seen) == len(rows)
    for i, own in words.items():
        gone = {s + k for s in range(len(own) - 19) if first[tuple(own[s : s + 20])] != (i, s) for k in range(20)}
        assert (seen[i]["n_words"], seen[i]["n_removed"]) == (len(own), len(gone))
        assert words_of(seen[i]["text"]) == [w for k, w in enumerate(own) if k not in gone]


def test_repeats_with_odd_rows(spark):
    text = " ".join(map(str, range(30)))
    rows = [(None, text), (None, None), (5, text), (5, text), (7, text + " tail")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in found) == [(0, 0), (0, 0), (5, 30), (5, 30), (7, 30)]
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def grams(text, n):
    words = [w.decode("utf-8") for w in (text or "").encode().lower().split()]
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


@pytest.mark.parametrize("seed,words,threshold", [(3, 4, 85), (4, 5, 80), (5, 1, 60), (6, 2, 40)])
def test_similar_groups_match_all_pairs(spark, seed, words, threshold):
    rows = corpus(seed)
    sets = {i: grams(t, words) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= threshold * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = similarity.similar_groups(spark.createDataFrame(rows, SCHEMA).repartition(6), words=words, threshold=threshold).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(found) == len(rows)


def test_lookups_of_a_large_batch_are_packed_in_pieces(monkeypatch):
    monkeypatch.setattr(similarity, "LOOKUPS_AT_ONCE", 500)
    texts = [" ".join(f"w{i}_{k}" for k in range(200)) for i in range(60)]
    batch = pa.record_batch([pa.array(range(60)), pa.array(texts), pa.array([True] * 60)], ["key", "text", "_found"])
    twice = SimpleNamespace(value=np.full(similarity._places(4) * 4 // 16, 0x1111111111111111, np.uint64))
    packed = [p.to_pylist() for p in similarity._lookups(4, 85, 4, twice)(iter([batch]))]
    sent = [sum(len(r["hashes"]) // similarity.HASH_BYTES for r in rows if r["settled"] == 0) for rows in packed]
    assert len(sent) > 1 and max(sent) < 500 + 200
    assert sum(len(r["keys"]) // 8 for rows in packed for r in rows if r["settled"] == 2) == 60


def test_groups_are_the_same_however_lookups_are_packed(spark, monkeypatch):
    df = spark.createDataFrame(corpus(3), SCHEMA).repartition(2)
    whole = sorted(similarity.similar_groups(df).collect())
    monkeypatch.setattr(similarity, "LOOKUPS_AT_ONCE", 40)
    assert sorted(similarity.similar_groups(df).collect()) == whole


def one_parcel_each(step):
    """``step``, failing if its task gets rows of several parcels."""

    def run(batches):
        held = list(batches)
        assert len({parcel for batch in held for parcel in batch.column(0).to_pylist()}) <= 1
        return step(iter(held))

    return run


def test_no_task_gets_the_rows_of_several_parcels(spark, monkeypatch):
    count, meet, settle = similarity._count, similarity._meet, repeats._settle
    monkeypatch.setattr(similarity, "_count", lambda *options: one_parcel_each(count(*options)))
    monkeypatch.setattr(similarity, "_meet", one_parcel_each(meet))
    monkeypatch.setattr(repeats, "_settle", lambda *options: one_parcel_each(settle(*options)))
    df = spark.createDataFrame(corpus(3), SCHEMA).repartition(2)
    assert similarity.similar_groups(df).count() == repeats.remove_repeats(df).count() == 160


def test_counting_holds_little_besides_the_ngrams():
    rng, packs, size, parcels = np.random.default_rng(1), 8, 1 << 18, 50
    batches, seen = [], []
    for pack in range(packs):
        owners = np.arange(1, 1025, dtype=np.uint64) + np.uint64(pack * 1024)
        grams = rng.integers(0, 1 << 40, size, dtype=np.uint64)
        grams[: size // 4] = np.arange(size // 4)
        seen.append(grams)
        row = {"parcel": 3, "hashes": planes(grams, similarity.GRAM_BYTES), "owners": planes(owners, 8), "runs": planes(np.full(1024, size // 1024), 4)}
        batches.append(pa.RecordBatch.from_pylist([row], pa.schema([("parcel", pa.int32()), ("hashes", pa.binary()), ("owners", pa.binary()), ("runs", pa.binary())])))
    tracemalloc.start()
    try:
        found = list(similarity._count(parcels)(iter(batches)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 50 * packs * size
    names, times = np.unique(np.concatenate(seen), return_counts=True)
    own, table = (next(b for b in found if b["kind"][0].as_py() == kind) for kind in (0, 1))
    assert sum(own["own"].to_pylist()) == (times == 1).sum()
    words = np.zeros(similarity._places(parcels) * parcels // 16, np.uint64)
    words[table["owner"].to_numpy()] = table["own"].to_numpy().view(np.uint64)
    cells = similarity._cells(np.full(size // 4, 3), names[: size // 4], parcels)
    assert ((words[cells >> np.uint64(4)] >> (cells % np.uint64(16) * np.uint64(4))) & np.uint64(15) == 3).all()


def test_plans_of_similar_groups_stay_small(spark, monkeypatch):
    """A plan that repeats earlier steps for each of its branches takes the driver's memory, however small the tables."""
    stored, shuffles = similarity._stored, {}

    def count(df, folder, name):
        shuffles[name] = df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
        return stored(df, folder, name)

    monkeypatch.setattr(similarity, "_stored", count)
    df = spark.createDataFrame([(i, f"one two three four {i % 3} five six seven eight") for i in range(9)], "doc_id long, text string")
    assert similarity.similar_groups(df).count() == 9
    assert shuffles["compared"] > 0 and max(shuffles.values()) <= 20, shuffles


def test_similar_groups_with_odd_rows(spark):
    text = "a b c d e f g h"
    rows = [(None, text), (3, text), (3, "other words stand here now"), (4, None), (5, "")]
    found = similarity.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (3, 0), (3, 0), (4, 4), (5, 5)]
    assert similarity.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text, 1), (3, text + " end", 2), (9, text, 3), (7, "something else", 4), (7, "something else", 5), (None, None, 6), (8, "", 7)]
    kept = similarity.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, _found int"))
    assert kept.columns == ["doc_id", "text", "_found"]
    # The two equal rows with id 7 are copies of each other, so one of them stays.
    assert sorted(5 if r["_found"] == 4 else r["_found"] for r in kept.collect()) == [2, 5, 6, 7]


def test_rows_that_share_an_id_are_judged_one_by_one(spark):
    copied, other = (" ".join(f"{w}{i}" for i in range(60)) for w in "ab")
    rows = [(2, copied, 1), (4, copied, 2), (4, other, 3), (None, other, 4), (None, other, 5), (None, "no copy of this text", 6)]
    kept = similarity.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(4)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(0, other), (0, "no copy of this text"), (2, copied)])


@pytest.mark.parametrize("threshold", [30, 60, 80, 85, 100])
def test_combinations_meet_for_every_linked_pair(threshold):
    """Sets at the limit of the threshold share a looked-up combination, whatever their size and n-grams."""
    rng = np.random.default_rng(8)
    for _ in range(600):
        size = int(rng.choice([1, 2, 3, 5, 6, 7, 8, 13, 14, 20, 40, 120, 700]))
        members = np.unique(rng.integers(0, 2**64 - 1, size, dtype=np.uint64))
        lost = int(rng.integers(0, (100 - threshold) * len(members) // 100 + 1))
        new = int((100 * (len(members) - lost) - threshold * len(members)) // threshold)
        added = rng.integers(0, 2**64 - 1, new, dtype=np.uint64)
        other = np.unique(np.concatenate([rng.permutation(members)[lost:], added]))
        # Frequencies at random, but an n-gram of both sets can't count as one of a single document.
        highest, shared = np.uint64(rng.choice([2, 4, 15])), np.intersect1d(members, other)
        table = SimpleNamespace(of=lambda grams: np.maximum(grams % (highest + np.uint64(1)), np.isin(grams, shared)))
        one, two = (similarity.combinations(x, threshold, table) for x in (members, other))
        assert len(np.intersect1d(one, two)) or np.array_equal(members, other), (size, lost, new)


def test_shards_keep_equal_texts_together(spark):
    rows = corpus(6) * 2 + [(i, "hot text", "s", "") for i in range(5000, 5100)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("doc_id", "text", "coalesce(octet_length(text), 0) + 8L AS size")
    placed = sharding.number_slots(sharding.assign_shards(df, "text", "size", shards=4), "doc_id", "text").collect()
    assert len(placed) == len(rows)
    by_text, slots, load = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in placed:
        by_text[r["text"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
        load[r["shard"]] += r["size"]
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(load.values()) - min(load.values()) < 0.05 * sum(load.values()) / 4


def test_schedule_takes_the_largest_first():
    assert sharding.schedule([3, 9, 4, 5], 2) == [0, 0, 1, 1]
    assert sharding.schedule([], 3) == []
    rng = random.Random(7)
    for _ in range(200):
        sizes, shards = [rng.choice([0, 1, 1, 5, 8, 40]) for _ in range(rng.randrange(30))], rng.randrange(1, 6)
        load, placed = [0] * shards, {}
        for unit in sorted(range(len(sizes)), key=lambda u: -sizes[u]):
            placed[unit] = load.index(min(load))
            load[placed[unit]] += sizes[unit]
        assert sharding.schedule(sizes, shards) == [placed[u] for u in range(len(sizes))]


def test_shards_keep_columns_with_clashing_names(spark):
    rows = [(i, f"t{i % 5}", 3 if i % 7 else None, i, i, i, i) for i in range(40)] + [(None, None, 1, 0, 0, 0, 0)] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, size long, _bundle long, _run long, shard long, group long")
    placed = sharding.number_slots(sharding.assign_shards(df, "text", "size", shards=3), "doc_id", "text")
    found = placed.collect()
    assert placed.columns == ["doc_id", "text", "size", "_bundle", "_run", "group", "shard", "slot"] and len(found) == 42
    assert all(r["_bundle"] == r["_run"] == r["group"] == (r["doc_id"] or 0) for r in found)
    assert sharding.number_slots(sharding.assign_shards(df.limit(0), "text", "size"), "doc_id", "text").count() == 0


def test_packs_hold_no_conflicts(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["hot", "hot", "a", "b", None]), rng.randrange(60) if i % 3 else 1, rng.choice([0, None, 5, 90, 100, 101, 250])) for i in range(500)]
    df = spark.createDataFrame(rows, "doc_id long, source string, cluster long, n_words long")
    packs, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(df, capacity=100, per_source=2, group_rows=120).collect():
        packs[r["pack_id"]].append(r)
        pieces[r["doc_id"]].append((r["first_word"], r["n_words"]))
    known = {i: (s, c, n or 0) for i, s, c, n in rows}
    for i, (_, _, n) in known.items():
        assert sum(size for _, size in pieces[i]) == n and [at for at, _ in sorted(pieces[i])] == list(range(0, max(n, 1), 100))
    for held in packs.values():
        held.sort(key=lambda r: (r["pack_offset"], r["n_words"]))
        end = 0
        for r in held:
            assert r["pack_offset"] == end
            end += r["n_words"]
        assert end <= 100
        sources = [known[r["doc_id"]][0] for r in held]
        clusters = [known[r["doc_id"]][1] for r in held]
        assert len(set(clusters)) == len(clusters) and all(sources.count(s) <= 2 for s in sources)


def test_best_fit_prefers_the_tightest_pack():
    packs, offsets = packing.best_fit([60, 70, 30, 40], ["a"] * 4, [1, 2, 3, 4], 100)
    assert packs == [1, 0, 0, 1] and offsets == [0, 0, 70, 60]
    assert packing.best_fit([60, 40], ["a", "b"], [1, 1], 100)[0] == [0, 1]


@pytest.mark.parametrize("threshold", [60, 85])
def test_sketches_keep_every_set_that_links(threshold):
    """Sets drawn around a few centres: whoever links across components and sides must stay."""
    random, sets = np.random.default_rng(threshold), []
    for _ in range(6):
        centre = random.integers(0, 2**63, random.integers(1, 400), dtype=np.uint64)
        sets.append(random.integers(0, 2**63, random.integers(30, 400), dtype=np.uint64))
        for _ in range(12):
            kept = centre[random.random(len(centre)) < random.uniform(0.7, 1)]
            sets.append(np.unique(np.append(kept, random.integers(0, 2**63, 1, dtype=np.uint64))))
    sizes, components = np.array([len(x) for x in sets]), random.integers(0, 9, len(sets))
    for sides in (np.zeros(len(sets), int), random.integers(0, 2, len(sets))):
        stay = similarity.may_link(sides, components, sizes, [similarity.parity_sketch(x) for x in sets], threshold)
        for i, one in enumerate(sets):
            for j, two in enumerate(sets):
                common = len(np.intersect1d(one, two))
                if components[i] != components[j] and (sides[i] != sides[j] or not sides.any()):
                    assert stay[i] or 100 * common < threshold * (len(one) + len(two) - common)
        assert not stay.all()


@pytest.mark.parametrize("threshold,small,large", [(49, 32, 65), (20, 32, 160), (50, 32, 64), (100, 40, 40)])
def test_sketches_of_any_length_that_may_link_are_compared(threshold, small, large):
    members = np.random.default_rng(1).integers(0, 2**63, large, dtype=np.uint64)
    sketches = [similarity.parity_sketch(x) for x in (members[:small], members)]
    assert similarity.may_link(np.zeros(2, int), np.arange(2), np.array([small, large]), sketches, threshold).all()


def test_best_fit_matches_a_plain_search():
    rng = random.Random(10)
    for _ in range(300):
        n = rng.randrange(25)
        lengths = [rng.choice([0, 1, 10, 30, 33, 50, 99, 100]) for _ in range(n)]
        sources, clusters = [rng.choice(["a", "b", None]) for _ in range(n)], [rng.choice([None, *range(20)]) for _ in range(n)]
        packs, expected = [], [None] * n
        for item in sorted(range(n), key=lambda i: -lengths[i]):
            fits = [
                p for p in packs
                if 0 < p["room"] and lengths[item] <= p["room"] and clusters[item] not in p["clusters"] and p["sources"].count(sources[item]) < 2
            ]
            pack = min(fits, key=lambda p: (p["room"], p["id"]), default=None)
            if pack is None:
                pack = {"id": len(packs), "room": 100, "clusters": [], "sources": []}
                packs.append(pack)
            expected[item] = (pack["id"], 100 - pack["room"])
            pack["room"] -= lengths[item]
            pack["clusters"].append(clusters[item])
            pack["sources"].append(sources[item])
        assert list(zip(*packing.best_fit(lengths, sources, clusters, 100, 2))) == expected


def test_rows_without_an_id_are_dealt_out(spark):
    df = spark.range(900).selectExpr("CAST(NULL AS LONG) AS doc_id", "'s' AS source", "id AS cluster", "10L AS n_words")
    packed = packing.pack_documents(df, group_rows=100).selectExpr("pack_id >> 32 AS packing_group").groupBy("packing_group").count().collect()
    assert len(packed) == 9 and max(r["count"] for r in packed) < 200


def test_packed_corpus(spark):
    rows = [(1, "one two three", "a"), (2, "one two three", "b"), (3, None, "a"), (4, "w " * 5000, None), (4, "", "a")]
    found = defaultdict(list)
    for r in packing.pack_corpus(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        found[r["doc_id"]].append((r["first_word"], r["n_words"], r["pack_id"]))
    assert [n for _, n, _ in sorted(found[4])] in ([0, 2048, 2048, 904], [2048, 0, 2048, 904])
    assert found[1][0][2] != found[2][0][2] and found[3][0][:2] == (0, 0)


def test_pipeline_keeps_clean_documents_once(spark, scratch_dir):
    """From documents to packs: junk and copies go, clean documents stay whole."""
    import corpus_pipeline

    rng = random.Random(2)
    common = "the and of to in is that it was for on are with as they be at this have from".split()
    prose = lambda: ". ".join(" ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices("abcdefgilmnoprstu", k=rng.randrange(3, 9))) for _ in range(12)).capitalize() for _ in range(12)) + "."
    texts = [prose() for _ in range(20)]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0], "en", "s", len(texts[0])), (101, "junk " * 90, "en", "s", 450), (102, None, "en", "s", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    packed = {r["doc_id"]: r["n_words"] for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    kept = set(packed) - {0, 100}
    assert kept == set(range(1, 20)) and len(packed) == 20
    assert all(packed[i] == len(texts[i].split()) for i in kept)
