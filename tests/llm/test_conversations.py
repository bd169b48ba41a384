"""Repair and prefix trie of conversations, against plain versions on small made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from contactlake.llm import prefixes, repair

TURNS = "conv_id long, turn long, role string, text string"
SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """The (cost, letters) of the cheapest repair, by trying all edits in order of cost and letters."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, letters, place, roles = heapq.heappop(heap)
        if place == len(turns) and SOUND.fullmatch(roles):
            return cost, letters
        # Only the last role and whether there is an earlier one matter for what may follow.
        if (place, roles[-1:], len(roles) > 1) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((place, roles[-1:], len(roles) > 1))
        for role in "ua":
            heapq.heappush(heap, (cost + 2, letters + "I", place, roles + role))
        if place < len(turns):
            role, price = turns[place]
            heapq.heappush(heap, (cost + 3, letters + "D", place + 1, roles))
            if price is not None:
                heapq.heappush(heap, (cost + price, letters + "K", place + 1, roles + (role or "?")))
                for new in "ua":
                    heapq.heappush(heap, (cost + price + 2, letters + "R", place + 1, roles + new))


def test_repairs_are_the_cheapest():
    rng = random.Random(12)
    for _ in range(3000):
        turns = [(rng.choice(["s", "u", "a", "u", "a", "x", ""]), rng.choice([0, 0, 0, 1, None])) for _ in range(rng.randrange(8))]
        cost, edits = repair.cheapest_edits(turns)
        assert (cost, "".join(letter for letter, _ in edits)) == cheapest(turns), turns


def test_long_conversations_are_repaired_quickly():
    rng = random.Random(4)
    cost, edits = repair.cheapest_edits([(rng.choice("sua"), rng.choice([0, 1, None])) for _ in range(50_000)])
    assert cost > 0 and len(edits) >= 50_000


def test_repaired_turns(spark):
    # Made-up turns with every kind of fault; conversation 3 has no turn at all.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Well"), (1, None, "system", "Be kind."),
        (2, 0, "assistant", " \n"), (2, 0, None, None), (None, 1, "user", "Alone!"),
    ]
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,)], "conv_id long")
    found = {r["conv_id"]: r for r in repair.repair_conversations(turns, ids).collect()}
    assert set(found) == {1, 2, 3, None}
    first = found[1]
    assert (first["gaps"], first["blank"], first["duplicate"], first["truncated"], first["illegal"]) == (2, 0, 1, 1, 1)
    assert (first["cost"], first["audit"]) == (4, "KKDK")
    assert [tuple(t) for t in first["repaired"]] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Well")]
    assert (found[2]["blank"], found[2]["audit"], found[2]["repaired"]) == (2, "DD", [])
    assert (found[3]["gaps"], found[3]["cost"], found[3]["audit"], found[3]["repaired"]) == (0, 0, "", [])
    assert (found[None]["audit"], found[None]["repaired"][1]["text"]) == ("KI", "")
    assert repair.repair_digests(turns.limit(0)).count() == 0


def expected_nodes(conversations):
    """Every prefix of the conversations with its figures, as a dictionary from (conv_id, depth)."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = {}
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)]
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        out[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below), len(childless),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return out


@pytest.mark.parametrize("turns_per_trie", [1, 40, 10_000])
def test_trie_matches_all_prefixes(spark, monkeypatch, turns_per_trie):
    rng = random.Random(turns_per_trie)
    conversations = {}
    for conv_id in rng.sample(range(-50, 20_000), 120):
        start = conversations[rng.choice(list(conversations))] if conversations and rng.random() < 0.8 else []
        own = [(rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "é", "long text"])) for _ in range(rng.choice([0, 1, 2, 9]))]
        conversations[conv_id] = start[: rng.randrange(len(start) + 1)] + own
    rows = [(c, i or None, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    monkeypatch.setattr(prefixes, "TURNS_PER_TRIE", turns_per_trie)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefixes.prefix_nodes(spark.createDataFrame([*rows, (None, 0, "user", "left out")], TURNS), ids).collect()
    assert {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in found} == expected_nodes(conversations)
    assert len(found) == len(expected_nodes(conversations))


def test_trie_of_no_conversations(spark):
    assert prefixes.prefix_nodes(spark.createDataFrame([], TURNS)).count() == 0


def test_exit_node_is_where_a_sequence_leaves():
    trie = prefixes.PrefixTrie()
    keys = lambda text: [text[:i].encode() for i in range(len(text) + 1)]
    for word in ("abcdefghij", "abcdxyz", "abcdefgh", "", "q"):
        trie.insert(keys(word), [0] * (len(word) + 1), None, 1, 1, 0)
    shared = {word: trie.exit_node(keys(word))[1] for word in ("abcdefghijk", "abcdefgz", "abx", "abcdxy", "zz", "q")}
    assert shared == {"abcdefghijk": 10, "abcdefgz": 7, "abx": 2, "abcdxy": 6, "zz": 0, "q": 1}
