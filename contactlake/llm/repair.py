"""Repair of damaged conversations: the cheapest edits that make the roles alternate again.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Turns can be kept, given the other role, deleted or inserted, each at a price. The edits are
found by branch and bound: a stack of partial repairs, the least that the rest of a conversation
can cost, the best whole repair so far, and the least cost at which each place was reached.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
SPACES = " \t\n\x0b\x0c\r"

# What the repaired part ends with: nothing yet, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The end after keeping a turn, by the initial of its role.
KEPT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The end after the only turn that can be written there, and that turn's role.
WRITTEN = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}

Turn = tuple[str, int | None]


def least_costs(turns: Sequence[Turn]) -> list[list[int]]:
    """What the turns from each place on cost at least, for each end of the part before it."""
    after = [0, 2 * INSERT, INSERT, 0]
    table = [after]
    for initial, price in reversed(turns):
        best = [after[end] + DELETE for end in range(4)]
        if price is not None:
            for end in range(4):
                best[end] = min(best[end], after[WRITTEN[end]] + REROLE + price)
                if initial in KEPT[end]:
                    best[end] = min(best[end], after[KEPT[end][initial]] + price)
        best[USER], best[ASSISTANT] = min(best[USER], best[ASSISTANT] + INSERT), min(best[ASSISTANT], best[USER] + INSERT)
        best[NOTHING], best[SYSTEM] = min(best[NOTHING], best[USER] + INSERT), min(best[SYSTEM], best[USER] + INSERT)
        after = best
        table.append(after)
    return table[::-1]


def cheapest_edits(turns: Sequence[Turn]) -> tuple[int, list[tuple[str, int]]]:
    """The least cost of a repair and its edits, as letters with the end that each leads to.

    A turn is the initial of its role and what keeping it costs, None if it must go. The letters are
    K(eep), R(erole), D(elete) and I(nsert); of equally cheap repairs the one whose letters come first
    in ASCII order is taken.
    """
    least = least_costs(turns)
    best_cost, best_trail = None, None
    reached: dict[tuple[int, int], int] = {}
    stack = [(0, NOTHING, 0, None)]
    while stack:
        place, end, cost, trail = stack.pop()
        # Equally cheap repairs still on the stack come later in the order of their letters.
        if best_cost is not None and cost + least[place][end] >= best_cost:
            continue
        if cost >= reached.get((place, end), cost + 1):
            continue
        reached[place, end] = cost
        if place == len(turns) and end in (NOTHING, ASSISTANT):
            best_cost, best_trail = cost, trail
            continue
        branches = [("I", place, WRITTEN[end], cost + INSERT)]
        if place < len(turns):
            initial, price = turns[place]
            branches.append(("D", place + 1, end, cost + DELETE))
            if price is not None:
                branches.append(("R", place + 1, WRITTEN[end], cost + price + REROLE))
                if initial in KEPT[end]:
                    branches.append(("K", place + 1, KEPT[end][initial], cost + price))
        branches.sort(key=lambda b: (b[3] + least[b[1]][b[2]], b[0]), reverse=True)
        stack += [(to, then, spent, (letter, then, trail)) for letter, to, then, spent in branches]
    edits = []
    while best_trail is not None:
        letter, end, best_trail = best_trail
        edits.append((letter, end))
    return best_cost, edits[::-1]


def repair(roles: Sequence[str], texts: Sequence[str]) -> dict:
    """Count the faults of one conversation's turns and repair it."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    turns: list[Turn] = []
    seen = set()
    for turn in zip(roles, texts):
        words = turn[1].strip(SPACES)
        fault = "blank" if not words else "duplicate" if turn in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add(turn)
        if fault:
            faults[fault] += 1
        turns.append((turn[0][:1], None if fault in ("blank", "duplicate") else TRUNCATED if fault else 0))
    cost, edits = cheapest_edits(turns)
    rows = iter(zip(roles, texts))
    repaired = []
    for letter, end in edits:
        role, text = ("", "") if letter == "I" else next(rows)
        if letter != "D":
            repaired.append((role if letter == "K" else ROLES[end], text))
    pairs = zip(turns, turns[1:])
    return faults | {
        "illegal": sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in pairs),
        "cost": cost,
        "audit": "".join(letter for letter, _ in edits),
        "roles": [role for role, _ in repaired],
        "texts": [text for _, text in repaired],
    }


COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
REPAIRED = pa.schema(
    [("conv_id", pa.int64()), ("gaps", pa.int64()), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string()),
     ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))]
)


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        conversations = zip(*[batch.column(c).to_pylist() for c in ("conv_id", "gaps", "roles", "texts")])
        rows = [{"conv_id": i, "gaps": gaps} | repair(roles, texts) for i, gaps, roles, texts in conversations]
        yield pa.RecordBatch.from_pylist(rows, REPAIRED)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repair rows of (conv_id, turn, role, text); one row per conversation.

    Returns ``gaps`` (numbers missing between the lowest and the highest ``turn``), the turns that are
    ``blank``, ``duplicate`` (an earlier turn has the same role and text) or ``truncated`` (no end mark),
    each turn counted by its first fault, ``illegal`` (neighbours whose roles can't follow each other),
    ``cost`` and ``audit`` (one letter per edit) of the cheapest repair, and ``repaired``, its turns as an
    array of (role, text).

    Turns are ordered by ``turn``, nulls first, equal ones by role and text; a null role or text is empty,
    and a role counts by its first letter. ``conversations`` may list further ``conv_id`` values: those
    without a turn are sound and empty. Rows with a null conv_id are one conversation; other columns
    are ignored.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select("conv_id", row.alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct().withColumn("row", F.lit(None).cast(rows.schema["row"].dataType)))
    # A list leaves nulls out, so a conversation without turns has an empty one.
    sorted_turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("turns"))
    numbers = F.array_distinct(F.array_compact("turns.turn"))
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)
    columns = sorted_turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"),
    )
    counts = ", ".join(f"{c} long" for c in COUNTS)
    done = columns.mapInArrow(_repair_batches, f"conv_id long, gaps long, {counts}, audit string, roles array<string>, texts array<string>")
    turn = F.zip_with("roles", "texts", lambda role, text: F.struct(role.alias("role"), text.alias("text")))
    return done.select("conv_id", "gaps", *COUNTS, "audit", turn.alias("repaired"))


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The report of :func:`repair_conversations` with a SHA-256 of the repaired turns.

    The digest covers ``role:text`` of each turn, one per line.
    """
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repair_conversations(turns, conversations).select("*", F.sha2(lines, 256).alias("repaired_sha256")).drop("repaired")
