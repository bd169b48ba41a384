"""Conversations as a prefix trie: which openings they share, and what sharing them saves.

Tasks build compacted tries of many conversations at a time. A node stands for a run of turns that its
members share and is found by a hash: that of the prefix whose length, of all in the run, is divisible
by the highest power of two. A conversation finds where it leaves the trie by a binary search over
such lengths, so a long one takes few steps. The tries are then expanded to one row per prefix and
merged by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactlake.session import ensure_checkpoint_dir

#: A task's trie is written out once it holds so many turns.
TURNS_PER_TRIE = 200_000
#: Ids that end at one node are joined in blocks that span so many numbers.
IDS_PER_BLOCK = 4096


def handle_length(above: int, end: int) -> int:
    """Of the lengths above ``above`` and up to ``end``, the one divisible by the highest power of two."""
    return end & (-1 << ((above ^ end).bit_length() - 1))


class Node:
    """The turns ``above`` + 1 to ``end`` that all members below share; ``keys[i]`` names the first i turns."""

    __slots__ = ("keys", "sizes", "above", "end", "parent", "children", "path", "least", "first", "second", "ending")

    def __init__(self, keys: list[bytes], sizes: list[int], above: int, end: int, parent: Node | None):
        self.keys, self.sizes, self.above, self.end, self.parent = keys, sizes, above, end, parent
        self.children: dict[bytes, Node] = {}
        self.path, self.least, self.first, self.second, self.ending = None, None, 0, 0, 0


class PrefixTrie:
    """A compacted trie of turn sequences with a table from hashed handles to nodes."""

    def __init__(self) -> None:
        self.root = Node([b""], [0], 0, 0, None)
        self.handles: dict[bytes, Node] = {}

    def exit_node(self, keys: list[bytes]) -> tuple[Node, int]:
        """The node where a sequence leaves the trie, and how many turns they have in common."""
        node, low, high, n = self.root, 0, len(keys) - 1, len(keys) - 1
        while low < high:
            length = handle_length(low, high)
            found = self.handles.get(keys[length])
            if found is None:
                high = length - 1
            elif found.end <= n and found.keys[found.end] == keys[found.end]:
                node, low = found, found.end
            else:
                return found, self._common(found, keys, length)
        child = node.children.get(keys[low + 1]) if low < n else None
        return (node, low) if child is None else (child, self._common(child, keys, low + 1))

    @staticmethod
    def _common(node: Node, keys: list[bytes], low: int) -> int:
        """How many turns the sequence shares with the node, at least ``low``."""
        high = min(node.end, len(keys) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.keys[middle] == keys[middle] else (low, middle - 1)
        return low

    def _link(self, node: Node) -> None:
        node.parent.children[node.keys[node.above + 1]] = node
        self.handles[node.keys[handle_length(node.above, node.end)]] = node

    def insert(self, keys: list[bytes], sizes: list[int], path: bytes | None, least: int, first: int, second: int) -> None:
        """Add a sequence with its smallest member and two values that every prefix of it sums up."""
        node, common = self.exit_node(keys)
        if common < node.end:
            upper = Node(node.keys, node.sizes, node.above, common, node.parent)
            del self.handles[node.keys[handle_length(node.above, node.end)]]
            self._link(upper)
            node.above, node.parent = common, upper
            self._link(node)
            node = upper
        if common < len(keys) - 1:
            node = Node(keys, sizes, common, len(keys) - 1, node)
            self._link(node)
        node.least = least if node.least is None else min(node.least, least)
        node.path = path
        node.first, node.second, node.ending = node.first + first, node.second + second, node.ending + 1

    def expand(self) -> Iterator[tuple]:
        """One row per prefix, as the columns of ``PARTS``."""
        order = [self.root]
        for node in order:
            order.extend(node.children.values())
        for node in reversed(order):
            path, ending, deeper = node.path, node.ending, bool(node.children)
            for depth in range(node.end, node.above, -1):
                yield node.keys[depth], node.keys[depth - 1], depth, node.sizes[depth], path, node.least, deeper, node.first, node.second, ending
                path, ending, deeper = None, 0, True
            if node.parent is None:
                yield b"", None, 0, 0, path, node.least, deeper, node.first, node.second, ending
            else:
                up = node.parent
                up.least = node.least if up.least is None else min(up.least, node.least)
                up.first, up.second = up.first + node.first, up.second + node.second


PARTS = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("size", pa.int64()), ("path", pa.binary()),
    ("least", pa.int64()), ("deeper", pa.bool_()), ("first", pa.int64()), ("second", pa.int64()), ("ending", pa.int64()),
])
PARTS_DDL = "node binary, parent binary, depth long, size long, path binary, least long, deeper boolean, first long, second long, ending long"


def _rows(trie: PrefixTrie) -> Iterator[pa.RecordBatch]:
    columns = list(zip(*trie.expand()))
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PARTS)], schema=PARTS)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie, turns = PrefixTrie(), 0
    for batch in batches:
        for digests, sizes, *values in zip(*[column.to_pylist() for column in batch.columns]):
            keys = list(accumulate(digests, lambda key, digest: md5(key + digest).digest(), initial=b""))
            trie.insert(keys, [0, *sizes], *values)
            turns += len(keys)
            if turns >= TURNS_PER_TRIE:
                yield from _rows(trie)
                trie, turns = PrefixTrie(), 0
    if turns:
        yield from _rows(trie)


def _prefix_parts(paths: DataFrame) -> DataFrame:
    """Every prefix of (digests, sizes, path, least, first, second) rows, once per trie that holds it."""
    return paths.select("digests", "sizes", "path", "least", "first", "second").mapInArrow(_build, PARTS_DDL)


def _conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: its turns as digests and text sizes in order, and a digest of them all."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct().withColumn("row", F.lit(None).cast(rows.schema["row"].dataType)))
    # A list leaves nulls out, so a conversation without turns has an empty one.
    sorted_turns = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("row"))
    path = F.unhex(F.md5(F.array_join(F.transform("row.digest", F.hex), "")))
    return sorted_turns.select(F.col("conv_id").cast("long").alias("conv_id"), path.alias("path"), F.col("row.digest").alias("digests"), F.col("row.size").alias("sizes"))


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A SHA-256 per path over its blocks of ids, which arrive in order, one after the other."""
    path, digest = None, None
    for batch in batches:
        done = []
        for following, ids in zip(batch.column("path").to_pylist(), batch.column("ids").to_pylist()):
            if following == path:
                digest.update(b"," + ids.encode())
                continue
            if path is not None:
                done.append((path, digest.hexdigest()))
            path, digest = following, sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["path", "ends_sha256"])
    if path is not None:
        yield pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([digest.hexdigest()])], ["path", "ends_sha256"])


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations in rows of (conv_id, turn, role, text): one row per distinct prefix.

    A node's members are the conversations that start with its turns. Returns ``conv_id`` (the smallest
    member), ``depth`` (number of turns; the root has 0), ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes at or below it), ``saved_tokens`` (UTF-8 bytes of text
    that storing each node at or below it once saves) and ``ends_sha256`` (over the ids, in order and
    with commas between, of the members that end there). ``conv_id`` and ``depth`` name a node.

    Turns are ordered by ``turn``, nulls first, equal ones in a fixed order of their contents. A null role
    or text is empty. ``conversations`` may list further ``conv_id`` values; those without a turn end at
    the root. Rows without a conv_id are left out, other columns are ignored, and an empty table gives no
    node. A conversation's turns, as digests, lie in one row; copies of one conversation are merged
    before tries are built, so their number doesn't matter.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    members = _conversation_paths(turns, conversations).checkpoint()
    paths = members.groupBy("path").agg(
        F.first("digests").alias("digests"), F.first("sizes").alias("sizes"), F.min("conv_id").alias("least"), F.count(F.lit(1)).alias("first")
    ).checkpoint()
    nodes = _prefix_parts(paths.withColumn("second", F.lit(0).cast("long"))).groupBy("node").agg(
        F.min("least").alias("conv_id"), F.min("depth").alias("depth"), F.sum("first").alias("n_convs"),
        F.min("size").alias("size"), F.max("deeper").alias("deeper"), F.max("parent").alias("parent"), F.max("path").alias("path"),
    )
    # Nodes with one smallest member form a chain down to where it ends. A chain's sums count for its own
    # nodes from below, and as a whole for all prefixes above its top: a second round of tries adds those.
    up = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    chained = nodes.select(
        "*",
        F.sum((F.col("n_convs") - 1) * F.col("size")).over(up).alias("saved"),
        F.sum((~F.col("deeper")).cast("long")).over(up).alias("leaves"),
        F.lag("depth").over(up).isNotNull().cast("long").alias("own_child"),
        F.lead("depth").over(up).isNull().alias("top"),
    ).checkpoint()
    tops = chained.where("top and depth > 0").select(F.col("conv_id").alias("least"), "depth", F.col("saved").alias("first"), F.col("leaves").alias("second"))
    above = paths.drop("first").join(tops, "least").select(
        F.slice("digests", F.lit(1), F.col("depth").cast("int") - 1).alias("digests"),
        F.slice("sizes", F.lit(1), F.col("depth").cast("int") - 1).alias("sizes"), "path", "least", "first", "second",
    )
    below = _prefix_parts(above).groupBy("node").agg(
        F.sum("first").alias("saved_below"), F.sum("second").alias("leaves_below"), F.sum("ending").alias("other_children")
    )
    blocks = members.groupBy("path", F.floor(F.col("conv_id") / IDS_PER_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )
    ends = blocks.repartition("path").sortWithinPartitions("path", "block").select("path", "ids").mapInArrow(_digest_ids, "path binary, ends_sha256 string")
    parents = chained.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    zero = F.lit(0).cast("long")
    return chained.join(parents, "parent", "left").join(below, "node", "left").join(ends, "path", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs",
        (F.col("own_child") + F.coalesce("other_children", zero)).alias("n_children"),
        (F.col("leaves") + F.coalesce("leaves_below", zero)).alias("n_leaves"),
        (F.col("saved") + F.coalesce("saved_below", zero)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"),
    )
