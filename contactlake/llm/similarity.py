"""Similarity join of documents on their word n-grams, and the groups that its links form.

Two documents link when their sets of n-grams have a Jaccard similarity of at least ``threshold``.
All n-grams are counted first. A document that has more n-grams of its own than a linked one may lack
can't link with any, and is left out. The others put their n-grams in order, rarest first, and look up a
prefix of them: rare n-grams one by one, frequent ones in combinations of neighbours, for which the prefix is
extended. Two linked sets share one of these, however frequent its members are on their own. Candidates are
then verified on the texts.

Groups never expand into rows of pairs. Each document is first verified against the one it shares
most combinations with. Documents that share a combination across the groups found so far are then
compared block by block, each task returning only what its two blocks connect. Short parity sketches
go first and rule out documents that differ too much from all others of the task; only the texts of the
rest follow.
"""

from __future__ import annotations

import gc
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.llm.words import blocks, from_planes, mix, planes
from contactlake.operators.graph import connected_components
from contactlake.session import read_table, work_root

WORDS, THRESHOLD = 4, 85
#: N-grams of up to 2 ** (RARE + 1) - 1 documents are looked up one by one, more frequent ones ``TOGETHER`` at a time.
RARE, TOGETHER = 2, 3
#: Address bits of the table that tells how frequent n-grams are; a cell has four bits.
CELL_BITS = 23
NO_ID = -(2**63)
BLOCK_ROWS, BLOCK_COLUMNS = 256, 8192
#: Bytes of a combination's hash that are sent and kept; documents that meet by chance are told apart by their texts.
HASH_BYTES = 6
#: Address bits of the bitmaps that mark ids and hashes.
MARK_BITS = 26


def ngram_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For every text the sorted distinct hashes of its n-grams; A to Z count as a to z.

    A text with fewer words has one n-gram, all of it; one without words has none.
    """
    for block in blocks(column, lower=True):
        hashes, _ = block.windows(words)
        sizes = np.diff(block.bounds)
        shorter = {w: block.windows(w)[0] for w in range(1, words) if (sizes == w).any()}
        for low, size in zip(block.bounds[:-1].tolist(), sizes.tolist()):
            if size >= words:
                yield np.unique(hashes[low : low + size - words + 1])
            else:
                yield shorter[size][low : low + 1] if size else hashes[:0]


_GRAMS = "parcel int, hashes binary, owners binary, runs binary"
#: Bytes of an n-gram's hash that are sent to be counted; n-grams that meet by chance count as frequent.
GRAM_BYTES = 5
GRAMS_AT_ONCE = 1 << 18
#: Stands for the owner of n-grams that several documents of a batch have.
MANY = np.uint64(0)


def _send_grams(words: int, parcels: int):
    """Deal all n-grams by their hash, packed with their owners; one that repeats in a batch is sent once.

    A row without hashes gives the sizes of its owners' sets. ``GRAMS_AT_ONCE`` bounds what a task holds.
    """

    def pack(owners: np.ndarray, sets: list[np.ndarray]) -> pa.RecordBatch:
        sizes, grams = np.array([len(members) for members in sets]), np.concatenate(sets)
        names, where, times = np.unique(grams, return_inverse=True, return_counts=True)
        single = times[where] == 1
        owner = np.append(np.repeat(owners, sizes)[single], np.full((times > 1).sum(), MANY))
        grams = np.append(grams[single], names[times > 1])
        deal = ((grams >> np.uint64(32)) * np.uint64(parcels) >> np.uint64(32)).astype(np.uint32)
        order = np.argsort(deal, kind="stable")
        grams, owner, bounds = grams[order], owner[order], np.searchsorted(deal[order], np.arange(parcels + 1))
        packed = [(int(owners[0] % np.uint64(parcels)), None, planes(owners, 8), planes(sizes, 4))]
        for parcel in np.flatnonzero(np.diff(bounds)).tolist():
            some = owner[bounds[parcel] : bounds[parcel + 1]]
            starts = np.flatnonzero(np.append(True, some[1:] != some[:-1]))
            packed.append((parcel, planes(grams[bounds[parcel] : bounds[parcel + 1]], GRAM_BYTES), planes(some[starts], 8), planes(np.diff(starts, append=len(some)), 4)))
        types = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*packed), types)], ["parcel", "hashes", "owners", "runs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, sets, first, held = batch.column(0).to_numpy().view(np.uint64), [], 0, 0
            for members in ngram_sets(batch.column(1), words):
                sets.append(members)
                held += len(members)
                if held >= GRAMS_AT_ONCE:
                    yield pack(owners[first : first + len(sets)], sets)
                    first, sets, held = first + len(sets), [], 0
            if sets:
                yield pack(owners[first:], sets)

    return run


def _places(parcels: int) -> int:
    """How many cells of the frequency table each parcel has; 16 of them make one word."""
    return max(16, (1 << CELL_BITS) // parcels // 16 * 16)


def _cells(parcel: np.ndarray, grams: np.ndarray, parcels: int) -> np.ndarray:
    """The cell of each n-gram, told from its parcel and the bytes that are sent."""
    sent = grams & np.uint64((1 << 8 * GRAM_BYTES) - 1)
    places = np.uint64(_places(parcels))
    return parcel.astype(np.uint64) * places + ((mix(sent) >> np.uint64(32)) * places >> np.uint64(32))


def _count(parcels: int):
    """Count one partition's n-grams: rows of owners (``kind`` 0) and of the frequency table (1).

    An owner gets the number of n-grams that nobody else has, and the size of its set. A word of the table
    holds 16 cells of four bits: 0 if all n-grams of the cell have one owner, else the binary logarithm of
    the count of the most frequent one. N-grams are kept in sorted runs and counted one range of hashes at a
    time, so that a task holds little besides them.
    """

    def give(kind: int, owners: np.ndarray, own: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(np.full(len(owners), kind, np.int32)), pa.array(owners.view(np.int64)), pa.array(own.view(np.int64)), pa.array(size, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["kind", "owner", "own", "size"])

    def in_order(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        hashes, owner = map(np.concatenate, zip(*parts))
        order = np.argsort(hashes)
        return hashes[order], owner[order]

    def pieces(runs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge sorted runs, one range of hashes after another."""
        first = runs[0][0]
        cuts = np.unique(first[:: -(-len(first) // len(runs))][1:])
        bounds = [np.concatenate([[0], np.searchsorted(hashes, cuts), [len(hashes)]]) for hashes, _ in runs]
        for i in range(len(cuts) + 1):
            yield in_order([(hashes[at[i] : at[i + 1]], owner[at[i] : at[i + 1]]) for (hashes, owner), at in zip(runs, bounds)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, waiting, held = [], [], 0
        for batch in batches:
            for parcel, h, owners, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                owners, lengths = from_planes(owners, 8, np.uint64), from_planes(lengths, 4, np.int64)
                if h is None:
                    yield give(0, owners, np.zeros_like(lengths), lengths)
                    continue
                waiting.append((from_planes(h, GRAM_BYTES, np.uint64) | np.uint64(parcel << 8 * GRAM_BYTES), np.repeat(owners, lengths)))
                held += len(waiting[-1][0])
                if held >= GRAMS_AT_ONCE:
                    runs.append(in_order(waiting))
                    waiting, held = [], 0
        if waiting:
            runs.append(in_order(waiting))
        if not runs:
            return
        single, table = [], np.zeros(_places(parcels) * parcels, np.uint8)
        for hashes, owner in pieces(runs):
            starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
            times = np.diff(starts, append=len(hashes))
            alone = (times == 1) & (owner[starts] != MANY)
            single.append(owner[starts[alone]])
            shared, times = hashes[starts[~alone]], np.maximum(times[~alone], 2)
            order = np.argsort(times, kind="stable")
            cells = _cells(shared >> np.uint64(8 * GRAM_BYTES), shared, parcels)[order]
            table[cells] = np.maximum(table[cells], np.minimum(np.log2(times[order]), 15).astype(np.uint8))
        runs.clear()
        owners, own = np.unique(np.concatenate(single), return_counts=True)
        yield give(0, owners, own, np.zeros_like(own))
        words = (table[::2] | table[1::2] << 4).view(np.uint64)
        some = np.flatnonzero(words)
        yield give(1, some, words[some], np.zeros_like(some))

    return run


class Frequencies:
    """How frequent n-grams are, from a table of one size for every corpus.

    N-grams may share a cell and then count as equally frequent. All documents see the same table, so
    they agree on the order of n-grams, which is all that the join relies on.
    """

    def __init__(self, words: np.ndarray, parcels: int):
        self.words, self.parcels = words, parcels

    def of(self, grams: np.ndarray) -> np.ndarray:
        """0 for an n-gram of one document, else about the binary logarithm of its count."""
        cells = _cells((grams >> np.uint64(32)) * np.uint64(self.parcels) >> np.uint64(32), grams, self.parcels)
        return (self.words[cells >> np.uint64(4)] >> (cells % np.uint64(16) * np.uint64(4))) & np.uint64(15)


def combinations(members: np.ndarray, threshold: int, frequencies: Frequencies) -> np.ndarray:
    """The rare n-grams and combinations of frequent ones under which a set of n-gram hashes is looked up.

    The set is put in order, rarest first. If it links with another, and lacks ``b`` of that one's members
    while ``a`` of its own are not in the other, then ``100 * a + threshold * b <= (100 - threshold) * size``.
    So its rare n-grams need only be looked up until more have passed than may be missing. If all of them may
    be, the prefix goes on into the frequent ones, in runs of ``TOGETHER`` neighbours. A member that the
    other set lacks breaks that many runs, one that it has besides breaks one fewer, so the first unbroken
    run lies within the prefix of both. Sets too small to be sure of such a run look up single frequent
    n-grams as well.
    """
    size, level = len(members), frequencies.of(members)
    ordered = members[np.argsort(level, kind="stable")]
    own, rare = int((level == 0).sum()), int((level <= RARE).sum())
    left = (100 - threshold) * size - 100 * own
    if left < 0:
        return members[:0]
    found = [mix(ordered[own:rare][: left // 100 + 1])]
    left -= 100 * (rare - own)
    if left >= 0:
        often = ordered[rare:]
        if size * (threshold - (TOGETHER - 1) * (100 - threshold)) < 100 * TOGETHER:
            found.append(mix(often[: left // 100 + 1]))
        runs = min(max(TOGETHER * left // 100, (TOGETHER - 1) * left // threshold) + 1, len(often) - TOGETHER + 1)
        if runs > 0:
            together = np.zeros(runs, np.uint64)
            for k in range(TOGETHER):
                together = mix(together + often[k : k + runs])
            found.append(together)
    return np.unique(np.concatenate(found))


_PARCELS = "parcel int, hashes binary, keys binary, hubs binary, sizes binary, settled int"
_LOOKUPS = "hash long, key long, hub long, size int"


def _hash_width(settled: int) -> int:
    """Hashes of whole sets (2) decide which documents are equal and are kept in full."""
    return 8 if settled == 2 else HASH_BYTES


def _parcel(hashes: np.ndarray, keys: np.ndarray, hubs: np.ndarray, sizes: np.ndarray, settled: int, parcels: int) -> Iterator[tuple]:
    """Deal rows by their hash, or settled ones by their key, packed as one row for each parcel."""
    spread = mix(keys.astype(np.uint64)) if settled else hashes
    deal = ((spread >> np.uint64(32)) * np.uint64(parcels) >> np.uint64(32)).astype(np.uint32)
    order = np.argsort(deal, kind="stable")
    bounds = np.searchsorted(deal[order], np.arange(parcels + 1))
    for parcel in np.flatnonzero(np.diff(bounds)).tolist():
        some = order[bounds[parcel] : bounds[parcel + 1]]
        more = (planes(hubs[some], 8), planes(sizes[some], 4)) if settled else (None, None)
        yield parcel, planes(hashes[some], _hash_width(settled)), planes(keys[some], 8), *more, settled


#: Lookups of a batch that are packed at once; this bounds what a task holds, however long the texts are.
LOOKUPS_AT_ONCE = 1 << 18


def _lookups(words: int, threshold: int, parcels: int, table: Broadcast):
    """Send out each document's set, with its size, and all combinations of those that may link.

    Equal sets in a batch are looked up once. Documents that share a combination among those packed at once
    are tied to the first of them, their ``hub``; only that one also goes on to meet others.
    """

    def pack(ids: np.ndarray, sizes: list[int], whole: list[int], found: list[np.ndarray], keys: list[np.ndarray]) -> pa.RecordBatch:
        hashes, keys = np.concatenate([np.zeros(0, np.uint64), *found]), np.concatenate([ids[:0], *keys])
        order = np.lexsort((keys, hashes))
        new = np.ones(len(order), bool)
        new[1:] = np.diff(hashes[order]) != 0
        group = np.cumsum(new) - 1
        hubs = np.empty_like(keys)
        hubs[order] = keys[order][new][group] if len(order) else keys
        open_ = np.sort(order[new])
        tied = np.sort(order[np.bincount(group)[group] > 1]) if len(order) else order
        no_size = np.zeros(len(tied), np.int32)
        packed = [
            *_parcel(hashes[open_], keys[open_], keys, no_size, 0, parcels),
            *_parcel(hashes[tied], keys[tied], hubs[tied], no_size, 1, parcels),
            *_parcel(np.array(whole, np.uint64), ids, ids, np.array(sizes, np.int32), 2, parcels),
        ]
        types = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*packed), types)], ["parcel", "hashes", "keys", "hubs", "sizes", "settled"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = Frequencies(table.value, parcels)
        for batch in batches:
            ids, open_sets, seen = batch.column(0).to_numpy(), batch.column(2).to_pylist(), set()
            first, held, sizes, whole, found, keys = 0, 0, [], [], [], []
            for i, members in enumerate(ngram_sets(batch.column(1), words)):
                sizes.append(len(members))
                whole.append(int(np.bitwise_xor.reduce(mix(members + np.uint64(sizes[-1])))) if len(members) else 0)
                if open_sets[i] and len(members) and whole[-1] not in seen:
                    seen.add(whole[-1])
                    found.append(combinations(members, threshold, frequencies))
                    keys.append(np.full(len(found[-1]), ids[i]))
                    held += len(found[-1])
                if held >= LOOKUPS_AT_ONCE or i + 1 == len(ids):
                    yield pack(ids[first : i + 1], sizes, whole, found, keys)
                    first, held, sizes, whole, found, keys = i + 1, 0, [], [], [], []

    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack the parcels of one partition; of the open combinations only those found twice are left."""

    def give(hashes: np.ndarray, keys: np.ndarray, hubs: np.ndarray, sizes: np.ndarray | None) -> pa.RecordBatch:
        size = pa.nulls(len(keys), pa.int32()) if sizes is None else pa.array(sizes)
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(keys), pa.array(hubs), size], ["hash", "key", "hub", "size"])

    hashes, keys = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for batch in batches:
        for _, h, k, hubs, sizes, settled in zip(*(c.to_pylist() for c in batch.columns)):
            h, k = from_planes(h, _hash_width(settled), np.uint64), from_planes(k, 8, np.int64)
            if settled:
                yield give(h, k, from_planes(hubs, 8, np.int64), from_planes(sizes, 4, np.int32) if settled == 2 else None)
            else:
                hashes.append(h)
                keys.append(k)
    hashes, keys = np.concatenate(hashes), np.concatenate(keys)
    order = np.lexsort((keys, hashes))
    hashes, keys = hashes[order], keys[order]
    new = np.ones(len(hashes), bool)
    new[1:] = np.diff(hashes) != 0
    group = np.cumsum(new) - 1
    shared = np.bincount(group)[group] > 1 if len(group) else new
    yield give(hashes[shared], keys[shared], keys[new][group][shared] if len(group) else keys, None)


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table that several later steps read, so that none of them computes it again."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _drop(spark: SparkSession, folder: str, *names: str) -> None:
    """Delete working tables that this run wrote, and let Spark delete the shuffle files of steps no longer in use.

    Spark does so once the JVM has collected what referred to them.
    """
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    gc.collect()
    spark._jvm.System.gc()


def _marked(rows: DataFrame, members: DataFrame, *names: str) -> DataFrame:
    """Add ``_found``: true for rows whose ``names`` occur in ``members`` and for some others. ``rows`` is not shuffled.

    A bitmap marks the members. Every task gets it as 2 ** (MARK_BITS - 6) words at most, whatever the
    input's size. The fuller it is, the more other rows pass, so later steps still match exactly.
    """
    spot = F.shiftrightunsigned(F.xxhash64(*names), 64 - MARK_BITS)
    word = F.shiftright(spot, 6).alias("_word")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), (spot % 64).cast("int"))
    marks = members.select(word, mark.alias("_mark")).groupBy("_word").agg(F.bit_or("_mark").alias("_marks"))
    found = F.coalesce(F.col("_marks").bitwiseAND(mark) != 0, F.lit(False)).alias("_found")
    return rows.select("*", word).join(F.broadcast(marks), "_word", "left").select(*rows.columns, found)


def _probably_among(rows: DataFrame, members: DataFrame, *names: str) -> DataFrame:
    """The rows whose ``names`` occur in ``members``, and some others."""
    return _marked(rows, members, *names).where("_found").drop("_found")


def _verify(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Add to pairs (a, b) the sizes of the intersection (``common``) and union (``both``) of their sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common, both = [], []
            for a, b in zip(ngram_sets(batch.column(2), words), ngram_sets(batch.column(3), words)):
                common.append(len(np.intersect1d(a, b, assume_unique=True)))
                both.append(len(a) + len(b) - common[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(common, pa.int64()), pa.array(both, pa.int64())], ["a", "b", "common", "both"])

    side = lambda c: texts.select(F.col("key").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long, common long, both long")


def _links_between(keys: list[int], sides: list[int], sets: list[np.ndarray], threshold: int) -> list[tuple[int, int]]:
    """Links between the sets of side 0 and side 1, or among side 0 alone, as stars of what they connect."""
    left = [i for i, side in enumerate(sides) if side == 0]
    right = [i for i, side in enumerate(sides) if side == 1] or left
    sizes = np.array([len(x) for x in sets])
    members, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    names, column = np.unique(members, return_inverse=True)
    often = np.flatnonzero(np.bincount(column, minlength=len(names)) > 1)
    place = np.full(len(names), -1)
    place[often] = np.arange(len(often))
    at = place[column]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(often), BLOCK_COLUMNS):
        some = (at >= start) & (at < start + BLOCK_COLUMNS)
        held = np.zeros((len(sets), min(BLOCK_COLUMNS, len(often) - start)), np.float32)
        held[owner[some], at[some] - start] = 1
        common += held[left] @ held[right].T
    union = sizes[left][:, None] + sizes[right][None, :] - common
    first = {i: i for i in range(len(sets))}

    def root(i: int) -> int:
        while first[i] != i:
            first[i] = i = first[first[i]]
        return i

    for a, b in zip(*np.nonzero(100 * common >= threshold * union)):
        first[root(left[a])] = root(right[b])
    return [(keys[i], keys[root(i)]) for i in range(len(sets)) if root(i) != i]


def parity_sketch(members: np.ndarray) -> bytes:
    """One bit per bucket of n-gram hashes: whether it holds an odd number of them.

    Two sketches differ in at most as many bits as their sets differ in members. There are two to four
    buckets for each member, a power of two of them, so that halves can be folded together.
    """
    buckets = max(64, 1 << (2 * len(members) - 1).bit_length())
    at = mix(members ^ np.uint64(0x2545F4914F6CDD1D)) & np.uint64(buckets - 1)
    return np.packbits((np.bincount(at.astype(np.int64), minlength=buckets) & 1).astype(np.uint8)).tobytes()


def may_link(sides: np.ndarray, components: np.ndarray, sizes: np.ndarray, sketches: list[bytes], threshold: int) -> np.ndarray:
    """Which sets may link with one of another component, and of the other side where there are two sides."""
    lengths = np.array([len(x) for x in sketches])
    possible, across = np.zeros(len(sizes), bool), len(np.unique(sides)) > 1
    # Linked sets differ in size by 100 / threshold at most, their sketches by the next power of two.
    reach = 1
    while reach * threshold < 100:
        reach *= 2
    for length in np.unique(lengths).tolist():
        some = np.flatnonzero((lengths >= length) & (lengths <= reach * length))
        bits = np.zeros((len(some), length // 8), np.uint64)
        for row, i in enumerate(some.tolist()):
            bits[row] = np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint64).reshape(-1, length // 8))
        for row in np.flatnonzero(lengths[some] == length).tolist():
            i = some[row]
            differ = np.bitwise_count(bits ^ bits[row]).sum(axis=1, dtype=np.int64)
            near = (100 + threshold) * differ <= (100 - threshold) * (sizes[some] + sizes[i])
            near &= components[some] != components[i]
            if across:
                near &= sides[some] != sides[i]
            if near.any():
                possible[i] = possible[some[near]] = True
    return possible


def _compare_blocks(unsettled: DataFrame, texts: DataFrame, words: int, threshold: int, folder: str) -> DataFrame:
    """Find the links (a, b) between groups among rows of (hash, key, component, near).

    Documents with one ``near`` are a neighbourhood, and two neighbourhoods meet if they share a ``hash``.
    Each is cut into blocks of about ``BLOCK_ROWS`` documents. Of two blocks that meet, the larger is the
    host; its guests share tasks, each comparing the host with about ``BLOCK_ROWS`` documents. So a
    neighbourhood of any size is shared out, no pair becomes a row, and a host is not sent once per guest. Documents already in the group of
    their neighbourhood's first one have blocks of their own, which do not meet each other.
    """
    documents = unsettled.select("key", "near", "component", (F.col("near") == F.col("component")).alias("home")).distinct()
    counts = documents.groupBy("near", "home").agg(F.count(F.lit(1)).alias("n"))
    placed = documents.join(counts, ["near", "home"]).withColumn("part", F.pmod(F.xxhash64("key"), F.ceil(F.col("n") / BLOCK_ROWS)))
    parts = placed.groupBy("near", "home", "part").agg(F.xxhash64("near", "home", "part").alias("block"), F.count(F.lit(1)).alias("rows"))
    seen = unsettled.select("hash", "near").distinct()
    meet = seen.withColumnRenamed("near", "one").join(seen.withColumnRenamed("near", "two"), "hash").where("one <= two").select("one", "two").distinct()
    side = lambda near, s: parts.select(F.col("near").alias(near), F.col("home").alias(f"home_{s}"), F.struct("rows", "block").alias(f"block_{s}"))
    pairs = meet.join(side("one", 0), "one").join(side("two", 1), "two")
    pairs = pairs.where("one != two or (block_0 <= block_1 and not (home_0 and home_1))").select("block_0", "block_1")
    # Five branches below read the pairs. Unless they are stored, the plan holds all steps above once for each.
    pairs = _stored(pairs, folder, "pairs")
    alone = pairs.where("block_0 = block_1").select(F.xxhash64("block_0.block").alias("task"), F.lit(0).alias("side"), "block_0.block")
    visits = pairs.where("block_0 != block_1").select(F.greatest("block_0", "block_1").alias("host"), F.least("block_0", "block_1").alias("guest"))
    visits = visits.select(F.col("host.block").alias("host"), F.col("guest.block").alias("guest"), F.col("guest.rows").alias("rows"))
    guests = visits.groupBy("host").agg(F.ceil(F.sum("rows") / BLOCK_ROWS).alias("tables"))
    seated = visits.join(guests, "host").select(F.xxhash64("host", F.pmod(F.xxhash64("guest"), "tables")).alias("task"), "host", "guest")
    hosts = seated.select("task", F.lit(0).alias("side"), F.col("host").alias("block")).distinct()
    tasks = alone.unionByName(hosts).unionByName(seated.select("task", F.lit(1).alias("side"), F.col("guest").alias("block")))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [(len(members), parity_sketch(members)) for members in ngram_sets(batch.column(1), words)]
            sizes, bits = zip(*made) if made else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int32()), pa.array(bits, pa.binary())], ["key", "size", "sketch"])

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for task, held in groupby(rows, itemgetter(0)):
            _, sides, keys, components, sizes, sketches = zip(*held)
            sides, keys = np.array(sides, np.int32), np.array(keys)
            some = may_link(sides, np.array(components), np.array(sizes, np.int64), sketches, threshold)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(some.sum(), task)), pa.array(sides[some]), pa.array(keys[some])], ["task", "side", "key"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2)), ngram_sets(batch.column(3), words)))
        for _, held in groupby(rows, itemgetter(0)):
            _, sides, keys, sets = map(list, zip(*held))
            links = _links_between(keys, sides, sets, threshold)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    by_task = lambda df: df.repartition("task").sortWithinPartitions("task")
    sketches = texts.select("key", "text").mapInArrow(sketch, "key long, size int, sketch binary")
    members = placed.select(F.xxhash64("near", "home", "part").alias("block"), "key", "component").join(sketches, "key")
    held = tasks.join(members, "block").select("task", "side", "key", "component", "size", "sketch")
    left = _stored(by_task(held).mapInArrow(narrow, "task long, side int, key long"), folder, "compared")
    return by_task(left.join(_probably_among(texts, left, "key"), "key").select("task", "side", "key", "text")).mapInArrow(compare, "a long, b long")


def similar_groups(df: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """Group documents that links connect: rows of (doc_id, n_shingles, component_id), one per row of ``df``.

    Two documents link when ``100 * intersection >= threshold * union`` of their sets of ``words``-word
    n-grams. ``component_id`` is the smallest id that links reach. Null and empty texts link with nothing.
    Rows that share an id are one document with the links of all; null ids count as one such id.
    Working tables are written to a new folder under the work folder; only the groups stay there.
    """
    folder = f"{work_root(df.sparkSession)}/similarity/{uuid.uuid4().hex}"
    rows = df.select(F.coalesce(doc_id, F.lit(NO_ID)).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    # Each parcel has a task of its own: dealt by hash, several would meet in one and multiply what it holds.
    parcels = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owned = rows.withColumn("owner", F.xxhash64("key", "text"))
    grams = owned.select("owner", "text").mapInArrow(_send_grams(words, parcels), _GRAMS).repartitionById(parcels, "parcel")
    counted = grams.mapInArrow(_count(parcels), "kind int, owner long, own long, size long").groupBy("kind", "owner").agg(F.sum("own").alias("own"), F.max("size").alias("size"))
    counted = _stored(counted.where(f"kind = 1 or 100 * own <= {100 - threshold} * size").drop("size"), folder, "able")
    able, filled = counted.where("kind = 0").select("owner"), counted.where("kind = 1").select("owner", "own").toArrow()
    table = np.zeros(_places(parcels) * parcels // 16, np.uint64)
    table[filled["owner"].to_numpy()] = filled["own"].to_numpy().view(np.uint64)
    table = df.sparkSession.sparkContext.broadcast(table)
    sent = _marked(owned, able, "owner").select("key", "text", "_found").mapInArrow(_lookups(words, threshold, parcels, table), _PARCELS).repartitionById(parcels, "parcel")
    met = _stored(sent.mapInArrow(_meet, _LOOKUPS), folder, "lookups")

    sets = met.where("size is not null").select("key", "hash", "size")
    shared = met.where("size is null").select("hash", "key", "hub")
    texts = _stored(_probably_among(rows, shared, "key"), folder, "texts")
    # Copies are tied to the first of their share of a group, and the first of all shares to one another.
    dealt = sets.where("size > 0").withColumn("share", F.pmod(F.xxhash64("key"), F.lit(parcels)))
    firsts = dealt.groupBy("hash", "size", "share").agg(F.min("key").alias("first"))
    first_of_set = firsts.groupBy("hash", "size").agg(F.min("first").alias("b"))
    equal = dealt.join(firsts, ["hash", "size", "share"]).select(F.col("key").alias("a"), F.col("first").alias("b"))
    equal = equal.unionByName(firsts.join(first_of_set, ["hash", "size"]).select(F.col("first").alias("a"), "b")).where("a != b")

    proposals = _stored(shared.where("key != hub").groupBy("key", "hub").count(), folder, "proposals")
    nearest = proposals.groupBy("key").agg(F.max(F.struct("count", F.bitwise_not("hub"), "hub"))["hub"].alias("hub"))
    nearest = nearest.select(F.col("key").alias("a"), F.col("hub").alias("b"))
    checked = _stored(_verify(nearest, texts, words), folder, "nearest")
    linked = F.expr(f"100 * common >= {threshold} * both")
    links = _stored(equal.unionByName(checked.where(linked).select("a", "b")), folder, "links")
    groups = _stored(connected_components(links), folder, "groups")

    # Documents that share a combination across groups meet once more, in blocks of their neighbourhoods.
    # Those that share one are tied to its hub, so a combination is settled unless a tie leads to another group.
    near = connected_components(checked).select(F.col("node").alias("key"), F.col("component").alias("near"))
    grouped = groups.select(F.col("node").alias("key"), "component")
    ties = proposals.join(grouped, "key", "left").join(grouped.toDF("hub", "other"), "hub", "left")
    ties = ties.where(F.coalesce("component", "key") != F.coalesce("other", "hub"))
    crossing = _probably_among(shared, ties, "key", "hub")
    named = _probably_among(shared, crossing, "hash").select("hash", "key").join(grouped, "key", "left").join(near, "key", "left")
    named = named.select("hash", "key", F.coalesce("component", "key").alias("component"), F.coalesce("near", "key").alias("near"))
    named = _stored(named, folder, "crossing")
    unsettled = named.groupBy("hash").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("hash")
    still = _stored(named.join(unsettled, "hash"), folder, "unsettled")
    more = _compare_blocks(still, texts, words, threshold, folder)
    found = groups.select(F.col("component").alias("a"), F.col("node").alias("b"))
    joined = _stored(connected_components(found.unionByName(more)), folder, "components")
    named = sets.join(joined.withColumnRenamed("node", "key"), "key", "left").select("key", "size", "component")
    named = _stored(named, folder, "result")
    _drop(df.sparkSession, folder, "able", "lookups", "texts", "proposals", "nearest", "links", "groups", "crossing", "unsettled", "pairs", "compared", "components")
    return named.select(
        F.nullif("key", F.lit(NO_ID)).alias("doc_id"), F.col("size").cast("long").alias("n_shingles"),
        F.nullif(F.coalesce("component", "key"), F.lit(NO_ID)).alias("component_id"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similar_groups(read_table(spark, data_dir, "documents"))


def _one_key_per_row(documents: DataFrame) -> DataFrame:
    """Every row as (key, document): its id if no two rows share one, else a row number in the order of ids.

    Row numbers are written, as they would change if they were computed again.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key")
    rows = documents.select(key, F.struct("*").alias("document"))
    if rows.groupBy("key").count().where("count > 1").isEmpty():
        return rows
    # The second column lets rows of one id be sorted in several tasks.
    ordered = rows.withColumn("place", F.monotonically_increasing_id()).orderBy("key", "place")
    folder = f"{work_root(documents.sparkSession)}/similarity/{uuid.uuid4().hex}"
    return _stored(ordered.select(F.monotonically_increasing_id().alias("key"), "document"), folder, "rows")


def keep_one_of_each_group(documents: DataFrame, words: int = 5, threshold: int = 80) -> DataFrame:
    """The first row by ``doc_id`` of each group of ``documents``, with its columns unchanged.

    Rows are judged one by one, also those that share an id or have none.
    """
    keyed = _one_key_per_row(documents)
    groups = similar_groups(keyed.select("key", "document.text"), doc_id="key", words=words, threshold=threshold)
    copies = groups.where("not (doc_id <=> component_id)").select(F.col("doc_id").alias("key")).distinct()
    rows = _marked(keyed, copies, "key")
    # Only documents that may be copies are dealt out to be told apart.
    kept = rows.where("not _found").unionByName(rows.where("_found").join(copies, "key", "left_anti"))
    return kept.select("document.*")
