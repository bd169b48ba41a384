"""Best-fit packing of documents into fixed-length training sequences, with conflicts.

A pack takes no two documents of one duplicate cluster and only so many of one source. Documents
are dealt by hash to packing groups of a few thousand, each packed on its own, so the work grows
with the corpus and no task sees more than its group.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.llm.quality import WORD_CHARACTER
from contactlake.session import read_table

CAPACITY = 2048
PER_SOURCE = 4
GROUP_ROWS = 2000


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int, per_source: int = PER_SOURCE) -> tuple[list[int], list[int]]:
    """The pack of each item and its offset there; lengths are at most ``capacity``.

    Longest first, an item goes to the open pack that it fills best. Packs are ordered by the room
    left; each carries a bitmap of its duplicate clusters and one for every time a source may
    occur. From the tightest pack with enough room the search goes on to the next until one
    has no conflict; without any, a new pack is opened. Of equally long items the first goes first,
    and of equally full packs the oldest is taken. None is a source or cluster like any other.
    """
    source_bit = {s: 1 << i for i, s in enumerate(dict.fromkeys(sources))}
    cluster_bit = {c: 1 << i for i, c in enumerate(dict.fromkeys(clusters))}
    room: list[tuple[int, int]] = []
    seen_clusters: list[int] = []
    seen_sources: list[list[int]] = []
    packs, offsets = [0] * len(lengths), [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        length, source, cluster = lengths[item], source_bit[sources[item]], cluster_bit[clusters[item]]
        at = bisect_left(room, (length, -1))
        while at < len(room) and (seen_clusters[room[at][1]] & cluster or seen_sources[room[at][1]][-1] & source):
            at += 1
        if at < len(room):
            left, pack = room.pop(at)
        else:
            left, pack = capacity, len(seen_clusters)
            seen_clusters.append(0)
            seen_sources.append([0] * per_source)
        seen_clusters[pack] |= cluster
        layer = next(i for i, layer in enumerate(seen_sources[pack]) if not layer & source)
        seen_sources[pack][layer] |= source
        packs[item], offsets[item] = pack, capacity - left
        if left > length:
            insort(room, (left - length, pack))
    return packs, offsets


def pack_documents(df: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Pack rows of (doc_id, source, cluster, n_words) into sequences of ``capacity`` words.

    A longer document is cut: its full pieces are packs of their own, the rest is packed like any
    other. Returns one row per piece: ``pack_id``, ``pack_offset``, ``doc_id``, ``first_word`` and
    ``n_words``. Null lengths and zero give one piece of no words; a null source or cluster is a value
    like any other. Repeated rows are packed as often as they occur, and rows without an id or with a
    shared one are dealt out by their other columns.
    """
    groups = max(1, -(-df.count() // group_rows))
    rows = df.select("doc_id", "source", "cluster", F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"))
    full = F.floor(F.greatest(F.col("n_words") - 1, F.lit(0)) / capacity)
    pieces = rows.select("*", F.explode(F.sequence(F.lit(0).cast("long"), full)).alias("piece")).select(
        "doc_id", "source", "cluster", (F.col("piece") * capacity).alias("first_word"),
        F.least(F.col("n_words") - F.col("piece") * capacity, F.lit(capacity)).cast("long").alias("n_words"),
        F.pmod(F.xxhash64("doc_id", "piece", "source", "cluster", "n_words"), F.lit(groups)).alias("packing_group"),
    )

    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("first_word", "ascending"), ("cluster", "ascending")])
        columns = [rows[name].to_pylist() for name in ("n_words", "source", "cluster")]
        packs, offsets = best_fit(*columns, capacity, per_source)
        base = key[0].as_py() << 32
        return pa.table(
            {
                "pack_id": pa.array([base + p for p in packs], pa.int64()),
                "pack_offset": pa.array(offsets, pa.int64()),
                "doc_id": rows["doc_id"],
                "first_word": rows["first_word"],
                "n_words": rows["n_words"],
            }
        )

    out = "pack_id long, pack_offset long, doc_id long, first_word long, n_words long"
    return pieces.groupBy("packing_group").applyInArrow(pack, out)


def pack_corpus(documents: DataFrame) -> DataFrame:
    """Pack rows of documents by their number of words; equal texts are a duplicate cluster.

    Documents without a text or a word are pieces of no words.
    """
    return pack_documents(
        documents.select(
            "doc_id",
            "source",
            F.xxhash64("text").alias("cluster"),
            F.regexp_count(F.coalesce("text", F.lit("")), F.lit(f"{WORD_CHARACTER}+")).alias("n_words"),
        )
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the training sequences."""
    return pack_corpus(read_table(spark, data_dir, "documents"))
