"""Sharding by the longest-processing-time rule, keeping equal texts together.

The units that are scheduled are few whatever the size of the corpus: every group of equal
texts that is large against a shard, and bundles of all the smaller groups. Largest first, each
goes to the least loaded shard. Rows then find their shard by their group or their bundle.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactlake.llm.words import spare_prefix
from contactlake.session import read_table

SHARDS = 24
UNITS_PER_SHARD = 500
ROW_OVERHEAD = 8
ROWS_PER_RUN = 20_000


def schedule(sizes: list[int], shards: int) -> list[int]:
    """The shard of each unit: units by falling size, each to the least loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = [0] * len(sizes)
    for unit in sorted(range(len(sizes)), key=lambda u: (-sizes[u], u)):
        load, shard = heapq.heappop(heap)
        placed[unit] = shard
        heapq.heappush(heap, (load + sizes[unit], shard))
    return placed


def assign_shards(df: DataFrame, group: str, size: str, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) so that rows of one ``group`` share it and sizes are near equal.

    A group above 1/``UNITS_PER_SHARD`` of a shard is a unit of its own, so there are at most
    ``shards`` x ``UNITS_PER_SHARD`` such groups; the others are dealt by hash into as many
    bundles. Both tables are therefore small enough to plan on the driver and to broadcast.
    Rows with a null group are one group, and a null size counts as 0. An empty table stays empty. A column
    named ``shard`` is replaced; all others are kept.
    """
    bundles = shards * UNITS_PER_SHARD
    groups = df.groupBy(F.col(group).alias("group")).agg(F.sum(size).alias("size"))
    total = df.agg(F.sum(size)).first()[0] or 0
    least = max(1, total // bundles)
    bundle = F.pmod(F.xxhash64("group"), F.lit(bundles)).cast("int")
    large = F.col("size") > least
    units = (
        groups.groupBy(F.when(large, F.struct("group")).alias("own"), F.when(~large, bundle).alias("bundle"))
        .agg(F.sum("size").alias("size"))
        .orderBy("bundle", "own")
        .collect()
    )
    placed = schedule([u["size"] or 0 for u in units], shards)
    spark, kind, spare = df.sparkSession, df.schema[group].dataType.simpleString(), spare_prefix(df)
    own = [(u["own"]["group"], s) for u, s in zip(units, placed) if u["own"] is not None]
    rest = [(u["bundle"], s) for u, s in zip(units, placed) if u["own"] is None]
    by_group = F.broadcast(spark.createDataFrame(own, f"{spare}large {kind}, {spare}by_group int"))
    by_bundle = F.broadcast(spark.createDataFrame(rest, f"{spare}bundle int, {spare}by_bundle int"))
    dealt = F.pmod(F.xxhash64(group), F.lit(bundles)).cast("int")
    kept = [F.col(f"`{c}`") for c in df.columns if c != "shard"]
    return (
        df.join(by_group, F.col(group).eqNullSafe(F.col(f"{spare}large")), "left")
        .join(by_bundle, dealt == F.col(f"{spare}bundle"), "left")
        .select(*kept, F.coalesce(f"{spare}by_group", f"{spare}by_bundle").alias("shard"))
    )


def number_slots(df: DataFrame, order: str, tie: str) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard is cut by hash into runs of about ``ROWS_PER_RUN`` rows; a row's slot is the count of
    rows in the runs before its own plus its place there, so no task sorts a whole shard. Rows that agree
    in ``order`` and ``tie``, nulls included, get neighbouring slots in any order. A column named ``slot`` is
    replaced.
    """
    runs = max(1, df.count() // (SHARDS * ROWS_PER_RUN))
    spare = spare_prefix(df)
    run, offset = f"{spare}run", f"{spare}offset"
    cut = df.withColumn(run, F.pmod(F.xxhash64(order, tie), F.lit(runs)))
    counts = cut.groupBy("shard", run).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", run, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(offset))
    place = F.row_number().over(Window.partitionBy("shard", run).orderBy(order, tie)) - 1
    placed = cut.withColumn(f"{spare}place", place).join(offsets, ["shard", run])
    kept = [F.col(f"`{c}`") for c in df.columns if c != "slot"]
    return placed.select(*kept, (F.col(offset) + F.col(f"{spare}place")).cast("long").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into shards of near equal bytes, equal texts together.

    ``size`` is the text's UTF-8 length plus eight bytes for the row; ``slot`` is the row's place
    in its shard. The rule balances ``bytes``, so ``grown_shard`` does not apply and is null.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.md5("text")).alias("text_key"),
    )
    numbered = number_slots(assign_shards(rows, "text_key", "size"), "doc_id", "text_key")
    return numbered.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
