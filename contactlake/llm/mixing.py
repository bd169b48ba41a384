"""Mixing the sources of a corpus to target weights, exact to the word.

Every document has a random place, drawn by hash, in the order of its source. The running total of
words along that order tells how much of a source fits its budget: whole repetitions first, then
documents up to the cut, the last one in part. The order is cut into ranges of a few thousand
rows; totals of ranges come first and the rows inside a range after, so no task sees a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactlake.llm.quality import WORD_CHARACTER
from contactlake.session import ensure_checkpoint_dir, read_table

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2.0
ROWS_PER_RANGE = 20_000
SEED = 17


def source_targets(sources: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight): the words that each source gives.

    ``share`` times all words are dealt out by weight. No source gives more than ``most_repeats`` times
    its size; what it can't give goes to the others by their weight. All weights must be above 0.
    """
    limit = F.col("source_size") * F.lit(most_repeats)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Sources reach their limits in this order. The words for each unit of weight are highest when
    # exactly those at their limits are set aside.
    earlier = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0.0)
    wanted = F.sum("source_size").over(everything) * F.lit(min(share, most_repeats))
    rest = wanted - F.coalesce(F.sum(limit).over(earlier), zero)
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), zero)
    level = sources.withColumn("level", rest / weights).withColumn("level", F.max("level").over(everything))
    return level.withColumn("target", F.least(limit, F.col("level") * F.col("weight"))).drop("level")


def mix_sources(
    df: DataFrame, row_id: str, source: str, size: str, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
    most_repeats: float = MOST_REPEATS, seed: int = SEED,
) -> DataFrame:
    """Add how many words the mix takes of every row.

    Sources in order of their names, nulls last, have the ``weights``, which repeat. Adds ``source_size``,
    ``target`` (see :func:`source_targets`) and ``taken``: the row's words times its repetitions. A source's
    ``taken`` sum up to its rounded target; where it ends inside a row, that row is taken in part.
    Columns that have these names already are replaced. A null size counts as 0, and rows that agree in id
    and size are interchangeable. The same rows and seed give the same mix on any cluster.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranges = max(1, -(-df.count() // ROWS_PER_RANGE))
    words = F.coalesce(F.col(size), F.lit(0)).cast("long")
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_id, words), 1)
    kept = [c for c in df.columns if c not in ("source_size", "target", "taken")]
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(source).alias("source"), words.alias("size"), key.alias("key"))
    rows = rows.withColumn("range", F.floor(F.col("key") / F.lit(2.0**63) * ranges).cast("int"))
    cells = rows.groupBy("source", "range").agg(F.sum("size").alias("size")).checkpoint()

    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    sources = cells.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", F.get(pattern, place % len(weights)))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("source", "range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    targets = source_targets(sources, share, most_repeats)
    plan = starts.join(targets, starts["source"].eqNullSafe(targets["source"])).select(starts["source"], "range", "start", "source_size", "target")

    inside = Window.partitionBy(rows["source"], rows["range"]).orderBy("key", f"row.{row_id}").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(plan, rows["source"].eqNullSafe(plan["source"]) & (rows["range"] == plan["range"])).select(
        "row", "size", "source_size", "target", (F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("start")
    )
    budget = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - rounds * F.col("source_size") - F.col("start")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return placed.select(*[F.col(f"row.`{c}`").alias(c) for c in kept], "source_size", "target", taken.cast("long").alias("taken"))


def mixed_texts(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The texts of a mix: one row per repetition, numbered from 0 in ``repetition``.

    ``mixed`` is the result of :func:`mix_sources` with a column ``size`` that counts words. A repetition taken
    in part has its first words, with single spaces between. Rows of which nothing is taken are left out.
    """
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    rows = mixed.where("taken > 0").withColumn("repetition", F.explode(F.sequence(F.lit(0), copies - 1)))
    left = F.col("taken") - F.col("repetition") * F.col("size")
    first = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(f"({WORD_CHARACTER}+)")), F.lit(1), left.cast("int")), " ")
    return rows.withColumn(text, F.when(left < F.col("size"), first).otherwise(F.col(text)))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of one and a half times the corpus."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(f"{WORD_CHARACTER}+")).cast("long")
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", words.alias("size"))
    return mix_sources(documents, "doc_id", "source", "size").drop("source")
