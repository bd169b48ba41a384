"""Running a stream over an input table into a restart-safe sink.

Progress is checkpointed in a folder under the work root. Each micro-batch is
written by ``foreachBatch`` into its own ``epoch=<id>`` folder with overwrite,
so a batch replayed after a failure replaces its earlier partial output and
nothing is written twice. Readers merge the epoch folders (see ``latest``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from contactlake.session import is_folder, path_exists, table_path, work_dir

EPOCH = "epoch"


def read_stream(spark: SparkSession, data_dir: str, table: str, schema: StructType, files_per_trigger: int = 1000) -> DataFrame:
    """A file stream over one input table (a Parquet file or a folder of Parquet files)."""
    path = table_path(data_dir, table)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir.rstrip("/"))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def epoch_writer(sink: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch function writing each micro-batch to ``sink/epoch=<id>``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        out = prepare(batch) if prepare else batch
        out.write.mode("overwrite").parquet(f"{sink}/{EPOCH}={epoch_id}")

    return write


def run_to_sink(
    stream: DataFrame,
    spark: SparkSession,
    data_dir: str,
    name: str,
    output_mode: str = "append",
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> str:
    """Process everything available now, checkpointed; returns the sink folder."""
    sink = work_dir(spark, data_dir, "streams", name, "sink")
    checkpoint = work_dir(spark, data_dir, "streams", name, "checkpoint")
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(epoch_writer(sink, prepare))
        .option("checkpointLocation", checkpoint)
        .queryName(f"contactlake_{name}_{abs(hash(data_dir)) % 10**8}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink


def read_sink(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """All epochs written so far (empty with ``schema`` before the first one)."""
    if path_exists(spark, sink):
        return spark.read.parquet(sink)
    return spark.createDataFrame([], StructType([*schema.fields, StructField(EPOCH, IntegerType())]))


def latest(df: DataFrame, keys: Sequence[str], order: str = EPOCH) -> DataFrame:
    """For each key, the row of the highest ``order`` (the most recent update)."""
    values = [c for c in df.columns if c not in keys and c != order]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order)).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
