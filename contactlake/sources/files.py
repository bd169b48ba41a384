"""Parquet, CSV and JSON readers and writers.

Writes count their rows with ``DataFrame.observe`` during the write itself, so
no second pass over the data is needed to report what was written.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

# CSV dialect: header line, RFC 4180 quoting with doubled quotes, no trimming,
# every value in quotes so that edge spaces survive any reader, null as an empty field, embedded line breaks allowed inside quotes.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Every NaN in a floating-point column becomes null."""
    cols = [
        F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
) -> int:
    """Replace the table at ``path`` with ``df``; returns the rows written."""
    obs = Observation("rows_written")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("compression", "snappy")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("rows", 0) or 0)


def table_bytes(spark: SparkSession, path: str, fmt: str = "parquet") -> int:
    """Total size of the data files of a table.

    Sizes come from a listing of the table's folder (no row is read); if the
    filesystem cannot be listed from Python, Spark's per-file metadata is used.
    """
    try:
        from pyarrow import fs as pafs

        uri = path if "://" in path else "file://" + path.removeprefix("file:")
        filesystem, root = pafs.FileSystem.from_uri(uri)
        infos = filesystem.get_file_info(pafs.FileSelector(root, recursive=True))
        return sum(
            i.size for i in infos
            if i.type == pafs.FileType.File and not i.base_name.startswith(("_", "."))
        )
    except Exception:
        meta = spark.read.format(fmt).load(path).select("_metadata.file_path", "_metadata.file_size").distinct()
        return int(meta.agg(F.coalesce(F.sum("file_size"), F.lit(0))).first()[0])


def write_csv(df: DataFrame, path: str) -> int:
    """Write headered UTF-8 CSV files (one per partition); returns rows written."""
    obs = Observation("csv_rows")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return int(obs.get.get("rows", 0) or 0)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headered CSV with a declared schema; nothing is inferred."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "PERMISSIVE").csv(path)


def write_json_lines(df: DataFrame, path: str) -> int:
    """JSON Lines: one object per line, nulls written explicitly, non-ASCII kept as is."""
    obs = Observation("jsonl_rows")
    (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
     .option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path))
    return int(obs.get.get("rows", 0) or 0)


def _array_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn one partition's JSON objects into the lines of one array, a batch at a time."""
    lead = "[ "
    for batch in batches:
        if len(batch):
            # The first object of the file opens the array, every other one follows a comma.
            leads = pa.concat_arrays([pa.array([lead]), pa.repeat(", ", len(batch) - 1)])
            yield pa.RecordBatch.from_arrays([pc.binary_join_element_wise(leads, batch.column(0).cast(pa.string()), "")], ["value"])
            lead = ", "
    yield pa.RecordBatch.from_arrays([pa.array(["[]" if lead == "[ " else "]"])], ["value"])


def write_json_array(df: DataFrame, path: str) -> int:
    """Write each partition as one file holding a single top-level JSON array of objects.

    The objects are serialised by Spark (``to_json``) with explicit nulls; the
    per-partition step only adds the brackets and commas, so every file is one
    complete array and no task ever holds more than its own partition.
    """
    obs = Observation("json_array_rows")
    objs = df.observe(obs, F.count(F.lit(1)).alias("rows")).select(
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("obj")
    )
    objs.mapInArrow(_array_lines, "value string").write.mode("overwrite").text(path)
    return int(obs.get.get("rows", 0) or 0)


def read_json(spark: SparkSession, path: str, schema: StructType, array_layout: bool) -> DataFrame:
    """Read JSON Lines, or files that each hold one JSON array (one row per element)."""
    reader = spark.read.schema(schema).option("encoding", "UTF-8")
    if array_layout:
        reader = reader.option("multiLine", "true")
    return reader.json(path)


def mismatched_rows(source: DataFrame, read_back: DataFrame) -> int:
    """Source rows, with multiplicity, that have no identical read-back row."""
    return source.exceptAll(read_back.select(*source.columns)).count()
