"""Session helpers: where jobs write, and how tables are located.

Jobs that write tables (landing, clean, serving, stream sinks) put them under a
work folder. It is taken, in order, from the ``contactlake.work.dir`` setting,
from ``spark.checkpoint.dir`` (the shared folder a cluster names for lineage
cuts), or from the SQL warehouse folder. Each input folder gets its own
sub-folder so that runs over different inputs never overwrite each other.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "contactlake.work.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def work_root(spark: SparkSession) -> str:
    """The shared folder under which this library writes its tables."""
    base = _conf(spark, WORK_DIR_CONF)
    if base:
        return base.rstrip("/")
    base = _conf(spark, "spark.checkpoint.dir")
    if base:
        return base.rstrip("/") + "/contactlake"
    return _conf(spark, "spark.sql.warehouse.dir").rstrip("/") + "/contactlake"


def work_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder for outputs derived from ``data_dir``: root/<input tag>/<parts>."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return "/".join([work_root(spark), tag, *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting one under the work root only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = work_root(spark) + "/checkpoints"
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def _on_file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsc.hadoopConfiguration()), located


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any storage that Spark can read."""
    files, located = _on_file_system(spark, path)
    return files.exists(located)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any storage that Spark can read."""
    files, located = _on_file_system(spark, path)
    return files.exists(located) and files.getFileStatus(located).isDirectory()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of the file or of all files in the folder at ``path``, on any storage that Spark can read."""
    files, located = _on_file_system(spark, path)
    return files.getContentSummary(located).getLength()


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one input table; with ``schema`` the declared types are enforced."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
