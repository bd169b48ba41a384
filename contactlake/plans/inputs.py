"""Loading the raw tables of one input folder, each with its declared schema."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from contactlake import schemas
from contactlake.operators.dealing import deal, tasks_for
from contactlake.session import read_table, table_path


class RawTables:
    """Lazy DataFrames over the raw tables in ``data_dir``; a table is opened only when used."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str, schema) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, schema)

    def tasks(self, *names: str) -> int | None:
        """How many tasks the rows of the named tables (``complaints``, ``calls``...) need, if more than the session's number."""
        return tasks_for(self.spark, *[table_path(self.data_dir, schemas.RAW_TABLES[n][0]) for n in names])

    def together(self, name: str, key: str) -> DataFrame:
        """A raw table whose rows of one key are in the same task when it is too large for the session's number of tasks."""
        return deal(getattr(self, name), self.tasks(name), key)

    @cached_property
    def customers(self) -> DataFrame:
        return self._read("customer_profiles", schemas.CUSTOMERS_RAW)

    @cached_property
    def complaints(self) -> DataFrame:
        return self._read("complaint_tickets", schemas.COMPLAINTS_RAW)

    @cached_property
    def app_logs(self) -> DataFrame:
        return self._read("app_log_events", schemas.APP_LOGS_RAW)

    @cached_property
    def calls(self) -> DataFrame:
        return self._read("call_center_contacts", schemas.CALLS_RAW)

    @cached_property
    def type_catalog(self) -> DataFrame:
        return self._read(schemas.TYPE_CATALOG_TABLE, schemas.TYPE_CATALOG)

    @cached_property
    def service_areas(self) -> DataFrame:
        return self._read(schemas.SERVICE_AREAS_TABLE, schemas.SERVICE_AREAS)


def load_raw(spark: SparkSession, data_dir: str) -> RawTables:
    """The raw tables of ``data_dir``."""
    return RawTables(spark, data_dir)
