"""contactlake: Spark jobs for a mobile operator's customer-service data.

The package lands raw complaint, customer, app-log and call-centre tables,
cleans them, publishes serving tables, grades data quality and computes
service KPIs and reports. Everything is expressed with the DataFrame API so
that Catalyst plans it and the work scales with the cluster.

Layout:
    functions/  column expressions (time parsing, exact rounding, text, JSON)
    operators/  DataFrame -> DataFrame building blocks (dedup, joins, checks)
    sources/    readers, writers, landing, serving layout, synthetic tables
    plans/      the named jobs: cleaning, reports, stages of the daily refresh
    streaming/  Structured Streaming versions of the ingest and live reports
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so executors run them without installing it."""
    try:
        import sys

        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_by_value()
