"""Timestamp parsing and UTC calendar fields, independent of the session zone.

Exported times are text meant as UTC. A value counts when it *starts* with
``yyyy-M-d H:m:s`` (one- or two-digit fields after the year); anything after
that prefix is ignored, so milliseconds or trailing words do not matter.
Impossible dates and other text give null. The prefix is taken with one
regular expression and parsed with an explicit ``+00:00`` offset, so the result
is the same instant whatever ``spark.sql.session.timeZone`` is; ``try_``
parsing never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading "yyyy-M-d H:m:s" of an exported timestamp.
TIMESTAMP_PREFIX = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(c: Column | str) -> Column:
    """Parse exported text into a TIMESTAMP (UTC instant), or null."""
    prefix = F.regexp_extract(_col(c), TIMESTAMP_PREFIX, 0)
    return F.try_to_timestamp(F.concat(prefix, F.lit("+00:00")), F.lit("yyyy-M-d H:m:sXXX"))


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC."""
    return F.unix_seconds(_col(c))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar day of a timestamp, as DATE."""
    return F.date_from_unix_date(F.floor(epoch_seconds(c) / F.lit(86400)).cast("int"))


def utc_month(c: Column | str) -> Column:
    """The UTC calendar month of a timestamp, as ``yyyy-MM`` text."""
    return F.date_format(utc_date(c), "yyyy-MM")


def utc_hour(c: Column | str) -> Column:
    """The UTC hour of day, 0 to 23, as INT."""
    return F.floor(F.pmod(epoch_seconds(c), F.lit(86400)) / F.lit(3600)).cast("int")
