"""Column expressions shared by the jobs; all are built-in Spark functions."""

from contactlake.functions.numeric import half_up_mean, half_up_quotient, half_up_ratio_pct
from contactlake.functions.text import blank_to, normalize_text, trim_spaces
from contactlake.functions.timeparse import (
    epoch_seconds,
    parse_utc_timestamp,
    utc_date,
    utc_hour,
    utc_month,
)

__all__ = [
    "blank_to",
    "epoch_seconds",
    "half_up_mean",
    "half_up_quotient",
    "half_up_ratio_pct",
    "normalize_text",
    "parse_utc_timestamp",
    "trim_spaces",
    "utc_date",
    "utc_hour",
    "utc_month",
]
