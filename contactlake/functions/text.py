"""Text normalisation used by the cleaning jobs.

Only the ASCII space (U+0020) is trimmed. No-break spaces, tabs and accents
are kept as they are, so ``número portado`` stays distinct from ``numero
portado`` and a value padded with a no-break space stays padded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces."""
    return F.btrim(_col(c), F.lit(" "))


def normalize_text(c: Column | str) -> Column:
    """Lower-case and space-trim: the matching form of a category."""
    return F.lower(trim_spaces(c))


def blank_to(c: Column | str, default: str) -> Column:
    """Replace null, empty or all-space text with ``default``; keep anything else unchanged."""
    col = _col(c)
    return F.when(col.isNull() | (trim_spaces(col) == F.lit("")), F.lit(default)).otherwise(col)


def strip_all_spaces(c: Column | str) -> Column:
    """Remove every U+0020 space, for phone numbers written in groups."""
    return F.regexp_replace(_col(c), " ", "")
