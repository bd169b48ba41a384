"""Exact half-up rounding of ratios and means.

Reports round to a fixed number of decimals, half away from zero. Rounding a
floating-point mean is not exact: the sum depends on the order in which
partitions are combined, and a tie such as x.xx5 may sit just below or above
its binary value. These helpers keep every input as an exact integer count of
its smallest unit (hundredths of an hour, whole seconds, or 10^-18 for values
that come with any number of decimals), sum those and round the integer
quotient in DECIMAL(38,0). The result is the
same on every partitioning and equals the mathematically rounded value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"
#: The ``value_scale`` of values that are not known to have few decimals, such as scores and amounts as exported.
ANY_SCALE = 18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _dec(c: Column) -> Column:
    return c.cast(_DEC)


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for non-negative whole a and positive whole b."""
    return _dec((a - F.pmod(a, b)) / b)


def _rounded(num: Column, den: Column, digits: int) -> Column:
    # round(num / den) to an integer, half away from zero, then shift by `digits`.
    q = _floor_div(_dec(F.abs(num) * 2 + den), _dec(den * 2))
    value = (F.signum(num) * q).cast("double") / F.lit(float(10**digits))
    return F.when(den != 0, value)


def half_up_quotient(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded half away from zero to ``digits`` decimals, as DOUBLE.

    ``num`` and ``den`` must hold whole numbers; null when ``den`` is 0 or null.
    """
    return _rounded(_dec(_dec(num) * F.lit(10**digits)), _dec(den), digits)


def half_up_quotient_rowwise(num: Column, den: Column, digits: int) -> Column:
    """Per-row form of ``half_up_quotient`` in BIGINT arithmetic (no DECIMAL objects).

    Exact while 2 * |num| * 10^digits + den stays below 2^53, which holds for
    durations in seconds and call times; aggregates use ``half_up_quotient``.
    """
    n = num.cast("long") * F.lit(10**digits)
    d = den.cast("long")
    a = F.abs(n) * 2 + d
    b = d * 2
    q = ((a - F.pmod(a, b)) / b).cast("long")
    return F.when(d != 0, (F.signum(n) * q) / F.lit(float(10**digits)))


def half_up_ratio_pct(hits: Column, total: Column, digits: int = 2) -> Column:
    """100 * hits / total rounded half-up; null when total is 0."""
    return half_up_quotient(_dec(hits) * 100, total, digits)


def scaled_units(c: Column | str, value_scale: int) -> Column:
    """A value with at most ``value_scale`` decimals as an exact count of its unit.

    The count is a BIGINT, and so are its sums (ANSI mode raises rather than wraps on
    overflow); only the final per-group rounding uses DECIMAL. With ``ANY_SCALE`` it is
    a DECIMAL that holds the value as it is written; it is null for NaN and for values of
    10^12 and more, which no score, amount or indicator has, so that one absurd value can't
    end a report. Count the units, not the values, to leave those out of a mean.
    """
    if value_scale == ANY_SCALE:
        return _dec(_col(c).try_cast(f"decimal(30,{ANY_SCALE})") * F.lit(Decimal(10**ANY_SCALE)))
    return F.round(_col(c) * F.lit(10**value_scale)).cast("long")


def half_up_mean_of(total_units: Column, count: Column, value_scale: int, digits: int) -> Column:
    """Round total_units / (count * 10^value_scale) half-up to ``digits`` decimals."""
    shift = digits - value_scale
    if shift >= 0:
        num = _dec(_dec(total_units) * F.lit(10**shift))
        den = _dec(count)
    else:
        num = _dec(total_units)
        den = _dec(_dec(count) * F.lit(10 ** (-shift)))
    return _rounded(num, den, digits)


def half_up_mean(c: Column | str, value_scale: int, digits: int) -> Column:
    """Aggregate: mean of the non-null values rounded half-up; null when there are none.

    ``value_scale`` is how many decimals the values carry (2 for computed hours, 0 for
    seconds, ``ANY_SCALE`` for values as exported).
    """
    units = scaled_units(c, value_scale)
    return half_up_mean_of(F.sum(units), F.count(units), value_scale, digits)


# DuckDB forms of the same arithmetic, used by the SQL that states what a job returns.
def sql_half_up_quotient(num: str, den: str, digits: int) -> str:
    n = f"(({num})::HUGEINT * {10**digits})"
    d = f"(({den})::HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE "
        f"sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})) / {float(10**digits)} END)"
    )


def sql_units(col: str, value_scale: int) -> str:
    """The sum of a column as a count of its unit."""
    if value_scale == ANY_SCALE:
        # As text a value has its exact decimals, and a sum without its point counts units.
        return f"replace(sum(({col})::VARCHAR::DECIMAL(38,{ANY_SCALE}))::VARCHAR, '.', '')::HUGEINT"
    return f"sum(round(({col}) * {10**value_scale})::HUGEINT)"


def sql_half_up_mean(col: str, value_scale: int, digits: int) -> str:
    units = sql_units(col, value_scale)
    count = f"count({col})"
    shift = digits - value_scale
    if shift >= 0:
        n, d = f"({units} * {10**shift})", f"({count})::HUGEINT"
    else:
        n, d = units, f"(({count})::HUGEINT * {10 ** (-shift)})"
    return (
        f"(CASE WHEN {count} = 0 THEN NULL ELSE "
        f"sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})) / {float(10**digits)} END)"
    )
