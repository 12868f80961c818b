"""Scalar column expressions shared by all jobs.

All helpers return ``pyspark.sql.Column`` objects built from Spark's own
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_time(value: dt.datetime) -> Column:
    """A literal without time zone. As text, it passes neither through the process's zone nor the session's."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def is_blank(c: Column | str) -> Column:
    """NULL, empty, or made only of spaces. Tabs and other whitespace are content."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def is_assigned(partner: Column | str = "partner_id") -> Column:
    """Partner filter of the monthly partner summary: neither NULL nor ''.

    A partner made only of spaces passes; it is kept as its own partner.
    """
    p = _col(partner)
    return p.isNotNull() & (p != F.lit(""))


def is_named_partner(partner: Column | str = "partner_id") -> Column:
    """Stricter partner filter: not NULL, not '' and not only spaces."""
    return ~is_blank(partner)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Signed whole seconds from ``start`` to ``end``."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def elapsed_minutes(start: Column | str, end: Column | str, scale: int = 2, precision: int = 10) -> Column:
    """Signed elapsed seconds divided by 60, rounded half away from zero.

    The division is done in integral arithmetic, never in floating point.
    """
    return unscaled_to_decimal(elapsed_minutes_unscaled(start, end, scale), scale, precision)


def elapsed_minutes_unscaled(start: Column | str, end: Column | str, scale: int = 2) -> Column:
    """Elapsed minutes in units of ``10**-scale`` as a long, rounded half away from zero.

    Integral arithmetic keeps per-row work cheap; convert with ``unscaled_to_decimal``.
    """
    s = elapsed_seconds(start, end)
    q = F.call_function("div", F.abs(s) * F.lit(2 * 10 ** scale) + F.lit(60), F.lit(120))
    return F.when(s < 0, -q).otherwise(q)


def unscaled_to_decimal(unscaled: Column | str, scale: int = 2, precision: int = 10) -> Column:
    """A long holding units of ``10**-scale`` as ``decimal(precision, scale)``."""
    # Multiplying by the unit is exact, and much cheaper than a decimal division.
    unit = F.lit(decimal.Decimal(1).scaleb(-scale))
    return (_col(unscaled).cast("decimal(20,0)") * unit).cast(f"decimal({precision},{scale})")


def ratio_half_up(num: Column | str, den: Column | str, scale: int = 2, precision: int = 10,
                  num_scale: int = 0) -> Column:
    """Exact ``num / den`` rounded half away from zero to ``scale`` places.

    ``num`` is a decimal (or integer) with ``num_scale`` fractional digits and ``den``
    a positive count. The computation is integral, so large groups cannot suffer
    the double rounding of an intermediate average. NULL when ``den`` is 0 or NULL.
    """
    d = _col(den).cast("bigint")
    unscaled = (_col(num) * F.lit(10 ** num_scale)).cast("bigint")
    shift = 10 ** scale
    # num / den = unscaled / (d * 10^num_scale); rounding x / y half up is (2x + y) div 2y. Whole parts are
    # taken off first, so that only the rest, which is below y, is multiplied.
    x, y = F.abs(unscaled), d * F.lit(10 ** num_scale)
    q = F.call_function("div", x, y) * F.lit(shift) + F.call_function("div", (x % y) * F.lit(2 * shift) + y, y * F.lit(2))
    signed = F.when(unscaled < 0, -q).otherwise(q)
    return F.when(d.isNull() | (d == 0), F.lit(None)).otherwise(unscaled_to_decimal(signed, scale, precision))


def months_between_keys(y1: Column | str, m1: Column | str, y2: Column | str, m2: Column | str) -> Column:
    """Whole calendar months from (y1, m1) to (y2, m2)."""
    return (_col(y2) - _col(y1)) * 12 + (_col(m2) - _col(m1))
