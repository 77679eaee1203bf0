"""Exact money and ratio arithmetic.

Money is carried as ``decimal`` so sums do not depend on row order, and ratios
are rounded half away from zero on the exact quotient rather than on a double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._col import ColumnOrName, as_col

MONEY_TYPE = "decimal(10,2)"


def cents(c: ColumnOrName, money_type: str = MONEY_TYPE) -> Column:
    """Round a unit amount half away from zero to whole cents, as ``decimal(10,2)``.

    The cast from double goes through the double's shortest decimal form, so
    ``1.005`` becomes ``1.01`` as a person would expect. Values that do not
    fit the money type become NULL instead of failing the job.
    """
    return as_col(c).try_cast(money_type)


def unit_cents(c: ColumnOrName) -> Column:
    """A unit amount in whole cents (``long``), rounded half away from zero.

    Any amount counts, also one too large for the published money type. When
    the double is the nearest double to a value with at most four decimals,
    that value is recovered as an integer number of ten-thousandths and rounded
    to cents without any decimal object. Other values (more decimals, very
    large) take the exact decimal cast; NaN and infinity are NULL.
    """
    v = as_col(c)
    k = F.rint(v * 10000)
    fast = (F.signum(k) * F.floor((F.abs(k) + 50) / 100)).cast("long")
    exact = (v.try_cast("decimal(30,2)") * 100).cast("long")
    # Up to 2**53 ten-thousandths, doubles hold every integer.
    return F.when((k / 10000.0 == v) & (F.abs(k) < 2.0**53), fast).otherwise(exact)


def money_from_cents(c: ColumnOrName, money_type: str = "decimal(20,2)") -> Column:
    """Whole cents (integer) as an exact decimal amount of ``money_type``."""
    return (as_col(c).cast("decimal(20,0)") / 100).cast(money_type)


def double_from_cents(c: ColumnOrName) -> Column:
    """Whole cents as the double nearest to the exact amount."""
    return money_from_cents(c).cast("double")


def cents_times(quantity: ColumnOrName, unit: ColumnOrName) -> Column:
    """``quantity * unit`` in cents as ``long``; NULL if either is NULL."""
    return as_col(quantity).cast("long") * as_col(unit)


def round_ratio(num: ColumnOrName, den: ColumnOrName, digits: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` places, exactly.

    Both sides must be exact: integers or decimals with at most two places, of
    up to 24 integer digits. Rounding is integer division of whole hundredths,
    so no intermediate quotient is rounded first. NULL when ``den`` is 0 or NULL.
    """
    n = (as_col(num).cast("decimal(26,2)") * 100).cast("decimal(26,0)")
    d = (as_col(den).cast("decimal(26,2)") * 100).cast("decimal(26,0)")
    doubled = F.abs(n) * F.lit(2 * 10**digits).cast("decimal(10,0)") + F.abs(d)
    units = F.when(d != 0, F.call_function("div", doubled, F.abs(d) * 2)) * F.signum(n * F.signum(d)).cast("long")
    return (units.cast("decimal(20,0)") / 10**digits).cast(f"decimal(22,{digits})")


def percent(part: ColumnOrName, whole: ColumnOrName, digits: int = 2) -> Column:
    """``part / whole * 100`` for integer operands (counts or cents), exactly rounded.

    NULL when ``whole`` is 0 or NULL.
    """
    return round_ratio(as_col(part).cast("decimal(20,0)") * 100, whole, digits)


def bucketize(
    c: ColumnOrName,
    bands: Sequence[tuple[str, float | None, float | None]],
    default: str | None = None,
) -> Column:
    """Label a value by the first band ``(label, low, high)`` it lies in.

    Bounds are inclusive and ``None`` leaves a side open. A NULL value, or one
    in no band, gets ``default``.
    """
    value = as_col(c)
    expr = None
    for label, low, high in bands:
        cond = value.isNotNull()
        if low is not None:
            cond = cond & (value >= low)
        if high is not None:
            cond = cond & (value <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
