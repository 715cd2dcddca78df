"""Exact fixed-point rounding helpers.

Ratings carry two decimals, so sums are taken over integer hundredths
("cents") and every rounded mean is a rational rounded half away from zero.
This keeps results independent of the order of floating-point additions and
of how an engine rounds a binary double that looks like x.xx5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATING_SCALE = 100  # ratings are stored with two decimals


def to_units(c: Column, scale: int = RATING_SCALE) -> Column:
    """A two-decimal double as an exact integer count of 1/scale units."""
    return F.round(c * F.lit(scale)).cast("long")


def round_ratio(num: Column, den: Column) -> Column:
    """round(num / den) half away from zero, as a long; den must be > 0.

    Works on long or DECIMAL(38, 0) operands. Integer division on the
    non-negative magnitude gives floor((2|num| + den) / (2 den)).
    """
    mag = F.call_function("div", F.abs(num) * F.lit(2) + den, den * F.lit(2))
    return F.when(num < 0, -mag).otherwise(mag)


def mean_rounded(units_sum: Column, count: Column, scale: int = RATING_SCALE, digits: int = 2) -> Column:
    """Mean of values given as their 1/scale unit sum and count.

    The exact mean is rounded half away from zero to `digits` decimals;
    NULL when count is 0.
    """
    if 10**digits > scale:
        raise ValueError("digits exceed the precision of the units")
    step = scale // 10**digits
    rounded = round_ratio(units_sum.cast("long"), count.cast("long") * F.lit(step))
    return F.when(count > 0, rounded / F.lit(float(10**digits)))


def units_to_value(units: Column, scale: int = RATING_SCALE) -> Column:
    """Integer units back to a double value (exact decimal when representable)."""
    return units / F.lit(float(scale))


def stddev_rounded(units_sum: Column, units_sq_sum: Column, count: Column,
                   scale: int = RATING_SCALE, digits: int = 2) -> Column:
    """Sample standard deviation from exact unit sums, rounded to `digits`.

    NULL with fewer than two values. The variance numerator
    n * sum(x^2) - sum(x)^2 is formed in DECIMAL(38, 0), so it cannot
    overflow at any realistic row count.
    """
    dec = "decimal(38,0)"
    n = count.cast(dec)
    numer = n * units_sq_sum.cast(dec) - units_sum.cast(dec) * units_sum.cast(dec)
    var_units = numer.cast("double") / (count.cast("double") * (count.cast("double") - F.lit(1.0)))
    sd = F.sqrt(F.greatest(var_units, F.lit(0.0))) / F.lit(float(scale))
    return F.when(count > 1, F.round(sd, digits))


def round_half_away(c: Column, digits: int) -> Column:
    """Round a double half away from zero (Spark's round is HALF_UP on the decimal form)."""
    return F.round(c, digits)


def whole_year(c: Column) -> Column:
    """A float year rounded half away from zero to a BIGINT; NULL, NaN and infinity give NULL."""
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(1e15))
    return F.when(finite, F.round(c, 0).cast("long"))
