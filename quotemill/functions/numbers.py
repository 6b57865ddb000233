"""Price arithmetic and rounding rules shared by all reports.

Every expression returns the same result with ANSI mode on or off.
"""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, floor, lit, try_divide, when, zip_with

STABLE_DECIMALS = 8
_HALF_STEP = Decimal("0.5").scaleb(-STABLE_DECIMALS)
_BIGINT_LIMIT = float(2**63)


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Uses comparisons to allow Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column) -> Column:
    """Check that a value is finite and positive. ``> 0`` alone would also match NaN."""
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def pct_change(first: Column, last: Column) -> Column:
    """Return the percent change from ``first`` to ``last``, or null if ``first`` is zero."""
    return try_divide(last - first, first) * 100


def round_float_noise(value: Column) -> Column:
    """Round a double to remove floating-point error that depends on summation order.

    Apply this before any threshold check or coarser rounding, so that results for boundary values
    do not depend on partitioning.
    """
    return F.round(value, STABLE_DECIMALS)


def at_least(value: Column, threshold: float) -> Column:
    """Check ``round_float_noise(value) >= threshold`` without per-row rounding. Requires ``threshold > 0``."""
    return value >= float(round(Decimal(threshold), STABLE_DECIMALS) - _HALF_STEP)


def at_most(value: Column, threshold: float) -> Column:
    """Check ``round_float_noise(value) <= threshold`` without per-row rounding. Requires ``threshold >= 0``."""
    return value < float(round(Decimal(threshold), STABLE_DECIMALS) + _HALF_STEP)


def round_pct(value: Column) -> Column:
    """Round a percentage to an integer, with ties toward +inf (2.5 to 3, -2.5 to -2). Null on bigint overflow."""
    denoised = round_float_noise(value)
    floored = floor(denoised)
    fits_bigint = (value >= -_BIGINT_LIMIT) & (value < _BIGINT_LIMIT)
    return when(fits_bigint, floored + (denoised - floored >= 0.5).cast("bigint"))


def round_two_decimals(value: Column) -> Column:
    """Round to two decimal places, with ties away from zero (1.005 to 1.01, -0.001 to 0.0)."""
    return F.round(round_float_noise(value), 2)


def clamp(value: Column, limit: float) -> Column:
    """Clamp a value to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def dot(a: Column, b: Column) -> Column:
    """Return the dot product of two arrays of equal length."""
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )
