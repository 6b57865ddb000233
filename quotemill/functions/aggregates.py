"""Aggregate expressions with fixed-size buffers, allowing partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    collect_list,
    covar_pop,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)


def exact_sum(value: Column) -> Column:
    """Sum 64-bit integers as a decimal, since a heavily traded ticker's total volume can overflow a bigint."""
    return F.sum(value.cast("decimal(28,0)"))


def truncated_mean(total: Column, count: Column) -> Column:
    """Divide an integer total by a positive count, truncating toward zero."""
    return call_function("div", total, count)


def pooled_mean(total: Column, count: Column) -> Column:
    """Compute the overall mean from partial sums and counts, rather than averaging the partial means."""
    return F.sum(total).cast("double") / F.sum(count)


def mean_if_complete(value: Column) -> Column:
    """Return the mean, or null if any value is null."""
    return when(F.count(value) == F.count("*"), avg(value))


def has_multiple_values(value: Column) -> Column:
    """Check for more than one distinct value. Unlike a variance check, this is exact."""
    return F.min(value) < F.max(value)


def slope(y: Column, x: Column) -> Column:
    """Return the least-squares slope of ``y`` on ``x``, or null if ``x`` is constant."""
    return when(has_multiple_values(x), try_divide(covar_pop(y, x), var_pop(x)))


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null if either input is constant (``corr`` would raise in ANSI mode)."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_product),
    )


def collect_ordered(value: Column, sort_key: Column) -> Column:
    """Collect values into an array ordered by ``sort_key``. Use only where the calendar bounds the group size."""
    entries = collect_list(struct(sort_key.alias("position"), value.alias("value")))
    return sort_array(entries).getField("value")
