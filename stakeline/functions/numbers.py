"""Ratios, sums and rounding with consistent null handling across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    floor,
    lit,
    rint,
    stddev_pop,
    try_divide,
    when,
)


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_if(condition: Column, value: str) -> Column:
    """Return the :func:`total` of a column over the rows that meet the condition."""
    return total(when(condition, col(value)))


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is positive, otherwise null."""
    value = col(value) if isinstance(value, str) else value
    return when(value > 0, value)


def share_of(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    return try_divide(numerator, positive_or_null(denominator))


def percent_change(before: Column | str, after: Column | str) -> Column:
    """Return the percentage change, or null if ``before`` is zero."""
    return (try_divide(after, before) - 1) * 100


def round_half_up(value: Column, decimals: int) -> Column:
    """Round using double arithmetic, with ties going towards positive infinity."""
    scale = 10**decimals
    return floor(value * scale + 0.5) / scale


def whole_units(value: Column | str) -> Column:
    """Round to the nearest integer, with ties going to even."""
    return rint(value).try_cast("bigint")


def percentage(count: Column, total_count: Column, decimals: int) -> Column:
    """Return ``count`` as a percentage of ``total_count``. Scaling first keeps ties exact."""
    scale = 10**decimals
    return floor(count * (100 * scale) / total_count + 0.5) / scale


def correlation(left: Column, right: Column) -> Column:
    """Return the Pearson correlation of non-null pairs, or null if either column is constant."""
    left, right = when(right.isNotNull(), left), when(left.isNotNull(), right)
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(both_vary, try_divide(covar_pop(left, right), stddev_product))
