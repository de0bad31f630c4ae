"""Arithmetic on prices and volumes that tolerates nulls, zeros, NaN and infinities."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    greatest,
    least,
    lit,
    log,
    rint,
    try_divide,
    when,
)

from tapeline.functions.columns import ColumnOrName, as_column

HALF_TOLERANCE = 1e-12
# Strict upper bound on abs(ln(x)) for any positive finite double.
LOG_LIMIT = 750


def is_finite(value: ColumnOrName) -> Column:
    """Check that a double is neither NaN nor infinite, in a form that allows predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Check that a double is finite and greater than zero."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), as_column(value))


def positive_or_zero(value: ColumnOrName) -> Column:
    """Return the value if it is finite and positive, otherwise 0."""
    return when(is_positive(value), as_column(value)).otherwise(0.0)


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_to(value: ColumnOrName, decimals: int) -> Column:
    """Round to ``decimals`` places, with ties rounded away from zero.

    Values within a relative tolerance of 1e-12 of a tie are treated as ties, so the result does not
    depend on floating-point representation (e.g. 1.005) or on summation order across partitions.
    """
    factor = float(10**decimals)
    scaled = as_column(value) * factor
    epsilon = greatest(least(scaled * HALF_TOLERANCE, lit(0.25)), lit(-0.25))
    # Adding zero normalizes -0.0 to 0.0.
    return rint(scaled + epsilon) / factor + 0.0


def pct_change(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return the percentage change from ``old`` to ``new``, or null if ``old`` is zero."""
    old = as_column(old)
    return try_divide(as_column(new) - old, old) * 100


def pct_change_or_zero(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return the percentage change if ``old`` is finite and positive, otherwise 0."""
    return when(is_positive(old), pct_change(old, new)).otherwise(0.0)


def direction(change: ColumnOrName, unchanged: str = "flat") -> Column:
    """Label ``change`` as 'up' or 'down' by sign. Pass ``unchanged='up'`` for a binary label."""
    change = as_column(change)
    return when(change > 0, "up").when(change < 0, "down").when(change == 0, unchanged)


def log_bucket(value: ColumnOrName, resolution: Column | int) -> Column:
    """Return the value's log-scale bucket index, with a relative width of ``1 / resolution``.

    The index is monotonically non-decreasing over all doubles in Spark's sort order, including
    negative values, zero, infinities and NaN, which sorts highest.
    """
    value = as_column(value)
    shifted_log = least(log(F.abs(value)), lit(float(LOG_LIMIT))) + LOG_LIMIT
    bucket = floor(shifted_log * resolution) + 1
    return when(value > 0, bucket).when(value < 0, -bucket).when(value == 0, 0)
