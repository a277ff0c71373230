"""Numeric helpers."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, rint, when

from tilth.functions import ColumnOrName, as_column

ZERO_TOLERANCE = 1e-9


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither NaN nor infinite. Uses a range check to allow Parquet predicate pushdown."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so they do not propagate into averages."""
    return when(is_finite(value), as_column(value))


def snap_to_zero(value: Column) -> Column:
    """Replace magnitudes below ``ZERO_TOLERANCE`` with zero to remove floating-point error."""
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def fast_round_two_decimals(value: Column) -> Column:
    """Round a random value to two decimals. Much faster than ``round``, at the cost of exact tie handling."""
    return rint(value * 100) / 100


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round a mean to six decimals so that summation order cannot affect threshold comparisons."""
    return F.round(value, 6)


def round_one_decimal(value: ColumnOrName) -> Column:
    """Round to one decimal for display, with ties rounded away from zero."""
    return F.round(round_for_comparison(value), 1)


def format_one_decimal(value: ColumnOrName) -> Column:
    return when(
        as_column(value).isNotNull(), format_string("%.1f", round_one_decimal(value))
    )
