"""Helpers for parsing numbers from untrusted text and aggregating values that may be NaN or infinite."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lit,
    nanvl,
    sqrt,
    substring_index,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def try_cast_double(text: ColumnOrName) -> Column:
    """Cast text to double, returning null for malformed input regardless of ANSI mode."""
    return as_column(text).try_cast("double")


def first_item(text: ColumnOrName) -> Column:
    """Return the first item of a comma-separated string without splitting the rest."""
    return substring_index(text, ",", 1)


def null_if_empty(text: ColumnOrName) -> Column:
    return when(as_column(text) != "", as_column(text))


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is finite; never null. Spark orders NaN above infinity, so one comparison excludes both."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def all_finite(*col_names: str) -> Column:
    """Check that all the given columns are finite; never null."""
    return expr(
        " AND ".join(
            f"coalesce(abs(`{name}`) < double('Infinity'), false)" for name in col_names
        )
    )


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, as_column(value))


def quantize(value: ColumnOrName) -> Column:
    """Round to ten significant bits, keeping cardinality low enough to count every distinct value.

    Uses Veltkamp splitting: adding and then subtracting a large multiple discards the low-order bits.
    """
    value = as_column(value)
    scaled = value * float(2**43 + 1)
    return nanvl(scaled - (scaled - value), value)


def finite_sum(value: ColumnOrName) -> Column:
    """Sum the finite values in a group, returning 0 if there are none."""
    return coalesce(F.sum(finite_or_null(value)), lit(0.0))


def root_mean_square(error: Column) -> Column:
    """Aggregate per-row errors into the RMSE."""
    return sqrt(avg(error * error))


def round_for_comparison(total: ColumnOrName) -> Column:
    """Round a floating-point sum to three decimals so that summation order does not affect tie-breaking."""
    return F.round(total, 3)
