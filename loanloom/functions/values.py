"""Helpers for referencing columns by exact name and treating NaN as a missing value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnan,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructField


def named(name: str) -> Column:
    """Return a quoted column reference, so the name may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def nan_to_null(field: StructField) -> Column:
    """Return the field's column with NaN replaced by null."""
    value = named(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return nanvl(value, lit(None))
    return value


def order_free_mean(field: StructField, weight: Column | None = None) -> Column:
    """Return the mean of non-missing values as a double, optionally weighted by ``weight``.

    The low-order bits of a floating-point sum depend on row order, which can change the outcome of
    a feature search. Each value is therefore split into its integer part, the next 24 bits and a
    remainder. The first two sum exactly, and the remainder's rounding error is far below the least
    significant bit of a mean of typical magnitude. No precision is lost.
    """
    value = nan_to_null(field).cast("double")
    total_weight = (
        count(value) if weight is None else F.sum(when(value.isNotNull(), weight))
    )
    term = value if weight is None else value * weight
    if isinstance(field.dataType, IntegralType):
        return try_divide(F.sum(term), total_weight)
    integer_part = rint(term)
    scaled_fraction = nanvl(term - integer_part, lit(0.0)) * 2.0**24
    fraction_sum = F.sum(rint(scaled_fraction)) + F.sum(
        scaled_fraction - rint(scaled_fraction)
    )
    return try_divide(F.sum(integer_part) + fraction_sum * 2.0**-24, total_weight)


def exceeds(left: Column, right: Column) -> Column:
    """Return ``left > right``, or false if either is null or NaN (which Spark sorts highest)."""
    return coalesce((left > right) & ~isnan(left), lit(False))
