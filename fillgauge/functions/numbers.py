"""NaN and infinity handling, and aggregate helpers.

Spark orders NaN above every number, so an unguarded ``max`` returns NaN and a ``> 0`` filter keeps it.
"""

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, nanvl, try_divide, when

from fillgauge.functions import ColumnOrName, as_column


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None))


def null_positive_infinity(value: ColumnOrName) -> Column:
    """Replace NaN and +Infinity with null, preserving -Infinity."""
    value = as_column(value)
    return when(value < inf, value)


def is_finite(value: ColumnOrName) -> Column:
    """Return whether ``value`` is neither NaN nor infinite."""
    return F.abs(value) < inf


def is_finite_positive(value: ColumnOrName) -> Column:
    """Return whether ``value`` is finite and positive, as a valid price or rate must be."""
    value = as_column(value)
    return (value > 0) & (value < inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN, +Infinity and -Infinity with null."""
    return when(is_finite(value), as_column(value))


def clip(value: ColumnOrName, lower: float, upper: float) -> Column:
    """Clip ``value`` to the range ``[lower, upper]``, preserving nulls."""
    value = as_column(value)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def fraction_where(condition: Column) -> Column:
    """Aggregate: return the fraction of rows matching ``condition``, ignoring rows where it is null."""
    return avg(condition.cast("double"))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate: return the weighted mean of the non-null values, or null if their total weight is zero or null."""
    value = as_column(value)
    weight = as_column(weight).cast("double")
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))
