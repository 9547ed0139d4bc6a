"""Clean and aggregate amounts. Null, NaN and infinite amounts are treated as missing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, stddev_pop, when

from remitscope.functions import ColumnOrName, as_column


def finite_or_null(amount: ColumnOrName = "amount") -> Column:
    """Return the amount if finite, else null. This covers NaN, which Spark sorts above infinity."""
    amount = as_column(amount)
    return when(F.abs(amount) < math.inf, amount)


def fill_missing_amount(amount: ColumnOrName = "amount") -> Column:
    """Impute missing amounts with 0 for use as model input."""
    return coalesce(finite_or_null(amount), lit(0.0))


def volume(condition: Column | None = None) -> Column:
    """Sum the finite amounts of rows matching ``condition``, returning 0 if there are none."""
    amount = (
        finite_or_null() if condition is None else when(condition, finite_or_null())
    )
    return coalesce(F.sum(amount), lit(0.0))


def mean(col: ColumnOrName) -> Column:
    """Return the group mean, avoiding floating-point error when all values are equal."""
    return when(F.min(col) == F.max(col), F.min(col)).otherwise(avg(col))


def population_stddev(col: ColumnOrName) -> Column:
    """Return the group's population standard deviation, exactly 0 when all values are equal."""
    return when(F.min(col) == F.max(col), 0.0).otherwise(stddev_pop(col))


def z_score(col: ColumnOrName, center: ColumnOrName, scale: ColumnOrName) -> Column:
    """Return ``(col - center) / scale``, treating a scale of 0 as 1."""
    scale = as_column(scale)
    return (as_column(col) - as_column(center)) / when(scale == 0, 1.0).otherwise(scale)
