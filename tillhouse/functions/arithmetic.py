"""Arithmetic expressions that handle nulls and division by zero."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from tillhouse.functions.columns import ColumnOrName, column

MONEY_TOTAL = "decimal(22,2)"


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(column(value), lit(0))


def safe_add(*values: ColumnOrName) -> Column:
    """Add the values, treating nulls as 0."""
    return reduce(operator.add, map(or_zero, values))


def safe_subtract(*values: ColumnOrName) -> Column:
    """Subtract the remaining values from the first, treating nulls as 0."""
    return reduce(operator.sub, map(or_zero, values))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, unrounded; return null if the denominator is 0 or either input is null."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def money_sum(amount: ColumnOrName) -> Column:
    """Sum an amount exactly, using a fixed decimal type that does not widen on re-aggregation."""
    return F.sum(column(amount)).cast(MONEY_TOTAL)


def money_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide `total` by `count` in decimal arithmetic, rounding half away from zero to cents."""
    return F.round(try_divide(column(total), column(count)), 2).cast(MONEY_TOTAL)
