"""Checks that compare adjacent rows within sorted groups of any size."""

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, timestamp_add, try_add

from tillhouse.functions.clock import add_time
from tillhouse.functions.columns import column
from tillhouse.operators.ordered import lead_value, group_ordered, lag_value

# The required comparison between a range's upper bound and the next range's lower bound.
GAP_RULES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


def sequential_values(
    df: DataFrame,
    col_name: str,
    interval: int = 1,
    unit: str | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return rows where `this_value` is not `previous_value` plus `interval`, including duplicates.

    Dates and timestamps require a `unit` such as `day`. Nulls and the first value in each group pass.
    """
    previous_value = col("previous_value")
    value_type = dict(df.dtypes)[col_name]
    if unit is None:
        expected = try_add(previous_value, lit(interval).cast("bigint"))
    elif value_type == "timestamp":
        expected = add_time(previous_value, interval, unit)
    else:
        expected = timestamp_add(
            unit, lit(interval), previous_value.cast("timestamp_ntz")
        )
    values_df = df.select(*map(column, group_by), column(col_name).alias("this_value"))
    return (
        group_ordered(
            values_df.where("this_value IS NOT NULL"), group_by, ["this_value"]
        )
        .add(previous_value=lag_value("this_value"))
        .where(col("this_value") != expected)
        .rows()
        .select(*map(column, group_by), "previous_value", "this_value")
    )


def mutually_exclusive_ranges(
    df: DataFrame,
    lower_col: str,
    upper_col: str,
    partition_by: Sequence[str] = (),
    gaps: str = "allowed",
    zero_length_allowed: bool = False,
) -> DataFrame:
    """Return ranges that have invalid bounds, overlap the next range or violate the `gaps` rule.

    `gaps` is `allowed`, `not_allowed` or `required`. Adds the columns `next_lower_bound`, `bounds_ok`
    and `next_ok`. Null bounds fail, so give open-ended ranges a sentinel upper bound first.
    """
    if gaps not in GAP_RULES:
        raise ValueError(f"gaps must be one of {', '.join(GAP_RULES)}, not {gaps!r}")
    lower = column(lower_col)
    upper = column(upper_col)
    next_lower = col("_next.low")
    has_valid_bounds = lower <= upper if zero_length_allowed else lower < upper
    satisfies_gap_rule = col("_next").isNull() | GAP_RULES[gaps](upper, next_lower)
    return (
        group_ordered(df, partition_by, [lower.isNull(), lower, upper.isNull(), upper])
        .add(_next=lead_value(struct(lower.alias("low"))))
        .rows()
        .withColumns(
            {
                "next_lower_bound": next_lower,
                "bounds_ok": coalesce(has_valid_bounds, lit(False)),
                "next_ok": coalesce(satisfies_gap_rule, lit(False)),
            }
        )
        .where("NOT (bounds_ok AND next_ok)")
        .drop("_next")
    )
