"""Row-level checks. As in SQL, a condition that evaluates to null is not a failure."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct, trim

from tillhouse.functions.columns import ColumnOrName, column, quoted


def is_outside(
    value: ColumnOrName, lower: Any = None, upper: Any = None, inclusive: bool = True
) -> Column:
    """Test whether a value is out of range. Bounds are literals or columns; null bounds are ignored."""
    value = column(value)
    lower = lit(lower)
    upper = lit(upper)
    return (
        (value < lower) | (value > upper)
        if inclusive
        else (value <= lower) | (value >= upper)
    )


def is_unlisted(value: ColumnOrName, accepted_values: Sequence) -> Column:
    """Test whether a value is non-null and not in `accepted_values`."""
    return column(value).isNotNull() & ~column(value).isin(*accepted_values)


def not_null(df: DataFrame, col_name: str) -> DataFrame:
    """Return rows where the column is null."""
    return df.where(column(col_name).isNull())


def accepted_range(
    df: DataFrame,
    col_name: str,
    lower: Any = None,
    upper: Any = None,
    inclusive: bool = True,
) -> DataFrame:
    """Return rows where the column is out of range; see `is_outside`."""
    return df.where(is_outside(col_name, lower, upper, inclusive))


def expression_is_true(
    df: DataFrame, expression: str, col_name: str | None = None
) -> DataFrame:
    """Return rows where a SQL expression is false. If given, `col_name` is prepended to the expression."""
    return df.where(f"NOT ({quoted(col_name) if col_name else ''} {expression})")


def not_empty_string(
    df: DataFrame, col_name: str, trim_whitespace: bool = True
) -> DataFrame:
    """Return rows where the column is an empty string, optionally after trimming spaces (not tabs)."""
    return df.where(
        (trim(column(col_name)) if trim_whitespace else column(col_name)) == ""
    )


def assert_equal(
    df: DataFrame, actual: ColumnOrName, expected: ColumnOrName
) -> DataFrame:
    """Return rows where `actual` and `expected` are both non-null and differ."""
    return df.where(column(actual) != column(expected))


def find_rule_violations(
    df: DataFrame, id_cols: Sequence[str], rules: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Evaluate all rules in one scan, returning `id_cols`, `rule_name` and `checked_value` per violation.

    Each rule is a tuple of (failure condition, value to report).
    """
    rule_results = [
        struct(
            lit(name).alias("rule_name"),
            value.alias("checked_value"),
            is_violation.alias("_bad"),
        )
        for name, (is_violation, value) in rules.items()
    ]
    return df.select(*id_cols, inline(array(*rule_results))).where("_bad").drop("_bad")
