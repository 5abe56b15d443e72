"""`SELECT * EXCEPT`-style helpers for operating on columns without listing them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, nullif
from pyspark.sql.types import StringType

from tillhouse.functions.columns import column


def columns_except(df: DataFrame, excluded: Sequence[str] = ()) -> list[str]:
    """Return column names in order, minus `excluded` (case-insensitive; unknown names ignored)."""
    excluded_names = {name.lower() for name in excluded}
    return [name for name in df.columns if name.lower() not in excluded_names]


def star(
    df: DataFrame, excluded: Sequence[str] = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns except `excluded`, adding `prefix` and `suffix` to their names."""
    selected_columns = columns_except(df, excluded)
    if not selected_columns:
        raise ValueError("every column is excluded")
    return df.select(
        *(column(name).alias(f"{prefix}{name}{suffix}") for name in selected_columns)
    )


def blank_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace empty strings with null in `columns` (default: all), preserving whitespace."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    target_columns = [
        name for name in string_columns if columns is None or name in columns
    ]
    return df.withColumns(
        {name: nullif(column(name), lit("")) for name in target_columns}
    )


def group_by_all_except(df: DataFrame, measures: Sequence[str]) -> GroupedData:
    """Group by all columns except `measures`."""
    return df.groupBy(*map(column, columns_except(df, measures)))


def group_by_first(df: DataFrame, num_columns: int) -> GroupedData:
    """Group by the first `num_columns` columns, like `GROUP BY 1, 2, ...`."""
    return group_by_all_except(df, df.columns[num_columns:])
