"""Pivot and unpivot operations."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, inline, lit, struct, when

from tillhouse.functions.arithmetic import or_zero
from tillhouse.functions.columns import ColumnOrName, column
from tillhouse.functions.text import slugify_name, slugify
from tillhouse.operators.star import columns_except
from tillhouse.operators.values import column_values
from tillhouse.runtime.scratch import materialize


def pivot_cells(
    pivot_column: ColumnOrName,
    values: Sequence,
    aggregate: Callable[[Column], Column] = F.sum,
    then: Column | int = 1,
    otherwise: Column | int | None = 0,
    compare: Callable[[Column, Column], Column] = operator.eq,
    prefix: str = "",
    suffix: str = "",
    slug: bool = False,
) -> list[Column]:
    """Build one conditional aggregate per value for `agg`, so pivots can share one `groupBy`.

    Each aggregates `then` for rows where `pivot_column` matches the value under `compare`, and
    `otherwise` for the rest. The defaults count rows, giving 0 rather than null for absent values.
    """

    def build_aggregate(value) -> Column:
        case_expr = when(compare(column(pivot_column), lit(value)), then).otherwise(
            otherwise
        )
        name = f"{prefix}{value}{suffix}"
        return aggregate(case_expr).alias(slugify_name(name) if slug else name)

    return [build_aggregate(value) for value in values]


def dynamic_pivot(
    df: DataFrame,
    keys: Sequence[str],
    pivot_column: str,
    measure: str,
    suffix: str = "",
) -> DataFrame:
    """Sum `measure` into one row per key and one column per slugified `pivot_column` value.

    Rows with a null or empty slug are dropped, and empty cells are filled with 0. Raises if there
    are more slugs than `spark.sql.pivotMaxValues`, as the result would have too many columns.
    """
    totals_df = materialize(
        df.groupBy(*map(column, keys), slugify(pivot_column).alias("_slug"))
        .agg(F.sum(column(measure)).alias("_total"))
        .where("_slug <> ''")
    )
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    names = sorted(
        slug + suffix
        for slug in column_values(totals_df, "_slug", refuse_beyond=max_values)
    )
    pivoted_df = (
        totals_df.withColumn("_name", concat("_slug", lit(suffix)))
        .groupBy(*map(column, keys))
        .pivot("_name", names)
        .sum("_total")
    )
    return pivoted_df.select(
        *map(column, keys), *(or_zero(name).alias(name) for name in names)
    )


def unpivot(
    df: DataFrame,
    keep: Sequence[str] = (),
    remove: Sequence[str] = (),
    name_column: str = "field_name",
    value_column: str = "value",
    cast_to: str = "string",
) -> DataFrame:
    """Unpivot columns into name/value rows, with `keep` as identifier columns and `remove` dropped.

    Values are cast to `cast_to`, and nulls are preserved. Column matching is case-insensitive.
    """
    non_id_names = columns_except(df, keep)
    id_columns = [column(name) for name in df.columns if name not in non_id_names]
    pairs = [
        struct(lit(name).alias("name"), column(name).cast(cast_to).alias("value"))
        for name in columns_except(df, [*keep, *remove])
    ]
    typed_pairs = array(*pairs).cast(f"array<struct<name: string, value: {cast_to}>>")
    return df.select(*id_columns, inline(typed_pairs).alias(name_column, value_column))
