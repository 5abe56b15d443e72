"""Skew-tolerant joins between fact and dimension tables."""

from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tillhouse.functions.columns import column
from tillhouse.operators.ordered import group_ordered, row_number
from tillhouse.runtime.scratch import drop_materialized, materialize

# Maximum number of periods an as-of join compares each fact with at each index level.
FAN_OUT = 64


def lookup_join(
    fact_df: DataFrame, dim_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can broadcast or split skewed partitions.

    AQE splits a hot key only if both sides come directly from a shuffle and the next operator does
    not rely on the join's partitioning. Deduplicating the dimension by the join key just before,
    or a `groupBy` on the key afterwards, would silently disable this. Adding the key's hash to the
    join keys forces dedicated shuffles for the join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_types = {name: sql_type for name, sql_type in dim_df.dtypes if name in keys}
    joined_df = _with_key_hash(fact_df, key_types).join(
        _with_key_hash(dim_df, key_types), [*keys, "_hash"], how
    )
    return joined_df.drop("_hash")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group-level aggregates to every row, treating null as a regular key.

    Aggregates first and joins back, because a window would process each group in a single task.
    """
    keyed_df = df.withColumn("_group", struct(*map(column, keys)))
    totals_df = keyed_df.groupBy("_group").agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return lookup_join(keyed_df, totals_df, "_group").drop("_group")


class Timeline:
    """A materialized index of dimension versions for point-in-time lookups.

    A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive); null means
    unbounded. Versions of a key must not overlap. With `stretch_first`, each key's first version
    has no lower bound, so facts that predate it still match.

    Joining on the key alone would compare every fact with every version of its key. Instead, every
    `FAN_OUT` consecutive versions form a period, every `FAN_OUT` periods form a parent period, and
    so on. A lookup traverses these `levels` with one join each, regardless of how the versions are
    distributed over time. The upper levels are small, as only long histories have rows there.
    """

    def __init__(self, versions_df: DataFrame, key: str, stretch_first: bool = False):
        self._key = key
        materialized_df = materialize(versions_df)
        (max_versions,) = (
            materialized_df.groupBy(column(key)).count().agg(F.max("count")).first()
        )
        spans = list(
            takewhile(
                lambda span: span < (max_versions or 0), (FAN_OUT**n for n in count(1))
            )
        )
        numbered_df = (
            _number_versions(materialized_df, key)
            if spans
            else materialized_df.withColumn("_number", lit(0))
        )
        leaf_df = (
            _backdate_first_version(numbered_df, key) if stretch_first else numbered_df
        )
        self.levels = [
            *(_build_periods(numbered_df, key, span) for span in reversed(spans)),
            leaf_df,
        ]

    def join(
        self, fact_df: DataFrame, time_column: str, how: str = "left"
    ) -> DataFrame:
        """Enrich each fact with the attributes of the version valid at its `time_column`."""
        *period_levels, versions_df = self.levels
        fact_df = fact_df.withColumn("_period", lit(0))
        for level_df in period_levels:
            fact_df = self._descend(fact_df, level_df, column(time_column), "left")
        return self._descend(fact_df, versions_df, column(time_column), how).drop(
            "_period"
        )

    def _descend(
        self, fact_df: DataFrame, level_df: DataFrame, event_time: Column, how: str
    ) -> DataFrame:
        join_condition = (
            (column(self._key) == col("_key"))
            & expr(f"_period = _number DIV {FAN_OUT}")
            & (event_time >= coalesce("valid_from", event_time))
            & (col("valid_to").isNull() | (event_time < col("valid_to")))
        )
        return (
            fact_df.join(
                level_df.withColumnRenamed(self._key, "_key"), join_condition, how
            )
            .withColumn("_period", coalesce("_number", lit(0)))
            .drop("_key", "_number", "valid_from", "valid_to")
        )


def asof_join(
    fact_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time_column: str,
    how: str = "left",
) -> DataFrame:
    """Join each fact to the version of its `key` valid at `time_column`; see `Timeline`."""
    return Timeline(versions_df, key).join(fact_df, time_column, how)


def _with_key_hash(df: DataFrame, key_types: dict[str, str]) -> DataFrame:
    """Add the join key's `_hash`, casting first because the hash depends on the data type."""
    actual_types = dict(df.dtypes)
    key_columns = [
        (
            column(name)
            if actual_types[name] == sql_type
            else column(name).try_cast(sql_type)
        )
        for name, sql_type in key_types.items()
    ]
    return df.withColumn("_hash", F.hash(*key_columns))


def _number_versions(materialized_df: DataFrame, key: str) -> DataFrame:
    """Rematerialize with a zero-based chronological `_number` per key and drop the old copy."""
    groups = group_ordered(
        materialized_df, [key], ["valid_from", isnull("valid_to"), "valid_to"]
    )
    one_based_df = groups.add(_number=row_number()).rows()
    numbered_df = materialize(one_based_df.withColumn("_number", col("_number") - 1))
    drop_materialized(materialized_df)
    return numbered_df


def _backdate_first_version(versions_df: DataFrame, key: str) -> DataFrame:
    """Set `valid_from` to null on each key's first version.

    At most `FAN_OUT` versions of a key share a `_number`, so a plain window is enough.
    """
    min_valid_from = F.min("valid_from").over(
        Window.partitionBy(column(key), "_number")
    )
    is_later_version = (col("_number") > 0) | (col("valid_from") > min_valid_from)
    return versions_df.withColumn(
        "valid_from", when(is_later_version, col("valid_from"))
    )


def _build_periods(versions_df: DataFrame, key: str, span: int) -> DataFrame:
    """Build periods of `span` versions, omitting the first, which unmatched facts default to."""
    return (
        versions_df.where(col("_number") >= span)
        .groupBy(column(key), expr(f"_number DIV {span} AS _period"))
        .agg(min_by("valid_from", "_number"), max_by("valid_to", "_number"))
        .toDF(key, "_number", "valid_from", "valid_to")
    )
