"""Skew-tolerant window operations: lag, lead, running totals and ranks.

A window function sorts each group in one task, which fails when one key holds a third of a table
or when the whole table is one group. `group_ordered` range-partitions such groups into slices,
evaluates the window within each slice, and carries state across slices with one summary row each.
Results match those of a plain window, and normal-sized groups are not split.

    group_ordered(df, ["product_id"], ["changed_at"]).add(old_price=lag_value("price")).rows()
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tillhouse.functions.arithmetic import or_zero, safe_add
from tillhouse.functions.columns import ColumnOrName, column
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import parallelism

# Groups with more rows than this threshold are split across tasks.
GROUP_ROWS_SETTING = "spark.tillhouse.ordered.groupRows"
DEFAULT_GROUP_ROWS = 1_000_000
SAMPLES_PER_SLICE = 64
_EXACT_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True)
class WindowOp:
    """A window operation that computes a value from preceding or following rows.

    `look` applies the window function, both to rows within a slice and to slice summaries within a
    group. `summarise` aggregates a slice's values and sort keys into one summary value. `combine`
    merges the within-slice and cross-slice results.
    """

    value: Column
    look: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag_value(value: ColumnOrName) -> WindowOp:
    """Return the previous row's value, or null for the first row of a group."""
    return _offset_op(value, lag, max_by)


def lead_value(value: ColumnOrName) -> WindowOp:
    """Return the next row's value, or null for the last row of a group."""
    return _offset_op(value, lead, min_by)


def preceding_max(value: ColumnOrName) -> WindowOp:
    """Return the maximum over all preceding rows, or null if none has a value."""
    return _preceding_aggregate_op(column(value), F.max, greatest)


def running_sum(value: ColumnOrName) -> WindowOp:
    """Return the cumulative sum including the current row, treating null as 0."""
    current = or_zero(value)
    return _preceding_aggregate_op(
        current,
        F.sum,
        lambda in_slice, cross_slice: safe_add(in_slice, cross_slice) + current,
    )


def row_number() -> WindowOp:
    """Return the one-based row number within the group as a bigint."""
    return running_sum(lit(1))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped and ordered by `group_ordered`."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[Column, ...]
    _sliced: bool

    def add(self, **ops: WindowOp) -> "OrderedGroups":
        """Add one column per window operation."""
        partition_keys = [*self._keys, "_slice"] if self._sliced else self._keys
        window = Window.partitionBy(*map(column, partition_keys)).orderBy(*self._order)
        df = self._with_outside(ops) if self._sliced else self._rows
        new_columns = {
            name: op.combine(
                op.look(op.value, window),
                col("_outside")[name] if self._sliced else lit(None),
            )
            for name, op in ops.items()
        }
        return replace(self, _rows=df.withColumns(new_columns).drop("_outside"))

    def where(self, condition: Column | str) -> "OrderedGroups":
        """Filter rows; subsequent window operations see only the remaining rows."""
        return replace(self, _rows=self._rows.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with all added columns."""
        return self._rows.drop("_slice", "_tie")

    def _with_outside(self, ops: dict[str, WindowOp]) -> DataFrame:
        """Add each operation's cross-slice result to the rows of split groups as `_outside`."""
        keys = [column(key) for key in self._keys]
        sort_key = _comparable_struct(self._order)
        summaries_df = (
            self._rows.where("_slice IS NOT NULL")
            .groupBy(*keys, "_slice")
            .agg(
                *(
                    op.summarise(op.value, sort_key).alias(name)
                    for name, op in ops.items()
                )
            )
        )
        cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
        cross_slice_columns = [
            op.look(column(name), cross_slice_window).alias(name)
            for name, op in ops.items()
        ]
        slice_id = _comparable_struct([*keys, col("_slice")])
        cross_slice_df = summaries_df.select(
            slice_id.alias("_slice_id"), struct(*cross_slice_columns).alias("_outside")
        )
        # Safe to broadcast: at most two slices per boundary, and at most `parallelism` boundaries.
        joined_df = self._rows.join(
            broadcast(cross_slice_df), slice_id == col("_slice_id"), "left"
        )
        return joined_df.drop("_slice_id")


def group_ordered(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    keys_df: DataFrame | None = None,
) -> OrderedGroups:
    """Group `df` by `keys` (one group if empty) and sort by `order`, ascending with nulls first.

    Triggers a Spark job that samples the keys to detect skew. Pass `keys_df` to sample a cheaper
    DataFrame with the same keys instead. Only skewed groups are materialized to scratch space and
    split. Rows that tie in `order` are ordered nondeterministically.
    """
    keys = tuple(keys)
    order = tuple(map(column, order))
    group_key = _comparable_struct(keys)
    if not (skewed_keys := _find_skewed_keys(keys_df or df, group_key)):
        return OrderedGroups(df, keys, order, False)
    is_skewed = array_contains(
        _array_literal_from_json(skewed_keys, like=group_key, of=df), group_key
    )
    # Materialized tiebreaker IDs are stable across task retries and let a boundary split tied rows.
    skewed_df = df.where(is_skewed).withColumn("_tie", monotonically_increasing_id())
    skewed_df = materialize(skewed_df)
    order += (col("_tie"),)
    range_key = struct(
        group_key.alias("group"), _comparable_struct(order).alias("position")
    )
    sliced_df = _with_slice_id(
        skewed_df, range_key, _sample_slice_boundaries(skewed_df, range_key)
    )
    combined_df = sliced_df.unionByName(df.where(~is_skewed), allowMissingColumns=True)
    return OrderedGroups(combined_df, keys, order, True)


def with_rank(
    df: DataFrame, keys: Sequence[str], measure_column: str, rank_column: str
) -> DataFrame:
    """Add `rank_column`, the SQL `RANK` per group by `measure_column` descending, nulls last."""
    measure = column(measure_column)
    rank_at_change = when(~measure.eqNullSafe(col("_measure_before")), col("_number"))
    ranked_df = (
        group_ordered(df, keys, [measure.isNull(), -measure])
        .add(_number=row_number(), _measure_before=lag_value(measure))
        .add(_tie_start=preceding_max(rank_at_change))
        .rows()
    )
    rank = coalesce(rank_at_change, col("_tie_start"), lit(1)).cast("int")
    return ranked_df.withColumn(rank_column, rank).drop(
        "_number", "_measure_before", "_tie_start"
    )


def _offset_op(
    value: ColumnOrName, offset_fn: Callable, summarise: Callable
) -> WindowOp:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    return WindowOp(
        struct(column(value).alias("value")),
        lambda wrapped, window: offset_fn(wrapped).over(window),
        summarise,
        lambda in_slice, cross_slice: coalesce(in_slice, cross_slice)["value"],
    )


def _preceding_aggregate_op(
    value: Column, aggregate: Callable, combine: Callable
) -> WindowOp:
    def aggregate_preceding(values: Column, window: WindowSpec) -> Column:
        return aggregate(values).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return WindowOp(
        value, aggregate_preceding, lambda values, _sort_key: aggregate(values), combine
    )


def _comparable_struct(values: Sequence[ColumnOrName]) -> Column:
    """Build a struct for null-safe lexicographic comparison of the values."""
    return struct(*(column(v).alias(f"c{i}") for i, v in enumerate(values or [lit(0)])))


def _array_literal_from_json(
    json_values: list[str], like: Column, of: DataFrame
) -> Column:
    """Parse JSON values into a constant array whose element type is that of `like` in `of`."""
    return from_json(
        lit(f"[{','.join(json_values)}]"), ArrayType(of.select(like).schema[0].dataType)
    )


def _find_skewed_keys(df: DataFrame, group_key: Column) -> list[str]:
    """Return the JSON-encoded keys of groups estimated by sampling to exceed the row threshold.

    Returns at most one key per task, since any further group is smaller than a task's share anyway.
    """
    max_rows = int(
        df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS))
    )
    fraction = min(SAMPLES_PER_SLICE / max_rows, 1.0)
    counts_df = (
        df.select(group_key.alias("group"))
        .sample(fraction, seed=0)
        .groupBy("group")
        .count()
    )
    skewed_df = counts_df.where(col("count") > max_rows * fraction).orderBy(
        desc("count")
    )
    keys_df = skewed_df.limit(parallelism(df.sparkSession)).select(
        to_json("group", _EXACT_JSON)
    )
    return [key for (key,) in keys_df.collect()]


def _sample_slice_boundaries(df: DataFrame, range_key: Column) -> list[str]:
    """Return JSON-encoded boundaries that split skewed groups into roughly task-sized slices.

    The sample size depends only on the number of tasks. It affects how balanced the slices are,
    but not the results.
    """
    num_tasks = parallelism(df.sparkSession)
    row_count = max(df.count(), 1)
    sample_size = min(row_count, num_tasks * SAMPLES_PER_SLICE)
    group_window = Window.partitionBy("place.group").orderBy("place.position")
    boundaries_df = (
        df.select(range_key.alias("place"))
        .sample(fraction=sample_size / row_count, seed=0)
        .withColumn("number", F.row_number().over(group_window))
        .where(col("number") % max(2, sample_size // num_tasks) == 0)
        .select(to_json("place", _EXACT_JSON))
    )
    return [boundary for (boundary,) in boundaries_df.take(num_tasks)]


def _with_slice_id(
    df: DataFrame, range_key: Column, boundaries: list[str]
) -> DataFrame:
    """Add `_slice`, the number of boundaries at or before each row, using binary search.

    `_slice` is null for groups that contain no boundary.
    """
    sorted_boundaries = sort_array(
        _array_literal_from_json(boundaries, like=range_key, of=df)
    )
    slice_id = col("_slice")
    df = df.withColumns({"_place": range_key, "_slice": lit(0)})
    for bit in reversed(range(len(boundaries).bit_length())):
        stride = 2**bit
        reached_boundary = get(sorted_boundaries, slice_id + (stride - 1)) <= col(
            "_place"
        )
        df = df.withColumn(
            "_slice", when(reached_boundary, slice_id + stride).otherwise(slice_id)
        )
    boundary_groups = [
        get(sorted_boundaries, index)["group"] for index in (slice_id - 1, slice_id)
    ]
    is_split = col("_place.group").isin(*boundary_groups)
    # `explode` blocks predicate pushdown on `_slice`, which would duplicate the search expression.
    return df.withColumn("_slice", explode(array(when(is_split, slice_id)))).drop(
        "_place"
    )
