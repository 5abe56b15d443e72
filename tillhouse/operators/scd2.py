"""Slowly changing dimension (SCD) Type 2 history built from a change log.

Each change has a key, a source timestamp `updated_at` and an arrival timestamp `extracted_at`. A
version is valid from `valid_from` until `valid_to` (exclusive), when the next version starts. The
current version has a null `valid_to`. Changes with a null `updated_at` never create a version.

There are two strategies for late-arriving changes. A snapshot ignores them, so existing history is
never rewritten. A timeline inserts them in event-time order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from tillhouse.functions.columns import column
from tillhouse.operators.dedupe import deduplicate
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import (
    OrderedGroups,
    lead_value,
    group_ordered,
    preceding_max,
    lag_value,
    row_number,
)
from tillhouse.operators.union import union_by_name


def arrival_order_columns(
    changes_df: DataFrame, time_column: str = "extracted_at"
) -> list[str]:
    """Return the columns that sort changes by arrival, with `delivery_id` as a tiebreaker if
    present. Without it, changes with the same key and arrival time are assumed to be duplicates.
    """
    return [time_column, *{"delivery_id"} & set(changes_df.columns)]


def get_latest_changes(
    changes_df: DataFrame, key: str, time_column: str = "extracted_at"
) -> DataFrame:
    """Return the latest change for each key by arrival order."""
    return deduplicate(
        changes_df,
        [key],
        [desc(name) for name in arrival_order_columns(changes_df, time_column)],
    )


def build_snapshot(
    changes_df: DataFrame, key: str, keys_df: DataFrame | None = None
) -> DataFrame:
    """Build one version per change that is newer than all earlier arrivals for its key.

    For `keys_df`, see `group_ordered`.
    """
    timestamped_df = changes_df.where("updated_at IS NOT NULL").withColumn(
        "valid_from", col("updated_at")
    )
    return (
        group_ordered(timestamped_df, [key], arrival_order_columns(changes_df), keys_df)
        .add(_newest_known=preceding_max("updated_at"))
        .where("_newest_known IS NULL OR updated_at > _newest_known")
        .add(valid_to=lead_value("updated_at"))
        .rows()
        .drop("_newest_known")
    )


def get_snapshot_upserts(
    history_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Return the rows to upsert into a stored snapshot: newly closed versions and new versions.

    `history_df` only needs to contain the changed keys. Replaying the same changes returns no rows.
    """
    stored_columns = [
        column(name)
        for name in changes_df.columns
        if name not in arrival_order_columns(changes_df)
    ]
    current_df = history_df.where("valid_to IS NULL").select(*stored_columns)
    # Stored versions get a null arrival time, which sorts them before the new changes.
    versions_df = build_snapshot(union_by_name([changes_df, current_df]), key, keys_df)
    return versions_df.where("extracted_at IS NOT NULL OR valid_to IS NOT NULL")


def build_timeline(changes_df: DataFrame, key: str) -> DataFrame:
    """Build one version per key and `updated_at` in event-time order, using the latest arrival."""
    return (
        _order_by_valid_from(changes_df, key)
        .add(valid_to=lead_value("valid_from"))
        .rows()
    )


def get_timeline_upserts(
    history_df: DataFrame, changes_df: DataFrame, key: str
) -> DataFrame:
    """Return upserts for a stored timeline, rebuilding each changed key from its earliest change."""
    earliest_df = changes_df.groupBy(key).agg(F.min("updated_at").alias("_earliest"))
    affected_df = (
        lookup_join(
            history_df, earliest_df.where("_earliest IS NOT NULL"), key, "inner"
        )
        .where("valid_to IS NULL OR valid_to > _earliest")
        .select(*map(column, changes_df.columns))
    )
    return build_timeline(union_by_name([changes_df, affected_df]), key)


def build_tracked_periods(
    changes_df: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build a timeline that starts a new numbered period only when a tracked column changes."""
    state = struct(*map(column, tracked_columns))
    return (
        _order_by_valid_from(changes_df, key)
        .add(_state_before=lag_value(state))
        .where(~state.eqNullSafe(col("_state_before")))
        .add(period_no=row_number(), valid_to=lead_value("valid_from"))
        .rows()
        .select(
            key,
            col("period_no").cast("int"),
            *tracked_columns,
            "valid_from",
            "valid_to"
        )
    )


def _order_by_valid_from(changes_df: DataFrame, key: str) -> OrderedGroups:
    timestamped_df = changes_df.where("updated_at IS NOT NULL")
    deduped_df = deduplicate(
        timestamped_df, [key, "updated_at"], [desc("extracted_at")]
    )
    return group_ordered(
        deduped_df.withColumn("valid_from", col("updated_at")), [key], ["valid_from"]
    )
