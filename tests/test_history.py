import pytest

from tests.comparison import assert_rows_equal, rows_of
from tests.feeds import at, make_raw_record, write_feed
from tillhouse.model import queries
from tillhouse.operators import scd2
from tillhouse.quality.sequence_checks import mutually_exclusive_ranges

CHANGES_SCHEMA = "id string, state string, updated_at timestamp, extracted_at timestamp"


def day(day_of_month):
    return None if day_of_month is None else at(f"2024-01-{day_of_month:02}")


@pytest.fixture
def changes(table):
    log = [
        ("first", 1, 1),
        ("first", 1, 1),
        ("second", 5, 5),
        ("edited in place", 5, 6),
        ("late", 3, 7),
        ("undated", None, 8),
        ("edited in place", 9, 9),
    ]
    return table(
        CHANGES_SCHEMA,
        *(
            ("A", state, day(updated), day(extracted))
            for state, updated, extracted in log
        ),
    )


def assert_validity_periods(versions_df, *expected):
    periods = [(state, day(start), day(end)) for state, start, end in expected]
    assert_rows_equal(versions_df.select("state", "valid_from", "valid_to"), periods)


def test_snapshot_ignores_changes_without_a_newer_timestamp(changes):
    snapshot_df = scd2.build_snapshot(changes, "id")
    assert_validity_periods(
        snapshot_df, ("first", 1, 5), ("second", 5, 9), ("edited in place", 9, None)
    )


def test_timeline_inserts_late_arriving_changes_in_order(changes):
    edited_periods = (("edited in place", 5, 9), ("edited in place", 9, None))
    assert_validity_periods(
        scd2.build_timeline(changes, "id"),
        ("first", 1, 3),
        ("late", 3, 5),
        *edited_periods,
    )


def test_tracked_periods_merge_consecutive_unchanged_versions(changes):
    periods_df = scd2.build_tracked_periods(changes, "id", ["state"])
    assert_validity_periods(
        periods_df, ("first", 1, 3), ("late", 3, 5), ("edited in place", 5, None)
    )


def test_snapshot_upserts_contain_only_closed_and_new_versions_and_are_idempotent(
    changes,
):
    in_first_batch = changes.extracted_at < day(7)
    snapshot_df = scd2.build_snapshot(changes.where(in_first_batch), "id").drop(
        "extracted_at"
    )
    upserts_df = scd2.get_snapshot_upserts(
        snapshot_df, changes.where(~in_first_batch), "id"
    )
    assert_validity_periods(upserts_df, ("second", 5, 9), ("edited in place", 9, None))
    assert scd2.get_snapshot_upserts(
        snapshot_df, changes.where(in_first_batch), "id"
    ).isEmpty()
