"""Tests for query plan properties that matter on a cluster but do not show in small results."""

import re
from datetime import date

import pytest

from tests.feeds import at
from tillhouse.reports import revenue
from tillhouse.sources.feed import Feed

TODAY = date(2025, 12, 1)
BUCKETED_SCAN_MARKER = "Bucketed: true"


@pytest.fixture
def feed(spark, awkward_feed):
    return Feed(spark, awkward_feed)


@pytest.fixture
def plan(spark):
    explain = spark.sparkContext._jvm.PythonSQLUtils.explainString
    return lambda df, mode="formatted": explain(df._jdf.queryExecution(), mode)


def test_partial_deduplication_runs_before_shuffle(feed, plan):
    assert re.search(
        r"row_number\(\), 1, Partial", plan(feed.current("orders", "status"))
    )


def test_narrow_projection_parses_before_shuffle_and_wide_projection_after(feed, plan):
    def get_shuffle_input(df) -> str:
        return re.search(r"\) Exchange\nInput .*", plan(df))[0]

    assert "raw_data" not in get_shuffle_input(
        feed.current("order_items", "order_id", "line_total")
    )
    assert "raw_data" in get_shuffle_input(feed.current("order_items"))


def test_default_upsert_does_not_shuffle_bucketed_base_data(
    spark, warehouse, plan, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    target = warehouse.table("things", ["id"])
    target.write(spark.range(100))
    target.write(spark.range(90, 110))
    plan_above_scan, marker, _ = plan(
        target.rows_for(spark.range(5)), "simple"
    ).partition(BUCKETED_SCAN_MARKER)
    assert marker and "Exchange" not in plan_above_scan


def test_recent_revenue_filters_old_order_lines_before_aggregating(feed, plan):
    nodes = re.findall(
        r"^\(\d+\) (\w+)", plan(revenue.recent_by_store(feed, TODAY)), re.MULTILINE
    )
    first_join_index = next(
        index for index, node in enumerate(nodes) if node.endswith("Join")
    )
    assert first_join_index < nodes.index("HashAggregate")


def test_load_boundary_filter_is_pushed_down(feed, plan):
    first_batch_df, _ = feed.loads("orders", [at("2024-01-01")])
    assert re.search(r"PushedFilters: .*LessThan\(_extracted_at", plan(first_batch_df))
