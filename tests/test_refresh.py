"""Tests for jobs that consume the raw logs: sales refresh, persistent views and franchise build."""

import re

import pytest

from tests import shop
from tests.comparison import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.feeds import at, make_raw_record, read_table, write_feed
from tillhouse.model.staging import publish_views
from tillhouse.plain_sql import load_sql
from tillhouse.plans import queries
from tillhouse.plans.refresh import SOURCE_ENTITIES, SalesFact
from tillhouse.sources.feed import Feed

COMPARED_COLUMNS = ("order_date_key", "revenue", "gross_profit")


def test_incremental_refresh_picks_up_new_and_late_arriving_records(
    spark, warehouse, tmp_path
):
    tables = dict(shop.TABLES, raw_employees=[])

    def refresh_with(**new_records):
        tables.update({name: tables[name] + rows for name, rows in new_records.items()})
        feed = write_feed(tmp_path / "-".join(new_records), **tables)
        changes_df = queries.sales_fact_refresh(
            spark, feed, warehouse.root, at("2026-01-01")
        )
        return changes_df.select("order_item_id", "changed_columns")

    cost_update = make_raw_record(
        "mug", "2026-01-02", updatedAt="2025-12-01T00:00:00Z", costPrice=1
    )
    result_df = refresh_with(
        raw_employees=[shop.sent("E1", "2026-01-02")], raw_products=[cost_update]
    )
    assert_rows_equal(result_df, [(f"L{n}", ["employee_sk"]) for n in (1, 2, 3, 4)])
    customer_update = make_raw_record(
        "bob", "2026-01-03", updatedAt="2025-01-01T00:00:00Z"
    )
    assert_rows_equal(
        refresh_with(raw_customers=[customer_update]), [("L5", ["customer_sk"])]
    )
    late_update = shop.changed("mug", "2024-01-01", costPrice=3)
    assert_rows_equal(
        refresh_with(raw_products=[late_update]),
        [("L2", ["gross_profit", "product_sk"])],
    )


def test_refresh_avoids_redundant_scans_of_raw_and_loaded_order_lines(
    spark, warehouse, tmp_path, scans
):
    feed = Feed(spark, write_feed(tmp_path / "early", **shop.TABLES))
    SalesFact(warehouse).refresh(
        {entity: feed.deliveries(entity) for entity in SOURCE_ENTITIES}
    )
    orders = [*shop.TABLES["raw_orders"], shop.sent("O1", "2026-01-02")]
    feed = Feed(
        spark, write_feed(tmp_path / "late", **dict(shop.TABLES, raw_orders=orders))
    )
    scans.clear()
    SalesFact(warehouse).refresh(
        {entity: feed.deliveries(entity) for entity in SOURCE_ENTITIES}
    )
    assert sum("raw_order_items.parquet" in scan for scan in scans) == 1
    # The first scan identifies the affected order lines and the second fetches them.
    assert sum("loaded/order_items/" in scan for scan in scans) == 2


def test_refresh_handles_missing_keys_duplicates_and_empty_logs(
    spark, warehouse, tmp_path
):
    def delay(row: dict) -> dict:
        return {**row, "_extracted_at": at("2026-01-02")}

    # Synthetic records with missing keys or timestamps, orphaned foreign keys or invalid payloads.
    edge_cases = {
        "raw_stores": [shop.sent("S1", "2026-01-02"), shop.sent("S3", "2026-01-02")],
        "raw_products": [delay(shop.changed("tea", "2025-12-01", costPrice=1))],
        "raw_customers": [shop.sent("ann", "2026-01-02")],
        "raw_orders": [
            shop.order("bare", None, None, None),
            shop.order("unplaced", None, "S3", None),
            shop.order("recent", None, None, "2025-12-02T00:00:00Z"),
            delay(shop.order("late", None, None, None)),
            delay(shop.order(None, "ann", "S1", None)),
        ],
        "raw_order_items": [
            shop.line("undated", "bare", "tea", 1, 1, 1),
            shop.line("placed", "unplaced", None, 1, 1, 1),
            shop.line("repriced", "recent", "tea", 1, 1, 1),
            shop.line("early", "late", None, 1, 1, 1),
            delay(shop.line("new", "bare", None, 1, 1, 1)),
            delay(shop.line("orphan", "nowhere", "tea", 1, 1, 1)),
            delay(shop.line(None, "O1", "tea", 1, 1, 1)),
            delay(shop.line("L1", None, "tea", 2, 10, 20)),
            delay(shop.line("L2", "O1", "mug", 1, 5, 5)),
            delay({**shop.sent("L3"), "raw_data": None}),
        ],
    }
    tables = {
        name: (rows + edge_cases.get(name, [])) * 2
        for name, rows in shop.TABLES.items()
    }
    feed = write_feed(tmp_path / "feed", **dict(tables, raw_employees=[]))
    changes_df = queries.sales_fact_refresh(
        spark, feed, warehouse.root, at("2026-01-01")
    )
    expected = [
        ("L1", "deleted", []),
        ("L3", "deleted", []),
        ("early", "inserted", []),
        ("new", "inserted", []),
        ("placed", "updated", ["store_sk"]),
        ("repriced", "updated", ["gross_profit", "product_sk"]),
    ]
    assert_rows_equal(
        changes_df.select("order_item_id", "action", "changed_columns"), expected
    )


def test_initial_fact_load_writes_buckets_without_extra_shuffle(
    spark, warehouse, tmp_path, written_plans
):
    feed = write_feed(tmp_path / "feed", **shop.TABLES)
    queries.sales_fact_refresh(spark, feed, warehouse.root, at("2026-01-01"))
    (plan,) = (plan for plan in written_plans if "sales_sk" in plan)
    shuffles = "".join(re.findall(r"\) Exchange\nInput .*\n.*", plan))
    assert shuffles.count("hashpartitioning(order_item_id") == 1
    assert not re.search("_sk#|month_key", shuffles)


def test_publishing_views_is_idempotent(spark, awkward_feed, warehouse):
    for _ in range(2):
        row_counts_df = queries.staging_views_publish(
            spark, awkward_feed, warehouse.root, "twice"
        )
        assert_matches_sql(
            row_counts_df, awkward_feed, load_sql("staging_views_publish")
        )
    assert_matches_sql(
        spark.table("twice.stg_payments"), awkward_feed, load_sql("stg_payments")
    )
