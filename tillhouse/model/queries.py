"""Standalone queries that build a staging view, history or mart directly from a feed directory.

Queries that write a table do so under `warehouse_dir`, which defaults to a new scratch directory.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import staging
from tillhouse.model.warehouse import Warehouse
from tillhouse.operators import scd2
from tillhouse.sources.feed import Feed, latest_deliveries

# By default, history is built in three incremental loads: before, between and after these timestamps.
LOAD_BOUNDARIES = (datetime(2024, 1, 1, tzinfo=UTC), datetime(2025, 1, 1, tzinfo=UTC))


def stg_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stage current customers with typed columns, including soft-deleted customers."""
    return staging.publish_view(Feed(spark, feed_dir), "customers")


def stg_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stage current products with exact prices, including discontinued products."""
    return staging.publish_view(Feed(spark, feed_dir), "products")


def stg_stores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stage current stores with typed columns."""
    return staging.publish_view(Feed(spark, feed_dir), "stores")


def stg_employees(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stage current employee records with typed columns, including former employees."""
    return staging.publish_view(Feed(spark, feed_dir), "employees")


def stg_payment_methods(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stage current payment methods with typed columns."""
    return staging.publish_view(Feed(spark, feed_dir), "payment_methods")


def stg_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stage current orders with typed columns. Cancelled orders are marked as deleted."""
    return staging.publish_view(Feed(spark, feed_dir), "orders")


def stg_order_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stage current order lines with typed columns. Missing discounts default to zero."""
    return staging.publish_view(Feed(spark, feed_dir), "order_items")


def stg_payments(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stage current payments with typed columns, each flagged as valid or anomalous."""
    return staging.publish_view(Feed(spark, feed_dir), "payments")


def stg_inventory_movements(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stage current inventory movements with typed columns."""
    return staging.publish_view(Feed(spark, feed_dir), "inventory_movements")


def staging_cast_rejects(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine values in current records that cannot be cast to their declared type."""
    feed = Feed(spark, feed_dir)
    latest_by_entity = {
        entity: latest_deliveries(feed.deliveries(entity)) for entity in feed.entities
    }
    return staging.quarantine_rejects(
        Warehouse(spark, warehouse_dir), latest_by_entity, strict
    )


def scd2_from_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of product category and prices, including late-arriving changes."""
    tracked_columns = ("category", "cost_price", "selling_price")
    changes = Feed(spark, feed_dir).changes("products", *tracked_columns)
    return scd2.build_tracked_periods(changes, "product_id", tracked_columns)
