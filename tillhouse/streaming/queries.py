"""Streaming job entry points. Each processes the files added to a feed table since its last run.

Tables and checkpoints are stored under `warehouse_dir`, which defaults to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.warehouse import Warehouse
from tillhouse.sources.feed import Feed
from tillhouse.streaming import pages, upserts
from tillhouse.streaming.landing import Landing


def stream_landing_ingest(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest each API page record exactly once and return all ingested records."""
    warehouse = Warehouse(spark, warehouse_dir)
    return pages.ingest_pages(
        warehouse, _read_landing_stream(warehouse, feed_dir, "api_pages")
    )


def stream_upsert_latest(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert and return the latest payload for each order line."""
    warehouse = Warehouse(spark, warehouse_dir)
    raw_df = _read_landing_stream(warehouse, feed_dir, "raw_order_items")
    return upserts.LatestPayloads(warehouse, "order_items").update(raw_df)


def stream_scd2_customers(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return the SCD Type 2 customer history, including late-arriving changes."""
    warehouse = Warehouse(spark, warehouse_dir)
    raw_df = _read_landing_stream(warehouse, feed_dir, "raw_customers")
    return upserts.CustomerHistory(warehouse).update(raw_df)


def stream_order_lifecycle(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return each order's last known status and milestones."""
    warehouse = Warehouse(spark, warehouse_dir)
    raw_df = _read_landing_stream(warehouse, feed_dir, "raw_orders")
    return upserts.OrderLifecycle(warehouse).update(raw_df)


def stream_payment_alerts(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str | None = None,
    min_flagged: int = 2,
    max_flagged_pct: float = 5,
) -> DataFrame:
    """Update and return daily payment counts, with an alert when flagged payments spike."""
    warehouse = Warehouse(spark, warehouse_dir)
    raw_df = _read_landing_stream(warehouse, feed_dir, "raw_payments")
    return upserts.PaymentAlerts(warehouse, min_flagged, max_flagged_pct).update(raw_df)


def stream_stock_balance(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return stock on hand per product and store, with corrections applied."""
    warehouse = Warehouse(spark, warehouse_dir)
    raw_df = _read_landing_stream(warehouse, feed_dir, "raw_inventory_movements")
    return upserts.StockBalance(warehouse).update(raw_df)


def _read_landing_stream(warehouse: Warehouse, feed_dir: str, table: str) -> DataFrame:
    return Landing.of(Feed(warehouse.spark, feed_dir), table).stream(warehouse.spark)
