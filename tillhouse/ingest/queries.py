"""Standalone ingestion jobs that read from a feed directory.

Output tables are written under `warehouse_dir`, which defaults to a new scratch directory.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ingest import complete_pulls, csv_load, evolving
from tillhouse.model.warehouse import Warehouse
from tillhouse.operators.union import union_with_source
from tillhouse.runtime.concurrency import map_concurrently
from tillhouse.sources.feed import Feed, FranchiseFeed, latest_deliveries
from tillhouse.storage.table import read_union

# Incremental jobs process deliveries before this cutoff in one load and the rest in a second.
SECOND_LOAD_FROM = datetime(2025, 1, 1, tzinfo=UTC)


def warehouse_load_evolving_schema(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all payloads into flat tables with inferred schemas and describe their columns."""
    return _load_flat_tables(Feed(spark, feed_dir), Warehouse(spark, warehouse_dir))


def franchise_schema_drift(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load franchise payloads with schema drift into flat tables and describe their columns."""
    warehouse = Warehouse(spark, warehouse_dir and f"{warehouse_dir}/franchise")
    return _load_flat_tables(FranchiseFeed(spark, feed_dir), warehouse)


def payment_csv_load(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the till CSV exports, quarantine invalid lines and return each line's outcome."""
    lines = Feed(spark, feed_dir).table("payment_csv_lines")
    parsed = csv_load.load_till_payments(Warehouse(spark, warehouse_dir), lines)
    return parsed.select("line_id", "outcome", *csv_load.TILL_PAYMENT_COLUMNS)


def _load_flat_tables(feed: Feed, warehouse: Warehouse) -> DataFrame:
    def load_entity(entity: str) -> DataFrame:
        flat_table = evolving.FlatTable(warehouse, entity)
        if not flat_table.table.exists():
            flat_table.load(feed.loads(entity, [SECOND_LOAD_FROM])[0])
        flat_table.load(feed.deliveries(entity))
        return flat_table.describe()

    return union_with_source(
        map_concurrently(feed.spark, feed.entities, load_entity), "entity"
    )
