"""End-to-end pipelines that read a feed directory and write to `warehouse_dir` or a new scratch directory."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from tillhouse.model.warehouse import Warehouse
from tillhouse.plans import refresh
from tillhouse.plans.views import load_and_query_views
from tillhouse.reports.orders import join_order_marts
from tillhouse.sources.feed import Feed, FranchiseFeed
from tillhouse.sources.layouts import LAYOUTS

# A new warehouse first loads the deliveries before these cutoffs, then loads the rest incrementally.
INITIAL_SALES_FACT_CUTOFF = datetime(2025, 11, 1, tzinfo=UTC)
INITIAL_VIEWS_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)


def sales_fact_refresh(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = INITIAL_SALES_FACT_CUTOFF,
) -> DataFrame:
    """Refresh the sales fact table from new deliveries and return the changed order lines."""
    feed = Feed(spark, feed_dir)
    fact = refresh.SalesFact(Warehouse(spark, warehouse_dir))
    if not fact.table.exists():
        fact.refresh(
            {
                entity: feed.loads(entity, [cutoff])[0]
                for entity in refresh.SOURCE_ENTITIES
            }
        )
    fact.refresh(
        {entity: feed.deliveries(entity) for entity in refresh.SOURCE_ENTITIES}
    )
    comparison_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for name in ("order_date_key", "revenue", "gross_profit")
        for side in ("old", "new")
    ]
    return fact.last_changes().selectExpr(
        "order_item_id", "action", "changed_columns", *comparison_exprs
    )


def staging_views_publish(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str | None = None,
    schema: str = "staging",
    cutoff: datetime = INITIAL_VIEWS_CUTOFF,
) -> DataFrame:
    """Publish persistent staging views between two loads and return view metrics after each load."""
    feed = Feed(spark, feed_dir)
    initial_logs = {entity: feed.loads(entity, [cutoff])[0] for entity in feed.entities}
    full_logs = {entity: feed.deliveries(entity) for entity in feed.entities}
    warehouse = Warehouse(spark, warehouse_dir, catalog_schema=schema)
    return load_and_query_views(warehouse, [initial_logs, full_logs])
