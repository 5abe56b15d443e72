"""Live warehouse tables maintained by streaming upserts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, max_by

from tillhouse.functions.clock import rounded_hours_between, utc_date
from tillhouse.model import stock
from tillhouse.model.warehouse import Warehouse
from tillhouse.operators import scd2
from tillhouse.operators.dedupe import deduplicate
from tillhouse.runtime.scratch import materialize
from tillhouse.streaming.live_table import LiveTable, LiveTotals, union_with_stored_rows


class LatestPayloads(LiveTable):
    """The latest payload per key by extraction time. Older payloads never overwrite newer ones."""

    def __init__(self, warehouse: Warehouse, entity: str):
        super().__init__(warehouse, entity, ["pk"])

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.withColumnRenamed("_extracted_at", "extracted_at")

    def merge(self, batch_df: DataFrame) -> None:
        latest_df = deduplicate(batch_df, ["pk"], [desc("extracted_at")])
        if self.table.exists():
            # Read only keys and timestamps from the stored rows to avoid scanning payloads.
            stored_df = self.table.rows_for(batch_df.select("pk"))
            joined_df = latest_df.join(
                stored_df.selectExpr("pk", "extracted_at AS known"), "pk", "left"
            )
            latest_df = joined_df.where("known IS NULL OR extracted_at > known").drop(
                "known"
            )
        self.table.write(latest_df)


class CustomerHistory(LiveTable):
    """SCD Type 2 customer history, with late-arriving changes inserted in event-time order."""

    DETAILS = ("segment", "tier", "address", "city", "is_deleted")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "customer_history", ["customer_id", "valid_from"])

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        columns = [*self.DETAILS, "updated_at", "extracted_at"]
        return self.warehouse.entities["customers"].stage(raw_df, columns)

    def merge(self, batch_df: DataFrame) -> None:
        if self.table.exists():
            versions_df = scd2.get_timeline_upserts(
                self.table.read(), materialize(batch_df), "customer_id"
            )
        else:
            versions_df = scd2.build_timeline(batch_df, "customer_id")
        self.table.write(versions_df)

    def read(self) -> DataFrame:
        validity_exprs = ("valid_from", "valid_to", "valid_to IS NULL AS is_current")
        return self.table.read().selectExpr(
            "customer_id", *validity_exprs, *self.DETAILS
        )


class OrderLifecycle(LiveTable):
    """Each order's last known status and milestones. Nulls never overwrite existing values.

    Each field is stored with its own extraction timestamp, so its latest non-null value is kept.
    """

    PROGRESS = (
        "status",
        "ordered_at",
        "paid_at",
        "shipped_at",
        "delivered_at",
        "cancelled_at",
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "order_lifecycle", ["order_id"])

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        columns = [*self.PROGRESS, "extracted_at"]
        timestamp_exprs = [
            f"nvl2({name}, extracted_at, NULL) AS {name}_known"
            for name in self.PROGRESS
        ]
        orders_df = self.warehouse.entities["orders"].stage(raw_df, columns)
        return orders_df.selectExpr("order_id", *self.PROGRESS, *timestamp_exprs)

    def merge(self, batch_df: DataFrame) -> None:
        latest_values = [
            max_by(name, f"{name}_known").alias(name) for name in self.PROGRESS
        ]
        latest_timestamps = [
            F.max(f"{name}_known").alias(f"{name}_known") for name in self.PROGRESS
        ]
        self.table.write(
            union_with_stored_rows(self.table, batch_df)
            .groupBy("order_id")
            .agg(*latest_values, *latest_timestamps)
        )

    def read(self) -> DataFrame:
        total_hours = rounded_hours_between("ordered_at", "delivered_at").alias(
            "total_hours"
        )
        return self.table.read().select("order_id", *self.PROGRESS, total_hours)


class PaymentAlerts(LiveTotals):
    """Daily payment counts, with an alert based on the number and share of flagged payments."""

    def __init__(
        self, warehouse: Warehouse, min_flagged: int = 2, max_flagged_pct: float = 5
    ):
        super().__init__(warehouse, "payment_alerts", ["paid_date"], "payment_id")
        self.min_flagged = min_flagged
        self.max_flagged_pct = max_flagged_pct

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        columns = ["paid_at", "payment_flag", "extracted_at"]
        payments_df = self.warehouse.entities["payments"].stage(raw_df, columns)
        return payments_df.withColumn("paid_date", utc_date("paid_at")).drop("paid_at")

    def sums(self) -> dict[str, Column]:
        return {
            "payment_count": lit(1),
            "flagged_count": col("payment_flag") != "valid",
        }

    def read(self) -> DataFrame:
        payment_count = col("payment_count")
        flagged_count = col("flagged_count")
        should_alert = (flagged_count >= self.min_flagged) & (
            flagged_count * 100 > payment_count * self.max_flagged_pct
        )
        return (
            self.table.read().where(payment_count > 0).withColumn("alert", should_alert)
        )


class StockBalance(LiveTotals):
    """Stock on hand per product and store."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "stock_balance", stock.PAIR, "movement_id")

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        columns = [*stock.MOVEMENT_COLUMNS, "extracted_at"]
        return self.warehouse.entities["inventory_movements"].stage(raw_df, columns)

    def sums(self) -> dict[str, Column]:
        return {"on_hand": stock.signed_quantity(), "movements": lit(1)}

    def maxima(self) -> dict[str, str]:
        return {"last_moved_at": "moved_at"}

    def read(self) -> DataFrame:
        return self.table.read().where("movements > 0")


def get_live_tables(warehouse: Warehouse) -> dict[str, LiveTable]:
    """Return all live tables keyed by name, including those not yet populated."""
    derived_classes = (CustomerHistory, OrderLifecycle, PaymentAlerts, StockBalance)
    payload_tables = [
        LatestPayloads(warehouse, entity) for entity in warehouse.entities
    ]
    return {
        table.name: table
        for table in (
            *(table_cls(warehouse) for table_cls in derived_classes),
            *payload_tables,
        )
    }
