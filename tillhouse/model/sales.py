"""Shared definitions of sales and valid payments, used by fact tables, checks and reports.

Callers pass the names of the columns they need, so that no other columns are parsed, read or
shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.operators.joins import asof_join, lookup_join
from tillhouse.sources.feed import Records

GROSS_PROFIT = "CAST(revenue - quantity * cost_price AS decimal(24,2))"


def active_orders(records: Records, *columns: str) -> DataFrame:
    """Return current orders, excluding cancelled ones."""
    orders = records.current("orders", *columns, "is_deleted")
    return orders.where("NOT is_deleted").drop("is_deleted")


def join_order_lines(records: Records, orders: DataFrame, *columns: str) -> DataFrame:
    """Join `orders` to their current lines, adding each line's id, `revenue` and `columns`."""
    items = records.current("order_items", "order_id", "line_total", *columns)
    return lookup_join(items, orders, "order_id", "inner").withColumnRenamed(
        "line_total", "revenue"
    )


def sales_lines(
    records: Records, item: Sequence[str] = (), order: Sequence[str] = ()
) -> DataFrame:
    """Return the lines of active orders, with the requested `item` and `order` columns."""
    return join_order_lines(records, active_orders(records, *order), *item)


def order_sales(records: Records, *columns: str) -> DataFrame:
    """Return active orders that have lines, with `line_count`, `revenue` and `priced_lines`.

    Lines are aggregated before the join. This shrinks the shuffle, reduces an order of any size to
    one row, and lets callers count orders without a distinct count.
    """
    totals = (
        records.current("order_items", "order_id", "line_total")
        .groupBy("order_id")
        .agg(count("*"), F.sum("line_total"), count("line_total"))
        .toDF("order_id", "line_count", "revenue", "priced_lines")
    )
    return totals.join(active_orders(records, *columns), "order_id")


def product_sales(
    records: Records,
    item: Sequence[str] = (),
    order: Sequence[str] = (),
    product: Sequence[str] = (),
) -> DataFrame:
    """Join sales lines to the product version valid at order time, dropping unmatched lines."""
    lines = sales_lines(records, ["product_id", *item], ["ordered_at", *order])
    versions = records.versions("products", *product)
    return asof_join(lines, versions, "product_id", "ordered_at", "inner")


def current_versions(records: Records, entity: str, *columns: str) -> DataFrame:
    """Return the latest version of each record, with its id, `columns` and `valid_from`."""
    return records.versions(entity, *columns).where("valid_to IS NULL").drop("valid_to")


def valid_payments(records: Records, *columns: str) -> DataFrame:
    """Return current payments and refunds that are not flagged as anomalous."""
    payments = records.current("payments", *columns, "payment_flag")
    return payments.where("payment_flag = 'valid'").drop("payment_flag")


def order_stores(records: Records) -> DataFrame:
    """Return the `store_id` of each current order whose store exists, including cancelled orders."""
    return lookup_join(
        records.current("orders", "store_id"),
        records.ids("stores"),
        "store_id",
        "inner",
    )
