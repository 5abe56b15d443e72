"""An order-level view across the marts, for reconciliation with the source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, collect_set, count, expr, sort_array

from tillhouse.functions.arithmetic import or_zero
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.union import union_with_source


def join_order_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Join each order's lifecycle to its store attributes, sales line totals and payment totals.

    Expects marts in the snake_case layout, in which stores have regions and payments have notes.
    """
    amount_cols = ("revenue", "discount_amount", "gross_profit")
    sales = (
        marts["fct_sales"]
        .groupBy("order_id")
        .agg(
            count("*").alias("sales_lines"),
            *(F.sum(name).alias(name) for name in amount_cols),
        )
    )
    payment_marts = {
        mart: marts[mart].select("order_id", "amount_paid", "notes")
        for mart in ("fct_payments", "flagged_payments")
    }
    payments = (
        union_with_source(payment_marts, "mart")
        .groupBy("order_id")
        .agg(
            expr(
                "sum(amount_paid) FILTER (WHERE mart = 'fct_payments') AS amount_paid"
            ),
            expr("count_if(mart = 'flagged_payments') AS flagged_count"),
            sort_array(collect_set("notes")).alias("notes"),
        )
    )
    stores = marts["dim_store"].select("store_sk", "region", "manager_id")
    orders = lookup_join(
        marts["fct_order_lifecycle"].drop("discount_amount"), stores, "store_sk"
    )
    return (
        orders.join(sales, "order_id", "left")
        .join(payments, "order_id", "left")
        .select(
            *("order_id", "customer_sk", "region", "manager_id"),
            *("pending_at", "is_cancelled", "total_hours"),
            or_zero("sales_lines").alias("sales_lines"),
            *amount_cols,
            "amount_paid",
            or_zero("flagged_count").alias("flagged_count"),
            coalesce("notes", array()).alias("notes"),
        )
    )
