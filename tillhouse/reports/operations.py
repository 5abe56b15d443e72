"""Store operations reports on inventory levels and delivery times."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    last_day,
    least,
    lit,
    percentile_approx,
    when,
)

from tillhouse.functions.arithmetic import or_zero, safe_divide
from tillhouse.functions.clock import hours_between, year_month
from tillhouse.model.calendar import CALENDAR, Calendar
from tillhouse.model.sales import join_order_lines, active_orders
from tillhouse.model.stock import PAIR, stock_spans
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.union import union_by_name
from tillhouse.reports.revenue import product_pareto
from tillhouse.sources.feed import Records

DELIVERY_PERCENTILES = (50, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def month_end_stock(records: Records, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return closing stock, average stock and in-stock product count per store and month.

    Each span of constant stock is weighted by its length, which avoids exploding to daily rows.
    """
    months = expr(
        "explode(sequence(trunc(first_day, 'month'), last_day, INTERVAL 1 MONTH))"
    )
    month_start = greatest("month", lit(calendar.first))
    month_end = least(last_day("month"), lit(calendar.last))
    overlap_days = (
        datediff(least("last_day", month_end), greatest("first_day", "month")) + 1
    )
    unit_days = F.sum(col("end_of_day_stock").cast("decimal(20,0)") * overlap_days)
    closing_stock = when(
        col("last_day") >= month_end, col("end_of_day_stock")
    ).otherwise(0)
    return (
        stock_spans(records, calendar)
        .withColumn("month", months)
        .groupBy("store_id", "month")
        .agg(
            F.sum(closing_stock).alias("closing_units"),
            safe_divide(unit_days, datediff(month_end, month_start) + 1).alias(
                "avg_daily_units"
            ),
            count_if(closing_stock > 0).alias("products_in_stock"),
        )
        .withColumn("month", year_month("month"))
        .withColumnRenamed("month", "year_month")
    )


def stockouts(records: Records, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return each period of consecutive days when a store was out of a previously stocked product.

    This helps distinguish low revenue caused by lack of supply from that caused by low demand.
    """
    # Gaps and islands: a running count of in-stock spans gives each stockout its own group ID.
    running_window = Window.partitionBy(*PAIR).orderBy("first_day")
    return (
        stock_spans(records, calendar)
        .withColumn(
            "stocked_spans", expr("count_if(end_of_day_stock > 0)").over(running_window)
        )
        .where("end_of_day_stock <= 0 AND stocked_spans > 0")
        .groupBy(*PAIR, "stocked_spans")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .select(
            *PAIR,
            "first_day",
            "last_day",
            (datediff("last_day", "first_day") + 1).alias("days"),
            (col("last_day") < calendar.last).alias("restocked"),
        )
    )


def top_product_cover(
    records: Records, start_date: date, end_date: date, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compare each store's stock of the top 20% of products with its sales in a date range.

    `days_of_cover` is how long the stock on `end_date` would last at the sales rate from
    `start_date` through `end_date`.
    """
    period = replace(calendar, first=start_date, last=end_date)
    orders = active_orders(records, "store_id", "ordered_at").where(
        period.covers("ordered_at")
    )
    sales = join_order_lines(records, orders, "product_id", "quantity").select(
        *PAIR, "quantity"
    )
    overlap_start = greatest("first_day", lit(start_date))
    overlap_end = least("last_day", lit(end_date))
    overlap_days = greatest(datediff(overlap_end, overlap_start) + 1, lit(0))
    stock = col("end_of_day_stock")
    inventory = stock_spans(records, calendar).select(
        *PAIR,
        when(lit(end_date).between(col("first_day"), col("last_day")), stock).alias(
            "on_hand"
        ),
        when(stock > 0, overlap_days).otherwise(0).alias("days_in_stock"),
    )
    store_products = (
        union_by_name([sales, inventory])
        .groupBy(*PAIR)
        .agg(
            or_zero(F.sum("quantity")).alias("units_sold"),
            F.max("on_hand").alias("on_hand"),
            F.sum("days_in_stock").cast("int").alias("days_in_stock"),
        )
    )
    top_products = product_pareto(records).where("is_top_fifth")
    store_products = lookup_join(
        store_products, top_products, "product_id", "left_semi"
    )
    store_products = lookup_join(
        store_products, records.ids("stores"), "store_id", "left_semi"
    )
    days_of_cover = safe_divide(
        greatest("on_hand", lit(0)) * ((end_date - start_date).days + 1), "units_sold"
    )
    is_cover_defined = expr("on_hand IS NOT NULL AND units_sold > 0")
    measures = ("units_sold", "on_hand", "days_in_stock")
    return store_products.select(
        *PAIR, *measures, when(is_cover_defined, days_of_cover).alias("days_of_cover")
    )


def delivery_percentiles(records: Records) -> DataFrame:
    """Estimate percentiles of order-to-delivery hours per store, using mergeable sketches."""
    hours = percentile_approx(
        hours_between("ordered_at", "delivered_at"),
        [percentile / 100 for percentile in DELIVERY_PERCENTILES],
        PERCENTILE_ACCURACY,
    )
    percentile_cols = [
        hours[i].alias(f"p{p}_hours") for i, p in enumerate(DELIVERY_PERCENTILES)
    ]
    return (
        active_orders(records, "store_id", "ordered_at", "delivered_at")
        .where("delivered_at >= ordered_at")
        .groupBy("store_id")
        .agg(count("*").alias("order_count"), *percentile_cols)
    )
