"""Customer reports on purchase frequency, spend and segments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    max_by,
    posexplode,
    when,
    xxhash64,
    year,
)

from tillhouse.functions.arithmetic import (
    MONEY_TOTAL,
    money_mean,
    money_sum,
    or_zero,
    safe_divide,
)
from tillhouse.functions.clock import add_time, utc_date, year_quarter
from tillhouse.model.calendar import CALENDAR, Calendar
from tillhouse.model.sales import active_orders, current_versions, order_sales
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import group_ordered, lag_value, running_sum
from tillhouse.operators.union import union_by_name
from tillhouse.sources.feed import Records

# 2**14 registers give distinct counts a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def segment_totals(records: Records) -> DataFrame:
    """Return customer count, revenue and average line value per segment.

    Only orders placed since the customer's current version took effect are included.
    """
    orders = order_sales(records, "customer_id", "ordered_at")
    avg_line_value = money_mean(money_sum("revenue"), F.sum("priced_lines"))
    return (
        lookup_join(
            orders,
            current_versions(records, "customers", "segment"),
            "customer_id",
            "inner",
        )
        .where("ordered_at >= valid_from")
        .groupBy("segment")
        .agg(
            count_distinct("customer_id").alias("customers"),
            money_sum("revenue").alias("total_revenue"),
            avg_line_value.cast("decimal(12,2)").alias("avg_order_value"),
        )
    )


def purchase_behaviour(records: Records, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return purchase frequency and order value per quarter and current customer segment."""
    customers = (
        records.versions("customers", "segment")
        .groupBy("customer_id")
        .agg(
            max_by("segment", "valid_from").alias("segment"),
            F.min("valid_from").alias("since"),
        )
    )
    orders = order_sales(records, "customer_id", "ordered_at").where(
        calendar.covers("ordered_at")
    )
    return (
        lookup_join(orders, customers, "customer_id", "inner")
        .where("ordered_at >= since")
        .groupBy("segment", year_quarter(utc_date("ordered_at")).alias("year_quarter"))
        .agg(
            count_distinct("customer_id").alias("customers"),
            count("*").alias("order_count"),
            or_zero(money_sum("revenue")).alias("revenue"),
        )
        .withColumns(
            {
                "orders_per_customer": safe_divide("order_count", "customers"),
                "avg_order_value": money_mean("revenue", "order_count"),
            }
        )
    )


def migration_uplift(records: Records, window_days: int = 90) -> DataFrame:
    """Compare a customer's revenue in the `window_days` before and after each segment change.

    Joining changes to orders would be many-to-many within each customer. Instead, sample the
    customer's cumulative revenue at three window boundaries per change and take the differences.
    """
    change_cols = ("customer_id", "changed_at", "from_segment", "to_segment")
    changes = (
        group_ordered(
            records.versions("customers", "segment"), ["customer_id"], ["valid_from"]
        )
        .add(from_segment=lag_value("segment"))
        .where("segment <> from_segment")
        .rows()
        .select("customer_id", "valid_from", "from_segment", "segment")
        .toDF(*change_cols)
    )
    boundary_times = array(
        *(
            add_time("changed_at", offset, "day")
            for offset in (-window_days, 0, window_days)
        )
    )
    boundaries = changes.select(
        "*", posexplode(boundary_times).alias("mark", "ordered_at")
    )
    orders = order_sales(records, "customer_id", "ordered_at")
    sales = orders.select("customer_id", "ordered_at", "revenue").dropna()
    # A boundary sorts before an order with the same timestamp, so each window is [start, end).
    boundary_totals = (
        group_ordered(
            union_by_name([boundaries, sales]),
            ["customer_id"],
            ["ordered_at", isnull("mark")],
        )
        .add(so_far=running_sum("revenue"))
        .where("mark IS NOT NULL")
        .rows()
    )
    at_start, at_change, at_end = (
        expr(f"max(so_far) FILTER (WHERE mark = {i})") for i in range(3)
    )
    revenue_before = at_change - at_start
    revenue_after = at_end - at_change
    return boundary_totals.groupBy(*change_cols).agg(
        revenue_before.cast(MONEY_TOTAL).alias("revenue_before"),
        revenue_after.cast(MONEY_TOTAL).alias("revenue_after"),
        (revenue_after - revenue_before).cast(MONEY_TOTAL).alias("uplift"),
    )


def active_customers(records: Records) -> DataFrame:
    """Estimate distinct purchasing customers per year, for each store and for the whole chain.

    The chain-wide estimate merges the stores' HyperLogLog sketches, so orders are scanned once and
    no customer IDs are shuffled.
    """
    # Hash the IDs because HLL sketches ignore empty strings, which are valid IDs here.
    customer_hash = when(col("customer_id").isNotNull(), xxhash64("customer_id"))
    scopes_sql = "explode(map('store', store_id, 'chain', NULL)) AS (scope, store_id)"
    return (
        active_orders(records, "store_id", "customer_id", "ordered_at")
        .dropna(subset=["store_id", "ordered_at"])
        .groupBy("store_id", year(utc_date("ordered_at")).alias("order_year"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg(customer_hash, HLL_LG_CONFIG_K).alias("buyers"),
        )
        .selectExpr(scopes_sql, "order_year", "orders", "buyers")
        .groupBy("scope", "store_id", "order_year")
        .agg(
            F.sum("orders").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
        )
    )
