"""Revenue reports by store, category, product and time period."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit, trunc

from tillhouse.functions.arithmetic import money_sum, or_zero, safe_divide
from tillhouse.functions.clock import month_number, utc_date, year_month, year_quarter
from tillhouse.model.calendar import CALENDAR, Calendar
from tillhouse.model.sales import (
    join_order_lines,
    active_orders,
    order_sales,
    product_sales,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import (
    group_ordered,
    row_number,
    running_sum,
    with_rank,
)
from tillhouse.operators.star import group_by_first
from tillhouse.operators.union import union_by_name
from tillhouse.runtime.scratch import materialize, materialize_with_metrics
from tillhouse.sources.feed import Records


def recent_by_store(
    records: Records,
    as_of: date,
    lookback_days: int = 30,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return revenue and order count per store name and city, highest revenue first.

    Includes orders from `lookback_days` before `as_of` onwards, within the calendar's range.
    """
    period = replace(
        calendar, first=max(calendar.first, as_of - timedelta(lookback_days))
    )
    recent_orders_df = active_orders(records, "store_id", "ordered_at").where(
        period.covers("ordered_at")
    )
    # Joining to the few recent orders filters out most order lines before aggregation.
    store_totals_df = (
        join_order_lines(records, recent_orders_df)
        .groupBy("store_id")
        .agg(
            money_sum("revenue").alias("revenue"),
            count_distinct("order_id").alias("orders"),
        )
    )
    return (
        store_totals_df.join(
            records.current("stores", "store_name", "city"), "store_id"
        )
        .groupBy("store_name", "city")
        .agg(
            money_sum("revenue").alias("total_revenue"),
            F.sum("orders").alias("total_orders"),
        )
        .orderBy(desc("total_revenue"))
    )


def by_store_and_category(records: Records) -> DataFrame:
    """Rank categories within each store, and stores across the chain, by revenue."""
    lines_df = product_sales(
        records, item=["quantity"], order=["store_id"], product=["category"]
    )
    totals_df = lines_df.groupBy("store_id", "category").agg(
        or_zero(money_sum("revenue")).alias("revenue"),
        or_zero(F.sum("quantity")).alias("units"),
        count_distinct("order_id").alias("order_count"),
    )
    category_totals_df = materialize(
        lookup_join(totals_df, records.ids("stores"), "store_id", "inner")
    )
    store_totals_df = category_totals_df.groupBy("store_id").agg(
        money_sum("revenue").alias("store_revenue")
    )
    return lookup_join(
        with_rank(category_totals_df, ["store_id"], "revenue", "category_rank"),
        with_rank(store_totals_df, [], "store_revenue", "store_rank"),
        "store_id",
    )


def product_pareto(records: Records) -> DataFrame:
    """Rank sold products by revenue, with cumulative revenue share and a flag for the top 20%."""
    revenue = or_zero(money_sum("revenue")).alias("revenue")
    product_revenue_df, metrics = materialize_with_metrics(
        product_sales(records).groupBy("product_id").agg(revenue),
        {"revenue": F.sum("revenue").cast("double"), "products": count("*")},
    )
    return (
        group_ordered(product_revenue_df, [], [-col("revenue"), "product_id"])
        .add(revenue_rank=row_number(), cumulative=running_sum("revenue"))
        .rows()
        .select(
            "product_id",
            "revenue",
            "revenue_rank",
            safe_divide("cumulative", lit(metrics["revenue"])).alias(
                "cumulative_share"
            ),
            (col("revenue_rank") * 5 <= metrics["products"]).alias("is_top_fifth"),
        )
    )


def by_calendar_day(records: Records, calendar: Calendar = CALENDAR) -> DataFrame:
    """Join daily revenue and order count to the date dimension, zero-filling days without sales."""
    dates_df = calendar.days(records.spark)
    return dates_df.join(
        _daily_sales(records, calendar), "calendar_date", "left"
    ).select(
        *dates_df.columns,
        *(or_zero(name).alias(name) for name in ("revenue", "order_count")),
    )


def calendar_patterns(records: Records, calendar: Calendar = CALENDAR) -> DataFrame:
    """Aggregate revenue by day of week (0 = Sunday) and by day of month."""
    slot_map_sql = "map('day_of_week', dayofweek(calendar_date) - 1, 'day_of_month', day(calendar_date))"
    return (
        _daily_sales(records, calendar)
        .selectExpr(
            f"explode({slot_map_sql}) AS (pattern, slot)", "revenue", "order_count"
        )
        .groupBy("pattern", "slot")
        .agg(
            or_zero(money_sum("revenue")).alias("revenue"),
            F.sum("order_count").alias("order_count"),
            count("*").alias("trading_days"),
        )
        .withColumn("revenue_per_day", safe_divide("revenue", "trading_days"))
    )


def year_over_year(records: Records, calendar: Calendar = CALENDAR) -> DataFrame:
    """Compare each city's monthly revenue with the same month of the prior year."""
    store_monthly_df = (
        order_sales(records, "store_id", "ordered_at")
        .where(calendar.covers("ordered_at"))
        .groupBy("store_id", trunc(utc_date("ordered_at"), "month").alias("month"))
        .agg(money_sum("revenue").alias("revenue"))
    )
    # The window runs over one row per city and month; a range frame handles missing months.
    prior_year_window = (
        Window.partitionBy("city").orderBy(month_number("month")).rangeBetween(-12, -12)
    )
    prior_revenue = col("prior_year_revenue")
    return (
        store_monthly_df.join(records.current("stores", "city"), "store_id")
        .groupBy("city", "month")
        .agg(or_zero(money_sum("revenue")).alias("revenue"))
        .select(
            "city",
            year_month("month").alias("year_month"),
            "revenue",
            F.max("revenue").over(prior_year_window).alias("prior_year_revenue"),
        )
        .withColumn(
            "growth", safe_divide(col("revenue") - prior_revenue, prior_revenue)
        )
    )


def staff_drilldown(
    records: Records, max_depth: int = 4, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Aggregate sales by quarter, adding store, role and employee at successive `depth` levels.

    Each order belongs to one group per level, so coarser totals roll up from the finest grain.
    """
    levels = ("year_quarter", "store_id", "role", "employee_id")
    measures = [
        F.sum("line_count").alias("line_count"),
        F.sum("order_count").alias("order_count"),
        or_zero(money_sum("revenue")).alias("revenue"),
    ]
    quarter = year_quarter(calendar.day_of("ordered_at")).alias("year_quarter")
    sales_df = (
        order_sales(records, "store_id", "employee_id", "ordered_at")
        .withColumn("order_count", lit(1))
        .groupBy(
            quarter,
            col("store_id").alias("store"),
            col("employee_id").alias("employee"),
        )
        .agg(*measures)
    )
    stores_df = records.ids("stores").withColumn("store", col("store_id"))
    employees_df = records.current("employees", "role").withColumn(
        "employee", col("employee_id")
    )
    enriched_df = lookup_join(
        lookup_join(sales_df, stores_df, "store"), employees_df, "employee"
    )
    base_grain_df = materialize(
        enriched_df.select(*levels, "line_count", "order_count", "revenue")
    )
    rollup_df = union_by_name(
        group_by_first(base_grain_df, depth)
        .agg(*measures)
        .withColumn("depth", lit(depth))
        for depth in range(max_depth, 0, -1)
    )
    return rollup_df.select("depth", *rollup_df.columns[:-1])


def _daily_sales(records: Records, calendar: Calendar) -> DataFrame:
    return (
        order_sales(records, "ordered_at")
        .where(calendar.covers("ordered_at"))
        .groupBy(utc_date("ordered_at").alias("calendar_date"))
        .agg(money_sum("revenue").alias("revenue"), count("*").alias("order_count"))
    )
