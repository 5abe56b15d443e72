"""Entry points that run each report directly against a feed directory."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import (
    customers,
    operations,
    payments,
    products,
    propensity,
    revenue,
)
from tillhouse.runtime.inline import inline_table
from tillhouse.sources.feed import Feed

REPORT_DATE = date(2025, 12, 1)
COVER_WINDOW = (date(2025, 11, 1), date(2025, 11, 30))
SCORING_CUTOFF = datetime(2025, 6, 1, tzinfo=UTC)


def revenue_by_store_30d(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return revenue and order count per store for the last 30 days."""
    return revenue.recent_by_store(Feed(spark, feed_dir), as_of)


def revenue_by_store_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rank categories by revenue within each store."""
    return revenue.by_store_and_category(Feed(spark, feed_dir))


def pareto_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rank products by revenue, with cumulative revenue share and a flag for the top 20%."""
    return revenue.product_pareto(Feed(spark, feed_dir))


def revenue_by_calendar_day(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return sales for every day in the date dimension, with weekend and holiday flags."""
    return revenue.by_calendar_day(Feed(spark, feed_dir))


def revenue_calendar_patterns(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Aggregate revenue by day of week and by day of month."""
    return revenue.calendar_patterns(Feed(spark, feed_dir))


def revenue_yoy(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return monthly revenue and year-over-year growth per city."""
    return revenue.year_over_year(Feed(spark, feed_dir))


def segment_breakdown(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return customer count, revenue and average order line value per segment."""
    return customers.segment_totals(Feed(spark, feed_dir))


def segment_purchase_behaviour(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return quarterly purchase frequency and spend per segment."""
    return customers.purchase_behaviour(Feed(spark, feed_dir))


def segment_migration_uplift(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare revenue in the 90 days before and after each customer segment change."""
    return customers.migration_uplift(Feed(spark, feed_dir))


def approx_active_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return approximate distinct buyer counts per year, by store and chain-wide."""
    return customers.active_customers(Feed(spark, feed_dir))


def discount_margin_by_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return discounts and post-discount margin per category."""
    return products.discounts_and_margins(Feed(spark, feed_dir))


def discount_response_fit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate the effect of discounts on order line units and profit, per category."""
    return products.discount_response(Feed(spark, feed_dir))


def top_sellers_volume_vs_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare each category's top ten products by units with its top ten by revenue."""
    return products.top_sellers(Feed(spark, feed_dir))


def discontinued_last_price(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each discontinued product's last active price and the change that led to it."""
    return products.discontinued_prices(Feed(spark, feed_dir))


def asof_price_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare each sold order line's price with the list price as of the order time."""
    return products.price_audit(Feed(spark, feed_dir))


def payment_method_usage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return payment counts, amounts and refunds per payment method."""
    return payments.method_usage(Feed(spark, feed_dir))


def payment_anomaly_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the count, amount and rate for each payment anomaly type."""
    return payments.anomaly_summary(Feed(spark, feed_dir))


def payment_mix_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the monthly share of each payment method and of digital payments."""
    return payments.monthly_mix(Feed(spark, feed_dir))


def refund_rate_by_segment(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return refund rates per customer segment."""
    return payments.refunds_by_segment(Feed(spark, feed_dir))


def net_revenue_by_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return collected and refunded amounts per store and month."""
    return payments.net_by_store(Feed(spark, feed_dir))


def unlinked_refunds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return negative payments on orders that have no positive payment."""
    return payments.refunds_without_payment(Feed(spark, feed_dir))


def abandoned_checkouts_by_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report orders abandoned after a zero-amount payment and their recoverable revenue."""
    return payments.abandoned_checkouts(Feed(spark, feed_dir))


def stockout_periods(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return stockout periods per store and product."""
    return operations.stockouts(Feed(spark, feed_dir))


def staff_sales_drilldown(
    spark: SparkSession, feed_dir: str, max_depth: int = 4
) -> DataFrame:
    """Aggregate sales at each drill-down level: quarter, store, role and employee."""
    return revenue.staff_drilldown(Feed(spark, feed_dir), max_depth)


def top_product_stock_cover(
    spark: SparkSession, feed_dir: str, window: tuple[date, date] = COVER_WINDOW
) -> DataFrame:
    """Return days of stock cover for the top products per store, to guide replenishment."""
    return operations.top_product_cover(Feed(spark, feed_dir), *window)


def month_end_stock_by_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return closing and average stock per store and month."""
    return operations.month_end_stock(Feed(spark, feed_dir))


def approx_delivery_percentiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the approximate median and tail percentiles of order-to-delivery hours per store."""
    return operations.delivery_percentiles(Feed(spark, feed_dir))


def vip_upgrade_propensity(
    spark: SparkSession, feed_dir: str, cutoff: datetime = SCORING_CUTOFF
) -> DataFrame:
    """Score each retail customer's probability of a VIP upgrade, for loyalty targeting."""
    return propensity.vip_propensity(Feed(spark, feed_dir), cutoff).scores


def vip_upgrade_backtest(
    spark: SparkSession, feed_dir: str, cutoff: datetime = SCORING_CUTOFF
) -> DataFrame:
    """Backtest the VIP propensity scores against actual upgrades after the cutoff."""
    result = propensity.vip_propensity(Feed(spark, feed_dir), cutoff)
    schema = "customers bigint, upgrades bigint, area_under_roc double"
    return inline_table(
        spark, [(result.customers, result.upgrades, result.area_under_roc)], schema
    )
