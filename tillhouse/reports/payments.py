"""Payment reports on method usage, refunds and anomalies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillhouse.functions.arithmetic import MONEY_TOTAL, money_sum, or_zero, safe_divide
from tillhouse.functions.clock import year_month
from tillhouse.model.calendar import CALENDAR, Calendar
from tillhouse.model.sales import (
    active_orders,
    current_versions,
    order_stores,
    valid_payments,
)
from tillhouse.operators.joins import lookup_join, with_group_totals
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.feed import Records

_REFUND_COUNT = "count_if(amount_paid < 0)"
_REFUNDED = "sum(if(amount_paid < 0, -amount_paid, 0))"
_COLLECTED = "sum(if(amount_paid > 0, amount_paid, 0))"


def method_usage(records: Records) -> DataFrame:
    """Return the payment count, net amount and refund count per payment method name."""
    payments = valid_payments(records, "payment_method_id", "amount_paid")
    methods = records.current("payment_methods", "method_name")
    return (
        lookup_join(payments, methods, "payment_method_id", "inner")
        .groupBy("method_name")
        .agg(
            count("*").alias("payment_count"),
            money_sum("amount_paid").alias("total_amount"),
            expr(_REFUND_COUNT).alias("refund_count"),
        )
    )


def anomaly_summary(records: Records) -> DataFrame:
    """Return the count, total amount and share of all payments for each anomaly type."""
    flag_totals = (
        records.current("payments", "amount_paid", "payment_flag")
        .groupBy(col("payment_flag").alias("anomaly_type"))
        .agg(
            count("*").alias("payment_count"),
            money_sum("amount_paid").alias("total_amount"),
        )
    )
    # There are only three flag values, so the collected list has at most three entries.
    summary = flag_totals.selectExpr(
        "collect_list(struct(*)) AS flags", "sum(payment_count) AS total"
    )
    return (
        summary.selectExpr("inline(flags)", "total")
        .where("anomaly_type <> 'valid'")
        .select(
            *flag_totals.columns,
            safe_divide("payment_count", "total").alias("anomaly_rate")
        )
    )


def monthly_mix(records: Records, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return each method's share of monthly payments and the combined share of digital methods."""
    usage = materialize(
        valid_payments(records, "payment_method_id", "amount_paid", "paid_at")
        .where(calendar.covers("paid_at"))
        .groupBy(
            year_month(calendar.day_of("paid_at")).alias("year_month"),
            "payment_method_id",
        )
        .agg(
            count("*").alias("payment_count"),
            money_sum("amount_paid").alias("total_amount"),
        )
        .join(records.current("payment_methods", "is_digital"), "payment_method_id")
    )
    usage_with_totals = with_group_totals(
        usage,
        ["year_month"],
        in_month=F.sum("payment_count"),
        digital=expr("sum(if(is_digital, payment_count, 0))"),
    )
    return usage_with_totals.select(
        "year_month",
        "payment_method_id",
        "is_digital",
        "payment_count",
        or_zero("total_amount").alias("total_amount"),
        safe_divide("payment_count", "in_month").alias("count_share"),
        safe_divide("digital", "in_month").alias("month_digital_share"),
    )


def refunds_by_segment(records: Records) -> DataFrame:
    """Return refund rates by current customer segment. Unknown customers have a null segment."""
    payments = valid_payments(records, "customer_id", "amount_paid")
    return (
        lookup_join(
            payments, current_versions(records, "customers", "segment"), "customer_id"
        )
        .groupBy("segment")
        .agg(
            count("*").alias("payment_count"),
            expr(_REFUND_COUNT).alias("refund_count"),
            expr(_REFUNDED).alias("refunded_amount"),
        )
        .withColumn("refund_rate", safe_divide("refund_count", "payment_count"))
    )


def net_by_store(records: Records, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return the collected, refunded and net amounts per store and month.

    Payments with an unknown store or month are grouped under null.
    """
    payments = valid_payments(records, "order_id", "amount_paid", "paid_at")
    return (
        lookup_join(payments, order_stores(records), "order_id")
        .groupBy("store_id", year_month(calendar.day_of("paid_at")).alias("year_month"))
        .agg(expr(_COLLECTED).alias("revenue"), expr(_REFUNDED).alias("refunds"))
        .withColumn("net_amount", expr("revenue - refunds").cast(MONEY_TOTAL))
    )


def refunds_without_payment(records: Records) -> DataFrame:
    """Return refunds on orders with no positive payment, and whether each is already flagged."""
    # Both sides of the join read the payments, so materialize them to avoid parsing twice.
    payments = materialize(
        records.current(
            "payments", "order_id", "amount_paid", "payment_status", "payment_flag"
        )
    )
    paid_orders = payments.where("amount_paid > 0").select("order_id").distinct()
    unmatched_refunds = lookup_join(
        payments.where("amount_paid < 0"), paid_orders, "order_id", "left_anti"
    )
    return unmatched_refunds.selectExpr(
        "payment_id",
        "order_id",
        "amount_paid",
        "payment_status",
        "payment_flag <> 'valid' AS already_flagged",
    )


def abandoned_checkouts(records: Records) -> DataFrame:
    """Return per-store totals for active orders with a zero payment and no positive payment.

    A zero payment usually indicates an abandoned checkout, so the order value may be recoverable.
    """
    unpaid_orders = (
        records.current("payments", "order_id", "amount_paid")
        .groupBy("order_id")
        .agg(
            expr("count_if(amount_paid = 0) AS attempts"),
            F.max("amount_paid").alias("highest"),
        )
        .where("highest = 0")
    )
    return (
        unpaid_orders.join(
            active_orders(records, "store_id", "total_amount"), "order_id"
        )
        .groupBy("store_id")
        .agg(
            count("*").alias("order_count"),
            F.sum("attempts").alias("zero_payments"),
            or_zero(money_sum("total_amount")).alias("recoverable_amount"),
        )
    )
