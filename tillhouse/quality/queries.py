"""Data quality monitors. Each runs checks against a feed directory and returns the results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from tillhouse.functions.arithmetic import MONEY_TOTAL, or_zero
from tillhouse.functions.clock import to_date_key, instant, utc_date
from tillhouse.model import sales
from tillhouse.model.warehouse import Warehouse
from tillhouse.operators.reshape import unpivot
from tillhouse.operators.union import union_by_name, union_with_source
from tillhouse.quality import declared, row_checks, sequence_checks, table_checks
from tillhouse.quality.fields import EXPECTED_FIELDS, filled_fields
from tillhouse.quality.row_checks import is_outside, is_unlisted
from tillhouse.quality.suite import build_suite_report, run_suite
from tillhouse.runtime.concurrency import map_concurrently
from tillhouse.runtime.scratch import materialize_with_metrics
from tillhouse.sources.entities import MOVEMENT_TYPES, ORDER_STATUSES
from tillhouse.sources.feed import Feed

AS_OF = datetime(2025, 12, 1, 6, tzinfo=UTC)
END_OF_OPEN_RANGE = datetime(2099, 1, 1, tzinfo=UTC)
FORBIDDEN_DISCOUNT_CODES = ("TEST", "STAFFONLY")
EXPECTED_ORDER_FIELDS = """
    id customerId storeId employeeId status discountCode discountAmount totalAmount orderedAt
    pendingAt paidAt shippedAt deliveredAt cancelledAt createdAt updatedAt
""".split()


def dq_staging_suite(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the failure count for each declared staging check."""
    report = run_suite(
        declared.STAGING_CHECKS, declared.staged_tables(Feed(spark, feed_dir))
    )
    return report.results.withColumnsRenamed(
        {"table_name": "entity", "column_name": "field_name"}
    )


def dq_unfilled_fields(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report whether each expected field is populated in any current record.

    An unpopulated field was likely renamed. Results are written to the `monitors/unfilled_fields` table.
    """
    feed = Feed(spark, feed_dir)
    populated_by_entity = map_concurrently(
        spark,
        EXPECTED_FIELDS,
        lambda e: filled_fields(feed.deliveries(e), EXPECTED_FIELDS[e]),
    )
    failures = {
        (entity, name, "at_least_one"): int(not has_value)
        for entity, fields in populated_by_entity.items()
        for name, has_value in fields.items()
    }
    results = _store_monitor_results(
        Warehouse(spark, warehouse_dir), "unfilled_fields", failures
    )
    return results.selectExpr(
        "table_name AS entity", "column_name AS field_name", "failures = 0 AS has_value"
    )


def dq_accepted_range(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return order lines with an out-of-range discount, quantity or total, one row per violation."""
    out_of_range = {
        "discount_pct": is_outside("discount_pct", 0, 100),
        "quantity": is_outside("quantity", 0, 1000, inclusive=False),
        "line_total": is_outside("line_total", 0, expr("quantity * unit_price")),
    }
    items = Feed(spark, feed_dir).current("order_items", *out_of_range, "unit_price")
    rules = {
        name: (condition, col(name).cast("decimal(16,4)"))
        for name, condition in out_of_range.items()
    }
    return row_checks.find_rule_violations(items, ["order_item_id"], rules)


def dq_value_lists(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count rows per unknown order status, unknown movement type and forbidden discount code."""
    feed = Feed(spark, feed_dir)
    status = col("status")
    discount_code = col("discount_code")
    movement_type = col("movement_type")
    order_rules = {
        "order_status": (is_unlisted(status, ORDER_STATUSES), status),
        "discount_code": (discount_code.isin(*FORBIDDEN_DISCOUNT_CODES), discount_code),
    }
    movement_rules = {
        "movement_type": (is_unlisted(movement_type, MOVEMENT_TYPES), movement_type)
    }
    orders = feed.current("orders", "status", "discount_code")
    movements = feed.current("inventory_movements", "movement_type")
    violations = union_by_name(
        row_checks.find_rule_violations(df, [], rules)
        for df, rules in ((orders, order_rules), (movements, movement_rules))
    )
    return (
        violations.groupBy(*violations.columns)
        .count()
        .toDF("check_name", "bad_value", "row_count")
    )


def dq_expression_is_true(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return order lines whose total differs from the one computed from quantity, price and discount."""
    items = Feed(spark, feed_dir).current(
        "order_items", "quantity", "unit_price", "discount_pct", "line_total"
    )
    expected_expr = (
        "CAST(quantity * unit_price * (100 - discount_pct) * 0.01 AS decimal(28,2))"
    )
    totals = items.selectExpr(
        "order_item_id", "line_total", f"{expected_expr} AS expected_total"
    )
    return row_checks.expression_is_true(totals, "line_total = expected_total")


def dq_not_empty_string(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return customer contact fields that are empty or only spaces, using payload field names."""
    customers = Feed(spark, feed_dir).current(
        "customers", "first_name", "last_name", "email", "phone", "address", "city"
    )
    renamed_df = customers.withColumnsRenamed(
        {"first_name": "firstName", "last_name": "lastName"}
    )
    violations = row_checks.not_empty_string(
        unpivot(renamed_df, keep=["customer_id"]), "value"
    )
    return violations.selectExpr(
        "customer_id", "field_name", "value = '' AS empty_untrimmed"
    )


def dq_sequential_values(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find missing or duplicate lines in the point-of-sale exports, and gaps in each store's order dates."""
    feed = Feed(spark, feed_dir)
    lines = feed.table("payment_csv_lines").selectExpr(
        "file_name AS group_key", "bigint(line_no)"
    )
    line_violations = sequence_checks.sequential_values(
        lines, "line_no", group_by=["group_key"]
    )
    orders = feed.current("orders", "store_id", "ordered_at")
    order_dates = (
        orders.select("store_id", utc_date("ordered_at"))
        .distinct()
        .toDF("group_key", "day")
    )
    date_gaps = sequence_checks.sequential_values(
        order_dates, "day", unit="day", group_by=["group_key"]
    )
    date_key_cols = {
        name: to_date_key(name) for name in ("previous_value", "this_value")
    }
    violations = {
        "file_lines": line_violations,
        "trading_days": date_gaps.withColumns(date_key_cols),
    }
    return union_with_source(violations, "check_name")


def dq_mutually_exclusive_ranges(
    spark: SparkSession,
    feed_dir: str,
    gaps: str = "not_allowed",
    zero_length_allowed: bool = False,
) -> DataFrame:
    """Return product versions whose effective range is invalid or misaligned with the next version's."""
    versions = Feed(spark, feed_dir).versions("products", "effective_from")
    ranges = versions.select(
        "product_id",
        col("valid_from").alias("version_from"),
        col("effective_from").alias("lower_bound"),
        coalesce("valid_to", instant(END_OF_OPEN_RANGE)).alias("upper_bound"),
    )
    return sequence_checks.mutually_exclusive_ranges(
        ranges, "lower_bound", "upper_bound", ["product_id"], gaps, zero_length_allowed
    )


def dq_columns_match_set(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Detect schema drift in order payloads: unexpected fields and expected fields that never appear."""
    orders = Feed(spark, feed_dir).deliveries("orders")
    return table_checks.payload_fields_match_set(orders, EXPECTED_ORDER_FIELDS)


def dq_relationships(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return order lines, orders and incoming payments with orphaned foreign keys."""
    feed = Feed(spark, feed_dir)
    incoming_payments = feed.current("payments", "order_id", "amount_paid").where(
        "amount_paid > 0"
    )
    item_checks = {
        "item_order": ("order_id", feed.ids("orders")),
        "item_product": ("product_id", feed.ids("products")),
    }
    order_checks = {"order_customer": ("customer_id", feed.ids("customers"))}
    payment_checks = {"payment_live_order": ("order_id", sales.active_orders(feed))}
    check_specs = [
        (
            feed.current("order_items", "order_id", "product_id"),
            "order_item_id",
            item_checks,
        ),
        (feed.current("orders", "customer_id"), "order_id", order_checks),
        (incoming_payments, "payment_id", payment_checks),
    ]
    return union_by_name(table_checks.find_orphan_keys(*spec) for spec in check_specs)


def dq_equality(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return products whose current record and open SCD2 version differ in category or rounded price."""
    feed = Feed(spark, feed_dir)
    compare_cols = ("category", "cost_price", "selling_price")
    return table_checks.equality(
        feed.current("products", *compare_cols),
        sales.current_versions(feed, "products", *compare_cols),
        compare=["product_id", *compare_cols],
        precision=1,
    )


def dq_cardinality_equality(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return customers whose paid order count differs from their incoming payment count."""
    feed = Feed(spark, feed_dir)
    paid_orders = feed.current("orders", "customer_id", "paid_at").where(
        "paid_at IS NOT NULL"
    )
    incoming_payments = feed.current("payments", "customer_id", "amount_paid").where(
        "amount_paid > 0"
    )
    return table_checks.cardinality_equality(
        paid_orders,
        "customer_id",
        incoming_payments,
        "customer_id",
        sides=("orders", "payments"),
    )


def dq_rowcount_compare(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare daily row counts of paid orders and received payments.

    Failure counts for both checks are written to the `monitors/rowcount_compare` table.
    """
    feed = Feed(spark, feed_dir)
    orders, payments = (
        feed.current(entity, "paid_at")
        .select(utc_date("paid_at").alias("paid_date"))
        .dropna()
        for entity in ("orders", "payments")
    )
    metric_exprs = {
        "equal_rowcount": or_zero(expr(table_checks.EQUAL_ROWCOUNT_FAILURES)),
        "fewer_rows_than": or_zero(expr(table_checks.FEWER_ROWS_FAILURES)),
    }
    comparison_df = table_checks.compare_row_counts(orders, payments, ["paid_date"])
    daily_counts, metrics = materialize_with_metrics(comparison_df, metric_exprs)
    failures = {("orders", "paid_at", check): metrics[check] for check in metric_exprs}
    _store_monitor_results(
        Warehouse(spark, warehouse_dir), "rowcount_compare", failures
    )
    return daily_counts


def dq_assert_equal(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return orders whose total differs from the sum of their line totals minus the discount."""
    feed = Feed(spark, feed_dir)
    items = feed.current("order_items", "order_id", "line_total")
    line_sums = items.groupBy("order_id").agg(F.sum("line_total").alias("line_sum"))
    orders = feed.current("orders", "total_amount", "discount_amount")
    totals = orders.join(line_sums, "order_id").select(
        "order_id",
        col("total_amount").alias("actual"),
        (col("line_sum") - or_zero("discount_amount"))
        .cast(MONEY_TOTAL)
        .alias("expected"),
    )
    return row_checks.assert_equal(totals, "actual", "expected")


def dq_sales_revenue_positive(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return sales lines with zero or negative revenue."""
    lines = sales.sales_lines(Feed(spark, feed_dir))
    return lines.where(declared.NON_POSITIVE_REVENUE).select("order_item_id", "revenue")


def dq_lifecycle_sequential(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return orders whose milestone timestamps are out of sequence."""
    milestones = ("ordered_at", "paid_at", "shipped_at", "delivered_at")
    conditions = declared.OUT_OF_ORDER_MILESTONES
    flags = [
        f"({condition}) IS TRUE AS {name}" for name, condition in conditions.items()
    ]
    orders = Feed(spark, feed_dir).current("orders", *milestones)
    return orders.selectExpr("order_id", *flags).where(" OR ".join(conditions))


def dq_paid_without_timestamp(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return orders with status `paid` but a null `paid_at`."""
    output_cols = ("store_id", "ordered_at", "total_amount")
    orders = Feed(spark, feed_dir).current("orders", *output_cols, "status", "paid_at")
    violations = row_checks.not_null(orders.where("status = 'paid'"), "paid_at")
    return violations.select("order_id", *output_cols)


def _store_monitor_results(
    warehouse: Warehouse, monitor: str, failures: dict[tuple[str, str, str], int]
) -> DataFrame:
    """Persist and return failure counts per table, column and check. Any failure counts as an error."""
    rows = [(*check, count, count > 0, count > 0) for check, count in failures.items()]
    results = build_suite_report(warehouse.spark, rows).results
    warehouse.table(f"monitors/{monitor}").replace(results.coalesce(1))
    return results
