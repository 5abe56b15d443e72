"""Export queries that reshape, combine and enrich the tables in a feed directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tillhouse.functions.arithmetic import (
    MONEY_TOTAL,
    money_sum,
    or_zero,
    safe_add,
    safe_divide,
    safe_subtract,
)
from tillhouse.functions.clock import utc_date, year_month
from tillhouse.functions.geo import UNITS_PER_MILE
from tillhouse.functions.keys import NULL_MARKER, surrogate_key
from tillhouse.functions.urls import url_host, url_parameter, url_path
from tillhouse.model.warehouse import Warehouse
from tillhouse.operators import dedupe, reshape, star, union
from tillhouse.operators.histogram import histogram
from tillhouse.operators.joins import with_group_totals
from tillhouse.operators.nearest import nearest_site
from tillhouse.operators.spine import count_per_period
from tillhouse.sources.entities import ORDER_STATUSES
from tillhouse.sources.feed import Feed

# Matched case-insensitively; columns missing from the table are ignored.
PII_COLUMNS = ("FIRST_NAME", "Last_Name", "EMAIL", "phone", "Address", "fax")
SPINE_START = datetime(2023, 1, 1, tzinfo=UTC)
SPINE_END = datetime(2026, 1, 1, tzinfo=UTC)


def union_relations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Union orders, payments and stock movements with non-zero amounts into one activity table."""
    feed = Feed(spark, feed_dir)
    orders = feed.current(
        "orders", "customer_id", "store_id", "status", "total_amount", "paid_at"
    )
    payments = feed.current(
        "payments",
        "order_id",
        "customer_id",
        "payment_status",
        "amount_paid",
        "paid_at",
    )
    movements = feed.current(
        "inventory_movements", "store_id", "product_id", "quantity", "notes"
    )
    relations = {
        "orders": orders.withColumnsRenamed(
            {"order_id": "record_id", "total_amount": "amount"}
        ),
        "payments": payments.withColumnsRenamed(
            {
                "payment_id": "record_id",
                "payment_status": "status",
                "amount_paid": "amount",
            }
        ),
        "inventory_movements": movements.withColumnsRenamed(
            {"movement_id": "record_id", "quantity": "amount"}
        ),
    }
    return union.union_relations(
        relations,
        exclude=["NOTES"],
        column_override={"paid_at": "date"},
        where="amount <> 0",
    )


def star_blank_to_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return customers with PII dropped, versioned column names and blank strings set to null."""
    contact_cols = ("first_name", "last_name", "email", "phone", "address")
    profile_cols = ("segment", "tier", "city", "state", "registered_at")
    customers = Feed(spark, feed_dir).current("customers", *contact_cols, *profile_cols)
    return star.blank_to_null(
        star.star(customers, PII_COLUMNS, prefix="c_", suffix="_v1")
    )


def star_aggregate(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count stock movements and sum their quantities, grouped by all dimension columns."""
    dimensions = ("store_id", "product_id", "movement_type", "reference_type")
    movements = Feed(spark, feed_dir).current(
        "inventory_movements", *dimensions, "quantity"
    )
    return star.group_by_all_except(movements, ["movement_id", "quantity"]).agg(
        count("*").alias("movements"), F.sum("quantity").alias("total_quantity")
    )


def pivot_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return order counts and total amounts per store, pivoted by status."""
    orders = Feed(spark, feed_dir).current(
        "orders", "store_id", "status", "total_amount"
    )
    counts = reshape.pivot_cells("status", ORDER_STATUSES, prefix="n_")
    amounts = reshape.pivot_cells(
        "status",
        ORDER_STATUSES,
        money_sum,
        then=or_zero("total_amount"),
        suffix="_amount",
    )
    return orders.groupBy("store_id").agg(*counts, *amounts)


def pivot_discovered_values(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish units ordered per brand, pivoted by category, and return the table unpivoted."""
    feed = Feed(spark, feed_dir)
    items = feed.current("order_items", "product_id", "quantity")
    product_units = items.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    enriched = product_units.join(
        feed.current("products", "brand", "category"), "product_id"
    )
    pivoted = reshape.dynamic_pivot(
        enriched, ["brand"], "category", "units", suffix="_units"
    )
    published = Warehouse(spark, warehouse_dir).publish("brand_category_units", pivoted)
    return reshape.unpivot(
        published, ["brand"], (), "column_name", "units", cast_to="bigint"
    )


def unpivot_long(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Unpivot product attributes into name/value rows, preserving nulls."""
    products = Feed(spark, feed_dir).current(
        "products",
        "sku",
        "brand",
        "category",
        "selling_price",
        "is_deleted_as_sent",
        "supplier",
    )
    return reshape.unpivot(
        products.withColumnRenamed("is_deleted_as_sent", "is_deleted"),
        keep=["product_id", "sku"],
        remove=["supplier"],
        value_column="field_value",
    )


def deduplicate(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the latest order for each customer."""
    detail_cols = ("store_id", "status", "discount_code", "total_amount", "ordered_at")
    orders = Feed(spark, feed_dir).current("orders", "customer_id", *detail_cols)
    latest = dedupe.deduplicate(
        orders, ["customer_id"], [desc("ordered_at"), desc("order_id")]
    )
    return latest.select("customer_id", "order_id", *detail_cols)


def surrogate_keys(
    spark: SparkSession, feed_dir: str, null_marker: str = NULL_MARKER
) -> DataFrame:
    """Hash each order's customer, employee, discount code and date to surrogate and legacy keys."""
    string_cols = ("customer_id", "employee_id", "discount_code")
    key_cols = (*string_cols, utc_date("ordered_at"))
    orders = Feed(spark, feed_dir).current("orders", *string_cols, "ordered_at")
    return orders.select(
        "order_id",
        surrogate_key(*key_cols, null_marker=null_marker).alias("surrogate_key"),
        surrogate_key(*key_cols, null_marker="").alias("legacy_key"),
    )


def date_spine_gap_fill(
    spark: SparkSession,
    feed_dir: str,
    start: datetime = SPINE_START,
    end: datetime = SPINE_END,
) -> DataFrame:
    """Count orders per hour, day and month, filling empty periods with zero."""
    orders = Feed(spark, feed_dir).current("orders", "ordered_at")
    grains = ["hour", "day", "month"]
    return count_per_period(orders, "ordered_at", grains, start, end, "order_count")


def width_bucket_histogram(
    spark: SparkSession,
    feed_dir: str,
    low: int = 10,
    high: int = 1010,
    buckets: int = 20,
) -> DataFrame:
    """Build an equal-width histogram of order line totals."""
    items = Feed(spark, feed_dir).current("order_items", "line_total")
    return histogram(items, "line_total", low, high, buckets).selectExpr(
        "bucket_no",
        "CAST(lower_edge AS decimal(12,2))",
        "CAST(upper_edge AS decimal(12,2))",
        "row_count AS line_count",
        "total_value",
    )


def safe_arithmetic(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute gross amount, balance and paid share per order, handling nulls and zero divisors."""
    feed = Feed(spark, feed_dir)
    payments = feed.current("payments", "order_id", "amount_paid")
    payment_totals = payments.groupBy("order_id").agg(
        money_sum("amount_paid").alias("paid_amount")
    )
    orders = feed.current("orders", "total_amount", "discount_amount")
    return orders.join(payment_totals, "order_id", "left").select(
        "order_id",
        "paid_amount",
        safe_add("total_amount", "discount_amount").alias("gross_amount"),
        safe_subtract("total_amount", "paid_amount").cast(MONEY_TOTAL).alias("balance"),
        safe_divide("paid_amount", "total_amount").alias("paid_share"),
    )


def haversine_nearest_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each customer's nearest store and its distance in miles and kilometres."""
    feed = Feed(spark, feed_dir)
    customers, stores = (
        feed.current(entity, "lat", "lon") for entity in ("customers", "stores")
    )
    distance_km = col("distance_mi") * UNITS_PER_MILE["km"]
    return nearest_site(customers, stores, "store_id").select(
        "customer_id", "store_id", "distance_mi", distance_km.alias("distance_km")
    )


def url_breakdown(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Parse each page URL into host, path and campaign parameters, and count pages per host."""
    pages = Feed(spark, feed_dir).table("pages")
    parsed_urls = pages.select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        url_parameter("url", "utm_source").alias("utm_source"),
        url_parameter("url", "ref").alias("ref"),
    )
    return with_group_totals(parsed_urls, ["host"], host_pages=count("*"))
