"""Data quality checks applied on every warehouse run."""

from pyspark.sql import DataFrame

from tillhouse.quality.suite import (
    Check,
    accepted_values,
    business_rule,
    not_null,
    relationships,
    unique,
    unique_long_key,
)
from tillhouse.sources.entities import ENTITIES, ORDER_STATUSES, PAYMENT_FLAGS, SEGMENTS
from tillhouse.sources.feed import Records

# Predicates that match business rule violations.
NON_POSITIVE_REVENUE = "revenue <= 0"
NEGATIVE_STOCK = "end_of_day_stock < 0"
OUT_OF_ORDER_MILESTONES = {
    "paid_early": "paid_at < ordered_at",
    "shipped_early": "shipped_at < paid_at",
    "delivered_early": "delivered_at < shipped_at",
}


def _key(table: str, column: str) -> list[Check]:
    return [not_null(table, column), unique(table, column)]


def _required_foreign_key_checks(
    table: str, column: str, ref_table: str, ref_column: str | None = None
) -> list[Check]:
    return [
        not_null(table, column),
        relationships(table, column, ref_table, ref_column),
    ]


# Staging checks use source field names because failures have to be fixed in the source system.
_STAGED_COLUMN_NAMES = {"id": "source_id", "sellingPrice": "selling_price"}

STAGING_CHECKS = (
    *(check for entity in ENTITIES for check in _key(entity, "id")),
    not_null("customers", "email"),
    not_null("customers", "segment"),
    accepted_values("customers", "segment", SEGMENTS),
    not_null("products", "sellingPrice"),
    accepted_values("orders", "status", ORDER_STATUSES),
    not_null("payments", "payment_flag"),
    accepted_values("payments", "payment_flag", PAYMENT_FLAGS),
)

MART_CHECKS = (
    *_key("dim_date", "date_key"),
    *_key("dim_date", "calendar_date"),
    *_key("dim_customer", "customer_sk"),
    not_null("dim_customer", "customer_id"),
    *_key("dim_product", "product_sk"),
    not_null("dim_product", "product_id"),
    *_key("dim_store", "store_sk"),
    *_key("dim_store", "store_id"),
    *_key("dim_employee", "employee_sk"),
    *_key("dim_payment_method", "payment_method_sk"),
    not_null("fct_sales", "sales_sk"),
    unique_long_key("fct_sales", "sales_sk"),
    *_required_foreign_key_checks("fct_sales", "customer_sk", "dim_customer"),
    *_required_foreign_key_checks("fct_sales", "product_sk", "dim_product"),
    *_required_foreign_key_checks("fct_sales", "store_sk", "dim_store"),
    *_required_foreign_key_checks(
        "fct_sales", "order_date_key", "dim_date", "date_key"
    ),
    not_null("fct_sales", "revenue"),
    business_rule("fct_sales", "revenue", NON_POSITIVE_REVENUE),
    *_key("fct_payments", "payment_sk"),
    relationships("fct_payments", "payment_method_sk", "dim_payment_method"),
    *_key("flagged_payments", "payment_id"),
    not_null("fct_inventory_daily", "inventory_daily_sk"),
    unique_long_key("fct_inventory_daily", "inventory_daily_sk"),
    relationships("fct_inventory_daily", "product_sk", "dim_product"),
    relationships("fct_inventory_daily", "store_sk", "dim_store"),
    business_rule("fct_inventory_daily", "end_of_day_stock", NEGATIVE_STOCK),
    *_key("fct_order_lifecycle", "lifecycle_sk"),
    *_key("fct_order_lifecycle", "order_id"),
    relationships("fct_order_lifecycle", "customer_sk", "dim_customer"),
    business_rule(
        "fct_order_lifecycle", "order_id", " OR ".join(OUT_OF_ORDER_MILESTONES.values())
    ),
)


def staged_tables(records: Records) -> dict[str, DataFrame]:
    """Return each entity's current records with only `pk` and the fields used by `STAGING_CHECKS`."""
    tables = {}
    for entity in ENTITIES:
        fields = sorted(
            {check.column for check in STAGING_CHECKS if check.table == entity}
        )
        staged_df = records.current(
            entity, *(_STAGED_COLUMN_NAMES.get(field, field) for field in fields)
        )
        tables[entity] = staged_df.toDF("pk", *fields)
    return tables
