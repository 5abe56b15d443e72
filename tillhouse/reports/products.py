"""Product reports on sales, pricing, discounts and margins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    least,
    max_by,
    regr_intercept,
    regr_slope,
    when,
)

from tillhouse.functions.arithmetic import money_sum, or_zero, safe_divide
from tillhouse.model.sales import GROSS_PROFIT, product_sales, sales_lines
from tillhouse.operators.joins import Timeline, lookup_join
from tillhouse.operators.ordered import with_rank
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.feed import Records

HEAVY_DISCOUNT_PCT = 20


def discounts_and_margins(records: Records) -> DataFrame:
    """Return discount metrics and gross margin per category.

    The margin only includes lines with a non-null profit, so missing costs do not dilute it.
    """
    costed_revenue = expr("sum(revenue) FILTER (WHERE profit IS NOT NULL)")
    discount_pct_sum = F.sum("discount_pct")
    line_count = count("*")
    return (
        _lines_with_profit(records)
        .groupBy("category")
        .agg(
            line_count.alias("line_count"),
            expr("count_if(discount_pct > 0) AS discounted_lines"),
            safe_divide(discount_pct_sum, line_count).alias("avg_discount_pct"),
            (discount_pct_sum > line_count * HEAVY_DISCOUNT_PCT).alias(
                "heavy_discount"
            ),
            money_sum("revenue").alias("revenue"),
            F.sum("profit").alias("gross_profit"),
            safe_divide(F.sum("profit"), costed_revenue).alias("margin_share"),
        )
    )


def discount_response(records: Records) -> DataFrame:
    """Fit least-squares regressions of sales line quantity and profit on discount, per category."""
    discounts_vary = F.min("discount_pct") < F.max("discount_pct")
    coefficients = [
        when(discounts_vary, regr_func(response, "discount_pct")).alias(
            f"{metric}_{coefficient}"
        )
        for metric, response in (("units", "quantity"), ("profit", "profit"))
        for coefficient, regr_func in (
            ("slope", regr_slope),
            ("intercept", regr_intercept),
        )
    ]
    return (
        _lines_with_profit(records)
        .where("profit IS NOT NULL AND discount_pct BETWEEN 0 AND 100")
        .groupBy("category")
        .agg(count("*").alias("line_count"), *coefficients)
    )


def top_sellers(records: Records, top_n: int = 10) -> DataFrame:
    """Return each category's `top_n` products by units or by revenue, with both ranks.

    Ties are included.
    """
    totals = (
        product_sales(records, item=["quantity"], product=["category"])
        .groupBy("category", "product_id")
        .agg(
            or_zero(F.sum("quantity")).alias("units"),
            or_zero(money_sum("revenue")).alias("revenue"),
        )
    )
    ranked_by_units = with_rank(
        materialize(totals), ["category"], "units", "units_rank"
    )
    ranked = with_rank(ranked_by_units, ["category"], "revenue", "revenue_rank")
    return ranked.where(least("units_rank", "revenue_rank") <= top_n)


def discontinued_prices(records: Records) -> DataFrame:
    """Return each deleted product's discontinuation time, last active price and previous price."""
    versions = records.versions("products", "selling_price", "is_deleted")
    last_active_sql = (
        "max(struct(valid_from, valid_to, selling_price)) FILTER (WHERE NOT is_deleted)"
    )
    discontinued = (
        versions.groupBy("product_id")
        .agg(
            expr(f"{last_active_sql} AS last_active"),
            F.min("valid_from").alias("first_seen"),
            max_by("is_deleted", "valid_from").alias("is_deleted"),
        )
        .where("is_deleted")
        .selectExpr(
            "product_id",
            "coalesce(last_active.valid_to, first_seen) AS discontinued_at",
            "last_active.selling_price AS last_active_price",
        )
    )
    price_differs = "NOT is_deleted AND selling_price <> last_active_price"
    previous_price = expr(
        f"max_by(selling_price, valid_from) FILTER (WHERE {price_differs})"
    )
    return (
        lookup_join(versions, discontinued, "product_id", "inner")
        .groupBy(*discontinued.columns)
        .agg(previous_price.alias("previous_price"))
        .withColumn("price_change", expr("last_active_price - previous_price"))
    )


def price_audit(records: Records) -> DataFrame:
    """Compare each sales line's unit price with the list price as of the order time.

    A line sold before its product's first version is compared with that first version.
    """
    lines = sales_lines(
        records, item=["product_id", "unit_price"], order=["ordered_at"]
    )
    versions = records.versions("products", "selling_price")
    price_history = versions.withColumn("version_from", col("valid_from"))
    price_timeline = Timeline(price_history, "product_id", stretch_first=True)
    return price_timeline.join(lines, "ordered_at").selectExpr(
        "order_item_id",
        "product_id",
        "version_from",
        "(ordered_at < version_from) IS TRUE AS before_first_version",
        "selling_price AS list_price",
        "unit_price - selling_price AS price_gap",
    )


def _lines_with_profit(records: Records) -> DataFrame:
    lines = product_sales(
        records, item=["quantity", "discount_pct"], product=["category", "cost_price"]
    )
    return lines.withColumn("profit", expr(GROSS_PROFIT))
