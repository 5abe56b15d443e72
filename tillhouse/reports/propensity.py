"""A propensity model for retail customers upgrading to VIP.

Features are computed at several snapshot dates from each customer's orders in the preceding year. A
logistic regression is trained on the earlier snapshots, whose labels were known by the cutoff, and
then scores the cutoff snapshot.
"""

import logging
import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, exp, explode, expr, lit

from tillhouse.functions.clock import add_time, instant
from tillhouse.model.sales import active_orders
from tillhouse.runtime.inline import inline_table
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.feed import Records

log = logging.getLogger(__name__)

LOOKBACK_DAYS = 365
HORIZON_DAYS = 180
TRAINING_DATES = 3
REGULARISATION = 0.01

# Features are binned into at most 127, 67 and 5 integer levels. Any number of customers therefore
# aggregates to a bounded table of weighted examples, which makes training reproducible.
FEATURES = {
    "order_level": "floor(2 * log2(1 + recent_orders))",
    "spend_level": "floor(log2(1 + greatest(spend, 0)))",
    "quarters_idle": f"coalesce(days_idle, {LOOKBACK_DAYS}) div 90",
}


@dataclass(frozen=True)
class PropensityResult:
    """Per-customer `scores` and evaluation metrics for the period after the cutoff.

    `area_under_roc` is None until that period has both positive and negative labels.
    """

    scores: DataFrame
    customers: int
    upgrades: int
    area_under_roc: float | None


def vip_propensity(records: Records, cutoff: datetime) -> PropensityResult:
    """Estimate each retail customer's probability of becoming VIP within 180 days of `cutoff`."""
    candidates = materialize(_build_examples(records, cutoff))
    grouped = candidates.groupBy("is_scored", "upgraded", *FEATURES)
    weighted_examples = grouped.agg(count("*").alias("weight"))
    # Safe to collect: one row per combination of feature levels, not per customer.
    examples = sorted(weighted_examples.collect())
    train_rows, eval_rows = (
        [row for row in examples if row.is_scored == is_scored]
        for is_scored in (False, True)
    )

    def to_dataframe(rows: list) -> DataFrame:
        return inline_table(
            records.spark, rows, weighted_examples.schema.toDDL()
        ).coalesce(1)

    score = (
        _fit_probability_expr(to_dataframe(train_rows))
        if _has_both_classes(train_rows)
        else _fallback_probability(train_rows)
    )
    auc = None
    if _has_both_classes(eval_rows):
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="upgraded", weightCol="weight", numBins=0
        )
        auc = evaluator.evaluate(to_dataframe(eval_rows).withColumn("score", score))
    customer_count, upgrade_count = _count_examples_and_upgrades(eval_rows)
    log.info(
        "%d of %d scored customers turned vip; area under ROC %s",
        upgrade_count,
        customer_count,
        auc,
    )
    scored = candidates.where("is_scored").withColumn("score", score)
    scores = scored.select("customer_id", "recent_orders", "score")
    return PropensityResult(scores, customer_count, upgrade_count, auc)


def _build_examples(records: Records, cutoff: datetime) -> DataFrame:
    """Build features and labels per snapshot date for customers who were retail just before it."""
    snapshot_dates = [
        cutoff - timedelta(HORIZON_DAYS * i) for i in range(TRAINING_DATES + 1)
    ]
    exploded_dates = explode(array(*map(instant, snapshot_dates)))
    as_of = col("at")
    valid_from = col("valid_from")
    ordered_at = col("ordered_at")
    was_retail = expr(
        "segment = 'retail' AND NOT is_deleted AND valid_from < at AND coalesce(valid_to, at) >= at"
    )
    in_horizon = (valid_from >= as_of) & (
        valid_from < add_time(as_of, HORIZON_DAYS, "day")
    )
    upgrades_to_vip = expr("segment = 'vip'") & in_horizon
    labels = (
        records.versions("customers", "segment", "is_deleted")
        .withColumn("at", exploded_dates)
        .groupBy("customer_id", "at")
        .agg(
            bool_or(was_retail).alias("was_retail"),
            bool_or(upgrades_to_vip).alias("turns_vip"),
        )
        .where("was_retail")
    )
    order_features = (
        active_orders(records, "customer_id", "ordered_at", "total_amount")
        .withColumn("at", exploded_dates)
        .where(
            (ordered_at >= add_time(as_of, -LOOKBACK_DAYS, "day"))
            & (ordered_at < as_of)
        )
        .groupBy("customer_id", "at")
        .agg(
            count("*").alias("recent_orders"),
            F.sum("total_amount").alias("spend"),
            expr(
                "min(unix_seconds(at) - unix_seconds(ordered_at)) div 86400 AS days_idle"
            ),
        )
    )
    return (
        labels.join(order_features, ["customer_id", "at"], "left")
        .fillna({"recent_orders": 0})
        .select(
            "customer_id",
            "recent_orders",
            (as_of == instant(cutoff)).alias("is_scored"),
            expr("if(turns_vip, 1, 0) AS upgraded"),
            *(expr(sql).alias(name) for name, sql in FEATURES.items()),
        )
    )


def _fit_probability_expr(examples: DataFrame) -> Column:
    """Fit the model and return its probability as a native expression, so scoring uses codegen."""
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(examples)
    estimator = LogisticRegression(
        labelCol="upgraded", weightCol="weight", regParam=REGULARISATION
    )
    model = estimator.fit(assembled)
    terms = [
        col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)
    ]
    return _sigmoid(sum(terms, lit(model.intercept)))


def _fallback_probability(examples: list) -> Column:
    """Return the smoothed base rate, raised slightly for frequent buyers.

    Used when the training data does not contain both classes.
    """
    example_count, upgrade_count = _count_examples_and_upgrades(examples)
    base_odds = (upgrade_count + 1) / (example_count - upgrade_count + 1)
    return _sigmoid(math.log(base_odds) + col("order_level") * 0.1)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _count_examples_and_upgrades(examples: list) -> tuple[int, int]:
    return sum(row.weight for row in examples), sum(
        row.weight * row.upgraded for row in examples
    )


def _has_both_classes(examples: list) -> bool:
    return len({row.upgraded for row in examples}) == 2
