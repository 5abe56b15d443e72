"""Number series and date spines for zero-filling gaps in data."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from tillhouse.functions.arithmetic import or_zero
from tillhouse.functions.clock import (
    MONTHS_PER_UNIT,
    SECONDS_PER_UNIT,
    add_time,
    instant,
    whole_units_between,
)
from tillhouse.functions.columns import column
from tillhouse.operators.union import union_with_source


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Return a DataFrame with `generated_number` from 1 to `upper_bound` inclusive."""
    if upper_bound <= 0:
        raise ValueError("upper_bound must be positive")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def date_spine(
    spark: SparkSession, grain: str, start: datetime, end: datetime
) -> DataFrame:
    """Return one row per period starting in [`start`, `end`), using the UTC calendar.

    The columns are `period_no` (one-based) and `period_start`.
    """
    period_start = add_time(instant(start), col("generated_number") - 1, grain)
    duration = end.replace(tzinfo=end.tzinfo or UTC) - start.replace(
        tzinfo=start.tzinfo or UTC
    )
    min_period_length = timedelta(
        days=28 * MONTHS_PER_UNIT.get(grain, 0), seconds=SECONDS_PER_UNIT.get(grain, 0)
    )
    max_periods = max(duration // min_period_length, 0) + 1
    return (
        generate_series(spark, max_periods)
        .select(
            col("generated_number").cast("int").alias("period_no"),
            period_start.alias("period_start"),
        )
        .where(col("period_start") < instant(end))
    )


def count_per_period(
    df: DataFrame,
    time_column: str,
    grains: list[str],
    start: datetime,
    end: datetime,
    count_column: str,
) -> DataFrame:
    """Return a date spine for each grain, with the row count per period in `count_column`.

    The input is scanned once and aggregated before it is joined to the spines.
    """
    periods = [
        struct(
            lit(grain).alias("grain"),
            (whole_units_between(instant(start), time_column, grain) + 1).alias(
                "period_no"
            ),
        )
        for grain in grains
    ]
    counts_df = (
        df.where(
            (column(time_column) >= instant(start))
            & (column(time_column) < instant(end))
        )
        .select(inline(array(*periods)))
        .groupBy("grain", "period_no")
        .count()
    )
    spines = {grain: date_spine(df.sparkSession, grain, start, end) for grain in grains}
    return (
        union_with_source(spines, "grain")
        .join(counts_df, ["grain", "period_no"], "left")
        .select(
            "grain", "period_no", "period_start", or_zero("count").alias(count_column)
        )
    )
