"""Equal-width histograms using exact arithmetic."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, when

from tillhouse.functions.arithmetic import or_zero
from tillhouse.functions.columns import ColumnOrName, column

Bound = int | Decimal


def width_bucket(
    value: ColumnOrName,
    low: Column | Bound,
    high: Column | Bound,
    num_buckets: Column | int,
) -> Column:
    """Return the bucket number of a value, from 1 to `num_buckets` within [`low`, `high`).

    Values below `low` get 0, and values at or above `high` get `num_buckets + 1`. A value on an
    edge goes to the higher bucket. Spark's built-in `width_bucket` casts to double first, which can
    put such a decimal in the lower bucket.
    """
    value = column(value)
    low = lit(low)
    high = lit(high)
    num_buckets = lit(num_buckets)
    bucket_no = floor((value - low) * num_buckets / (high - low)) + 1
    return (
        when(value < low, 0)
        .when(value >= high, num_buckets + 1)
        .otherwise(bucket_no)
        .cast("int")
    )


def histogram(
    df: DataFrame, value_column: str, low: Bound, high: Bound, num_buckets: int
) -> DataFrame:
    """Return the edges, `row_count` and `total_value` of every bucket, including empty ones.

    Nulls are not counted. The underflow and overflow buckets have a null edge on their open side.
    """
    if num_buckets < 1 or low >= high:
        raise ValueError(
            "a histogram needs at least one bucket and a low bound below the high one"
        )
    totals_df = df.groupBy(
        width_bucket(value_column, low, high, num_buckets).alias("bucket_no")
    ).agg(
        count("*").alias("row_count"), F.sum(column(value_column)).alias("total_value")
    )
    bucket_no = col("bucket_no")

    def bucket_edge(index: Column) -> Column:
        return when(
            index.between(0, num_buckets),
            index * lit(Decimal(high - low)) / num_buckets + low,
        )

    return (
        df.sparkSession.range(0, num_buckets + 2, numPartitions=1)
        .select(col("id").cast("int").alias("bucket_no"))
        .join(totals_df, "bucket_no", "left")
        .select(
            "bucket_no",
            bucket_edge(bucket_no - 1).alias("lower_edge"),
            bucket_edge(bucket_no).alias("upper_edge"),
            or_zero("row_count").alias("row_count"),
            or_zero("total_value").alias("total_value"),
        )
    )
