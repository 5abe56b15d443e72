"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from tillhouse.functions.columns import ColumnOrName, column


def deduplicate(
    df: DataFrame,
    partition_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the first row per key according to `order_by`, treating null as a regular key.

    Spark applies the top-1 filter both before and after the shuffle, so each input partition emits
    one row per key and a hot key cannot overload a task. Ties in `order_by` are broken
    nondeterministically.
    """
    window = Window.partitionBy(*map(column, partition_by)).orderBy(
        *map(column, order_by)
    )
    return (
        df.withColumn("_place", row_number().over(window))
        .where("_place = 1")
        .drop("_place")
    )
