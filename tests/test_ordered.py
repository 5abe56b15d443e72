import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, desc, lag, lead, lit, rank

from tests.comparison import assert_rows_equal, rows_of
from tillhouse.operators.ordered import (
    lead_value,
    group_ordered,
    preceding_max,
    lag_value,
    row_number,
    running_sum,
    with_rank,
)


@pytest.fixture
def skewed(table):
    """Return a skewed DataFrame with two hot keys (one of them null) and many infrequent keys."""
    rng = random.Random(1)
    keys = rng.choices(["hot", None, *map(str, range(50))], [40, 30, *[1] * 50], k=3000)
    rows = [
        (key, index, rng.choice([None, rng.randrange(-9, 9)]))
        for index, key in enumerate(keys)
    ]
    rng.shuffle(rows)
    return table("key string, place int, value int", *rows)


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_functions_match_native_windows(skewed, slicing, keys):
    window = Window.partitionBy(*keys).orderBy("place")
    expected_df = skewed.select(
        "*",
        lag("value").over(window),
        lead("value").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        coalesce(F.sum("value").over(window), lit(0)),
        F.row_number().over(window),
    )
    result = group_ordered(skewed, keys, ["place"]).add(
        before=lag_value("value"),
        after=lead_value("value"),
        highest=preceding_max("value"),
        total=running_sum("value"),
        number=row_number(),
    )
    assert_rows_equal(result.rows(), rows_of(expected_df))


def test_lead_skips_slices_emptied_by_a_filter(skewed, slicing):
    predicate = "key = 'hot' AND (place < 30 OR place > 2970)"
    expected_df = skewed.where(predicate).select(
        "*", lead("place").over(Window.orderBy("place"))
    )
    result = (
        group_ordered(skewed, ["key"], ["place"])
        .where(predicate)
        .add(after=lead_value("place"))
    )
    assert_rows_equal(result.rows(), rows_of(expected_df))


def test_slice_size_is_bounded_even_for_identical_rows(spark, slicing):
    df = spark.range(40_000).selectExpr("if(id % 2 = 0, -1, id) AS key", "0 AS place")
    groups = group_ordered(df, ["key"], ["place"])
    assert (
        groups._rows.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 8_000
    )
    numbered_df = groups.add(number=row_number()).rows().where("key = -1")
    assert_rows_equal(
        numbered_df.agg(count_distinct("number"), F.max("number")), [(20_000, 20_000)]
    )


def test_small_groups_are_not_sliced(spark, slicing):
    df = spark.range(5_000).selectExpr("id % 500 AS key", "id")
    assert not group_ordered(df, ["key"], ["id"])._sliced


def test_only_oversized_groups_are_materialized(spark, slicing):
    df = spark.range(5_000).selectExpr("if(id < 300, NULL, id) AS key", "id")
    materialized_files = group_ordered(df, ["key"], ["id"]).rows().inputFiles()
    assert spark.read.parquet(*materialized_files).count() == 300


def test_ties_share_a_rank_across_slices(skewed, slicing):
    expected_df = skewed.select(
        "*", rank().over(Window.partitionBy("key").orderBy(desc("value")))
    )
    assert_rows_equal(with_rank(skewed, ["key"], "value", "rank"), rows_of(expected_df))


def test_empty_input_returns_no_rows(table, slicing):
    assert (
        group_ordered(table("key string, n int"), ["key"], ["n"])
        .add(k=row_number())
        .rows()
        .isEmpty()
    )
