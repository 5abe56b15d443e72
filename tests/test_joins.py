import bisect
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.comparison import assert_rows_equal
from tests.feeds import at
from tillhouse.operators import joins
from tillhouse.operators.dedupe import deduplicate
from tillhouse.runtime.inline import inline_table


@pytest.mark.parametrize("fan_out", [joins.FAN_OUT, 5])
def test_asof_join_matches_binary_search(table, monkeypatch, fan_out):
    monkeypatch.setattr(joins, "FAN_OUT", fan_out)
    rng = random.Random(2)

    def to_timestamp(seconds):
        return (
            None if seconds is None else at("2024-01-01") + timedelta(seconds=seconds)
        )

    starts_by_key = {
        "steady": sorted(rng.sample(range(10_000), 500)),
        "bursty": [-(10**9), *range(5_000, 5_200), 10**9],
        "short": [100, 200],
        "unknown": [],
    }
    versions = [
        (key, start, to_timestamp(start), to_timestamp(end))
        for key, times in starts_by_key.items()
        for start, end in zip(times, [*times[1:], None])
    ]
    facts = [(None, to_timestamp(0)), ("short", None)]
    expected_versions = [None, None]
    for key, times in starts_by_key.items():
        for second in {
            *rng.sample(range(-100, 10_100), 300),
            *times,
            *(t - 1 for t in times),
        }:
            index = bisect.bisect_right(times, second)
            facts.append((key, to_timestamp(second)))
            expected_versions.append(times[index - 1] if index else None)
    joined_df = joins.asof_join(
        table("key string, at timestamp", *facts),
        table(
            "key string, version int, valid_from timestamp, valid_to timestamp",
            *versions,
        ),
        "key",
        "at",
    )
    expected = [(*fact, version) for fact, version in zip(facts, expected_versions)]
    assert_rows_equal(joined_df.select("key", "at", "version"), expected)


@pytest.mark.parametrize("fan_out", [joins.FAN_OUT, 2])
def test_only_first_version_is_backdated_to_cover_earlier_facts(
    table, monkeypatch, fan_out
):
    monkeypatch.setattr(joins, "FAN_OUT", fan_out)
    periods = [
        ("P", 1, 10, 20),
        ("P", 2, 30, 40),
        ("P", 3, 40, None),
        ("Q", 1, 50, None),
    ]
    versions_df = table(
        "key string, version int, valid_from int, valid_to int", *periods
    )
    expected = [("P", 0, 1), ("P", 25, None), ("P", 30, 2), ("P", 40, 3), ("Q", 0, 1)]
    expected += [("Q", None, None), ("R", 0, None)]
    facts_df = table("key string, at int", *(row[:2] for row in expected))
    assert_rows_equal(
        joins.Timeline(versions_df, "key", stretch_first=True).join(facts_df, "at"),
        expected,
    )


def test_timeline_limits_join_candidates_for_clustered_versions(spark):
    sparse_starts = [0, 10**6, 10**7]
    dense_starts = range(10**9, 10**9 + 5_000)
    starts = [*sparse_starts, *dense_starts]
    rows = [("P", start, end) for start, end in zip(starts, [*starts[1:], None])]
    versions_df = inline_table(
        spark, rows, "key string, version long, next long"
    ).selectExpr(
        "key",
        "version",
        "timestamp(version) AS valid_from",
        "timestamp(next) AS valid_to",
    )
    timeline = joins.Timeline(versions_df, "key")
    assert len(timeline.levels) == 3
    for level_df in timeline.levels:
        candidates_df = level_df.groupBy(
            "key", expr(f"_number DIV {joins.FAN_OUT}")
        ).count()
        assert candidates_df.agg(F.max("count")).first()[0] <= joins.FAN_OUT

    facts_df = spark.range(dense_starts.start - 2, dense_starts.stop + 2)
    facts_df = facts_df.selectExpr("id", "'P' AS key", "timestamp(id) AS at")
    expected = f"if(id < {dense_starts.start}, {sparse_starts[-1]}, least(id, {dense_starts[-1]}))"
    counts_df = timeline.join(facts_df, "at").selectExpr(
        "count(*)", f"count_if(version = {expected})"
    )
    assert_rows_equal(counts_df, [(5_004, 5_004)])


def test_lookup_join_allows_aqe_skew_optimization_unlike_plain_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "id"
    )
    dim_df = deduplicate(
        spark.range(60_000).selectExpr("id div 2 AS key", "id AS v"), ["key"], ["v"]
    )

    def uses_skew_join(joined_df) -> bool:
        totals_df = joined_df.groupBy("key").agg(F.sum("id"), F.max("v"))
        totals_df.collect()
        return "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_join(joins.lookup_join(facts_df, dim_df, "key"))
    assert not uses_skew_join(facts_df.join(dim_df, "key", "left"))


def test_lookup_matches_keys_of_different_types_and_keeps_unmatched_facts(table):
    facts_df = table("key int", (1,), (2,), (None,))
    dim_df = table("key bigint, name string", (1, "one"), (None, "nobody"))
    assert_rows_equal(
        joins.lookup_join(facts_df, dim_df, "key"),
        [(1, "one"), (2, None), (None, None)],
    )


def test_group_totals_treat_null_as_a_group(table):
    df = table("key string, n int", ("a", 1), (None, 2), (None, 3))
    totals_df = joins.with_group_totals(df, ["key"], total=F.sum("n"))
    assert_rows_equal(totals_df, [("a", 1, 1), (None, 2, 5), (None, 3, 5)])
