"""Tests for approximate and predictive reports against error bounds and held-out outcomes."""

import json
import math

import pytest

from tests.comparison import assert_rows_equal, connect_duckdb, rows_of
from tests.feeds import make_raw_record, read_table, write_feed
from tillhouse.plain_sql import load_sql
from tillhouse.reports import queries
from tillhouse.reports.propensity import vip_propensity
from tillhouse.sources.feed import Feed


def run_reference_sql(feed, query_name):
    return connect_duckdb(feed).sql(load_sql(query_name)).fetchall()


@pytest.fixture(params=["awkward", "large"])
def feed(request, awkward_feed, samples):
    return awkward_feed if request.param == "awkward" else str(samples / "sf0.1")


def test_approx_active_customers_are_within_five_percent(spark, feed):
    exact = {
        row[:4]: row[4] for row in run_reference_sql(feed, "exact_active_customers")
    }
    estimated = {
        row[:4]: row[4] for row in rows_of(queries.approx_active_customers(spark, feed))
    }
    assert estimated == pytest.approx(exact, rel=0.05)


def test_delivery_percentile_rank_error_is_within_half_a_percent(spark, feed):
    durations = dict(run_reference_sql(feed, "delivery_hours"))
    result = rows_of(queries.approx_delivery_percentiles(spark, feed))
    assert {row[0]: row[1] for row in result} == {
        s: len(hours) for s, hours in durations.items()
    }
    for store, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            hours = durations[store]
            assert hours[min_rank - 1] - 1e-6 <= estimate <= hours[max_rank - 1] + 1e-6


def test_vip_scores_predict_upgrades_after_cutoff(spark, samples):
    feed = Feed(spark, str(samples / "sf0.1"))
    result = vip_propensity(feed, queries.SCORING_CUTOFF)
    outcomes = run_reference_sql(feed.folder, "vip_outcomes")
    assert_rows_equal(result.scores.drop("score"), [row[:2] for row in outcomes])
    scores = dict(rows_of(result.scores.select("customer_id", "score")))
    positive_scores = [
        scores[customer] for customer, _, upgraded in outcomes if upgraded
    ]
    negative_scores = [
        scores[customer] for customer, _, upgraded in outcomes if not upgraded
    ]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert result.area_under_roc == pytest.approx(
        u_statistic / len(positive_scores) / len(negative_scores)
    )
    assert result.area_under_roc > 0.7
    assert 0.5 < sum(scores.values()) / len(positive_scores) < 2


def test_vip_scores_are_reproducible_without_future_data_leakage(
    spark, awkward_feed, tmp_path
):
    def read_before_cutoff(table_name, timestamp_field):
        def is_after_cutoff(row):
            is_json_object = row["raw_data"].startswith('{"') and row[
                "raw_data"
            ].endswith("}")
            return (
                is_json_object
                and "2025-07"
                <= str(json.loads(row["raw_data"]).get(timestamp_field))
                < "2027"
            )

        return [
            row
            for row in read_table(awkward_feed, table_name)
            if not is_after_cutoff(row)
        ]

    future_upgrades = [
        make_raw_record(
            customer, "2030-01-01", segment="vip", updatedAt="2025-11-27T00:00:00Z"
        )
        for customer, *_ in run_reference_sql(awkward_feed, "vip_outcomes")
    ]
    modified_feed = write_feed(
        tmp_path,
        raw_customers=read_table(awkward_feed, "raw_customers") + future_upgrades,
        raw_orders=read_before_cutoff("raw_orders", "orderedAt"),
    )
    scores = rows_of(queries.vip_upgrade_propensity(spark, awkward_feed))
    assert_rows_equal(
        [row[:2] for row in scores],
        [row[:2] for row in run_reference_sql(awkward_feed, "vip_outcomes")],
    )
    assert all(0 <= score <= 1 for *_, score in scores)
    assert rows_of(queries.vip_upgrade_propensity(spark, modified_feed)) == scores


def test_customers_are_scored_without_positive_labels(spark, tmp_path):
    customer = make_raw_record(
        "C", "2025-01-01", segment="retail", updatedAt="2025-01-01T00:00:00Z"
    )
    feed = write_feed(tmp_path, raw_customers=[customer])
    assert_rows_equal(queries.vip_upgrade_propensity(spark, feed), [("C", 0, 0.5)])
    assert_rows_equal(queries.vip_upgrade_backtest(spark, feed), [(1, 0, None)])
