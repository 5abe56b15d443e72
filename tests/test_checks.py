"""Tests that each data quality check accepts valid rows and reports exactly the invalid ones."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_rows_equal
from tests.feeds import at
from tillhouse.quality import row_checks, sequence_checks, suite, table_checks
from tillhouse.runtime.scratch import stored_bytes


@pytest.fixture
def scores(table):
    rows = [
        ("a", 1),
        ("a", 2),
        ("a", 2),
        ("b", None),
        (None, 5),
        (None, 5),
        (None, None),
    ]
    return table("team string, n int", *rows)


def test_row_checks_other_than_not_null_ignore_nulls(table):
    rows = [(1, 0, 5, ""), (2, 5, 5, " "), (3, 6, None, "\t"), (4, None, 1, None)]
    df = table("id int, n int, top int, s string", *rows)
    cases = [
        (row_checks.not_null(df, "n"), [4]),
        (row_checks.accepted_range(df, "n", 0, 6), []),
        (row_checks.accepted_range(df, "n", 0, col("top"), inclusive=False), [1, 2]),
        (row_checks.expression_is_true(df, "n = top"), [1]),
        (row_checks.expression_is_true(df, "< 6", "n"), [3]),
        (row_checks.not_empty_string(df, "s"), [1, 2]),
        (row_checks.not_empty_string(df, "s", trim_whitespace=False), [1]),
        (row_checks.assert_equal(df, "n", "top"), [1]),
    ]
    for violations_df, expected_ids in cases:
        assert sorted(row.id for row in violations_df.collect()) == expected_ids


def test_unique_long_key_scans_stored_table_once_when_no_duplicates(
    spark, warehouse, scans
):
    keys_df = warehouse.publish(
        "keys", spark.range(100_000).selectExpr("md5(string(id)) AS key")
    )
    assert suite.run_suite(
        [suite.unique_long_key("keys", "key")], {"keys": keys_df}
    ).passed
    assert sum("marts/keys" in scan for scan in scans) == 1


def test_stored_bytes_applies_only_to_filtered_or_projected_file_scans(
    spark, warehouse
):
    stored_df = warehouse.publish("keys", spark.range(100))
    assert stored_bytes(stored_df.where("id > 0").selectExpr("id AS key")) > 0
    assert stored_bytes(stored_df.selectExpr("explode(sequence(0, id))")) is None
    assert stored_bytes(spark.range(100)) is None


def test_sequential_values_supports_integers_and_timestamps(scores, table):
    assert_rows_equal(
        sequence_checks.sequential_values(scores, "n"), [(2, 2), (2, 5), (5, 5)]
    )
    assert_rows_equal(
        sequence_checks.sequential_values(table("n int", (2,), (4,), (6,)), "n", 2), []
    )
    hourly_df = table(
        "t timestamp", *((at(f"2024-03-10T0{hour}:00"),) for hour in (4, 5, 6, 8))
    )
    gap = (at("2024-03-10T06:00"), at("2024-03-10T08:00"))
    assert_rows_equal(
        sequence_checks.sequential_values(hourly_df, "t", unit="hour"), [gap]
    )


@pytest.mark.parametrize(
    "gaps, zero_length_allowed, failing",
    [
        ("allowed", False, ["overlaps", "empty"]),
        ("allowed", True, ["overlaps"]),
        ("not_allowed", True, ["leaves a gap", "overlaps"]),
        ("required", True, ["meets", "overlaps"]),
    ],
)
def test_mutually_exclusive_ranges_applies_gap_and_length_rules(
    table, gaps, zero_length_allowed, failing
):
    rows = [
        ("meets", 0, 1),
        ("leaves a gap", 1, 2),
        ("overlaps", 3, 6),
        ("empty", 5, 5),
    ]
    ranges_df = table("name string, low int, high int", *rows)
    violations_df = sequence_checks.mutually_exclusive_ranges(
        ranges_df, "low", "high", (), gaps, zero_length_allowed
    )
    assert_rows_equal(violations_df.select("name"), [(name,) for name in failing])


def test_rejects_unknown_gap_rule(scores):
    with pytest.raises(ValueError, match="gaps must be"):
        sequence_checks.mutually_exclusive_ranges(scores, "n", "n", gaps="sometimes")


def test_relationships_with_conditions(scores, table):
    parent_df = table("id bigint, live boolean", (1, True), (2, False), (None, True))
    assert_rows_equal(
        table_checks.relationships(scores, "n", parent_df, "id"), [(None, 5)] * 2
    )
    violations_df = table_checks.relationships(
        scores, "n", parent_df, "id", "team = 'a'", "live"
    )
    assert_rows_equal(violations_df, [("a", 2)] * 2)


def test_equality_compares_distinct_rows_at_given_precision(table):
    df_a = table(
        "id int, x double, note string",
        (1, 0.12341, "a"),
        (1, 0.12341, "a"),
        (None, None, "a"),
    )
    df_b = table("X double, id int, note string", (0.12344, 1, "b"), (None, None, "b"))
    assert_rows_equal(
        table_checks.equality(df_a, df_b, exclude=["NOTE"], precision=4), []
    )
    diff_df = table_checks.equality(df_a, df_b, compare=["id", "x"])
    assert_rows_equal(diff_df, [("a_minus_b", 1, 0.12341), ("b_minus_a", 1, 0.12344)])
    with pytest.raises(ValueError, match="not both"):
        table_checks.equality(df_a, df_b, compare=["id"], exclude=["note"])
    for left_df, right_df in ((df_a, df_b.drop("note")), (df_a.drop("note"), df_b)):
        with pytest.raises(ValueError, match="columns note"):
            table_checks.equality(left_df, right_df)


def test_cardinality_and_row_count_checks_across_tables(scores, table):
    other_df = table("team string", ("a",), ("b",), ("c",), (None,), (None,), (None,))
    mismatches_df = table_checks.cardinality_equality(scores, "team", other_df, "team")
    assert_rows_equal(mismatches_df, [("a", "a", 3), ("b", "a", 1), ("b", "c", 1)])
    assert_rows_equal(
        table_checks.equal_rowcount(scores, other_df, ["team"]), [("a", 3, 1, 2, 2)]
    )
    assert_rows_equal(
        table_checks.equal_rowcount(scores, other_df.limit(0)), [(7, 0, 7, 7)]
    )
    assert (
        table_checks.equal_rowcount(scores, other_df, ["team"], strict=True).count()
        == 2
    )
    assert_rows_equal(table_checks.fewer_rows_than(other_df, scores), [])
    violations_df = table_checks.fewer_rows_than(scores, other_df, ["team"])
    assert_rows_equal(
        violations_df.select("team", "row_count_delta"), [("a", 2), ("b", 1), (None, 1)]
    )


def test_columns_match_set(scores):
    assert_rows_equal(table_checks.columns_match_set(scores, ["N", "team"]), [])
    mismatches_df = table_checks.columns_match_set(scores, ["team", "coach"])
    assert_rows_equal(mismatches_df, [("COACH", "missing"), ("N", "unexpected")])


def test_suite_counts_failures_per_check_and_continues_after_errors(scores, table):
    def compare_with_known(df, tables):
        return table_checks.equality(df.select("n"), tables["known"].toDF("n"))

    checks = [
        suite.not_null("scores", "n"),
        suite.not_null("scores", "team", where="n = 1"),
        suite.unique("scores", "n", error_if=lambda failures: failures > 2),
        suite.accepted_values("scores", "team", ["b", "it's"]),
        suite.relationships("scores", "n", "known", "id"),
        suite.business_rule("scores", "n", "n > 1"),
        suite.query_check(
            "scores",
            "n",
            "equality",
            compare_with_known,
            table_checks.EQUALITY_FAILURES,
        ),
        suite.not_null("scores", "coach"),
        suite.unique("nowhere", "n"),
        suite.business_rule("scores", "team", "CAST(team AS int) > 0"),
    ]
    report = suite.run_suite(
        checks, {"scores": scores, "known": table("id int", (1,), (2,), (9,))}
    )
    assert not report.passed
    assert [tuple(row) for row in report.results.collect()] == [
        ("scores", "n", "not_null", 2, True, True),
        ("scores", "team", "not_null", 0, False, False),
        ("scores", "n", "unique", 2, True, False),
        ("scores", "team", "accepted_values", 1, True, True),
        ("scores", "n", "relationships", 2, True, True),
        ("scores", "n", "business_rule", 4, True, True),
        ("scores", "n", "equality", 4, True, True),
        ("scores", "coach", "not_null", None, True, True),
        ("nowhere", "n", "unique", None, True, True),
        ("scores", "team", "business_rule", None, True, True),
    ]


def test_warnings_alone_do_not_fail_a_suite(scores):
    warning_check = suite.not_null(
        "scores", "n", error_if=lambda failures: failures > 10
    )
    assert suite.run_suite([warning_check], {"scores": scores}).passed
