import hashlib
import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.feeds import at
from tillhouse.functions import arithmetic, clock, urls
from tillhouse.functions.geo import haversine_distance
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.text import slugify_name, slugify


def test_safe_arithmetic_handles_nulls_and_division_by_zero(table):
    df = table("a int, b int", (6, 4), (6, 0), (None, 9), (None, None))
    operations = (arithmetic.safe_add, arithmetic.safe_subtract, arithmetic.safe_divide)
    result_df = df.select(*(operation("a", "b") for operation in operations))
    assert_rows_equal(
        result_df, [(10, 2, 1.5), (6, 6, None), (9, -9, None), (0, 0, None)]
    )


def test_money_mean_rounds_half_away_from_zero(table):
    df = table(
        "total decimal(22,2), n bigint",
        (Decimal("2.01"), 2),
        (Decimal("-2.01"), 2),
        (1, 0),
    )
    expected = [(Decimal("1.01"),), (Decimal("-1.01"),), (None,)]
    assert_rows_equal(df.select(arithmetic.money_mean("total", "n")), expected)


def test_surrogate_key_distinguishes_null_from_empty_string_except_in_legacy_mode(
    table,
):
    def md5(text):
        return hashlib.md5(text.encode()).hexdigest()

    df = table("a string, b string, c int", ("é", "", 1), ("é", None, 1))
    keys_df = df.select(
        surrogate_key("a", "b", "c"), surrogate_key("a", "b", "c", null_marker="")
    )
    assert_rows_equal(
        keys_df,
        [(md5("é--1"), md5("é--1")), (md5("é-_surrogate_key_null_-1"), md5("é--1"))],
    )


def test_haversine_distance(table):
    paris_to_amsterdam = (48.8566, 2.3522, 52.3676, 4.9041)
    antipodes = (12.0, 0.0, -12.0, 180.0)
    df = table(
        "a double, b double, c double, d double",
        paris_to_amsterdam,
        antipodes,
        (None, 0, 0, 0),
    )
    distances = [F.round(haversine_distance(*"abcd", unit)) for unit in ("mi", "km")]
    half_circumference = (round(3961 * math.pi), round(3961 * math.pi * 1.60934))
    assert_rows_equal(
        df.select(*distances), [(267, 430), half_circumference, (None, None)]
    )
    with pytest.raises(ValueError, match="unit"):
        haversine_distance(*"abcd", "furlong")


def test_url_parts(table):
    cases = [
        ("https://a.example:8080/x/y?ref=r&b=2", "a.example:8080", "x/y", "r"),
        ("a.example", "a.example", "a.example", None),
        ("http://a.example?ref=", "a.example", "", None),
        ("android-app://m.example/p?href=h#top", "m.example", "/m.example/p", "h#top"),
        (None, None, None, None),
    ]
    df = table("url string", *(case[:1] for case in cases))
    parts = (
        urls.url_host("url"),
        urls.url_path("url"),
        urls.url_parameter("url", "ref"),
    )
    assert_rows_equal(df.select("url", *parts), cases)


def test_slugify_matches_slugify_name(table):
    cases = {
        "Home & Garden": "home__garden",
        "3D - Print": "_3d_print",
        "É!": "",
        "!1": "_1",
        "": "",
    }
    df = table("text string", *((text,) for text in cases))
    assert_rows_equal(df.select("text", slugify("text")), cases.items())
    assert {text: slugify_name(text) for text in cases} == cases


def test_timestamp_functions_use_utc(table):
    df = table(
        "t timestamp", (at("2024-03-10T00:30:00.250"),), (at("1969-12-31T23:59:59"),)
    )
    result_df = df.select(
        clock.utc_date("t"),
        clock.format_utc_timestamp("t"),
        clock.add_time("t", 1, "day"),
    )
    expected = [
        (date(2024, 3, 10), "2024-03-10 00:30:00.25+00", at("2024-03-11T00:30:00.250")),
        (date(1969, 12, 31), "1969-12-31 23:59:59+00", at("1970-01-01T23:59:59")),
    ]
    assert_rows_equal(result_df, expected)


def test_hours_round_half_away_from_zero(table):
    end_times = (
        "2024-01-01T00:03:00",
        "2023-12-31T23:57:00",
        "2024-01-01T00:02:59.999999",
    )
    df = table("t timestamp", *((at(end),) for end in end_times), (None,))
    hours = clock.rounded_hours_between(clock.instant(datetime(2024, 1, 1)), "t")
    assert_rows_equal(
        df.select(hours), [(Decimal("0.1"),), (Decimal("-0.1"),), (0,), (None,)]
    )
