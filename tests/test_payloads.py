"""Tests for JSON payload parsing. The malformed documents are synthetic."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest

from tests import brute_force, feeds
from tests.comparison import assert_rows_equal
from tillhouse.functions import kinds
from tillhouse.functions.json_text import (
    canonical_json,
    encode_json_scalars,
    decode_json_scalars,
)
from tillhouse.model import queries, staging
from tillhouse.operators.union import union_by_name
from tillhouse.sources.entities import ORDERS
from tillhouse.sources.feed import Feed
from tillhouse.sources.payloads import Field, read_fields

JSON_LITERALS = (
    *map(json.dumps, feeds.EDGE_CASE_VALUES),
    *(
        "1.50",
        "1e2",
        "1E+999",
        "12345678.90",
        "12.34499999999999999999",
        "9999999999.995",
    ),
    *("12345678.904999999999999", "-0", "-0.0"),
    *("1234567890" * 3, '"1.50"', '"007"', '"5\\n"', '"=a=\\"b\\\\"', '{"x": 1.50}'),
)


def random_document(rng: random.Random, depth: int = 0) -> str:
    def random_string() -> str:
        content = "".join(rng.choices('ab =,:"\\/{[1-é😀\n\x1f', k=rng.randrange(6)))
        return json.dumps(
            content + rng.choice(["", "true", "\\u001F"]),
            ensure_ascii=rng.random() < 0.5,
        )

    node_types = ["text", "text", "bare"] + (["object", "array"] if depth < 3 else [])
    node_type = rng.choice(node_types) if depth else "object"
    if node_type == "object":
        keys = {
            json.loads(key): key
            for key in (random_string() for _ in range(rng.randrange(5)))
        }.values()
        return (
            "{"
            + ",".join(f"{key} : {random_document(rng, depth + 1)}" for key in keys)
            + "}"
        )
    if node_type == "array":
        elements = [random_document(rng, depth + 1) for _ in range(rng.randrange(4))]
        return f"[{', '.join(elements)}]"
    return (
        random_string()
        if node_type == "text"
        else rng.choice(["null", "true", "-0", "1.50", "2E-3", "7"])
    )


def test_text_money_and_time_parsing_matches_brute_force(table):
    payloads = [f'{{"v": {value}}}' for value in JSON_LITERALS] + [
        '{"v": 1, "v": 2}',
        '{"V": 1}',
    ]
    df = table("raw_data string", *((payload,) for payload in payloads))
    parsers = {
        kinds.TEXT: brute_force.as_text,
        kinds.MONEY: brute_force.as_money,
        kinds.TIME: brute_force.as_time,
    }
    for kind, parser in parsers.items():
        expected = [
            (payload, parser(brute_force.parse(payload).get("v")))
            for payload in payloads
        ]
        assert_rows_equal(
            read_fields(df, [Field("v", "v", kind)], ["raw_data"]), expected
        )


@pytest.mark.parametrize(
    "kind, readable",
    [
        (
            kinds.INT,
            {"0": 0, "-0": 0, "-1": -1, '"7"': 7, '"007"': 7, "2147483647": 2**31 - 1},
        ),
        (kinds.BOOL, {"true": True, '"true"': True}),
        (kinds.DATE, {'"2024-02-29"': date(2024, 2, 29)}),
    ],
)
def test_only_supported_formats_are_parsed(table, kind, readable):
    df = table(
        "written string, raw_data string",
        *((v, f'{{"v": {v}}}') for v in JSON_LITERALS),
    )
    assert_rows_equal(
        read_fields(df, [Field("v", "v", kind)], ["written"]).dropna(), readable.items()
    )


def test_fields_are_null_unless_payload_is_a_single_valid_object(table):
    invalid = [
        *feeds.MALFORMED_PAYLOADS,
        '[{"id": "X"}]',
        '{"id": "X"}}',
        '{"id": "X"},{"id": "Y"}',
    ]
    invalid += [
        '{"id": "X"}],"x":[1',
        '{"id": "X"},"x":{}',
        '{"id": "X"},"":{}',
        '{"id": "X"}}}',
    ]
    df = table(
        "raw_data string",
        *((text,) for text in [*invalid, '{"id": "X", "n": NaN}', None]),
    )
    assert read_fields(df, [Field("id", "id")], []).dropna().isEmpty()


def test_scalar_encoding_round_trips_and_canonical_json_matches_brute_force(table):
    rng = random.Random(3)
    documents = [random_document(rng) for _ in range(400)] + [
        json.dumps({"long": 'x"' * 50_000})
    ]
    df = table("doc string", *((document,) for document in documents))
    expected = [
        (doc, brute_force.canonical(brute_force.parse(doc))) for doc in documents
    ]
    assert_rows_equal(
        df.select(
            decode_json_scalars(encode_json_scalars("doc")), canonical_json("doc")
        ),
        expected,
    )


def test_filters_do_not_duplicate_json_parsing(spark, awkward_feed):
    df = Feed(spark, awkward_feed).current("orders", "paid_at", "is_deleted")
    filtered_df = df.where(
        "NOT is_deleted AND paid_at > '2024-01-01' AND paid_at < '2025-01-01'"
    )
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )


def test_unknown_column_raises(table):
    with pytest.raises(ValueError, match="orders have no column colour"):
        ORDERS.stage(table("pk string"), ["colour"])


def test_cast_rejects_report_raw_values_and_strict_mode_raises(spark, tmp_path):
    payload = '{"quantity":2.50,"unitPrice":99999999999.90,"lineTotal":[1.0],"discountPct":1e1}'
    item = {**feeds.make_raw_record("L1", "2024-01-01"), "raw_data": payload}
    feed = feeds.write_feed(tmp_path, raw_order_items=[item])
    expected = [
        ("quantity", "int", "2.50"),
        ("unitPrice", "money", "99999999999.90"),
        ("lineTotal", "money", "[1.0]"),
    ]
    assert_rows_equal(
        queries.staging_cast_rejects(spark, feed).drop("entity", "pk"), expected
    )
    with pytest.raises(staging.StagingCastError, match="3 unreadable values"):
        queries.staging_cast_rejects(spark, feed, strict=True)
    queries.stg_order_items(spark, feed)
    assert_rows_equal(
        spark.sql("SELECT quantity, discount_pct FROM stg_order_items"),
        [(None, Decimal(10))],
    )
