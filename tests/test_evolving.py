"""Tests for flat tables with inferred, evolving schemas. The edge-case payloads are synthetic."""

import json
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest

from tests import brute_force
from tests.comparison import assert_rows_equal, rows_of
from tests.feeds import at, read_table
from tillhouse.ingest import evolving, queries
from tillhouse.sources.feed import ENVELOPE_SCHEMA, Feed


@pytest.fixture
def things(warehouse):
    return evolving.FlatTable(warehouse, "things")


@pytest.fixture
def deliver(things, table):
    """Append payloads to a log and load it. By default, each batch gets a later extraction date."""
    log = []

    def append_and_load(extracted_at=None, **payloads):
        timestamp = extracted_at or at("2024-01-01") + timedelta(len(log))
        log.extend((pk, payload, None, timestamp) for pk, payload in payloads.items())
        things.load(table(ENVELOPE_SCHEMA, *log))

    return append_and_load


def test_schema_evolution_adds_columns_and_widens_types_without_data_loss(
    things, deliver
):
    deliver(
        A='{"n": 1, "unitPrice": 2, "${zip}": "007"}', B='{"unitPrice": "2.5", "n": 10}'
    )
    deliver(
        C='{"n": "many", "till": {"lane": 3, "lane": 4, "is": {"open": true}}}',
        D="oops",
    )
    deliver(E='{"n": 5, "x": null}')
    deliver(A='{"n": 10.5, "since": "2024-01-01"}')
    columns = (
        "_pk",
        "n",
        "unit_price",
        "zip",
        "till__lane",
        "till__is__open",
        "_rescued",
    )
    expected = [
        ("A", Decimal("10.5"), None, None, None, None, []),
        ("B", 10, Decimal("2.5"), None, None, None, []),
        ("C", None, None, None, 4, True, [("n", "many")]),
        ("D", None, None, None, None, None, [("$", "oops")]),
        ("E", 5, None, None, None, None, []),
    ]
    assert_rows_equal(things.table.read().select(*columns), expected)
    summary_df = things.describe().where(
        "field_path IN ('n', 'since', 'till.lane', '$')"
    )
    assert_rows_equal(
        summary_df.drop("field_path"),
        [
            ("n", "number", "load-1", 3, 1),
            ("since", "date", "load-4", 1, 0),
            ("till__lane", "whole_number", "load-2", 1, 0),
            (None, None, None, 0, 1),
        ],
    )


def test_source_values_are_preserved_exactly(things, deliver):
    deliver(
        A="""{"long": 12345678901234567.89, "small": 0.0000000001234, "code": 1.50, "rate": 0.5,
              "quoted": "{\\"a\\": 1}", "list": [1.50, {"b": "="}], "none": {},
              "a": {"b": {"c": {"d": {"e": 5}}}}, "p": {"q": 1}, "p.q": 2, "p__q": 3, "P_q": 4}""",
        B='{"code": "x", "quoted": "=="}',
    )
    deliver(C='{"rate": 1e-30}')
    rows = {row["_pk"]: row for row in things.table.read().collect()}
    column_names = {spec.field_path: spec.column_name for spec in things.columns()}
    expected = {
        **{
            "long": Decimal("12345678901234567.89"),
            "small": Decimal("0.0000000001234"),
        },
        **{"code": "1.50", "rate": Decimal("0.5"), "quoted": '{"a": 1}', "none": "{}"},
        **{
            "list": '[1.50,{"b":"="}]',
            "a.b.c.d.e": 5,
            "p.q": 1,
            r"p\.q": 2,
            "p__q": 3,
            "P_q": 4,
        },
    }
    assert {path: rows["A"][name] for path, name in column_names.items()} == expected
    assert (rows["A"]["_rescued"], rows["B"].quoted) == ({}, "==")
    assert (rows["C"].rate, rows["C"]["_rescued"]) == (None, {"rate": "1e-30"})


def test_wide_payload_loads_and_exceeding_max_columns_raises(things, deliver):
    deliver(A=json.dumps({f"f{n}": "x" for n in range(520)}))
    assert_rows_equal(
        things.describe().selectExpr("count(*)", "sum(filled_rows)"), [(520, 520)]
    )
    things.max_columns = 520
    with pytest.raises(evolving.TooManyColumnsError):
        deliver(B='{"oneTooMany": 1}')
    assert len(things.table.commits()) == 1


def test_load_is_idempotent_and_picks_up_late_arriving_records(things, deliver):
    deliver(A='{"n": 1}')
    deliver()
    assert len(things.table.commits()) == 1
    deliver(at("2020-01-01"), A='{"n": 2}', B='{"n": 3}')
    assert_rows_equal(things.table.read().select("_pk", "n"), [("A", 1), ("B", 3)])


def test_inferred_columns_match_staging_values(spark, samples, warehouse):
    feed = Feed(spark, str(samples / "sf0.001"))
    summary_df = queries.warehouse_load_evolving_schema(
        spark, feed.folder, warehouse.root
    )
    added_columns_df = summary_df.where("entity = 'orders' AND added_in = 'load-2'")
    expected = [("channel__kind", "text"), ("channel__lane", "whole_number")]
    assert_rows_equal(added_columns_df.select("column_name", "kind"), expected)
    columns = ("customer_id", "status", "ordered_at", "paid_at")
    flat_df = (
        evolving.FlatTable(warehouse, "orders").table.read().select("_pk", *columns)
    )
    assert_rows_equal(flat_df, rows_of(feed.current("orders", *columns)))


def test_schema_drift_stores_or_rescues_every_value(spark, samples):
    def count_leaves(value) -> int:
        is_nested = isinstance(value, dict) and value
        return (
            sum(map(count_leaves, value.values())) if is_nested else value is not None
        )

    log = read_table(samples / "sf0.001", "franchise_feed")
    log.sort(key=lambda row: (row["_extracted_at"], row["delivery_id"]))
    counts = Counter()
    for (entity, _), text in {
        (row["entity"], row["pk"]): row["raw_data"] for row in log
    }.items():
        payload = brute_force.parse(text)
        counts[entity] += (
            sum(map(count_leaves, payload.values())) if isinstance(payload, dict) else 1
        )
    summary_df = queries.franchise_schema_drift(spark, str(samples / "sf0.001"))
    totals_df = (
        summary_df.selectExpr("entity", "filled_rows + rescued_rows")
        .groupBy("entity")
        .sum()
    )
    assert_rows_equal(totals_df, counts.items())
