"""Tests for the ingestion jobs. The malformed pages and lines are synthetic."""

import csv
import random
from dataclasses import replace
from datetime import date

import pytest

from tests import brute_force
from tests.comparison import assert_rows_equal, connect_duckdb, rows_of
from tests.feeds import at, read_table, write_feed
from tillhouse.functions.kinds import INT
from tillhouse.ingest import csv_load, queries
from tillhouse.sources.csv import read_csv, read_lines


def changed(key, day):
    return {"id": key, "updatedAt": day and f"2025-12-{day:02}T00:00:00Z"}


def test_csv_load_matches_stdlib_csv_parser(spark, awkward_feed, warehouse):
    def parse_and_validate(text):
        try:
            fields = [field or None for field in next(csv.reader([text], strict=True))]
        except csv.Error:
            fields = []
        if len(fields) != 7:
            return ("wrong_shape", *[None] * 7)
        *ids, raw_amount, raw_paid_at, status, notes = fields
        amount = brute_force.as_money(raw_amount)
        paid_at = brute_force.as_time(raw_paid_at)
        is_invalid = (raw_amount and amount is None) or (
            raw_paid_at and paid_at is None
        )
        return (
            "bad_value" if is_invalid else "loaded",
            *ids,
            amount,
            paid_at,
            status,
            notes,
        )

    lines = read_table(awkward_feed, "payment_csv_lines")
    data_lines = [line for line in lines if line["line_no"] > 1 and line["line_text"]]
    parsed_lines = [
        (line, parse_and_validate(line["line_text"])) for line in data_lines
    ]
    result_df = queries.payment_csv_load(spark, awkward_feed, warehouse.root)
    assert_rows_equal(
        result_df, [(line["line_id"], *row) for line, row in parsed_lines]
    )
    assert_rows_equal(
        spark.table("till_payments"),
        [row[1:] for _, row in parsed_lines if row[0] == "loaded"],
    )
    assert_rows_equal(
        warehouse.quarantine("till_payment_lines")
        .read()
        .select("file_name", "line_no"),
        [
            (line["file_name"], line["line_no"])
            for line, row in parsed_lines
            if row[0] != "loaded"
        ],
    )


def test_line_numbers_are_continuous_across_file_splits(
    spark, warehouse, tmp_path, configure, slicing
):
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    lines = [
        "\ufeffheader",
        *(f"{n},o,m,1,,s," if n % 100 else "torn" for n in range(2, 401)),
    ]
    (tmp_path / "till.csv").write_text("\r\n".join(lines), encoding="utf-8")
    csv_load.load_till_payments(
        warehouse, read_lines(spark, str(tmp_path / "till.csv"))
    )
    rejected_df = warehouse.quarantine("till_payment_lines").read()
    assert_rows_equal(rejected_df.select("line_no"), [(100,), (200,), (300,), (400,)])


def test_read_csv_infers_types_unless_overridden(spark, tmp_path):
    (tmp_path / "seed.csv").write_text('code,n,note\n007,1,"a ""b"", c"\n008,,\n')
    df = read_csv(spark, str(tmp_path / "seed.csv"), {"code": "string"})
    assert_rows_equal(df, [("007", 1, 'a "b", c'), ("008", None, None)])
