import re
from pathlib import Path

import pytest

from tests.comparison import assert_rows_equal
from tests.feeds import make_raw_record, write_feed, write_table
from tillhouse import cli
from tillhouse.queries import all_queries


def test_list_queries_prints_every_query_with_description(capsys):
    assert cli.main(["list-queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        cli.main(["query", "nothing", "--feed", "anywhere"])


def test_stream_updates_live_table_queryable_with_sql(spark, warehouse, tmp_path):
    zero_payments = [
        make_raw_record(pk, "2024-01-02", amountPaid=0, paidAt="2024-01-01T09:00:00Z")
        for pk in "AB"
    ]
    write_table(tmp_path / "landing/1.parquet", "raw_payments", zero_payments)
    warehouse_args = ["--warehouse", warehouse.root]
    assert (
        cli.main(
            [
                "stream",
                "payment_alerts",
                "--landing",
                f"{tmp_path}/landing",
                *warehouse_args,
            ]
        )
        == 0
    )
    statement = "SELECT flagged_count, alert FROM live_payment_alerts"
    assert cli.main(["sql", statement, *warehouse_args]) == 0
    assert_rows_equal(spark.sql(statement), [(2, True)])


def test_csv_files_are_loaded(warehouse, tmp_path):
    (tmp_path / "till.csv").write_text("header\n007,o,m,1.50,,paid,\ntorn\n")
    assert (
        cli.main(["load-csv", "--warehouse", warehouse.root, str(tmp_path / "*.csv")])
        == 0
    )
    assert_rows_equal(
        warehouse.mart("till_payments").read().select("payment_id"), [("007",)]
    )
