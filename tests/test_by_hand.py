"""Tests for fact tables and reports against hand-calculated rows for the small shop dataset."""

from datetime import date
from decimal import Decimal
from hashlib import md5

import pytest

from tests import shop
from tests.comparison import assert_rows_equal
from tests.feeds import at, write_feed
from tillhouse.plain_sql import list_sql_names
from tillhouse.queries import all_queries


def key(text: str) -> str:
    return md5(text.encode()).hexdigest()


def version(pk: str, day: str) -> str:
    return key(f"{pk}-{day} 00:00:00+00")


ANN = version("ann", "2024-01-01")
VIP_ANN = version("ann", "2025-10-01")
BOB = version("bob", "2024-01-01")
TEA = version("tea", "2024-01-01")
DEARER_TEA = version("tea", "2025-11-10")
HOURS = tuple(map(Decimal, ("0.5", "24.0", "23.6", "48.1")))
# Column types of all other queries are checked by the tests against their reference SQL.
QUERIES_WITHOUT_SQL = sorted(all_queries().keys() - set(list_sql_names()))


def test_stock_cover_reports_top_product_out_of_five(spark, tmp_path):
    extra_rows = {
        "raw_products": [shop.changed(pk, "2024-01-01") for pk in "xyz"],
        "raw_order_items": [shop.line(pk, "O2", pk, 1, 1, 1) for pk in "xyz"],
    }
    tables = {
        name: rows + extra_rows.get(name, []) for name, rows in shop.TABLES.items()
    }
    stock_cover_df = all_queries()["top_product_stock_cover"](
        spark, write_feed(tmp_path, **tables)
    )
    assert_rows_equal(
        stock_cover_df,
        [("tea", "S1", 4, 6, 19, 45.0), ("tea", "S2", 1, None, None, None)],
    )
