"""Test that streaming results match batch results despite out-of-order data and restarts."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.comparison import assert_matches_sql, assert_rows_equal, rows_of
from tests.failures import stop_before_write
from tests.feeds import (
    at,
    make_raw_record,
    make_api_page,
    read_table,
    write_feed,
    write_table,
)
from tillhouse import cli
from tillhouse.model.warehouse import Warehouse
from tillhouse.plain_sql import load_sql
from tillhouse.sources.feed import ENVELOPE_SCHEMA, SCHEMAS
from tillhouse.streaming import queries
from tillhouse.streaming.landing import Landing
from tillhouse.streaming.pages import RECORD_COLUMNS, ingest_pages
from tillhouse.streaming.upserts import get_live_tables

# (reference query, source table, live table, last table written in each micro-batch)
JOBS = [
    ("stream_upsert_latest", "raw_order_items", "order_items", "order_items"),
    ("stream_scd2_customers", "raw_customers", "customer_history", "customer_history"),
    ("stream_order_lifecycle", "raw_orders", "order_lifecycle", "order_lifecycle"),
    (
        "stream_payment_alerts",
        "raw_payments",
        "payment_alerts",
        "payment_alerts_records",
    ),
    (
        "stream_stock_balance",
        "raw_inventory_movements",
        "stock_balance",
        "stock_balance_records",
    ),
]
SOURCES = {"stream_landing_ingest": "api_pages", **{job[0]: job[1] for job in JOBS}}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a new job instance, recovering state only from disk."""
    landing = Landing(str(tmp_path / "landing"), ENVELOPE_SCHEMA, files_per_batch=1)
    root = str(tmp_path / "warehouse")

    def update(name: str):
        return get_live_tables(Warehouse(spark, root, buckets=2))[name].update(
            landing.stream(spark)
        )

    return update


@pytest.mark.parametrize(
    "answer, source, job, last_write", JOBS, ids=[job[0] for job in JOBS]
)
def test_handles_late_data_duplicates_and_crash(
    answer, source, job, last_write, run, awkward_feed, tmp_path
):
    rows = sorted(
        read_table(awkward_feed, source),
        key=lambda row: (row["pk"], row["_extracted_at"]),
    )
    write_table(tmp_path / "landing/1.parquet", source, rows[1::2])
    write_table(tmp_path / "landing/2.parquet", source, rows[::2] + rows[:50])
    with stop_before_write(last_write, after=1), pytest.raises(StreamingQueryException):
        run(job)
    assert_matches_sql(run(job), awkward_feed, load_sql(answer))


def test_correction_retracts_movement_from_previous_product_store_key(run, tmp_path):
    def ingest_movement(extracted, store, moved):
        fields = {
            "productId": "P",
            "storeId": store,
            "movementType": "OUT",
            "quantity": 3,
        }
        row = make_raw_record("M", extracted, movedAt=f"{moved}T00:00:00Z", **fields)
        write_table(
            tmp_path / f"landing/{extracted}.parquet", "raw_inventory_movements", [row]
        )
        return run("stock_balance")

    assert_rows_equal(
        ingest_movement("2024-02-01", "wrong", "2024-01-09"),
        [("P", "wrong", -3, 1, at("2024-01-09"))],
    )
    corrected = [("P", "right", -3, 1, at("2024-01-02"))]
    assert_rows_equal(ingest_movement("2024-02-03", "right", "2024-01-02"), corrected)
    assert_rows_equal(ingest_movement("2024-02-02", "late", "2024-01-05"), corrected)


def assert_ingested_records_match(result, pages):
    normalized = [
        (*row[:-1], brute_force.canonicalize_json(row[-1])) for row in rows_of(result)
    ]
    assert_rows_equal(
        normalized,
        [[r[name] for name in RECORD_COLUMNS] for r in brute_force.records(pages)],
    )


def assert_resumes(query, spark, feed, tmp_path):
    """Run a query on half of its source rows, add the rest, then rerun and check the result."""
    source = SOURCES[query.__name__]
    warehouse_dir = str(tmp_path / "warehouse")
    rows = read_table(feed, source)
    for part in (0, 1):
        write_table(
            tmp_path / f"feed/{source}.parquet/{part}.parquet", source, rows[part::2]
        )
        result = query(spark, str(tmp_path / "feed"), warehouse_dir)
    if source == "api_pages":
        assert_ingested_records_match(result, rows)
    else:
        assert_matches_sql(result, feed, load_sql(query.__name__))


@pytest.mark.parametrize("name", SOURCES)
def test_stream_started_from_single_file_picks_up_new_files(
    name, spark, awkward_feed, tmp_path
):
    assert_resumes(getattr(queries, name), spark, awkward_feed, tmp_path)


def test_long_entity_names_with_common_prefix_get_separate_partitions(
    spark, warehouse, tmp_path
):
    pages = [make_api_page(n, "é" * 300 + str(n), [{"id": "A"}]) for n in (1, 2)]
    feed = write_feed(tmp_path / "feed", api_pages=pages)
    assert_ingested_records_match(
        queries.stream_landing_ingest(spark, feed, warehouse.root), pages
    )
    assert len(list(Path(warehouse.root, "live/records").glob("entity_folder=*"))) == 2


def test_new_pages_are_appended_once_regardless_of_mtime(
    spark, awkward_feed, warehouse, tmp_path
):
    pages = read_table(awkward_feed, "api_pages")
    landing = tmp_path / "landing"
    write_table(landing / "1.parquet", "api_pages", pages[::2])
    assert (
        cli.main(
            ["stream-pages", "--warehouse", warehouse.root, "--landing", str(landing)]
        )
        == 0
    )
    write_table(landing / "2.parquet", "api_pages", pages[1::2])
    os.utime(landing / "2.parquet", (0, at("2020-01-01").timestamp()))
    stream = Landing(str(landing), SCHEMAS["api_pages"]).stream(spark)
    assert_ingested_records_match(ingest_pages(warehouse, stream), pages)
    assert Path(warehouse.root, "live/records/entity_folder=orders").is_dir()
    quarantined = spark.read.parquet(
        f"{warehouse.root}/quarantine/streamed_pages"
    ).select("page_id")
    assert_rows_equal(
        quarantined, [(p["page_id"],) for p in pages if not brute_force.is_usable(p)]
    )
