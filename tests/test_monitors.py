"""Tests for data quality monitors that persist check results in addition to returning rows."""

from tests.comparison import assert_rows_equal
from tests.feeds import make_raw_record, write_feed
from tillhouse.quality import queries


def test_row_count_failures_are_persisted(spark, warehouse, tmp_path):
    def make_records(*days):
        times = [f"2024-01-0{day}T12:00:00Z" for day in days]
        return [
            make_raw_record(str(pk), "2024-02-01", paidAt=time)
            for pk, time in enumerate(times)
        ]

    feed = write_feed(
        tmp_path,
        raw_orders=make_records(1, 1, 1, 2, 3, 4),
        raw_payments=make_records(1, 2, 3, 3, 3),
    )
    queries.dq_rowcount_compare(spark, feed, warehouse.root)
    checks_df = (
        warehouse.table("monitors/rowcount_compare")
        .read()
        .select("check_name", "failures")
    )
    assert_rows_equal(
        checks_df, [("equal_rowcount", 2 + 0 + 2), ("fewer_rows_than", 2 + 1 + 0)]
    )


def test_only_parseable_values_in_current_records_count_as_populated(
    spark, warehouse, tmp_path
):
    stores = [
        make_raw_record("A", "2024-01-01", city="superseded"),
        make_raw_record(
            "A", "2024-01-02", name="", lat=0, openedDate="soon", Phone="wrong case"
        ),
        make_raw_record(
            "B", "2024-01-01", updated_at="2024-01-01T00:00:00Z", state=None, address={}
        ),
    ]
    methods = [make_raw_record("M", "2024-01-01", isDigital=False, payment_method_id=7)]
    feed = write_feed(tmp_path, raw_stores=stores, raw_payment_methods=methods)
    fields_df = queries.dq_unfilled_fields(spark, feed, warehouse.root)
    populated = [("stores", name) for name in ("id", "name", "lat", "updated_at")]
    populated += [
        ("payment_methods", name) for name in ("id", "isDigital", "payment_method_id")
    ]
    assert_rows_equal(fields_df.where("has_value").drop("has_value"), populated)
    field_counts = dict(
        customers=18, products=15, stores=14, employees=12, payment_methods=8, orders=17
    )
    field_counts |= dict(order_items=11, payments=14, inventory_movements=13)
    assert_rows_equal(fields_df.groupBy("entity").count(), field_counts.items())
    failed_df = warehouse.table("monitors/unfilled_fields").read().where("should_error")
    assert failed_df.count() == sum(field_counts.values()) - len(populated)
