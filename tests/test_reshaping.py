import operator
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count_distinct

from tests.comparison import assert_rows_equal
from tests.feeds import at
from tillhouse.operators import reshape, spine, star
from tillhouse.operators.dedupe import deduplicate
from tillhouse.operators.histogram import histogram, width_bucket
from tillhouse.operators.union import union_relations
from tillhouse.sources import catalog


@pytest.fixture
def shirts(table):
    rows = [
        ("S", "red", 1),
        ("S", "red", None),
        ("S", "Sky-Blue", 3),
        ("M", "sky blue", 4),
    ]
    return table("size string, colour string, n int", *rows, (None, None, 5))


def test_star_is_case_insensitive_and_handles_special_characters_in_column_names(table):
    df = table("Id int, `a.b` string, `c d` string, secret string", (1, "", " ", "x"))
    result_df = star.blank_to_null(
        star.star(df, ["SECRET", "unknown"], prefix="p_", suffix="_s")
    )
    assert result_df.columns == ["p_Id_s", "p_a.b_s", "p_c d_s"]
    assert_rows_equal(result_df, [(1, None, " ")])
    with pytest.raises(ValueError, match="every column"):
        star.star(df, df.columns)


def test_grouping_by_position(shirts):
    assert_rows_equal(
        star.group_by_first(shirts, 1).sum("n"), [("S", 4), ("M", 4), (None, 5)]
    )


def test_deduplicate_keeps_whole_rows_and_is_idempotent(shirts):
    deduplicated_df = deduplicate(shirts, ["size"], [asc_nulls_first("n")])
    expected = [("S", "red", None), ("M", "sky blue", 4), (None, None, 5)]
    assert_rows_equal(deduplicated_df, expected)
    assert_rows_equal(deduplicate(deduplicated_df, ["size"], ["n"]), expected)


def test_pivot_cells_options(shirts):
    cells = [
        *reshape.pivot_cells("colour", ["red", "Sky-Blue"], slug=True),
        *reshape.pivot_cells(
            "n", [3], F.max, col("n"), None, operator.ge, prefix="from_"
        ),
        *reshape.pivot_cells(
            "size", ["S"], count_distinct, col("colour"), None, suffix="_hues"
        ),
    ]
    wide_df = shirts.groupBy("size").agg(*cells)
    assert wide_df.columns == ["size", "red", "sky_blue", "from_3", "S_hues"]
    assert_rows_equal(
        wide_df, [("S", 2, 1, 3, 2), ("M", 0, 0, 4, 0), (None, 0, 0, 5, 0)]
    )


def test_dynamic_pivot_merges_values_by_slug_and_enforces_max_values(shirts, configure):
    wide_df = reshape.dynamic_pivot(shirts, ["size"], "colour", "n", "_n")
    assert wide_df.columns == ["size", "red_n", "sky_blue_n"]
    assert_rows_equal(wide_df, [("S", 1, 3), ("M", 0, 4)])
    configure({"spark.sql.pivotMaxValues": "1"})
    with pytest.raises(ValueError, match="more than 1"):
        reshape.dynamic_pivot(shirts, ["size"], "colour", "n")


def test_unpivot_keeps_nulls_and_casts_mixed_types(table):
    df = table("Id int, `is new` boolean, born date, junk int", (1, True, None, 9))
    long_df = reshape.unpivot(
        df, keep=["id"], remove=["JUNK"], name_column="k", value_column="v"
    )
    assert long_df.columns == ["Id", "k", "v"]
    assert_rows_equal(long_df, [(1, "is new", "true"), (1, "born", None)])


def test_union_uses_first_seen_column_names_and_types(table):
    relations = {
        "a": table(
            "id int, Lucky string, t timestamp",
            (1, "pi", at("2024-01-01")),
            (2, "e", None),
        ),
        "b": table("hue string, lucky int, ID bigint", ("red", 7, 3)),
    }
    union_df = union_relations(
        relations, column_override={"T": "date"}, where="id <> 2"
    )
    assert union_df.columns == ["source_relation", "id", "Lucky", "t", "hue"]
    assert_rows_equal(
        union_df, [("a", 1, "pi", date(2024, 1, 1), None), ("b", 3, "7", None, "red")]
    )
    assert union_relations(relations, include=["HUE"], source_column=None).columns == [
        "hue"
    ]
    with pytest.raises(ValueError, match="not both"):
        union_relations(relations, include=["id"], exclude=["hue"])
    with pytest.raises(ValueError, match="no columns"):
        union_relations(relations, include=["nothing"])


def test_tables_are_found_by_pattern_across_schemas(spark, tmp_path):
    for schema in ("shop_north", "shop_south"):
        spark.sql(f"CREATE SCHEMA {schema} LOCATION '{tmp_path / schema}'")
    spark.sql("CREATE TABLE shop_north.Visits_1 USING parquet AS SELECT 1 AS id")
    spark.sql("CREATE VIEW shop_south.visits_2 AS SELECT 2 AS id, 'x' AS door")
    spark.sql("CREATE VIEW shop_south.visits_backup AS SELECT 3 AS id")
    spark.sql("CREATE VIEW shop_south.old_visits AS SELECT 4 AS id")
    union_df = catalog.union_by_pattern(spark, "SHOP%", "VISITS%", exclude="%BACKUP")
    assert_rows_equal(
        union_df,
        [("shop_north", "visits_1", 1, None), ("shop_south", "visits_2", 2, "x")],
    )
    assert list(catalog.tables_by_prefix(spark, "shop_south", "old")) == [
        "shop_south.old_visits"
    ]
    with pytest.raises(ValueError, match="no table matches"):
        catalog.union_by_pattern(spark, "shop%", "nothing")


def test_generate_series_and_date_spine(spark):
    assert_rows_equal(spine.generate_series(spark, 3), [(1,), (2,), (3,)])
    days_df = spine.date_spine(spark, "day", at("2024-03-09"), at("2024-03-12"))
    assert_rows_equal(
        days_df, [(1, at("2024-03-09")), (2, at("2024-03-10")), (3, at("2024-03-11"))]
    )
    assert spine.date_spine(spark, "week", at("2024-03-09"), at("2024-03-01")).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        spine.generate_series(spark, 0)
    with pytest.raises(ValueError, match="unit"):
        spine.date_spine(spark, "fortnight", at("2024-01-01"), at("2025-01-01"))


def test_count_per_period_handles_month_end_start_dates(table):
    times = (
        "2024-01-30",
        "2024-01-31",
        "2024-02-28T23:59",
        "2024-02-29",
        "2024-04-30",
        "2024-05-31",
    )
    df = table("t timestamp", *((at(time),) for time in times), (None,))
    counts_df = spine.count_per_period(
        df, "t", ["month"], at("2024-01-31"), at("2024-05-31"), "n"
    )
    expected = {"2024-01-31": 2, "2024-02-29": 1, "2024-03-31": 0, "2024-04-30": 1}
    assert_rows_equal(
        counts_df.select("period_start", "n"),
        [(at(day), n) for day, n in expected.items()],
    )


def test_width_bucket_assigns_boundary_values_to_upper_bucket(table):
    cents = range(-1, 102)
    df = table("v decimal(12,2)", *((Decimal(cent) / 100,) for cent in cents), (None,))
    expected = [(min(cent + 1, 101),) for cent in cents] + [(None,)]
    assert_rows_equal(df.select(width_bucket("v", 0, 1, 100)), expected)


def test_histogram_includes_empty_buckets(table):
    df = table("v int", (5,), (7,), (2**31 - 1,), (None,))
    expected = [
        (0, None, 0, 0, 0),
        (1, 0, 5, 0, 0),
        (2, 5, 10, 2, 12),
        (3, 10, None, 1, 2**31 - 1),
    ]
    assert_rows_equal(histogram(df, "v", 0, 10, 2), expected)
