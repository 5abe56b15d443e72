"""Data quality checks that compare a table with another table or with an expected schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import FractionalType

from tillhouse.functions.columns import column
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.star import columns_except
from tillhouse.operators.union import union_by_name, union_with_source
from tillhouse.quality.row_checks import find_rule_violations
from tillhouse.runtime.inline import inline_table
from tillhouse.sources.payloads import with_parsed_json

# SQL aggregates that turn a check's output into a failure count. Other checks use the row count.
EQUAL_ROWCOUNT_FAILURES = "sum(diff_count)"
FEWER_ROWS_FAILURES = "sum(row_count_delta)"
EQUALITY_FAILURES = "2 * greatest(count_if(which_diff = 'a_minus_b'), count_if(which_diff = 'b_minus_a'))"


def relationships(
    children: DataFrame,
    foreign_key: str,
    parents: DataFrame,
    parent_key: str,
    child_condition: str = "true",
    parent_condition: str = "true",
) -> DataFrame:
    """Return child rows whose non-null foreign key has no parent, after filtering each side."""
    parent_keys = (
        parents.where(parent_condition)
        .select(column(parent_key).alias(foreign_key))
        .distinct()
    )
    child_rows = children.where(child_condition).where(column(foreign_key).isNotNull())
    return lookup_join(child_rows, parent_keys, foreign_key, "left_anti").select(
        *map(column, children.columns)
    )


def find_orphan_keys(
    children: DataFrame, child_id: str, checks: Mapping[str, tuple[str, DataFrame]]
) -> DataFrame:
    """Return `check_name`, `child_id` and `missing_id` for each orphaned foreign key, in one scan.

    `checks` maps each check name to a foreign key column and a DataFrame of distinct parent IDs.
    """
    rules = {}
    for check_name, (foreign_key, parent_ids) in checks.items():
        match_col = f"_found_{len(rules)}"
        children = lookup_join(
            children,
            parent_ids.toDF(foreign_key).withColumn(match_col, lit(True)),
            foreign_key,
        )
        rules[check_name] = (
            column(foreign_key).isNotNull() & isnull(match_col),
            column(foreign_key),
        )
    return find_rule_violations(children, [child_id], rules).select(
        col("rule_name").alias("check_name"),
        column(child_id).alias("child_id"),
        col("checked_value").alias("missing_id"),
    )


def equality(
    a: DataFrame,
    b: DataFrame,
    compare: Sequence[str] = (),
    exclude: Sequence[str] = (),
    precision: int | None = None,
) -> DataFrame:
    """Return the distinct rows found in only one table (the symmetric difference).

    `which_diff` labels each row `a_minus_b` or `b_minus_a`. The comparison is null-safe. Use either
    `compare` or `exclude` to restrict the columns, and `precision` to round fractional columns to
    that many decimal places first.
    """
    if compare and exclude:
        raise ValueError(
            "give either columns to compare or columns to exclude, not both"
        )
    columns = list(compare) or columns_except(a, exclude)
    for df in (a, b):
        available = {name.lower() for name in columns_except(df, exclude)}
        required = {name.lower() for name in columns}
        if mismatched := required - available if compare else required ^ available:
            raise ValueError(
                f"only one of the tables has the columns {', '.join(sorted(mismatched))}"
            )
    counts = _counts_per_side(
        _round_fractional_columns(a, columns, precision),
        _round_fractional_columns(b, columns, precision),
        columns,
    )
    diff_label = expr("if(count_a > 0, 'a_minus_b', 'b_minus_a') AS which_diff")
    return counts.where("count_a = 0 OR count_b = 0").select(
        diff_label, *map(column, columns)
    )


def cardinality_equality(
    a: DataFrame,
    a_col: str,
    b: DataFrame,
    b_col: str,
    sides: tuple[str, str] = ("a", "b"),
) -> DataFrame:
    """Return `side`, the value and `num_rows` for values whose frequency differs between tables."""
    counts = _counts_per_side(a, b.select(column(b_col).alias(a_col)), [a_col])
    counts_by_side = create_map(lit(sides[0]), "count_a", lit(sides[1]), "count_b")
    return (
        counts.where("count_a <> count_b")
        .select(explode(counts_by_side).alias("side", "num_rows"), column(a_col))
        .where("num_rows > 0")
        .select("side", column(a_col), "num_rows")
    )


def compare_row_counts(
    a: DataFrame, b: DataFrame, group_by: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return both tables' row counts per group, with the metrics for the two row count checks.

    `diff_count` is the absolute difference. `row_count_delta` is the amount by which `a` exceeds
    `b`, 1 for a tie, and 0 otherwise. A group missing from one table has a null count there and
    fails neither check, unless `strict` is set, which treats it as 0 rows.
    """
    counts = _counts_per_side(a, b, group_by)
    if group_by and not strict:
        counts = counts.replace(0, None, subset=["count_a", "count_b"])
    return counts.selectExpr(
        "*",
        "abs(count_a - count_b) AS diff_count",
        "if(count_a >= count_b, greatest(count_a - count_b, 1), 0) AS row_count_delta",
    )


def equal_rowcount(
    a: DataFrame, b: DataFrame, group_by: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return the groups whose row counts differ."""
    return compare_row_counts(a, b, group_by, strict).where("diff_count > 0")


def fewer_rows_than(
    a: DataFrame, b: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the groups in which `a` has at least as many rows as `b`."""
    return compare_row_counts(a, b, group_by).where("row_count_delta > 0")


def columns_match_set(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Return each uppercased `column_name` that is `unexpected` in `df` or `missing` from it."""
    actual_cols, expected_cols = (
        {name.upper() for name in names} for names in (df.columns, expected)
    )
    mismatches = [
        (name, "unexpected" if name in actual_cols else "missing")
        for name in actual_cols ^ expected_cols
    ]
    return inline_table(
        df.sparkSession, sorted(mismatches), "column_name string, problem string"
    )


def payload_fields_match_set(
    raw_records: DataFrame, expected: Sequence[str]
) -> DataFrame:
    """Detect schema drift in the top-level fields of raw payloads, like `columns_match_set`.

    `record_count` is the number of records that ever had the field, and `first_seen` is the time of
    the first extract that contained it.
    """
    expected_names = [name.upper() for name in expected]
    is_expected = col("column_name").isin(expected_names)
    observed_fields = (
        with_parsed_json(raw_records, "raw_data", "map<string, string>", "payload")
        .selectExpr("pk", "_extracted_at", "explode(map_keys(payload)) AS field")
        .selectExpr("pk", "_extracted_at", "upper(field) AS column_name")
    )
    expected_fields = inline_table(
        raw_records.sparkSession, zip(expected_names), "column_name string"
    )
    # Count records only for unexpected fields, to avoid shuffling keys for the many expected ones.
    return (
        union_by_name([observed_fields, expected_fields])
        .groupBy("column_name")
        .agg(
            when(is_expected, "missing").otherwise("unexpected").alias("problem"),
            count_distinct(when(~is_expected, col("pk"))).alias("record_count"),
            F.min("_extracted_at").alias("first_seen"),
        )
        .where("problem = 'unexpected' OR first_seen IS NULL")
    )


def _counts_per_side(a: DataFrame, b: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count both tables' rows per group in one null-safe aggregation, avoiding a join."""
    keys = [column(name).alias(name) for name in group_by]
    return (
        union_with_source({"a": a.select(*keys), "b": b.select(*keys)}, "_side")
        .groupBy(*map(column, group_by))
        .agg(
            expr("count_if(_side = 'a') AS count_a"),
            expr("count_if(_side = 'b') AS count_b"),
        )
    )


def _round_fractional_columns(
    df: DataFrame, columns: Sequence[str], precision: int | None
) -> DataFrame:
    df = df.select(*map(column, columns))
    if precision is None:
        return df
    fractional_cols = [
        field.name for field in df.schema if isinstance(field.dataType, FractionalType)
    ]
    return df.withColumns(
        {name: F.round(column(name), precision) for name in fractional_cols}
    )
