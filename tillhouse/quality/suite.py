"""Run a suite of declarative data quality checks and count the failures of each.

The common checks all reduce to counting rows per value. All such checks on a table share one scan
and one aggregation, where partial aggregation combines skewed values before the shuffle. Custom
checks are added through `query_check`. Tables are checked concurrently.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.functions.columns import quoted, sql_text
from tillhouse.operators.union import union_by_name
from tillhouse.quality import group_checks
from tillhouse.runtime.concurrency import map_concurrently
from tillhouse.runtime.inline import inline_table
from tillhouse.runtime.scratch import temporary_scratch

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]
# Maps each table name to its row count and the sum of its amount column.
Totals = Mapping[str, tuple[int, Decimal | None]]
RESULT_SCHEMA = (
    "table_name string, column_name string, check_name string, failures bigint, "
    "should_warn boolean, should_error boolean"
)
# Check IDs start at 0, so negative IDs are free for the internal checks that compute table totals.
_ROWS, _HUNDREDTHS = -1, -2


@dataclass(frozen=True)
class CountRule:
    """A rule that counts rows matching `among`, grouped by `value`; both are SQL over the table.

    `failures` is a SQL expression for each group's failure count. It may reference `row_count` and,
    when a `parent` table and column are set, `has_parent`. Each row adds the integer expression
    `weight` to `row_count`.
    """

    among: str
    value: str = "NULL"
    failures: str = "row_count"
    parent: tuple[str, str] | None = None
    weight: str = "1"


@dataclass(frozen=True)
class QueryRule:
    """A rule that runs a custom `violations` query and applies the SQL aggregate `failures`."""

    violations: Callable[[DataFrame, Tables], DataFrame]
    failures: str


@dataclass(frozen=True)
class Check:
    """A rule on a column, applied to the rows that match the SQL filter `where`.

    `warn_if` and `error_if` are predicates on the failure count. By default, any failure is an
    error.
    """

    table: str
    column: str
    name: str
    rule: CountRule | QueryRule
    where: str = "true"
    warn_if: Callable[[int], bool] = bool
    error_if: Callable[[int], bool] = bool


@dataclass(frozen=True)
class SuiteReport:
    """The outcome of a suite: one `results` row per check, and `passed` if none is in error.

    See `run_suite` for `totals`.
    """

    results: DataFrame
    passed: bool
    totals: Totals | None = None


def not_null(table: str, column: str, **options) -> Check:
    """Build a check that counts one failure per null value."""
    return Check(
        table, column, "not_null", CountRule(f"{quoted(column)} IS NULL"), **options
    )


def unique(table: str, column: str, **options) -> Check:
    """Build a check that counts one failure per distinct non-null value that has duplicates."""
    rule = CountRule(
        f"{quoted(column)} IS NOT NULL", quoted(column), "if(row_count > 1, 1, 0)"
    )
    return Check(table, column, "unique", rule, **options)


def unique_long_key(table: str, column: str, **options) -> Check:
    """Build a `unique` check for a long key in a very large table.

    It needs a separate scan but shuffles less data.
    """

    def find_violations(df: DataFrame, _tables: Tables) -> DataFrame:
        return group_checks.unique_long_key(df, column)

    return query_check(table, column, "unique", find_violations, **options)


def accepted_values(table: str, column: str, values: Sequence[str], **options) -> Check:
    """Build a check that counts one failure per distinct non-null value not in `values`."""
    is_invalid = f"{quoted(column)} NOT IN ({', '.join(map(sql_text, values))})"
    return Check(
        table,
        column,
        "accepted_values",
        CountRule(is_invalid, quoted(column), "1"),
        **options,
    )


def relationships(
    table: str, column: str, to: str, field: str | None = None, **options
) -> Check:
    """Build a referential integrity check against the parent table `to`.

    It counts one failure per row whose non-null key has no parent. Keys are compared as strings.
    """
    key = quoted(column)
    rule = CountRule(
        f"{key} IS NOT NULL", key, "if(has_parent, 0, row_count)", (to, field or column)
    )
    return Check(table, column, "relationships", rule, **options)


def business_rule(table: str, column: str, failure_condition: str, **options) -> Check:
    """Build a check that counts one failure per row matching the SQL `failure_condition`."""
    return Check(
        table, column, "business_rule", CountRule(failure_condition), **options
    )


def query_check(
    table: str,
    column: str,
    name: str,
    find_violations: Callable[[DataFrame, Tables], DataFrame],
    failures_sql: str = "count(*)",
    **options,
) -> Check:
    """Build a check from a custom query.

    `find_violations` takes the filtered table and all tables by name, and returns violating rows.
    """
    return Check(
        table, column, name, QueryRule(find_violations, failures_sql), **options
    )


@temporary_scratch()
def run_suite(
    checks: Sequence[Check],
    tables: Tables,
    amount_cols: Mapping[str, str | None] | None = None,
) -> SuiteReport:
    """Run all checks and return a report.

    A check that cannot be evaluated, e.g. because of a missing column, does not stop the others. It
    is reported as an error with a null failure count.

    `amount_cols` maps table names to an amount column or None. The scan that checks such a table
    also counts its rows and sums that column to two decimal places, for the report's `totals`. A
    table is omitted from `totals` if its sum cannot be computed exactly, or is zero, which could
    also mean there were no values to sum.
    """
    spark = next(iter(tables.values())).sparkSession
    # Without ANSI mode, an overflowing sum would silently wrap around instead of failing.
    if amount_cols is None or spark.conf.get("spark.sql.ansi.enabled") != "true":
        amount_cols = {}
    checks_by_table: dict[str, dict[int, Check]] = defaultdict(dict)
    for check_id, check in enumerate(checks):
        checks_by_table[check.table][check_id] = check
    for name, amount_col in amount_cols.items():
        checks_by_table[name].update(_build_totals_checks(name, amount_col))
    counts = map_concurrently(
        spark,
        checks_by_table,
        lambda name: _count_failures_with_fallback(checks_by_table[name], tables),
    )

    rows = []
    for check_id, check in enumerate(checks):
        failures = counts[check.table][check_id]
        thresholds = (check.warn_if, check.error_if)
        severity_flags = [failures is None or is_met(failures) for is_met in thresholds]
        rows.append((check.table, check.column, check.name, failures, *severity_flags))
    totals = {
        name: table_totals
        for name in amount_cols
        if (table_totals := _extract_totals(counts[name]))
    }
    return replace(build_suite_report(spark, rows), totals=totals)


def build_suite_report(spark: SparkSession, rows: Sequence[tuple]) -> SuiteReport:
    """Build a report from rows matching `RESULT_SCHEMA` and log whether the suite passed."""
    error_count = sum(should_error for *_, should_error in rows)
    if error_count:
        log.warning(
            "suite FAILED: %d of %d checks are in error", error_count, len(rows)
        )
    else:
        log.info("suite passed all %d checks", len(rows))
    return SuiteReport(inline_table(spark, rows, RESULT_SCHEMA), passed=not error_count)


def _build_totals_checks(table: str, amount_col: str | None) -> dict[int, Check]:
    checks = {_ROWS: Check(table, "*", "row_count", CountRule("true"))}
    if amount_col:
        rule = CountRule(
            f"{quoted(amount_col)} <> 0",
            weight=f"round({quoted(amount_col)}, 2) * 100L",
        )
        checks[_HUNDREDTHS] = Check(table, amount_col, "total", rule)
    return checks


def _extract_totals(
    counts: Mapping[int, int | None],
) -> tuple[int, Decimal | None] | None:
    if (row_count := counts[_ROWS]) is None:
        return None
    if _HUNDREDTHS not in counts:
        return row_count, None
    return (
        (row_count, Decimal(counts[_HUNDREDTHS]) / 100) if counts[_HUNDREDTHS] else None
    )


def _count_failures_with_fallback(
    checks: Mapping[int, Check], tables: Tables
) -> dict[int, int | None]:
    """Count failures for all checks in one batch, retrying each individually if the batch fails."""
    try:
        return _count_failures(checks, tables)
    except (PySparkException, KeyError, ValueError) as error:
        if len(checks) > 1:
            return {
                i: _count_failures_with_fallback({i: check}, tables)[i]
                for i, check in checks.items()
            }
        ((check_id, check),) = checks.items()
        log.error(
            "cannot run %s on %s.%s: %s", check.name, check.table, check.column, error
        )
        return {check_id: None}


def _count_failures(checks: Mapping[int, Check], tables: Tables) -> dict[int, int]:
    count_checks = {
        i: check for i, check in checks.items() if isinstance(check.rule, CountRule)
    }
    results = [_evaluate_count_rules(count_checks, tables)] if count_checks else []
    for check_id, check in checks.items():
        if check_id not in count_checks:
            violations = check.rule.violations(
                tables[check.table].where(check.where), tables
            )
            failures_sql = f"CAST({check.rule.failures} AS bigint) AS failures"
            results.append(
                violations.selectExpr(f"{check_id} AS check_no", failures_sql)
            )
    failures_by_check = dict(union_by_name(results).collect())
    return {check_id: failures_by_check.get(check_id) or 0 for check_id in checks}


def _evaluate_count_rules(checks: Mapping[int, Check], tables: Tables) -> DataFrame:
    """Unpivot checked and parent rows into one entry per matching check, then sum the failures."""
    entries_by_table = defaultdict(list)
    for check_id, check in checks.items():
        rule = check.rule
        condition = f"({check.where}) AND ({rule.among})"
        entries_by_table[check.table].append(
            _count_entry_sql(check_id, condition, rule.value, rule.weight)
        )
        if rule.parent:
            parent, key = rule.parent
            entries_by_table[parent].append(
                _count_entry_sql(check_id, "true", quoted(key), "0", is_parent=True)
            )
    columns = "check_no, value, weight, parent"
    unpivoted = union_by_name(
        tables[name].selectExpr(
            f"stack({len(entries)}, {', '.join(entries)}) AS ({columns})"
        )
        for name, entries in entries_by_table.items()
    )
    when_clauses = " ".join(
        f"WHEN {i} THEN {check.rule.failures}" for i, check in checks.items()
    )
    return (
        unpivoted.where("check_no IS NOT NULL")
        .groupBy("check_no", "value")
        .agg(expr("sum(weight) AS row_count"), expr("any(parent) AS has_parent"))
        .groupBy("check_no")
        .agg(expr(f"sum(CASE check_no {when_clauses} END) AS failures"))
    )


def _count_entry_sql(
    check_id: int, condition: str, value: str, weight: str, is_parent: bool = False
) -> str:
    return f"if({condition}, {check_id}, NULL), string({value}), bigint({weight}), {is_parent}"
