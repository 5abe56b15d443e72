"""Incremental refresh of the sales fact table.

New deliveries can affect sales of any age through corrected lines, cancelled orders, backdated
prices or late-arriving stores. The refresh identifies the potentially affected order lines, rebuilds
only those, and writes the diff to a change log before applying it to the fact table.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import every, expr, struct

from tillhouse.ingest.intake import (
    IncrementalLoad,
    collect_log_stats,
    plan_next_load,
    merge_log_stats,
)
from tillhouse.ingest.load import load_logs
from tillhouse.model import facts
from tillhouse.model.warehouse import Warehouse
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.daily import only_run
from tillhouse.runtime.scratch import materialize, temporary_scratch
from tillhouse.sources.feed import Records
from tillhouse.storage.table import DELETED_COLUMN

SOURCE_ENTITIES = (
    "order_items",
    "orders",
    "customers",
    "products",
    "stores",
    "employees",
)
LINE_KEY = "order_item_id"


class SalesFact:
    """The `refreshed/fct_sales` table and the change log of its refreshes."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.table = warehouse.table("refreshed/fct_sales", [LINE_KEY])
        self.changes = warehouse.table("refreshed/fct_sales_changes")

    def refresh(self, logs: Mapping[str, DataFrame]) -> None:
        """Apply new records from the raw logs of `SOURCE_ENTITIES`. The first call does a full build."""
        warehouse = self._warehouse
        with only_run(warehouse), temporary_scratch():
            self._apply_listed_changes()
            stats = collect_log_stats(logs, [self.table, *map(warehouse.loaded, logs)])
            if load := plan_next_load(
                self.table, merge_log_stats([stats[name] for name in SOURCE_ENTITIES])
            ):
                load_logs(warehouse, logs, stats)
                if self.table.exists():
                    affected_lines = (
                        None
                        if load.whole
                        else _find_affected_lines(warehouse, logs, load)
                    )
                    self.changes.write(self._differences(affected_lines), load.label)
                    self._apply_listed_changes()
                else:
                    self.table.buckets = warehouse.buckets_for(logs["order_items"])
                    self.table.replace(
                        _build_bucketed_fact(warehouse, self.table.buckets), load.label
                    )
        self.table.read().createOrReplaceTempView("fct_sales")

    def last_changes(self) -> DataFrame:
        """Return the latest refresh's changes per line: `action`, `changed_columns`, `old` and `new`."""
        commits = [commit for commit in self.changes.commits() if commit.label]
        empty_df = self.table.read().limit(0)
        return (
            self.changes.rows_of(commits[-1])
            if commits
            else _diff_fact_rows(empty_df, empty_df)
        )

    def _differences(self, lines: DataFrame | None) -> DataFrame:
        """Diff stored fact rows against rows rebuilt from loaded records, for `lines` (all if None)."""
        num_buckets = self.table.live()[0].buckets
        if lines is None:
            return _diff_fact_rows(
                self.table.read(), _build_bucketed_fact(self._warehouse, num_buckets)
            )
        ids = {
            "order_items": lines.select(LINE_KEY),
            "orders": lines.select("order_id"),
        }
        rebuilt_df = _build_bucketed_fact(
            _FilteredRecords(self._warehouse, ids), num_buckets
        )
        return _diff_fact_rows(self.table.rows_for(ids["order_items"]), rebuilt_df)

    def _apply_listed_changes(self) -> None:
        """Apply each pending change set in a single write, including any from an interrupted refresh."""
        for commit in self.changes.ahead_of(self.table):
            changes_df = self.changes.rows_of(commit)
            merge_df = changes_df.selectExpr(
                "coalesce(new, old) AS line", f"new IS NULL AS {DELETED_COLUMN}"
            )
            self.table.write(merge_df.select("line.*", DELETED_COLUMN), commit.label)


class _FilteredRecords:
    """A `Records` view of a warehouse that filters selected entities to the given IDs."""

    def __init__(self, warehouse: Warehouse, ids: Mapping[str, DataFrame]):
        self._warehouse, self._ids = warehouse, ids
        self.spark = warehouse.spark
        self.entities = warehouse.entities
        self.ids = warehouse.ids
        self.versions = warehouse.versions

    def current(self, entity: str, *columns: str) -> DataFrame:
        df = self._warehouse.loaded(entity).rows_for(self._ids[entity])
        return df.select(self.entities[entity].id_column, *columns)


def _build_bucketed_fact(records: Records, num_buckets: int) -> DataFrame:
    """Build the sales fact, partitioned to match its buckets to avoid another shuffle on write."""

    def repartition_by_line_key(lines: DataFrame) -> DataFrame:
        return lines.repartition(num_buckets, LINE_KEY) if num_buckets else lines

    return facts.fct_sales(records, arrange=repartition_by_line_key)


def _find_affected_lines(
    warehouse: Warehouse, logs: Mapping[str, DataFrame], load: IncrementalLoad
) -> DataFrame:
    """Return the line and order IDs of fact rows that the new deliveries may have changed.

    All change conditions are evaluated in one pass over orders and one over lines.
    """

    def read_current(entity: str, *columns: str) -> DataFrame:
        """Read current records, setting `sent` where the latest delivery is new in this load."""
        df = warehouse.current(entity, *columns, "extracted_at")
        df = df.withColumnRenamed("extracted_at", "_extracted_at")
        return df.withColumn("sent", load.is_new).drop("_extracted_at")

    def join_earliest_change(df: DataFrame, entity: str, join_key: str) -> DataFrame:
        """Add `since`, the start of each key's earliest new version. Earlier orders are unaffected."""
        new_versions = warehouse.entities[entity].stage(
            logs[entity].where(load.is_new), ["updated_at"]
        )
        earliest_changes = new_versions.groupBy(join_key).agg(
            F.min("updated_at").alias("since")
        )
        # Materialize so that Spark can broadcast this side if it is small, or else split a skewed key.
        return df.join(materialize(earliest_changes), join_key, "left")

    def flag_new_keys(df: DataFrame, entity: str, join_key: str) -> DataFrame:
        """Flag keys first seen in this load. For stores and employees, only existence affects the fact."""
        ids = (
            logs[entity]
            .groupBy("pk")
            .agg(every(load.is_new))
            .toDF(join_key, f"new_{join_key}")
        )
        return lookup_join(df, ids.where(f"new_{join_key}"), join_key)

    orders = read_current(
        "orders", "customer_id", "store_id", "employee_id", "ordered_at"
    )
    flagged_orders = flag_new_keys(
        flag_new_keys(orders, "stores", "store_id"), "employees", "employee_id"
    )
    flagged_orders = flagged_orders.withColumn(
        "changed", expr("sent OR new_store_id OR new_employee_id")
    )
    changed_orders = (
        join_earliest_change(flagged_orders, "customers", "customer_id")
        .where("changed OR ordered_at >= since")
        .selectExpr("order_id", "true AS order_changed")
    )
    lines = join_earliest_change(
        read_current("order_items", "order_id", "product_id"), "products", "product_id"
    )
    candidates = (
        lookup_join(lines, changed_orders, "order_id")
        .withColumn("changed", expr("sent OR order_changed"))
        .where("changed OR since IS NOT NULL")
    )
    joined_df = lookup_join(
        candidates, orders.select("order_id", "ordered_at"), "order_id"
    )
    return materialize(
        joined_df.where("changed OR ordered_at >= since").select(LINE_KEY, "order_id")
    )


def _diff_fact_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    sides = {"old": old_df, "new": new_df}
    row_struct = struct(*new_df.columns)
    before, after = (
        df.select(LINE_KEY, row_struct.alias(side)) for side, df in sides.items()
    )
    diff_exprs = (
        f"if(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in sorted(old_df.columns)
    )
    return (
        before.join(after, LINE_KEY, "full")
        .where("NOT old <=> new")
        .selectExpr(
            LINE_KEY,
            "nvl2(old, nvl2(new, 'updated', 'deleted'), 'inserted') AS action",
            f"""if(action = 'updated', array_compact(array({", ".join(diff_exprs)})), array())
                AS changed_columns""",
            *sides,
        )
    )
