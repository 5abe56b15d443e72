"""Tables maintained incrementally from a stream of raw records.

Records can arrive arbitrarily late and must still be applied, so no watermark could evict state.
The stored table therefore serves as the state: each micro-batch reads the existing rows for its
keys, merges, and upserts the result. Merges are order-independent and idempotent, so batch replays
and restarts are safe.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tillhouse.model.warehouse import Warehouse
from tillhouse.operators.dedupe import deduplicate
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.union import union_by_name
from tillhouse.runtime.inline import inline_table
from tillhouse.runtime.scratch import materialize, temporary_scratch
from tillhouse.storage.table import Table
from tillhouse.streaming.landing import run_available_now


class LiveTable(ABC):
    """The warehouse table `live/<name>`. Supports a single writer and multiple readers."""

    def __init__(self, warehouse: Warehouse, name: str, key: Sequence[str]):
        self.warehouse = warehouse
        self.name = name
        self.table = warehouse.table(f"live/{name}", key)

    @abstractmethod
    def prepare(self, raw_df: DataFrame) -> DataFrame:
        """Transform the raw stream into the rows that `merge` expects."""

    @abstractmethod
    def merge(self, batch_df: DataFrame) -> None:
        """Upsert the changes from one micro-batch of prepared rows."""

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()

    def update(self, raw_df: DataFrame) -> DataFrame:
        """Merge all records added since the last update, stop the stream and return `read()`."""
        prepared_df = self.prepare(raw_df)
        checkpoint = f"{self.warehouse.root}/checkpoints/{self.name}"
        run_available_now(
            {checkpoint: prepared_df.writeStream.foreachBatch(self._merge_batch)}
        )
        if not self.table.exists():
            self.merge(
                inline_table(self.warehouse.spark, [], prepared_df.schema.toDDL())
            )
        return self.read()

    @temporary_scratch()
    def _merge_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        self.merge(batch_df)


class LiveTotals(LiveTable):
    """Aggregates by `group_cols` over each record's latest version, tracked in a second table."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        group_cols: Sequence[str],
        record_id_col: str,
    ):
        super().__init__(warehouse, name, group_cols)
        self.records = warehouse.table(f"live/{name}_records", [record_id_col])

    @abstractmethod
    def sums(self) -> dict[str, Column]:
        """Return the per-record expression for each sum aggregate, keyed by output column."""

    def maxima(self) -> dict[str, str]:
        """Return the source column for each max aggregate, keyed by output column."""
        return {}

    def merge(self, batch_df: DataFrame) -> None:
        """Update the aggregates by retracting previous record versions and adding the latest ones.

        The totals are written first, labelled with the records table's current commit count, so
        replaying an interrupted batch does not apply it twice.
        """
        group_cols = self.table.key
        record_key = self.records.key
        candidates_df = union_with_stored_rows(
            self.records, batch_df.withColumn("_is_new", lit(True))
        )
        candidates_df = materialize(candidates_df)
        latest_df = deduplicate(candidates_df, record_key, [desc("extracted_at")]).drop(
            "_is_new"
        )
        previous_df = candidates_df.where("_is_new IS NULL")
        contributions = [
            self._effect(latest_df, 1, ""),
            self._effect(previous_df, -1, "_lost"),
        ]
        if self.table.exists():
            contributions.append(self.table.rows_for(candidates_df.select(*group_cols)))
        max_cols = [
            f"{name}{suffix}" for name in self.maxima() for suffix in ("", "_lost")
        ]
        totals_df = (
            union_by_name(contributions)
            .dropna(subset=group_cols)
            .groupBy(*group_cols)
            .agg(
                *(F.sum(n).alias(n) for n in self.sums()),
                *(F.max(n).alias(n) for n in max_cols),
            )
        )
        if self.maxima() and self.records.exists():
            totals_df = self._with_true_maxima(materialize(totals_df), latest_df)
        commit_label = f"after-{len(self.records.commits())}-writes"
        self.table.write(
            totals_df.select(*group_cols, *self.sums(), *self.maxima()), commit_label
        )
        self.records.write(latest_df)

    def _effect(self, records_df: DataFrame, sign: int, suffix: str) -> DataFrame:
        sum_exprs = [
            (expr.cast("long") * sign).alias(name) for name, expr in self.sums().items()
        ]
        max_exprs = [
            col(source_col).alias(name + suffix)
            for name, source_col in self.maxima().items()
        ]
        return records_df.select(*self.table.key, *sum_exprs, *max_exprs)

    def _with_true_maxima(
        self, totals_df: DataFrame, latest_df: DataFrame
    ) -> DataFrame:
        """Recompute max aggregates from all records, only for groups whose max was retracted."""
        group_cols, maxima = self.table.key, self.maxima()
        needs_recompute = F.expr(
            " OR ".join(f"({name}_lost >= {name}) IS TRUE" for name in maxima)
        )
        stale_df = totals_df.where(needs_recompute)
        if stale_df.isEmpty():
            return totals_df
        unchanged_df = self.records.read().join(
            latest_df, self.records.key, "left_anti"
        )
        group_records_df = lookup_join(
            union_by_name([unchanged_df, latest_df]), stale_df, group_cols, "left_semi"
        )
        recomputed_df = group_records_df.groupBy(*group_cols).agg(
            *(F.max(c).alias(name) for name, c in maxima.items())
        )
        return union_by_name(
            [
                totals_df.where(~needs_recompute),
                stale_df.drop(*maxima).join(recomputed_df, group_cols, "left"),
            ]
        )


def union_with_stored_rows(table: Table, batch_df: DataFrame) -> DataFrame:
    """Union the batch with the stored rows for its keys, parsing the batch only once."""
    if not table.exists():
        return batch_df
    materialized_df = materialize(batch_df)
    return union_by_name(
        [materialized_df, table.rows_for(materialized_df.select(*table.key))]
    )
