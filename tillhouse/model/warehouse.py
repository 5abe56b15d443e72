"""Table locations and view names for a warehouse."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.runtime.scratch import estimated_bytes, scratch_dir
from tillhouse.runtime.session import parallelism
from tillhouse.sources.entities import ENTITIES, Entity
from tillhouse.storage.catalog import CatalogSchema
from tillhouse.storage.table import Table

# These fact tables are partitioned by `MONTH_KEY`, the yyyyMM part of their date key.
DATE_KEYS = {
    "fct_sales": "order_date_key",
    "fct_payments": "payment_date_key",
    "fct_inventory_daily": "snapshot_date_key",
    "fct_order_lifecycle": "order_date_key",
}
MONTH_KEY = "month_key"
# Rows for consecutive days are nearly identical in these facts and compress well if kept adjacent.
SNAPSHOT_FACTS = ("fct_inventory_daily",)
# A table only gets more buckets than the default if each would be at least this large.
MIN_BUCKET_BYTES = 128 * 1024


def month_key_expr(fact_name: str) -> Column:
    """Return the expression that derives `MONTH_KEY` from a fact table's date key."""
    return expr(f"int({DATE_KEYS[fact_name]} DIV 100)")


class Warehouse:
    """All persisted warehouse state under one root directory.

        lake/<entity>       the latest raw payload per key
        loaded/<entity>     the same records as typed columns, backing the staging views
        history/<entity>    customer and product version history
        marts/<name>        dimension and fact tables
        refreshed/<name>    the sales fact that is refreshed in place, and its changes
        quarantine/<name>   pages, lines and values that could not be parsed
        live/<name>         streaming output tables, checkpointed in checkpoints/<name>
        state/<name>        watermarks, cursors, completed runs and check results

    If `root` is omitted, an empty warehouse is created in the cluster's scratch space. If
    `catalog_schema` is set, marts and staging views are also registered there for other sessions
    and tools. `buckets` is the bucket count for keyed tables, by default one per cluster core; see
    `Table` and `buckets_for`. `view_prefix` avoids view name collisions between warehouses.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        entities: Mapping[str, Entity] = ENTITIES,
        catalog_schema: str | None = None,
        buckets: int | None = None,
        view_prefix: str = "",
    ):
        self.spark = spark
        self.root = (root or scratch_dir(spark, "warehouse")).rstrip("/")
        self.entities = entities
        self.catalog_schema = catalog_schema
        self.buckets = (
            spark.sparkContext.defaultParallelism if buckets is None else buckets
        )
        self.view_prefix = view_prefix
        self._buckets_given = buckets is not None
        self._tables: dict[str, Table] = {}

    @cached_property
    def catalog(self) -> CatalogSchema | None:
        """The catalog schema that exposes the warehouse to other sessions, if configured."""
        name = self.catalog_schema
        return CatalogSchema(self.spark, name, f"{self.root}/catalog") if name else None

    def table(self, name: str, key: Sequence[str] = (), **layout) -> Table:
        """Return the table at path `name`, relative to the warehouse root."""
        if name not in self._tables:
            path = f"{self.root}/{name}"
            self._tables[name] = Table(
                self.spark, path, key, **{"buckets": self.buckets, **layout}
            )
        return self._tables[name]

    def buckets_for(self, deliveries_df: DataFrame) -> int:
        """Return the bucket count for a table that stores the latest delivery per key.

        Unless `buckets` was set explicitly, a large table gets one bucket per shuffle partition.
        The deduplication shuffle then also buckets the rows, avoiding a second shuffle.
        """
        num_partitions = parallelism(self.spark)
        is_large = estimated_bytes(deliveries_df) >= num_partitions * MIN_BUCKET_BYTES
        return num_partitions if is_large and not self._buckets_given else self.buckets

    def lake(self, entity: str) -> Table:
        """Return the table of an entity's raw payloads, one per key."""
        return self.table(f"lake/{entity}", ["pk"])

    def loaded(self, entity: str) -> Table:
        """Return the table of an entity's typed records, one per key."""
        return self.table(f"loaded/{entity}", [self.entities[entity].id_column])

    def history(self, entity: str) -> Table:
        """Return an entity's version history table."""
        return self.table(
            f"history/{entity}", [self.entities[entity].id_column, "valid_from"]
        )

    def mart(self, name: str) -> Table:
        """Return a published dimension, fact or export table."""
        return self.table(
            f"marts/{name}", partition_by=[MONTH_KEY] if name in DATE_KEYS else []
        )

    def quarantine(self, name: str, key: Sequence[str] = ()) -> Table:
        """Return a quarantine table for rejected input."""
        return self.table(f"quarantine/{name}", key)

    def ids(self, entity: str) -> DataFrame:
        """Return the IDs of an entity's current records; see `Records`."""
        return self.loaded(entity).read().select(self.entities[entity].id_column)

    def current(self, entity: str, *columns: str) -> DataFrame:
        """Return an entity's current records; see `Records`."""
        spec = self.entities[entity]
        return (
            self.loaded(entity)
            .read()
            .select(spec.id_column, *(columns or spec.view_columns))
        )

    def versions(self, entity: str, *columns: str) -> DataFrame:
        """Return an entity's versions with their validity intervals; see `Records`."""
        key = self.entities[entity].id_column
        return (
            self.history(entity).read().select(key, *columns, "valid_from", "valid_to")
        )

    def publish(self, name: str, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite a mart, updating its views only after the write completes."""
        if name in DATE_KEYS:
            sort_columns = (
                [MONTH_KEY] if name in SNAPSHOT_FACTS else [MONTH_KEY, DATE_KEYS[name]]
            )
            df = df.withColumn(MONTH_KEY, month_key_expr(name)).sortWithinPartitions(
                *sort_columns
            )
        self.mart(name).replace(df, label)
        return self.open_mart(name)

    def open_mart(self, name: str) -> DataFrame:
        """Read the latest published version of a mart and register it as a temp view.

        Fact views also expose `MONTH_KEY` so that SQL queries can use partition pruning.
        """
        table = self.mart(name)
        published_df = table.read()
        published_df.createOrReplaceTempView(self.view_prefix + name)
        if self.catalog:
            self.catalog.show_whole(self.view_prefix + name, table)
        return published_df.drop(MONTH_KEY) if name in DATE_KEYS else published_df

    def fact_between(self, name: str, start_date: date, end_date: date) -> DataFrame:
        """Read fact rows in an inclusive date range, scanning only matching month partitions."""
        start, end = (int(f"{day:%Y%m%d}") for day in (start_date, end_date))
        pruned_df = (
            self.mart(name)
            .read()
            .where(col(MONTH_KEY).between(start // 100, end // 100))
        )
        return pruned_df.where(col(DATE_KEYS[name]).between(start, end)).drop(MONTH_KEY)
