"""Read raw source data from the Parquet tables in the landing directory."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.clock import instant
from tillhouse.operators import scd2
from tillhouse.sources.entities import ENTITIES, Entity

ENVELOPE_SCHEMA = (
    "pk string, raw_data string, updated_at timestamp, _extracted_at timestamp"
)
# A read is narrow if it selects at most this fraction of the staging view's columns.
NARROW_READ_FRACTION = 1 / 3

SCHEMAS = {
    **{f"raw_{entity}": ENVELOPE_SCHEMA for entity in ENTITIES},
    "api_pages": (
        "page_id bigint, pull_id bigint, entity string, run_date date, request_cursor string, "
        "fetched_at timestamp, body string"
    ),
    "extract_watermarks": "entity_name string, last_updated timestamp, updated_at timestamp",
    "payment_csv_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "franchise_feed": f"delivery_id bigint, entity string, {ENVELOPE_SCHEMA}",
    "pages": "page_id bigint, url string",
}


class Records(Protocol):
    """Typed record access for marts, checks and reports, implemented by `Feed` and `Warehouse`."""

    spark: SparkSession
    entities: Mapping[str, Entity]

    def ids(self, entity: str) -> DataFrame:
        """Return the entity's distinct record IDs."""

    def current(self, entity: str, *columns: str) -> DataFrame:
        """Return the ID and `columns` (default: staging view) of each record's latest delivery."""

    def versions(self, entity: str, *columns: str) -> DataFrame:
        """Return SCD2 history: the ID, `columns`, `valid_from` and `valid_to` of each version."""


def latest_deliveries(raw_df: DataFrame) -> DataFrame:
    """Deduplicate by `pk`, keeping the last extracted row regardless of payload timestamps."""
    return scd2.get_latest_changes(raw_df, "pk", "_extracted_at")


def typed_deliveries(raw_df: DataFrame, entity: Entity, *columns: str) -> DataFrame:
    """Parse every raw row into the ID, `columns` and the arrival order columns."""
    return entity.stage(
        raw_df, list(dict.fromkeys([*columns, *scd2.arrival_order_columns(raw_df)]))
    )


class Feed:
    """Reader for `<folder>/<table>.parquet` files or directories, using explicit schemas.

    Each `raw_<entity>` table is an append-only log: a record appears once per delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        entities: Mapping[str, Entity] = ENTITIES,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.entities = entities

    def path(self, table: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table using its schema from `SCHEMAS`."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def deliveries(self, entity: str) -> DataFrame:
        """Read an entity's raw log without parsing the payloads."""
        return self.table(f"raw_{entity}")

    def loads(self, entity: str, boundaries: Sequence[datetime]) -> list[DataFrame]:
        """Split an entity's raw log by extraction time; each boundary starts a new batch."""
        remaining_df = self.deliveries(entity)
        batches = []
        for boundary in sorted(boundaries):
            is_before_boundary = col("_extracted_at") < instant(boundary)
            batches.append(remaining_df.where(is_before_boundary))
            remaining_df = remaining_df.where(~is_before_boundary)
        return [*batches, remaining_df]

    def changes(self, entity: str, *columns: str) -> DataFrame:
        """Return the full change log with the ID, `columns`, `updated_at` and `extracted_at`."""
        spec = self.entities[entity]
        return typed_deliveries(self.deliveries(entity), spec, *columns, "updated_at")

    def ids(self, entity: str) -> DataFrame:
        """Return the entity's distinct record IDs without reading the payloads."""
        return (
            self.deliveries(entity)
            .select("pk")
            .distinct()
            .toDF(self.entities[entity].id_column)
        )

    def current(self, entity: str, *columns: str) -> DataFrame:
        """Return the latest record for each ID. See `Records.current`.

        Narrow reads parse first, so only the selected columns are shuffled. Wide reads shuffle
        about the same amount either way, so they deduplicate before parsing.
        """
        spec = self.entities[entity]
        raw_df = self.deliveries(entity)
        if not columns or len(columns) > NARROW_READ_FRACTION * len(spec.view_columns):
            return spec.stage(latest_deliveries(raw_df), columns)
        typed_df = typed_deliveries(raw_df, spec, *columns)
        return scd2.get_latest_changes(typed_df, spec.id_column).select(
            spec.id_column, *columns
        )

    def versions(self, entity: str, *columns: str) -> DataFrame:
        """Build SCD2 history from the raw log. See `Records.versions`."""
        key = self.entities[entity].id_column
        raw_keys_df = self.deliveries(entity).select("pk").toDF(key)
        history_df = scd2.build_snapshot(
            self.changes(entity, *columns), key, raw_keys_df
        )
        return history_df.select(key, *columns, "valid_from", "valid_to")


class FranchiseFeed(Feed):
    """Reader for the franchise feed: a single log of all entities, sequenced by `delivery_id`."""

    def deliveries(self, entity: str) -> DataFrame:
        """Read the shared log, filtered to one entity."""
        return (
            self.table("franchise_feed").where(col("entity") == entity).drop("entity")
        )
