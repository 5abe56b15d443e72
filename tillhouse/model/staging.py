"""Staging views, and the quarantine for values that fail to cast and appear in them as null."""

from pyspark.sql import DataFrame

from tillhouse.model.warehouse import Warehouse
from tillhouse.operators.union import union_with_source
from tillhouse.runtime.concurrency import map_concurrently
from tillhouse.runtime.scratch import materialize_each, temporary_scratch
from tillhouse.sources.feed import Records
from tillhouse.sources.rejects import cast_rejects


class StagingCastError(ValueError):
    """Raised in strict mode when values cannot be cast to their declared type."""


def publish_view(records: Records, entity: str) -> DataFrame:
    """Publish an entity's current, typed records as the temp view `stg_<entity>`."""
    staged = records.current(entity)
    staged.createOrReplaceTempView(f"stg_{entity}")
    return staged


def publish_views(warehouse: Warehouse) -> None:
    """Publish every entity's staging view as a temp view and in the warehouse catalog.

    Catalog views are not materialised, so they reflect later loads without being recreated.
    """

    def publish(entity: str) -> None:
        staged = warehouse.current(entity)
        view_name = f"{warehouse.view_prefix}stg_{entity}"
        staged.createOrReplaceTempView(view_name)
        if warehouse.catalog:
            table_name = _backing_table_name(warehouse, entity)
            warehouse.catalog.show_table(
                view_name, table_name, warehouse.loaded(entity), staged.columns
            )

    map_concurrently(warehouse.spark, warehouse.entities, publish)


def refresh_catalog_view(warehouse: Warehouse, entity: str) -> None:
    """Refresh an entity's catalog view, if it has one, to reflect the latest load."""
    if warehouse.catalog:
        warehouse.catalog.follow(
            _backing_table_name(warehouse, entity), warehouse.loaded(entity)
        )


@temporary_scratch()
def quarantine_rejects(
    warehouse: Warehouse, deliveries: dict[str, DataFrame], strict: bool = False
) -> DataFrame:
    """Quarantine and return each entity's cast rejects. If `strict`, raise when there are any."""
    rejects = materialize_each(
        {
            entity: cast_rejects(df, warehouse.entities[entity])
            for entity, df in deliveries.items()
        }
    )
    table = warehouse.quarantine("cast_rejects")
    table.replace(union_with_source(rejects, "entity"))
    quarantined = table.read()
    if strict and (count := quarantined.count()):
        raise StagingCastError(
            f"{count} unreadable values, listed in {table.commits()[-1].path}"
        )
    return quarantined


def _backing_table_name(warehouse: Warehouse, entity: str) -> str:
    return f"{warehouse.view_prefix}loaded_{entity}"
