"""Serve the staging models as catalog views across incremental loads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.columns import quoted
from tillhouse.ingest.intake import plan_next_load
from tillhouse.ingest.load import load_logs
from tillhouse.model import staging
from tillhouse.model.warehouse import Warehouse
from tillhouse.operators.union import union_by_name, union_with_source
from tillhouse.plans.daily import only_run

_MEASURES = """count(*) AS row_count, count_if(updated_at IS NULL) AS undated_rows,
               max(updated_at) AS last_updated, max(extracted_at) AS last_extracted"""


def load_and_query_views(
    warehouse: Warehouse, loads: Sequence[Mapping[str, DataFrame]]
) -> DataFrame:
    """Load successive snapshots of the raw logs, publishing the views after the first load.

    After each load, a new session queries the views by name using only the catalog. The resulting
    metrics are persisted and returned as one row per `view_name` and `load_no`.
    """
    metrics_dfs = []
    with only_run(warehouse):
        for load_no, logs in enumerate(loads, 1):
            metrics_table = warehouse.table(f"state/views_after_load_{load_no}")
            extraction_times = union_by_name(
                log.select("_extracted_at") for log in logs.values()
            )
            if load := plan_next_load(metrics_table, extraction_times):
                load_logs(warehouse, logs)
            if load_no == 1:
                staging.publish_views(warehouse)
            if load:
                metrics_table.replace(
                    _query_views_in_new_session(warehouse, load_no), load.label
                )
            metrics_dfs.append(metrics_table.read())
    return union_by_name(metrics_dfs)


def _query_views_in_new_session(warehouse: Warehouse, load_no: int) -> DataFrame:
    session = warehouse.spark.newSession()
    schema = quoted(warehouse.catalog_schema)
    view_names = [f"stg_{entity}" for entity in warehouse.entities]
    query_prefix = f"SELECT {load_no} AS load_no, {_MEASURES} FROM {schema}."
    return union_with_source(
        {name: session.sql(query_prefix + name) for name in view_names}, "view_name"
    )
