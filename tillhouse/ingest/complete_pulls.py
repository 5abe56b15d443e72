"""Incremental extraction that never advances a watermark past missing records.

Pages are not ordered by time, so an incomplete pull may be missing records older than its latest
one. Its records are still written to the lake, but the entity's watermark is not advanced, so the
same range is requested again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillhouse.ingest import lake, page_audit
from tillhouse.ingest.watermarks import DatedExtract
from tillhouse.model.warehouse import Warehouse
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import materialize, temporary_scratch

DECISIONS_TABLE = "state/watermark_decisions"
DECISIONS_SCHEMA = (
    "entity string, run_date date, pulls bigint, incomplete_pulls bigint, records_reached bigint, "
    "newest_update timestamp, watermark_before timestamp, decision string, "
    "watermark_after timestamp"
)
INCOMPLETE_TABLE = "state/incomplete_pulls"

_DECISION_SQL = """CASE WHEN incomplete_pulls > 0 THEN 'held'
                    WHEN newest_update > watermark_before THEN 'advanced' ELSE 'unchanged' END"""


@temporary_scratch()
def extract_complete_pulls(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Upsert records from the pages reachable through each pull's cursors, one run date at a time.

    Returns the watermark decision for every entity and run date processed so far. Incomplete pulls
    are written to `state/incomplete_pulls`, with the watermark to retry from in `ask_again_from`.
    """
    extract = DatedExtract(warehouse, DECISIONS_TABLE, DECISIONS_SCHEMA)
    pending_runs = extract.pending(pages)
    if not pending_runs:
        return extract.progress()
    audited_pages = page_audit.walk_pages(pages, page_audit.PULL_OF_RUN)
    pulls = materialize(
        page_audit.outcomes(pages, audited_pages, page_audit.PULL_OF_RUN)
    )
    reachable_pages = pages.join(audited_pages.where("reached"), "page_id", "left_semi")
    for run_date, run_label in pending_runs.items():
        date_filter = col("run_date") == run_date
        latest_updates = lake.write_records(
            warehouse, reachable_pages.where(date_filter), run_label
        )
        totals = (
            pulls.where(date_filter)
            .groupBy("entity", "run_date")
            .agg(
                count("*").alias("pulls"),
                expr("count_if(outcome <> 'complete') AS incomplete_pulls"),
                F.sum("records_reached").alias("records_reached"),
            )
        )
        decisions = extract.with_watermarks(
            totals.join(latest_updates, "entity", "left"), run_date
        ).selectExpr(
            "*",
            f"{_DECISION_SQL} AS decision",
            "if(decision = 'advanced', newest_update, watermark_before) AS watermark_after",
        )
        stored_decisions = extract.record(decisions, run_label)
        if run_date == max(pending_runs):
            _write_incomplete_pulls(warehouse, pulls, extract.progress(), run_label)
        extract.finish(stored_decisions, run_label)
    return extract.progress()


def _write_incomplete_pulls(
    warehouse: Warehouse, pulls: DataFrame, decisions: DataFrame, run_label: str
) -> None:
    watermarks = decisions.selectExpr(
        "entity", "run_date", "watermark_after AS ask_again_from"
    )
    incomplete = pulls.where("outcome <> 'complete'").select(
        *page_audit.PULL_OF_RUN, "outcome"
    )
    warehouse.table(INCOMPLETE_TABLE).replace(
        lookup_join(incomplete, watermarks, ["entity", "run_date"]), run_label
    )
