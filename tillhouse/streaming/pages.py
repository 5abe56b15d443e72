"""Ingest records from API pages as they arrive, with exactly-once semantics."""

from pyspark.sql import DataFrame

from tillhouse.model.warehouse import Warehouse
from tillhouse.sources.pages import malformed_pages, page_records
from tillhouse.streaming.landing import run_available_now

RECORD_COLUMNS = (
    "page_id",
    "record_no",
    "entity",
    "run_date",
    "source_key",
    "updated_at",
    "raw_data",
)
# Not every string is a valid directory name, so long entity names are truncated and suffixed with
# a hash. The data files retain the full entity name.
_FOLDER_NAME_SQL = """if(length(url_encode(entity)) <= 50, url_encode(entity),
                     concat(left(url_encode(entity), 50), '-', sha2(entity, 256)))"""


def ingest_pages(warehouse: Warehouse, pages_df: DataFrame) -> DataFrame:
    """Append records from new pages, partitioned by entity, and return all ingested records.

    Malformed pages go to `quarantine/streamed_pages`. Both outputs are file sinks, whose metadata
    logs hide files from uncommitted batches.
    """
    root = warehouse.root
    records_df = page_records(pages_df, warehouse.entities).select(*RECORD_COLUMNS)
    output_df = records_df.selectExpr("*", f"{_FOLDER_NAME_SQL} AS entity_folder")
    records_writer = output_df.writeStream.format("parquet").partitionBy(
        "entity_folder"
    )
    quarantine_writer = malformed_pages(pages_df).writeStream.format("parquet")
    run_available_now(
        {
            f"{root}/checkpoints/records": records_writer.option(
                "path", f"{root}/live/records"
            ),
            f"{root}/checkpoints/malformed_pages": quarantine_writer.option(
                "path", f"{root}/quarantine/streamed_pages"
            ),
        }
    )
    stored_df = warehouse.spark.read.schema(output_df.schema).parquet(
        f"{root}/live/records"
    )
    return stored_df.select(*RECORD_COLUMNS)
