"""The internal document schema shared by the operators.

Operators shuffle only narrow per-document features and join their results back to the text. The
join key, `ROW_KEY`, combines the document ID with a checksum of the text, so that rows with null
or duplicate IDs still get their own results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8, struct

ROW_KEY = ["row_id", "text_crc"]


def documents(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, `text`, `ROW_KEY`, the full input row as `original`, and `extra_columns`.

    Null text becomes an empty string, and invalid UTF-8 bytes become replacement characters.
    Nesting the input columns in the `original` struct avoids name collisions with operator columns
    while still allowing unused columns to be pruned.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        make_valid_utf8(text).alias("text"),
        row_id().alias("row_id"),
        crc32(text).alias("text_crc"),
        struct("*").alias("original"),
        *extra_columns,
    )


def restore_input_rows(df: DataFrame) -> DataFrame:
    """Restore the input rows from the `original` struct."""
    return df.select("original.*")


def row_id() -> Column:
    """Return `doc_id` as a long, replacing null with the minimum 64-bit value."""
    return coalesce(col("doc_id").cast("long"), lit(-(2**63)))
