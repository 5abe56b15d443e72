"""Surrogate keys: hashes of natural keys, so that any task can compute them without a lookup."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5

from tillhouse.functions.columns import ColumnOrName, column

NULL_MARKER = "_surrogate_key_null_"


def surrogate_key(*cols: ColumnOrName, null_marker: str = NULL_MARKER) -> Column:
    """Return the MD5 hex digest of the columns, cast to strings and joined with `-`.

    Nulls are hashed as `null_marker` to distinguish them from empty strings. Pass an empty marker
    to reproduce legacy keys, which treat the two as equal.
    """
    if not cols:
        raise ValueError("a surrogate key needs at least one column")
    string_cols = [
        coalesce(column(col).cast("string"), lit(null_marker)) for col in cols
    ]
    return md5(concat_ws("-", *string_cols))
