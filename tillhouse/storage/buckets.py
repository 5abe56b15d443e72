"""Read and write bucketed Parquet directories, which join on the bucket key without a shuffle.

Spark stores bucketing metadata only in the catalog, so reads and writes register a table for the
duration of the call. The table is external, so dropping it does not delete the data files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, regexp_extract
from pyspark.sql.types import StructType

from tillhouse.functions.columns import column, quoted, sql_text


def write_bucketed(
    df: DataFrame, path: str, key: Sequence[str], buckets: int, **options
) -> None:
    """Write one sorted file per bucket to a new directory."""
    writer = df.repartition(buckets, *map(column, key)).write.format("parquet")
    with _temp_table_name(df.sparkSession) as table_name:
        writer.bucketBy(buckets, *key).sortBy(*key).saveAsTable(
            table_name, path=path, **options
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: Sequence[str], buckets: int
) -> DataFrame:
    """Read a directory written by `write_bucketed` with the same key and number of buckets."""
    key_sql = ", ".join(map(quoted, key))
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet LOCATION {sql_text(path)} "
            f"CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {buckets} BUCKETS"
        )
        return spark.table(table_name)


def prune_buckets(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], buckets: int
) -> DataFrame:
    """Filter a `read_bucketed` result to the bucket files that may contain the given keys.

    Triggers a Spark job over `keys_df` that collects at most one ID per bucket.
    """
    key_cols = [column(name).try_cast(df.schema[name].dataType) for name in key]
    matched_buckets = (
        keys_df.select(pmod(F.hash(*key_cols), lit(buckets))).distinct().collect()
    )
    if len(matched_buckets) == buckets:
        return df
    file_bucket_id = regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast("int")
    return df.where(
        file_bucket_id.isin([bucket_id for (bucket_id,) in matched_buckets])
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tillhouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
