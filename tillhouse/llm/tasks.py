"""Helpers for running NumPy code in Spark tasks on size-limited Arrow batches."""

import ctypes
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from itertools import chain
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.functions.columns import ColumnOrName
from tillhouse.llm.arrays import get_string_buffers, chunk_slices, run_start_mask
from tillhouse.runtime.scratch import scratch_dir, temporary_scratch
from tillhouse.storage.files import Folder

# Bytes of text processed at a time. Intermediate arrays use about 30 times as much memory.
MAX_BATCH_BYTES = 3 * 1024 * 1024
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

ColumnBatch = Mapping[str, np.ndarray | pa.Array]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `temporary_scratch` that deletes each step's shuffle files once it is materialized.

    Otherwise, shuffle files from every step of an operator would accumulate on executor disks.
    """
    with _override_conf(
        spark, SHUFFLE_CLEANUP_SETTING, "true"
    ), temporary_scratch() as persist_result:
        yield persist_result


def limit_arrow_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batches sent to Python to about `MAX_BATCH_BYTES` for jobs in this context.

    Spark's default batches are up to 20 times larger, and each has several copies off-heap. A batch
    includes the row that exceeds the limit, so the configured value leaves headroom for that row.
    """
    return _override_conf(spark, BATCH_BYTES_SETTING, str(MAX_BATCH_BYTES * 15 // 16))


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *cols: ColumnOrName
) -> Column:
    """Apply `func` to `cols` as an Arrow UDF, with `return_type` given as a DDL string."""
    _ship_library(SparkSession.active())
    sql_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(sql_type)

    def evaluate_batch(*arrays):
        values = func(*arrays).cast(arrow_type)
        _release_memory()
        return values

    return arrow_udf(evaluate_batch, sql_type)(*cols)


def per_text(
    func: Callable[..., pa.Array], return_type: str, *cols: ColumnOrName
) -> Column:
    """Like `apply_arrow_udf`, but in `MAX_BATCH_BYTES` chunks. The first column must be non-null text."""

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        chunks = chunk_slices(get_string_buffers(arrays[0])[1], MAX_BATCH_BYTES)
        return pa.concat_arrays(
            [func(*(array[chunk] for array in arrays)) for chunk in chunks]
        )

    return apply_arrow_udf(apply_in_chunks, return_type, *cols)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[ColumnBatch]],
    schema: str,
    together: str | None = None,
) -> DataFrame:
    """Apply `func` to each Arrow batch, filling any output columns it omits with nulls.

    If `together` names an integer key column, rows with the same key are contiguous and in the same
    batch. The caller must ensure that each group is small enough to fit in memory.
    """

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        input_batches = _rebatch_by_key(batches, together) if together else batches
        return chain.from_iterable(map(func, input_batches))

    if together:
        df = df.repartition(together).sortWithinPartitions(together)
    return map_partitions(df, process_partition, schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Like `map_batches`, but `func` receives an iterator over all batches in a partition."""
    _ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(batches):
        for columns in func(batches):
            num_rows = len(next(iter(columns.values())))
            all_columns = {
                name: columns.get(name, pa.nulls(num_rows))
                for name in arrow_schema.names
            }
            yield pa.record_batch(all_columns).cast(arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def text_portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks containing about `MAX_BATCH_BYTES` of `text` each."""
    return (
        batch[chunk]
        for chunk in chunk_slices(get_string_buffers(batch["text"])[1], MAX_BATCH_BYTES)
    )


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = np.flatnonzero(run_start_mask(batch[key].to_numpy()))[-1]
        if last_group_start:
            yield batch[:last_group_start]
        pending = batch[last_group_start:]
    if pending is not None:
        yield pending


def _release_memory() -> None:
    """Release freed memory to the OS so that idle workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per SparkContext, so it need not be installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    # If the library was imported from an archive, it was already submitted with the job.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        folder = Folder(spark, scratch_dir(spark, "library"))
        filename = "tillhouse-for-tasks.zip"
        folder.write(filename, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.absolute}/{filename}")
    _contexts_with_library.add(spark.sparkContext)
