"""Materialize intermediate results in the shared checkpoint directory to survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Row, SparkSession

from tillhouse.runtime.concurrency import map_concurrently

_step_checkpoints: ContextVar[list[DataFrame] | None] = ContextVar(
    "made_in_step", default=None
)
# Directories created by `materialize`. Only these are ever deleted by `drop_materialized`.
_checkpoint_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A new path under `spark.checkpoint.dir` that nothing else uses.

    Only a session on a single machine may do without the setting; it gets a temporary folder that
    goes when the process ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = _process_temp_dir()
    return (
        f"{root.rstrip('/')}/tillhouse-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics for later joins.
    The table is deleted by `drop_materialized` or `temporary_scratch`, or on application exit.
    """
    folder = scratch_dir(rows.sparkSession, "rows")
    rows.write.mode("errorifexists").parquet(folder, compression=compression)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _checkpoint_dirs[materialized_df] = folder
    fs, path = _get_fs_and_path(rows.sparkSession, folder)
    fs.deleteOnExit(path)
    if (checkpoints := _step_checkpoints.get()) is not None:
        checkpoints.append(materialized_df)
    return materialized_df


def materialize_each(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize several DataFrames concurrently as separate jobs.

    As branches of a single union, they would get equal shares of the tasks regardless of size.
    """
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(spark, tables, lambda name: materialize(tables[name]))


def materialize_with_metrics(
    rows: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Row]:
    """Materialize `rows` and return the result with a row of aggregate metrics computed over it."""
    materialized_df = materialize(rows)
    return (
        materialized_df,
        materialized_df.agg(
            *(expr.alias(name) for name, expr in metrics.items())
        ).first(),
    )


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`; ignore other DataFrames."""
    for df in dfs:
        if (checkpoint_dir := _checkpoint_dirs.pop(df, None)) is not None:
            fs, path = _get_fs_and_path(df.sparkSession, checkpoint_dir)
            fs.cancelDeleteOnExit(path)
            fs.delete(path, True)


@contextmanager
def temporary_scratch() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables materialized inside the block when it exits.

    DataFrames that read those tables become invalid, so the block must persist its results: either
    to the warehouse or with the yielded function, a `materialize` whose tables outlive the block.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    checkpoints: list[DataFrame] = []
    token = _step_checkpoints.set(checkpoints)
    try:
        yield materialize_in_outer_scope
    finally:
        _step_checkpoints.reset(token)
        drop_materialized(*checkpoints)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a scan, far too high after a join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def stored_bytes(rows: DataFrame) -> int | None:
    """Return the size in bytes of the files backing `rows`.

    Return None if the size is unknown or the plan is more than a projected or filtered scan.
    """
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation":
        return None
    size = plan.relation().sizeInBytes()
    return None if size == plan.conf().defaultSizeInBytes() else size


def _get_fs_and_path(spark: SparkSession, folder: str) -> tuple:
    sc = spark.sparkContext
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(folder)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


@cache
def _process_temp_dir() -> str:
    folder = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file://{folder}"
