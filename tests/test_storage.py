import time
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.comparison import assert_rows_equal
from tillhouse.model.warehouse import Warehouse
from tillhouse.runtime.concurrency import map_concurrently
from tillhouse.runtime.scratch import (
    drop_materialized,
    materialize,
    materialize_each,
    scratch_dir,
    temporary_scratch,
)
from tillhouse.storage.files import Folder
from tillhouse.storage.table import Table, read_union

ROW_SCHEMA = "id int, v string"


def test_upserts_replace_by_key_evolve_schema_and_survive_compaction(
    spark, table, tmp_path
):
    target = Table(spark, str(tmp_path), ["id"], max_deltas=2)
    target.write(table(ROW_SCHEMA, (1, "a"), (2, "a"), (3, "a")))
    initial_snapshot = target.read()
    target.write(table(ROW_SCHEMA, (1, "b"), (2, "b")))
    target.write(table(f"{ROW_SCHEMA}, extra int", (1, None, 7), (4, "c", 8)))
    expected = [(1, None, 7), (2, "b", None), (3, "a", None), (4, "c", 8)]
    assert_rows_equal(Table(spark, str(tmp_path), ["id"]).read(), expected)
    assert target.superseded() == []

    target.write(table(ROW_SCHEMA, (5, "d")))
    assert len(target.superseded()) == 4
    assert_rows_equal(target.read(), [*expected, (5, "d", None)])
    assert_rows_equal(initial_snapshot, [(1, "a"), (2, "a"), (3, "a")])


def test_small_deltas_are_compacted_without_rewriting_large_table(
    spark, table, tmp_path
):
    target = Table(spark, str(tmp_path), ["id"], max_deltas=1)
    target.write(spark.range(5_000).selectExpr("int(id)", "md5(string(id)) AS v"))
    for update in [(1, "a"), (2, "b"), (1, "c")]:
        target.write(table(ROW_SCHEMA, update))
    active = [
        commit for commit in target.commits() if commit.path not in target.superseded()
    ]
    assert [(commit.number, commit.kind) for commit in active] == [
        (1, "delta"),
        (6, "cumulative"),
    ]
    assert target.read().count() == 5_000
    assert_rows_equal(target.read().where("length(v) = 1"), [(1, "c"), (2, "b")])


def test_bucketed_base_data_is_not_shuffled(spark, table, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    target = Table(spark, str(tmp_path), ["id"], buckets=8)
    target.write(spark.range(100).selectExpr("int(id)", "'old' AS v"), "run 1/a")
    target.write(table(ROW_SCHEMA, (1, "new"), (100, "new")))

    reopened = Table(spark, str(tmp_path), ["id"])
    matched_df = reopened.rows_for(table("id int", (1,), (2,), (2,), (100,), (101,)))
    assert_rows_equal(matched_df, [(1, "new"), (2, "old"), (100, "new")])
    for df in (matched_df, reopened.read()):
        plan_lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
        scan_index = next(
            i for i, line in enumerate(plan_lines) if "Bucketed: true" in line
        )
        assert not any("Exchange" in line for line in plan_lines[:scan_index])
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_small_key_lookup_prunes_buckets(spark, table, tmp_path):
    target = Table(spark, str(tmp_path), ["id"], buckets=16)
    base_df = target.write(spark.range(1000).selectExpr("id", "'old' AS v"))
    target.write(table("id long, v string", (1, "new")))
    needed = {
        file
        for (file,) in base_df.where("id < 3").select("_metadata.file_name").collect()
    }
    pruned = [
        file
        for file in tmp_path.glob("00000001-*/*.parquet")
        if file.name not in needed
    ]
    assert len(pruned) >= 13
    # Deliberately corrupt the files that should be pruned, so that any read of them fails.
    for file in pruned:
        file.write_bytes(bytes(file.stat().st_size))
    keys = table("id int", (0,), (1,), (2,))
    assert_rows_equal(target.rows_for(keys), [(0, "old"), (1, "new"), (2, "old")])
    assert_rows_equal(target.rows_for(keys.limit(0)), [])


def test_listing_is_cached_until_another_writer_commits(
    spark, table, tmp_path, monkeypatch
):
    writer, other_writer = (Table(spark, str(tmp_path), ["id"]) for _ in range(2))
    writer.write(table(ROW_SCHEMA, (1, "a")))
    calls, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder, "names", lambda folder: calls.append(1) or original_names(folder)
    )
    writer.write(table(ROW_SCHEMA, (2, "b")), "second")
    assert writer.has("second") and not calls
    other_writer.write(table(ROW_SCHEMA, (1, "c")))
    writer.write(table(ROW_SCHEMA, (3, "d")))
    for instance in (writer, other_writer):
        assert_rows_equal(instance.read(), [(1, "c"), (2, "b"), (3, "d")])


def test_labeled_writes_are_idempotent_and_ahead_of_lists_pending_commits(
    spark, table, tmp_path
):
    log, follower = (Table(spark, str(tmp_path / name)) for name in ("log", "follower"))
    for label in ("run 1/a:*", "run 1/a:*", "run 2"):
        log.write(table(ROW_SCHEMA, (1, label)), label)
    follower.write(table(ROW_SCHEMA), "run 1/a:*")
    assert_rows_equal(log.read(), [(1, "run 1/a:*"), (1, "run 2")])
    assert [commit.label for commit in log.ahead_of(follower)] == ["run 2"]


def test_read_union_deduplicates_keys_per_table(spark, table, tmp_path):
    tables = {name: Table(spark, str(tmp_path / name), ["id"]) for name in "ab"}
    for target in tables.values():
        target.write(table(ROW_SCHEMA, (1, "old")))
    tables["b"].write(table(ROW_SCHEMA, (1, "new")))
    assert_rows_equal(read_union(tables, "name"), [("a", 1, "old"), ("b", 1, "new")])


def test_failed_publish_preserves_existing_table_and_views(spark, table, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), catalog_schema="shelf")
    warehouse.publish("prices", table(ROW_SCHEMA, (1, "old")))
    failing_df = spark.range(8).select(
        "id", when(col("id") == 7, raise_error("lost")).cast("string")
    )
    with pytest.raises(PySparkException, match="lost"):
        warehouse.publish("prices", failing_df.toDF("id", "v"))
    for df in (
        warehouse.mart("prices").read(),
        *map(spark.table, ["prices", "shelf.prices"]),
    ):
        assert_rows_equal(df, [(1, "old")])
    warehouse.publish("prices", table(ROW_SCHEMA, (2, "new")))
    assert_rows_equal(spark.table("shelf.prices"), [(2, "new")])


def test_missing_table_error_includes_path(warehouse):
    with pytest.raises(FileNotFoundError, match="marts/nothing"):
        warehouse.mart("nothing").read()


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: "hdfs://shared/checkpoints")
    assert scratch_dir(spark, "rows").startswith("hdfs://shared/checkpoints/")
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(spark, "rows")


def test_temporary_scratch_cleans_up_only_its_own_tables(spark):
    def get_data_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_data_dir(materialize(spark.range(1)))
    with temporary_scratch() as retain:
        inner_dir = get_data_dir(
            materialize_each({"in a thread": spark.range(1)})["in a thread"]
        )
        retained_dir = get_data_dir(retain(spark.range(1)))
        assert inner_dir.exists()
    drop_materialized(spark.read.parquet(str(outer_dir)))
    assert outer_dir.exists() and retained_dir.exists() and not inner_dir.exists()


def test_concurrent_jobs_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ExceptionGroup, match="failed for 0"):
        map_concurrently(spark, "0124", lambda name: results.append(1 / int(name)))
    assert sorted(results) == [0.25, 0.5, 1]
