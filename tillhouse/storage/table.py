"""Merge-on-read Parquet tables with atomic commits.

Each write goes to a new numbered directory and is committed only when Spark adds `_SUCCESS`, so an
interrupted job leaves the table unchanged. An upsert writes only the changed rows, so its cost
scales with the size of the change rather than the table. Nothing is overwritten or deleted.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from tillhouse.functions.columns import column
from tillhouse.operators.dedupe import deduplicate
from tillhouse.operators.union import union_by_name, union_with_source
from tillhouse.runtime.inline import inline_table
from tillhouse.runtime.scratch import estimated_bytes
from tillhouse.storage.buckets import prune_buckets, read_bucketed, write_bucketed
from tillhouse.storage.files import Folder

log = logging.getLogger(__name__)

# Commit types: a full snapshot, a set of changed rows, or all changes since the last snapshot.
FULL = "full"
DELTA = "delta"
CUMULATIVE = "cumulative"
# Tombstone flag: upserting a row with this column set to true deletes its key.
DELETED_COLUMN = "_deleted"
MAX_DELTAS = 16
# Compaction rewrites the full table only once the deltas reach this fraction of the base size.
REWRITE_THRESHOLD = 0.2
# Unlike the default codec, zstd compresses hexadecimal keys to half their size.
CODEC = "zstd"
_COMMIT_NUMBER_WIDTH = 8
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "compression": CODEC,
}


@dataclass(frozen=True)
class Commit:
    """A completed write. The label identifies the run or batch that produced it."""

    number: int
    kind: str
    buckets: int
    label: str
    path: str

    @property
    def schema_file(self) -> str:
        """The path of this commit's schema file, relative to the table directory."""
        return _schema_file(self.number)


class Table:
    """A directory-backed table that supports one writer at a time.

    With a `key`, whose columns must not be null, writes are upserts; otherwise they are appends.
    A write is skipped if its label is already committed, which makes job restarts idempotent.

    With `buckets`, a keyed table's base snapshot is bucketed by key, so deltas of any size can be
    merged without shuffling it. A new bucket count takes effect on the next full write. A
    full-refresh-only table can instead be partitioned by the `partition_by` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        buckets: int = 0,
        max_deltas: int = MAX_DELTAS,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.buckets = buckets if key else 0
        self.max_deltas = max_deltas
        self.partition_by = list(partition_by)
        self._folder = Folder(spark, path)
        self._names: list[str] = []
        self._finished: dict[str, Commit] = {}
        self._frames: dict[str, DataFrame] = {}

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        dir_names = self._attempts()
        for name in dir_names:
            if name not in self._finished and self._folder.holds(f"{name}/_SUCCESS"):
                self._finished[name] = self._commit_in(name)
        return [self._finished[name] for name in dir_names if name in self._finished]

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.commits())

    def find(self, label: str) -> Commit | None:
        """Return the commit with this label, or None."""
        return next(
            (commit for commit in self.commits() if commit.label == label), None
        )

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return self.find(label) is not None

    def live(self, before: Commit | None = None) -> list[Commit]:
        """Return the active base and delta commits, either now or just `before` a given commit."""
        commits = [
            c for c in self.commits() if before is None or c.number < before.number
        ]
        since_snapshot = _commits_from_last(commits, FULL)
        return since_snapshot[:1] + _commits_from_last(since_snapshot[1:], CUMULATIVE)

    def read(self, before: Commit | None = None) -> DataFrame:
        """Read the table as of now or just `before` a commit, isolated from later writes."""
        base_df, deltas_df = self.layers(before)
        return _merge_deltas(base_df, deltas_df, self.key)

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with `schema` if it has no commits."""
        return self.read() if self.exists() else inline_table(self.spark, [], schema)

    def layers(
        self, before: Commit | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the base snapshot and any deltas, tagged with `_commit` if there are several."""
        active_commits = self.live(before)
        if not active_commits:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        base_commit, *delta_commits = active_commits
        if len(delta_commits) <= 1:
            return self.rows_of(base_commit), (
                self.rows_of(delta_commits[0]) if delta_commits else None
            )
        fields = {
            field.name: field
            for commit in delta_commits
            for field in self.schema_of(commit)
        }
        reader = self.spark.read.schema(StructType(list(fields.values())))
        deltas_df = reader.parquet(*(commit.path for commit in delta_commits))
        commit_number_sql = f"int(left(substring_index(_metadata.file_path, '/', -2), {_COMMIT_NUMBER_WIDTH})) AS _commit"
        return self.rows_of(base_commit), deltas_df.selectExpr("*", commit_number_sql)

    def schema_of(self, commit: Commit) -> StructType:
        """Return the schema stored with a commit."""
        return StructType.fromJson(json.loads(self._folder.read(commit.schema_file)))

    def rows_of(self, commit: Commit) -> DataFrame:
        """Return the rows written by a commit."""
        if commit.path not in self._frames:
            self._frames[commit.path] = self._open(commit)
        return self._frames[commit.path]

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match `keys_df`, using a semi join on all of its columns.

        If those columns include the table's key, buckets that cannot contain a match are pruned.
        """
        base_df, deltas_df = self.layers()
        buckets = self.live()[0].buckets
        if buckets and self.key and set(self.key) <= set(keys_df.columns):
            base_df = prune_buckets(base_df, keys_df, self.key, buckets)
        return _merge_deltas(base_df, deltas_df, self.key).join(
            keys_df.distinct(), keys_df.columns, "left_semi"
        )

    def ahead_of(self, downstream: "Table") -> list[Commit]:
        """Return the labelled commits after the last one whose label is also in `downstream`."""
        downstream_labels = {commit.label for commit in downstream.commits()}
        labelled_commits = [commit for commit in self.commits() if commit.label]
        last_synced = max(
            (c.number for c in labelled_commits if c.label in downstream_labels),
            default=0,
        )
        return [commit for commit in labelled_commits if commit.number > last_synced]

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Replace the table's contents with `df`. Readers see the old data until the commit."""
        self._commit(df, FULL, label)

    def write(self, df: DataFrame, label: str = "") -> DataFrame:
        """Upsert `df`, which must be unique by key, or append it if the table has no key.

        Creates the table if needed and adds any new columns to its schema. Deltas are compacted
        once there are more than `max_deltas`. Returns the committed rows.
        """
        commit = self._commit(df, DELTA, label)
        if len(self.live()) > self.max_deltas + 1:
            self._compact()
        return self.rows_of(commit)

    def superseded(self) -> list[str]:
        """Return directories whose Parquet files new reads do not need, for a retention policy."""
        active_commits = self.live()
        return [
            commit.path for commit in self.commits() if commit not in active_commits
        ]

    def _attempts(self) -> list[str]:
        """Return the directory names of all writes, including uncommitted ones.

        Each write creates its schema file first, so the cached listing is valid until the next
        schema file appears.
        """
        if not self._names or self._folder.holds(
            _schema_file(_next_commit_number(self._names))
        ):
            self._names = [name for name in self._folder.names() if name[0].isdigit()]
        return self._names

    def _compact(self) -> None:
        base_df, deltas_df = self.layers()
        sizes = [estimated_bytes(self.rows_of(commit)) for commit in self.live()]
        if sum(sizes[1:]) >= REWRITE_THRESHOLD * sizes[0]:
            self._commit(_merge_deltas(base_df, deltas_df, self.key), FULL, "")
        else:
            self._commit(_deduplicate_deltas(deltas_df, self.key), CUMULATIVE, "")

    def _commit(self, df: DataFrame, kind: str, label: str) -> Commit:
        if label and (existing_commit := self.find(label)):
            log.info("already written: %s", existing_commit.path)
            return existing_commit
        commit_number = _next_commit_number(self._attempts())
        buckets = self.buckets if kind == FULL or not self.exists() else 0
        dir_name = f"{commit_number:0{_COMMIT_NUMBER_WIDTH}d}-{kind}-{buckets}-{quote(label, safe='')}"
        commit = self._commit_in(dir_name)
        # Store the schema so readers can skip inference, which fails if a write produced no files.
        self._folder.write(commit.schema_file, df.schema.toNullable().json())
        if buckets:
            write_bucketed(df, commit.path, self.key, buckets, **_WRITE_OPTIONS)
        else:
            df.write.options(**_WRITE_OPTIONS).parquet(
                commit.path, partitionBy=self.partition_by
            )
        self._names = sorted({*self._names, dir_name})
        if kind != DELTA:
            self._frames.clear()
        log.info("written: %s", commit.path)
        return commit

    def _commit_in(self, dir_name: str) -> Commit:
        commit_number, kind, buckets, label = dir_name.split("-", 3)
        path = f"{self._folder.absolute}/{dir_name}"
        return Commit(int(commit_number), kind, int(buckets), unquote(label), path)

    def _open(self, commit: Commit) -> DataFrame:
        schema = self.schema_of(commit)
        if commit.buckets and self.key:
            return read_bucketed(
                self.spark, commit.path, schema, self.key, commit.buckets
            )
        return self.spark.read.schema(schema).parquet(commit.path)


def read_union(tables: Mapping[str, Table], source_col: str) -> DataFrame:
    """Union tables that share a key, with the table name in a leading `source_col` column.

    Deltas are merged in a single pass rather than once per table.
    """
    layers = {name: table.layers() for name, table in tables.items()}
    bases_df = union_with_source(
        {name: base_df for name, (base_df, _) in layers.items()}, source_col
    )
    deltas_by_table = {
        name: deltas_df
        for name, (_, deltas_df) in layers.items()
        if deltas_df is not None
    }
    key = [source_col, *next(iter(tables.values())).key]
    return _merge_deltas(
        bases_df,
        union_with_source(deltas_by_table, source_col) if deltas_by_table else None,
        key,
    )


def _schema_file(commit_number: int) -> str:
    return f"schemas/{commit_number}.json"


def _next_commit_number(dir_names: list[str]) -> int:
    return 1 + int(dir_names[-1][:_COMMIT_NUMBER_WIDTH]) if dir_names else 1


def _commits_from_last(commits: list[Commit], kind: str) -> list[Commit]:
    indices = [i for i, commit in enumerate(commits) if commit.kind == kind]
    return commits[max(indices, default=0) :]


def _merge_deltas(
    base_df: DataFrame, deltas_df: DataFrame | None, key: list[str]
) -> DataFrame:
    """Apply deltas to the base. Only deltas are deduplicated; the large base is anti-joined."""
    if deltas_df is None:
        return base_df
    if key:
        base_df = base_df.join(deltas_df.select(*key), key, "left_anti").select(
            *map(column, base_df.columns)
        )
    changes_df = _deduplicate_deltas(deltas_df, key)
    if DELETED_COLUMN in changes_df.columns:
        changes_df = changes_df.where(f"{DELETED_COLUMN} IS NOT TRUE").drop(
            DELETED_COLUMN
        )
    return union_by_name([base_df, changes_df])


def _deduplicate_deltas(deltas_df: DataFrame, key: list[str]) -> DataFrame:
    if key and "_commit" in deltas_df.columns:
        deltas_df = deduplicate(deltas_df, key, [desc("_commit")])
    return deltas_df.drop("_commit")
