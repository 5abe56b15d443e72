"""Register stored tables in the catalog for SQL-only sessions and tools."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.functions.columns import quoted, sql_text
from tillhouse.storage.files import Folder
from tillhouse.storage.table import Table


class CatalogSchema:
    """A catalog schema, created at `location` if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self._spark, self._name = spark, name
        self._location = Folder(spark, location).absolute
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(name)} LOCATION {sql_text(self._location)}"
        )

    def show_whole(self, view_name: str, table: Table) -> None:
        """Create or replace a view over the latest snapshot of a full-refresh-only table."""
        df, path = table.read(), table.commits()[-1].path
        # An empty partitioned table has no files to infer the schema from.
        has_files = bool(df.inputFiles())
        columns_sql = ", ".join(
            f"CAST({quoted(name) if has_files else 'NULL'} AS {sql_type}) AS {quoted(name)}"
            for name, sql_type in df.dtypes
        )
        source = f"parquet.{quoted(path)}" if has_files else "range(0)"
        self._define(view_name, f"SELECT {columns_sql} FROM {source}")

    def show_table(
        self, view_name: str, external_table: str, table: Table, columns: Sequence[str]
    ) -> None:
        """Create or replace a view of a keyed table's current rows. Refresh it with `follow`.

        The view reads `external_table`, where partition 0 is the base snapshot and the other
        partitions are subsequent deltas. Only the deltas are deduplicated, as in `Table.read`.
        """
        source = self._qualified(external_table)
        schema = table.read().select(*columns).dtypes
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {source} ({_columns_ddl(schema)}, _commit int) USING parquet "
            f"PARTITIONED BY (_commit) LOCATION {sql_text(f'{self._location}/{external_table}')}"
        )
        existing_cols = self._spark.table(source).columns
        if new_cols := [
            (name, sql_type) for name, sql_type in schema if name not in existing_cols
        ]:
            self._spark.sql(
                f"ALTER TABLE {source} ADD COLUMNS ({_columns_ddl(new_cols)})"
            )
        self.follow(external_table, table)
        columns_sql, key_sql = (
            ", ".join(map(quoted, names)) for names in (columns, table.key)
        )
        self._define(
            view_name,
            f"""SELECT {columns_sql} FROM {source}
                ANTI JOIN (SELECT {key_sql} FROM {source} WHERE _commit > 0) USING ({key_sql})
                WHERE _commit = 0
                UNION ALL
                SELECT {columns_sql} FROM (
                    SELECT *, row_number() OVER (PARTITION BY {key_sql} ORDER BY _commit DESC) AS _place
                    FROM {source} WHERE _commit > 0
                ) WHERE _place = 1""",
        )

    def follow(self, external_table: str, table: Table) -> None:
        """Sync the partitions of `external_table`, if it exists, with the table's active commits.

        The partitions are external, so dropping one does not delete its data files.
        """
        source = self._qualified(external_table)
        sql = self._spark.sql
        if not self._spark.catalog.tableExists(source):
            return
        base_commit, *delta_commits = table.live()
        target_partitions = {
            "_commit=0": base_commit,
            **{f"_commit={commit.number}": commit for commit in delta_commits},
        }
        existing_partitions = {
            partition for (partition,) in sql(f"SHOW PARTITIONS {source}").collect()
        }
        for partition, commit in target_partitions.items():
            alter_clause = (
                "PARTITION ({}) SET"
                if partition in existing_partitions
                else "ADD PARTITION ({})"
            )
            sql(
                f"ALTER TABLE {source} {alter_clause.format(partition)} LOCATION {sql_text(commit.path)}"
            )
        if stale_partitions := [
            f"PARTITION ({partition})"
            for partition in existing_partitions - target_partitions.keys()
        ]:
            sql(f"ALTER TABLE {source} DROP {', '.join(stale_partitions)}")

    def _define(self, view_name: str, query: str) -> None:
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self._qualified(view_name)} AS {query}"
        )

    def _qualified(self, name: str) -> str:
        return f"{quoted(self._name)}.{quoted(name)}"


def _columns_ddl(columns: Sequence[tuple[str, str]]) -> str:
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns)
