"""Look up tables in the Spark catalog by name pattern."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.columns import quoted
from tillhouse.operators.union import union_relations


def tables_by_pattern(
    spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = ""
) -> dict[str, DataFrame]:
    """Return matching tables and permanent views, keyed by lowercase `schema.table` name.

    Patterns use case-insensitive SQL LIKE syntax: `%` matches any text and `_` one character.
    Tables whose name matches `exclude` are skipped.
    """
    table_name = col("tableName")
    table_filter = (
        table_name.ilike(table_pattern)
        & ~table_name.ilike(exclude)
        & ~col("isTemporary")
    )
    schemas = _list_names(
        spark, "SHOW SCHEMAS", "namespace", col("namespace").ilike(schema_pattern)
    )
    return {
        f"{schema}.{table}".lower(): spark.table(f"{schema}.{quoted(table)}")
        for schema in schemas
        for table in _list_names(
            spark, f"SHOW TABLES IN {schema}", "tableName", table_filter
        )
    }


def tables_by_prefix(
    spark: SparkSession, schema: str, prefix: str, exclude: str = ""
) -> dict[str, DataFrame]:
    """Return the tables whose name starts with `prefix`. See `tables_by_pattern`."""
    return tables_by_pattern(spark, schema, f"{prefix}%", exclude)


def union_by_pattern(
    spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = ""
) -> DataFrame:
    """Union matching tables, aligning columns and adding `source_schema` and `source_table`."""
    tables = tables_by_pattern(spark, schema_pattern, table_pattern, exclude)
    if not tables:
        raise ValueError(f"no table matches {schema_pattern}.{table_pattern}")
    return union_relations(tables, source_column="_source").selectExpr(
        "substring_index(_source, '.', 1) AS source_schema",
        "substring_index(_source, '.', -1) AS source_table",
        "* EXCEPT (_source)",
    )


def _list_names(
    spark: SparkSession, statement: str, name_column: str, condition: Column
) -> list[str]:
    return sorted(
        row[name_column] for row in spark.sql(statement).where(condition).collect()
    )
