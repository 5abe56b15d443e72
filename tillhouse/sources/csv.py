"""CSV readers: fail-fast reads for trusted files and line-level validation for untrusted files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    when,
)

from tillhouse.functions.columns import quoted
from tillhouse.functions.kinds import FieldType
from tillhouse.operators.ordered import group_ordered, row_number
from tillhouse.sources.payloads import select_without_pushdown

LOADED = "loaded"
BAD_VALUE = "bad_value"
WRONG_SHAPE = "wrong_shape"

# Matches a quoted field (inner quotes escaped by doubling), an unquoted field or an empty field.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'


def read_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV files with a header, inferring types unless overridden by `column_types`.

    Empty fields become null, and a malformed line fails the read.
    """
    options = {"header": True, "escape": '"', "mode": "FAILFAST"}
    inferred_types = dict(spark.read.csv(path, inferSchema=True, **options).dtypes)
    if unknown_columns := set(column_types or {}) - set(inferred_types):
        raise ValueError(f"{path} has no column {', '.join(sorted(unknown_columns))}")
    types = {**inferred_types, **(column_types or {})}
    schema = ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in types.items())
    return spark.read.csv(path, schema=schema, **options)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into rows of `file_name`, 1-based `line_no` and `line_text`.

    Large files are still read and numbered in parallel.
    """
    lines_df = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("_block"),
        monotonically_increasing_id().alias("_read_order"),
        col("value").alias("line_text"),
    )
    numbered_lines = group_ordered(
        lines_df, ["file_name"], ["_block", "_read_order"]
    ).add(line_no=row_number())
    return numbered_lines.rows().select("file_name", "line_no", "line_text")


def parse_lines(
    lines_df: DataFrame, column_types: Mapping[str, FieldType]
) -> DataFrame:
    """Add typed columns and a validation `outcome` to CSV lines, skipping headers and empty lines.

    The outcome is `wrong_shape`, with all parsed columns null, if the line has the wrong field
    count or an unclosed quote. It is `bad_value` if a field cannot be parsed as its type; only that
    column is set to null. Otherwise it is `loaded`. Empty fields, quoted or not, become null, and
    text is never trimmed.
    """
    line_pattern = (
        rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{len(column_types) - 1}}}\z"
    )
    fields = regexp_extract_all(
        concat("line_text", lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    split_df = lines_df.where("line_no <> 1 AND line_text <> ''").withColumn(
        "_fields", when(col("line_text").rlike(line_pattern), fields)
    )
    raw_columns = [f"_text{i}" for i in range(len(column_types))]
    unquoted_df = split_df.selectExpr(
        "*",
        *(
            f"{_unquote_sql(f'_fields[{i}]')} AS {raw}"
            for i, raw in enumerate(raw_columns)
        ),
    )
    names = [quoted(name) for name in column_types]
    typed_df = unquoted_df.selectExpr(
        "*",
        *(
            f"{dtype.sql(raw)} AS {name}"
            for dtype, raw, name in zip(column_types.values(), raw_columns, names)
        ),
    )
    cast_failed_sql = " OR ".join(
        f"{raw} IS NOT NULL AND {name} IS NULL" for raw, name in zip(raw_columns, names)
    )
    outcome_sql = (
        f"CASE WHEN _fields IS NULL THEN '{WRONG_SHAPE}' WHEN {cast_failed_sql} THEN '{BAD_VALUE}' "
        f"ELSE '{LOADED}' END AS outcome"
    )
    return select_without_pushdown(typed_df, lines_df.columns, [outcome_sql, *names])


def _unquote_sql(field: str) -> str:
    unescaped_sql = (
        f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    )
    return f"""nullif(if(startswith({field}, '"'), {unescaped_sql}, {field}), '')"""
