"""Load schemaless JSON payloads into flat, typed tables with schema inference and evolution.

Each load profiles its payloads and assigns every new field the narrowest type that fits nearly all
of its values. Objects are flattened to any depth, so `{"channel": {"lane": 2}}` has the path
`channel.lane` and populates `channel__lane`. Arrays and empty objects remain JSON strings. An
integer column is widened when a decimal arrives; no other column changes type.

Values are never rounded or dropped. Values that cannot be cast losslessly, and payloads that are
not JSON objects, are preserved verbatim in the `_rescued` map column.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    exists,
    explode,
    expr,
    flatten,
    from_json,
    isnull,
    left,
    length,
    lit,
    map_entries,
    map_from_entries,
    regexp_replace,
    struct,
    substr,
    transform,
    transform_values,
    when,
)

from tillhouse.functions import kinds
from tillhouse.functions.columns import quoted, sql_text
from tillhouse.functions.json_text import encode_json_scalars, decode_json_scalars
from tillhouse.functions.text import snake_case
from tillhouse.ingest.intake import plan_next_load
from tillhouse.model.warehouse import Warehouse
from tillhouse.operators.union import union_by_name
from tillhouse.runtime.inline import inline_table
from tillhouse.runtime.scratch import materialize, temporary_scratch
from tillhouse.sources.feed import latest_deliveries
from tillhouse.sources.payloads import select_without_pushdown, with_parsed_json

# Ordered narrowest first; fields that match none of these fall back to text.
INFERRED_TYPES = (
    kinds.BOOL,
    kinds.WHOLE_NUMBER,
    kinds.NUMBER,
    kinds.EXACT_TIME,
    kinds.DATE,
)
MIN_PARSEABLE_RATIO = 0.9
ROOT_JSON_PATH = "$"

_TYPE_BY_NAME = {
    data_type.name: data_type for data_type in (*INFERRED_TYPES, kinds.TEXT)
}
# A JSON object can contain duplicate keys. Keep the last value, as JSON parsers usually do.
_DEDUPLICATE_PATHS_SQL = """
    if(size(array_distinct(_entries.path)) = size(_entries), _entries, filter(_entries,
       (entry, i) -> array_position(reverse(_entries.path), entry.path) = size(_entries) - i))"""


class TooManyColumnsError(ValueError):
    """Raised when the inferred schema exceeds the table's column limit."""


class FlatColumn(NamedTuple):
    """Metadata for an inferred column: its source field, name, type and the load that added it."""

    field_path: str
    column_name: str
    kind: str
    added_in: str


class FlatTable:
    """A table of an entity's flattened payloads, with one row per primary key (`_pk`).

    A load that would exceed `max_columns` fails without modifying the table. Hitting the limit
    usually means that the source uses IDs as field names.
    """

    def __init__(self, warehouse: Warehouse, entity: str, max_columns: int = 5000):
        self.table = warehouse.table(f"flat/{entity}", ["_pk"])
        self.max_columns = max_columns

    def columns(self) -> list[FlatColumn]:
        """Return the inferred columns, stored as column metadata to stay in sync with the data."""
        load_commits = [commit for commit in self.table.commits() if commit.label]
        schema = self.table.schema_of(load_commits[-1]) if load_commits else []
        return [
            FlatColumn(*field.metadata["flat"])
            for field in schema
            if "flat" in field.metadata
        ]

    @temporary_scratch()
    def load(self, log: DataFrame) -> None:
        """Upsert new records from a raw delivery log, adding columns for any new fields."""
        if next_load := plan_next_load(self.table, log):
            fields = _flatten_latest_payloads(log.where(next_load.is_new))
            columns = self._grown(fields, f"load-{next_load.number}")
            next_load.store(self.table, _cast_fields(fields, columns))

    def describe(self) -> DataFrame:
        """Return one row per column with its populated and rescued row counts.

        Payloads that are not JSON objects are counted in a separate row under the path `$`.
        """
        columns = self.columns()
        paths_sql = f"explode(map(true, {_populated_paths_sql(columns)}, false, map_keys(_rescued)))"
        field_counts = (
            self.table.read()
            .selectExpr(f"{paths_sql} AS (filled, paths)")
            .selectExpr("filled", "explode(paths) AS field_path")
            .groupBy("field_path")
            .agg(count_if("filled"), count_if(~col("filled")))
            .toDF("field_path", "filled_rows", "rescued_rows")
        )
        schema = ", ".join(f"{name} string" for name in FlatColumn._fields)
        column_metadata = inline_table(self.table.spark, columns, schema)
        return column_metadata.join(field_counts, "field_path", "full").fillna(0)

    def _grown(self, fields: DataFrame, load_id: str) -> list[FlatColumn]:
        columns = {spec.field_path: spec for spec in self.columns()}
        used_names = {spec.column_name for spec in columns.values()}
        fixed_type_paths = [
            path
            for path, spec in columns.items()
            if spec.kind != kinds.WHOLE_NUMBER.name
        ]
        for profile in _profile_fields(
            fields, [ROOT_JSON_PATH, *fixed_type_paths]
        ).take(self.max_columns + 1):
            path = profile.field_path
            if path not in columns:
                columns[path] = FlatColumn(
                    path,
                    _make_unique_column_name(path, used_names),
                    _infer_type(profile),
                    load_id,
                )
                used_names.add(columns[path].column_name)
            elif profile[kinds.NUMBER.name] > profile[kinds.WHOLE_NUMBER.name]:
                columns[path] = columns[path]._replace(kind=kinds.NUMBER.name)
        if len(columns) > self.max_columns:
            raise TooManyColumnsError(
                f"{self.table.path} would have over {self.max_columns} columns"
            )
        return list(columns.values())


def _flatten_latest_payloads(deliveries: DataFrame) -> DataFrame:
    """Flatten the latest payload per key into `_fields`, a map of field paths to string values.

    Each iteration flattens one level, and only payloads that are still nested go on to the next.
    """
    parsed = with_parsed_json(
        latest_deliveries(deliveries), "raw_data", "struct<id: string>", "_object"
    )
    unparsed = array(_make_entry(lit(ROOT_JSON_PATH), concat(lit("="), "raw_data")))
    entries = when(isnull("_object"), unparsed).otherwise(
        _members(encode_json_scalars("raw_data"), lit(""))
    )
    df = parsed.select(
        col("pk").alias("_pk"), "_extracted_at", entries.alias("_entries")
    )
    is_nested = exists("_entries", _is_json_object)
    fields = transform_values(map_from_entries("_entries"), _decode_value)
    output_columns = {
        "_fields": when(~is_nested, fields),
        "_entries": when(is_nested, col("_entries")),
    }
    flattened_dfs = []
    while True:
        df = select_without_pushdown(df, ["_pk", "_extracted_at"], ["_entries"])
        df = df.withColumn("_entries", expr(_DEDUPLICATE_PATHS_SQL))
        df = materialize(df.withColumns(output_columns))
        flattened_dfs.append(df.where("_entries IS NULL").drop("_entries"))
        if (df := df.where("_entries IS NOT NULL")).isEmpty():
            return union_by_name(flattened_dfs)
        df = df.withColumn("_entries", flatten(transform("_entries", _expand_entry)))


def _make_entry(path: Column, sealed: Column) -> Column:
    return struct(path.alias("path"), sealed.alias("sealed"))


def _members(encoded_object: Column, prefix: Column) -> Column:
    """Return a JSON object's members as entries, backslash-escaping ambiguous path characters."""

    def to_entry(member: Column) -> Column:
        name = regexp_replace(substr(member["key"], lit(2)), r"[\\.$]", r"\\$0")
        return _make_entry(concat(prefix, name), member["value"])

    return transform(
        map_entries(from_json(encoded_object, "map<string, string>")), to_entry
    )


def _is_json_object(entry: Column) -> Column:
    return coalesce(entry["sealed"].startswith('{"'), lit(False))


def _expand_entry(entry: Column) -> Column:
    members = _members(entry["sealed"], concat(entry["path"], lit(".")))
    return when(_is_json_object(entry), members).otherwise(array(entry))


def _decode_value(_path: Column, sealed: Column) -> Column:
    return (
        when(sealed.startswith("="), substr(sealed, lit(2)))
        .when(sealed.endswith("="), left(sealed, length(sealed) - 1))
        .otherwise(decode_json_scalars(sealed))
    )


def _profile_fields(fields: DataFrame, excluded_paths: list[str]) -> DataFrame:
    """Count parseable values per type for each non-excluded field, most populated field first."""
    # Most values are plain text, so check the first character to avoid trying every type.
    may_be_typed = expr("contains('-0123456789tf', left(text, 1))")
    parseable_counts = [
        count(when(may_be_typed, t.read("text"))).alias(t.name) for t in INFERRED_TYPES
    ]
    return (
        fields.select(explode("_fields").alias("field_path", "text"))
        .where(col("text").isNotNull() & ~col("field_path").isin(excluded_paths))
        .groupBy("field_path")
        .agg(count("*").alias("filled"), *parseable_counts)
        .orderBy(desc("filled"), "field_path")
    )


def _infer_type(profile: Row) -> str:
    best_type = max(INFERRED_TYPES, key=lambda data_type: profile[data_type.name])
    meets_threshold = profile[best_type.name] >= MIN_PARSEABLE_RATIO * profile.filled
    return best_type.name if meets_threshold else kinds.TEXT.name


def _make_unique_column_name(field_path: str, used_names: set[str]) -> str:
    """Return a unique snake_case name. Leading underscores are reserved for internal columns."""
    name = snake_case(
        re.sub(r"\\.", "_", field_path.replace(r"\$", "")).replace(".", "__")
    )
    if not name[:1].isalpha():
        name = f"field{name}"
    candidates = (f"{name}_{suffix}" for suffix in range(2, len(used_names) + 2))
    return (
        name
        if name not in used_names
        else next(c for c in candidates if c not in used_names)
    )


def _cast_fields(fields: DataFrame, columns: list[FlatColumn]) -> DataFrame:
    cast_columns = []
    for spec in columns:
        raw_value_sql = f"try_element_at(_fields, {sql_text(spec.field_path)})"
        value = expr(_TYPE_BY_NAME[spec.kind].sql(raw_value_sql))
        cast_columns.append(value.alias(spec.column_name, metadata={"flat": spec}))
    typed = select_without_pushdown(
        fields.select("*", *cast_columns),
        ["*"],
        [f"{_populated_paths_sql(columns)} AS _read"],
    )
    rescue_predicate = (
        "(_path, _text) -> _text IS NOT NULL AND NOT array_contains(_read, _path)"
    )
    rescued = expr(f"map_filter(_fields, {rescue_predicate})")
    return typed.withColumn("_rescued", rescued).drop("_fields", "_read")


def _populated_paths_sql(columns: list[FlatColumn]) -> str:
    """Build a SQL expression that lists the field paths of a row's non-null columns."""
    paths = (
        f"nvl2({quoted(c.column_name)}, {sql_text(c.field_path)}, NULL)"
        for c in columns
    )
    return f"array_compact(CAST(array({', '.join(paths)}) AS array<string>))"
