"""Extract typed columns from JSON payloads."""

import secrets
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, from_json, lit, when

from tillhouse.functions.columns import column, quoted
from tillhouse.functions.json_text import (
    encode_json_scalars,
    encode_json_key,
    decode_scalar_sql,
)
from tillhouse.functions.kinds import FRACTION, MONEY, PCT, TEXT, FieldType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# The key is random so that a payload cannot spoof the wrapper object it is parsed in.
_SENTINEL = f"w{secrets.token_hex(6)}"

# Match values that the parser may have altered. A string may have been an object, an array or a
# normalized number (including `-0`); a decimal on a rounding boundary may have been rounded to it.
_AMBIGUOUS_VALUE_PATTERNS = {
    TEXT: r'^(?:[\[{]|-?\d+\.\d|0\z|"-?Infinity)',
    MONEY: r"^-?\d++\.(?:\d\d5\z|\d++E)",
    PCT: r"^-?\d++\.(?:\d{4}5\z|\d++E)",
    FRACTION: r"^-?\d++\.(?:\d{4}5\z|\d++E)",
}


@dataclass(frozen=True)
class Field:
    """A mapping from a payload field to a typed column, with an optional SQL default for nulls."""

    source: str
    column: str
    kind: FieldType = TEXT
    default: str | None = None


def with_parsed_json(
    df: DataFrame, json_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse `json_col` as the struct or map type `schema` and add the result as `output_col`.

    The result is null unless the input is exactly one JSON object matching the schema. Spark's
    parser stops at the first closing brace, so the input is parsed as the first value of a wrapper
    map. Trailing content then corrupts the map, drops its final sentinel entry or adds an entry.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":{{"":'), column(json_col), lit(f',"{_SENTINEL}":null}}}}')
    )
    wrapper_schema = f"{_SENTINEL} map<string, {schema}>, broken string"
    entries = f"_wrapper.{_SENTINEL}"
    is_valid = (
        f"_wrapper.broken IS NULL AND map_keys({entries}) = array('', '{_SENTINEL}')"
    )
    parsed_df = df.withColumn(
        "_wrapper", from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)
    )
    return parsed_df.selectExpr(
        "* EXCEPT (_wrapper)",
        f"if({is_valid}, get(map_values({entries}), 0), NULL) AS {output_col}",
    )


def select_without_pushdown(
    df: DataFrame, passthrough: Sequence[str], expressions: Sequence[str]
) -> DataFrame:
    """Select the SQL `passthrough` and `expressions`, evaluating the latter once per row.

    Predicate pushdown inlines projected expressions into filters, which would reparse the payload
    for every condition. Using a generator prevents this, as Spark does not push filters through it.
    """
    return df.selectExpr(
        *passthrough, f"inline(array(struct({', '.join(expressions)})))"
    )


def string_struct_schema(names: Sequence[str]) -> str:
    """Return the DDL for a struct with one string field per distinct name."""
    return f"struct<{', '.join(f'{quoted(name)}: string' for name in dict.fromkeys(names))}>"


def extract_encoded_fields(payload_col: str, fields: Sequence[Field]) -> Column:
    """Extract fields from a valid JSON object into a struct with encoded keys and values."""
    return from_json(
        encode_json_scalars(payload_col),
        string_struct_schema([encode_json_key(field.source) for field in fields]),
    )


def read_fields(
    df: DataFrame,
    fields: Sequence[Field],
    passthrough: Sequence[str],
    payload_col: str = "raw_data",
) -> DataFrame:
    """Select the `passthrough` SQL expressions, then one typed column per JSON payload field.

    A field is null if it is missing, JSON null, an object, an array or invalid for its type. All
    fields are null if the payload is not a JSON object. Only the requested fields are decoded. The
    few rows where the parser may have altered a value are reparsed with their scalars encoded.
    """
    if not fields:
        return df.selectExpr(*passthrough)
    source_names = [field.source for field in fields]
    parsed_df = with_parsed_json(
        df, payload_col, string_struct_schema(source_names), "_plain"
    )
    ambiguity_checks = [
        f"_plain.{quoted(field.source)} RLIKE r'{_AMBIGUOUS_VALUE_PATTERNS[field.kind]}'"
        for field in fields
        if field.kind in _AMBIGUOUS_VALUE_PATTERNS
    ]
    if ambiguity_checks:
        is_ambiguous = expr(" OR ".join(ambiguity_checks))
        parsed_df = parsed_df.withColumn(
            "_sealed", when(is_ambiguous, extract_encoded_fields(payload_col, fields))
        )
    text_df = parsed_df.selectExpr(
        "*", *(f"{_text(f)} AS _text{i}" for i, f in enumerate(fields))
    )
    return select_without_pushdown(
        text_df,
        passthrough,
        [_cast_field_sql(field, f"_text{i}") for i, field in enumerate(fields)],
    )


def _text(field: Field) -> str:
    parsed_sql = f"_plain.{quoted(field.source)}"
    if field.kind not in _AMBIGUOUS_VALUE_PATTERNS:
        return parsed_sql
    decoded_sql = decode_scalar_sql(f"_sealed.{quoted(encode_json_key(field.source))}")
    return f"if(_sealed IS NULL, {parsed_sql}, {decoded_sql})"


def _cast_field_sql(field: Field, text_sql: str) -> str:
    value_sql = field.kind.sql(text_sql)
    if field.default is not None:
        value_sql = (
            f"coalesce({value_sql}, CAST({field.default} AS {field.kind.sql_type}))"
        )
    return f"{value_sql} AS {quoted(field.column)}"
