"""Find payload values that are present but fail to cast, and are therefore staged as null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tillhouse.functions.columns import quoted
from tillhouse.functions.json_text import (
    encode_json_key,
    decode_scalar_sql,
    decode_json_scalars,
)
from tillhouse.functions.kinds import TEXT
from tillhouse.sources.entities import Entity
from tillhouse.sources.payloads import (
    Field,
    extract_encoded_fields,
    select_without_pushdown,
    string_struct_schema,
    with_parsed_json,
)


def cast_rejects(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return one row of `pk`, `field_name`, `expected_type` and `raw_value` per failed cast.

    A payload that is not a JSON object is rejected entirely, as field `$`. Only the few payloads
    with a rejected value are reparsed, with their scalars encoded, to report the original values.
    """
    fields = [
        spec for spec in entity.columns if isinstance(spec, Field) and spec.kind != TEXT
    ]
    field_checks = ", ".join(map(_field_validation_sql, fields))
    payload_reject = _validation_struct_sql(
        "$", "object", "string(NULL)", is_rejected="true"
    )
    is_object = col("_is_object")
    original_value = coalesce(
        F.expr(decode_scalar_sql("value")), decode_json_scalars("value")
    )
    return (
        _payloads_with_rejects(raw_df, fields)
        .withColumn(
            "_sealed", when(is_object, extract_encoded_fields("raw_data", fields))
        )
        .selectExpr(
            "*",
            f"inline(if(_is_object, array({field_checks}), array({payload_reject})))",
        )
        .where("is_rejected")
        .withColumn(
            "raw_value", when(is_object, original_value).otherwise(col("raw_data"))
        )
        .select("pk", "field_name", "expected_type", "raw_value")
    )


def _payloads_with_rejects(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    schema = string_struct_schema([field.source for field in fields])
    field_exprs = {field: f"_plain.{quoted(field.source)}" for field in fields}
    has_reject = " OR ".join(
        _cast_failed_sql(field, expr, expr) for field, expr in field_exprs.items()
    )
    validated_df = select_without_pushdown(
        with_parsed_json(raw_df, "raw_data", schema, "_plain"),
        ["pk", "raw_data"],
        ["_plain IS NOT NULL AS _is_object", f"{has_reject} AS _has_reject"],
    )
    return validated_df.where("_has_reject OR NOT _is_object")


def _field_validation_sql(field: Field) -> str:
    value_sql = f"_sealed.{quoted(encode_json_key(field.source))}"
    is_rejected = _cast_failed_sql(field, value_sql, decode_scalar_sql(value_sql))
    return _validation_struct_sql(field.source, field.kind.name, value_sql, is_rejected)


def _validation_struct_sql(
    field_name: str, expected_type: str, value_sql: str, is_rejected: str
) -> str:
    return (
        f"struct('{field_name}' AS field_name, '{expected_type}' AS expected_type, "
        f"{value_sql} AS value, {is_rejected} AS is_rejected)"
    )


def _cast_failed_sql(field: Field, value_sql: str, text_sql: str) -> str:
    return f"({value_sql} IS NOT NULL AND {field.kind.sql(text_sql)} IS NULL)"
