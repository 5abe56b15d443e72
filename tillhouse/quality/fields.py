"""Detect expected payload fields that are never populated, for example after an upstream rename."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from tillhouse.functions.kinds import TEXT, TIME, FieldType
from tillhouse.operators.scd2 import arrival_order_columns
from tillhouse.operators.union import union_with_source
from tillhouse.quality.group_checks import at_least_one
from tillhouse.runtime.scratch import materialize, temporary_scratch
from tillhouse.sources.entities import ENTITIES
from tillhouse.sources.feed import latest_deliveries
from tillhouse.sources.payloads import Field, read_fields

# The fields that staging reads for each entity, plus the extractor's key and cursor fields.
EXPECTED_FIELDS = {
    name: {field.source: field.kind for field in entity.fields.values()}
    | {entity.key_field: TEXT, "updated_at": TIME}
    for name, entity in ENTITIES.items()
}


@temporary_scratch()
def filled_fields(
    deliveries: DataFrame, expected_fields: Mapping[str, FieldType]
) -> dict[str, bool]:
    """Return whether each field has a parseable value in at least one current record.

    Fields are reduced to flags before being shuffled and materialized. Each field's scan then stops
    at the first non-null value.
    """
    fields = [
        Field(name, f"field_{i}", field_type)
        for i, (name, field_type) in enumerate(expected_fields.items())
    ]
    metadata_cols = ["pk", *arrival_order_columns(deliveries, "_extracted_at")]
    flags = [
        when(isnotnull(field.column), True).alias(field.column) for field in fields
    ]
    parsed_df = read_fields(deliveries, fields, metadata_cols)
    latest_df = materialize(
        latest_deliveries(parsed_df.select(*metadata_cols, *flags)).drop(*metadata_cols)
    )
    violations = {
        field.source: at_least_one(latest_df, field.column) for field in fields
    }
    unpopulated_fields = {
        row.field for row in union_with_source(violations, "field").collect()
    }
    return {name: name not in unpopulated_fields for name in expected_fields}
