"""Unions of DataFrames with different schemas."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, DateType, NullType, TimestampType

from tillhouse.functions.clock import utc_date
from tillhouse.functions.columns import column


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there are no tables to stack")
    if len(dfs) == 1:
        return dfs[0]
    # A balanced union tree keeps the query plan shallow when there are hundreds of inputs.
    mid = len(dfs) // 2
    return union_by_name(dfs[:mid]).unionByName(
        union_by_name(dfs[mid:]), allowMissingColumns=True
    )


def union_with_source(
    relations: Mapping[str, DataFrame], source_column: str
) -> DataFrame:
    """Union as in `union_by_name`, prepending `source_column` with each row's source name."""
    return union_by_name(
        df.select(lit(name).alias(source_column), "*") for name, df in relations.items()
    )


def union_relations(
    relations: Mapping[str, DataFrame],
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    column_override: Mapping[str, DataType | str] | None = None,
    source_column: str | None = "source_relation",
    where: Column | str | None = None,
) -> DataFrame:
    """Union named DataFrames after aligning their schemas.

    Columns are matched case-insensitively and take their order, casing and type from their first
    occurrence, unless `column_override` specifies a type. Use either `include` or `exclude` to
    select columns. `where` filters each input first, so it may reference an excluded column.
    `source_column`, unless None, holds the name of each row's source relation.
    """
    if include and exclude:
        raise ValueError(
            "give either columns to include or columns to exclude, not both"
        )
    included, excluded = (
        {name.lower() for name in names} for names in (include, exclude)
    )
    overrides = {
        name.lower(): data_type for name, data_type in (column_override or {}).items()
    }
    target_types = {
        name: overrides.get(name.lower(), first_type)
        for name, first_type in _first_seen_types(relations.values()).items()
        if name.lower() not in excluded and (not included or name.lower() in included)
    }
    if not target_types:
        raise ValueError("the union would have no columns")
    aligned_dfs = {
        name: _align_to_schema(df if where is None else df.where(where), target_types)
        for name, df in relations.items()
    }
    return (
        union_with_source(aligned_dfs, source_column)
        if source_column
        else union_by_name(aligned_dfs.values())
    )


def _first_seen_types(dfs: Iterable[DataFrame]) -> dict[str, DataType]:
    canonical_names: dict[str, str] = {}
    types: dict[str, DataType] = {}
    for df in dfs:
        for field in df.schema:
            name = canonical_names.setdefault(field.name.lower(), field.name)
            if types.get(name, NullType()) == NullType():
                types[name] = field.dataType
    return types


def _align_to_schema(
    df: DataFrame, target_types: Mapping[str, DataType | str]
) -> DataFrame:
    fields_by_name = {field.name.lower(): field for field in df.schema}

    def cast_column(name: str, data_type: DataType | str) -> Column:
        field = fields_by_name.get(name.lower())
        if field is None:
            return lit(None).cast(data_type)
        data_type = (
            DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type
        )
        if (field.dataType, data_type) == (TimestampType(), DateType()):
            return utc_date(field.name)
        return column(field.name).cast(data_type)

    return df.select(
        *(
            cast_column(name, data_type).alias(name)
            for name, data_type in target_types.items()
        )
    )
