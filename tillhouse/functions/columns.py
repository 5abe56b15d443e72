"""Helpers for referencing columns and escaping SQL identifiers and literals."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Resolve a name to a top-level column, or return a Column expression unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def sql_text(value: object) -> str:
    """Format `value` as a SQL string literal, escaping `$` so Spark does not expand `${...}`."""
    escaped = (
        str(value).replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    )
    return f"'{escaped}'"
