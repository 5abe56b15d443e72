"""Source field types and strict parsing of their string values.

Spark's casts are lenient: they accept `yes` as a boolean, `2024` as a date and a timestamp without
an offset as local time. Each field type therefore declares its accepted format, and any other
input parses to null instead of being coerced or raising an error.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted


@dataclass(frozen=True)
class FieldType:
    """A named type with a target SQL type and an optional validation regex."""

    name: str
    sql_type: str
    pattern: str | None = None

    def sql(self, expr: str) -> str:
        """Build SQL that parses the SQL expression `expr` as this type, or null if invalid."""
        if self.pattern is None:
            return expr
        matches_pattern = rf"{expr} RLIKE r'^(?:{self.pattern})\z'"
        return (
            f"CASE WHEN {matches_pattern} THEN try_cast({expr} AS {self.sql_type}) END"
        )

    def read(self, col_name: str) -> Column:
        """Parse the string column `col_name` as this type."""
        return F.expr(self.sql(quoted(col_name)))


_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d{1,3})?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"

TEXT = FieldType("text", "string")
INT = FieldType("int", "int", r"-?\d+")
BOOL = FieldType("bool", "boolean", "true|false")
MONEY = FieldType("money", "decimal(12,2)", _NUMBER_PATTERN)
PCT = FieldType("pct", "decimal(10,4)", _NUMBER_PATTERN)
FRACTION = FieldType("fraction", "decimal(5,4)", _NUMBER_PATTERN)
DEGREES = FieldType("degrees", "double", _NUMBER_PATTERN)
TIME = FieldType(
    "time", "timestamp", _DATE_PATTERN + r"T\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)"
)
DATE = FieldType("date", "date", _DATE_PATTERN)

# Types for undeclared fields. They accept only values they can represent without rounding,
# and values with leading zeros are treated as identifiers, not numbers.
WHOLE_NUMBER = FieldType("whole_number", "bigint", r"-?(?:0|[1-9]\d*)")
NUMBER = FieldType(
    "number",
    "decimal(38,18)",
    r"-?(?:0|[1-9]\d*)(?:\.\d{1,18}+0*|(?:\.\d{1,9})?[eE][+-]?0?\d)?",
)
EXACT_TIME = FieldType(
    "time", "timestamp", TIME.pattern.replace(r"\.\d+", r"\.\d{1,6}+0*")
)
