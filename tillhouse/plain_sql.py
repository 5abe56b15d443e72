"""DuckDB reference SQL that defines the expected result of each query.

The files in each package's `sql` folder favor readability over performance. Tests compare the Spark
jobs' output against them. A file may reference feed tables and other SQL files by name, and may use
the macros below. All timestamps are timezone-naive UTC.
"""

import re
from functools import cache
from pathlib import Path

from tillhouse.model.calendar import PUBLIC_HOLIDAYS

_NUMBER_PATTERN = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"


def _cast_if_matches(pattern: str, sql_type: str) -> str:
    return f"try_cast(CASE WHEN regexp_full_match(%, '{pattern}') THEN % END AS {sql_type})"


# `@name(argument)` expands to the SQL defined here, with the argument substituted for `%`.
MACROS = {
    "object": "CASE WHEN json_valid(%) AND starts_with(ltrim(%), '{') THEN % END",
    "int": _cast_if_matches(r"-?\d+", "INTEGER"),
    "bool": _cast_if_matches("true|false", "BOOLEAN"),
    "money": _cast_if_matches(_NUMBER_PATTERN, "DECIMAL(12,2)"),
    "pct": _cast_if_matches(_NUMBER_PATTERN, "DECIMAL(10,4)"),
    "fraction": _cast_if_matches(_NUMBER_PATTERN, "DECIMAL(5,4)"),
    "degrees": _cast_if_matches(_NUMBER_PATTERN, "DOUBLE"),
    "date": _cast_if_matches(r"\d{4}-\d\d-\d\d", "DATE"),
    "time": f"timezone('UTC', {_cast_if_matches(_TIMESTAMP_PATTERN, 'TIMESTAMPTZ')})",
    "utc": "timezone('UTC', %)",
    "date_key": "if(year(%) BETWEEN 2023 AND 2025, replace(%::DATE::TEXT, '-', '')::INT, NULL)",
    "rounded_hours": "CAST(sign(%) * ((abs(%) + 180000000) // 360000000) * 0.1 AS DECIMAL(12,1))",
    "mean_of_total": "(sign(total) * (((abs(total) * 200)::BIGINT + %) // (2 * %)) * 0.01)",
    "holidays": str(PUBLIC_HOLIDAYS.split()),
}
# `$name` extracts that field as text from the JSON object in the `doc` column.
JSON_FIELD_TEMPLATE = (
    r"(CASE WHEN json_type(doc, '\1') NOT IN ('OBJECT', 'ARRAY') THEN doc ->> '\1' END)"
)


def list_sql_names() -> list[str]:
    """Return the sorted names of all SQL files."""
    return sorted(_files())


def load_sql(name: str) -> str:
    """Load the named SQL file and compile it into a self-contained statement."""
    return compile_sql(_files()[name].read_text(encoding="utf-8"))


def compile_sql(sql: str) -> str:
    """Prepend the files that `sql` references as CTEs and expand all macros."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(sql, dependencies)
    ctes = [f"{name} AS MATERIALIZED (\n{text})" for name, text in dependencies.items()]
    statement = (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if dependencies else sql
    )
    return re.sub(
        r"\$(\w+)",
        JSON_FIELD_TEMPLATE,
        re.sub(r"@(\w+)\(([^()]*)\)", _expand_macro, statement),
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> None:
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if name in _files() and name not in dependencies:
            text = _files()[name].read_text(encoding="utf-8")
            _collect_dependencies(text, dependencies)
            dependencies[name] = text


def _expand_macro(match: re.Match) -> str:
    name, argument = match.groups()
    return MACROS[name].replace("%", f"({argument})")
