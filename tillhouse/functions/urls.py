"""Lenient parsing of URLs found in logs.

These functions use string operations only. Unlike `parse_url`, they accept URLs with no scheme or
with illegal characters, but they do not percent-decode values or strip ports and fragments.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    replace,
    split_part,
    substring_index,
)

from tillhouse.functions.columns import ColumnOrName, column

# Scheme prefixes stripped before a URL is parsed.
APP_SCHEME = "android-app://"
WEB_SCHEMES = ("http://", "https://")


def url_host(url: ColumnOrName) -> Column:
    """Extract the host and port: everything between the scheme and the first `/` or `?`."""
    return regexp_extract(_strip_schemes(url, APP_SCHEME, *WEB_SCHEMES), r"^[^/?]*", 0)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path: the text after the first `/` and before the query string.

    If there is no `/`, return an empty string when the URL has a query, or else the whole address.
    """
    return regexp_extract(
        _strip_schemes(url, *WEB_SCHEMES), r"^(?:[^/]*+/|[^?]*+(?=\?))?([^?]*)", 1
    )


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract the first parameter value whose key ends in `name`, or null if missing or empty."""
    remainder = split_part(column(url), lit(f"{name}="), lit(2))
    return nullif(substring_index(remainder, "&", 1), lit(""))


def _strip_schemes(url: ColumnOrName, *schemes: str) -> Column:
    return reduce(lambda acc, scheme: replace(acc, lit(scheme)), schemes, column(url))
