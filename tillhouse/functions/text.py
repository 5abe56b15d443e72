"""Helpers for converting free text to safe identifiers."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace

from tillhouse.functions.columns import ColumnOrName, column

# (pattern, replacement) pairs, applied in order to lowercased text.
SLUG_RULES = (("[ -]+", "_"), ("[^a-z0-9_]+", ""), ("^(?=[0-9])", "_"))


def slugify(text: ColumnOrName) -> Column:
    """Convert a string column to slugs: only a-z, 0-9 and underscores, with no leading digit."""
    slug = lower(column(text))
    for pattern, replacement in SLUG_RULES:
        slug = regexp_replace(slug, pattern, replacement)
    return slug


def slugify_name(text: str) -> str:
    """Slugify a Python string for use as a column name."""
    slug = text.lower()
    for pattern, replacement in SLUG_RULES:
        slug = re.sub(pattern, replacement, slug)
    return slug


def snake_case(name: str) -> str:
    """Convert a camelCase name or arbitrary text to a snake_case slug."""
    return slugify_name(re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name))
