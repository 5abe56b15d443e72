"""Lossless round-tripping of JSON text through Spark's parser.

The parser converts unquoted numbers to doubles (`1.50` becomes `1.5`) and does not distinguish an
object from a string that looks like one. Encoding the scalars avoids both problems: a string `"a"`
becomes `"=a"` and a number or boolean such as `1.50` becomes `"1.50="`, so every scalar is a
string that records whether it was originally quoted.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_replace, to_json, try_parse_json

from tillhouse.functions.columns import ColumnOrName, column

# Possessive quantifiers keep matching linear and avoid stack overflows on long strings.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_SCALAR = rf'"({_STRING_BODY})"|(-?\d[\d.eE+-]*+|true|false)'
_ENCODED_SCALAR = rf'(")=({_STRING_BODY}")|"([^"=]++)="'
_UP_TO_SEPARATOR = rf'\G(?:"{_STRING_BODY}"|[^",:]++)*+[,:]'


def encode_json_scalars(document: ColumnOrName) -> Column:
    """Encode the keys and scalars of a valid JSON document as tagged strings."""
    return regexp_replace(column(document), _SCALAR, '"$2=$1"')


def decode_json_scalars(encoded: ColumnOrName) -> Column:
    """Restore the JSON text of an encoded document, or of an object or array extracted from one."""
    return regexp_replace(column(encoded), _ENCODED_SCALAR, "$1$2$3")


def encode_json_key(name: str) -> str:
    """Return a field's key as it appears in an encoded document."""
    return f"={name}"


def decode_scalar_sql(value_expr: str) -> str:
    """Build SQL to decode a scalar parsed from encoded JSON; objects and arrays yield null."""
    decoded_expr = f"regexp_replace({value_expr}, '^([^=]*)=', '$1')"
    return f"CASE WHEN left({value_expr}, 1) NOT IN ('{{', '[') THEN {decoded_expr} END"


def canonical_json(document: ColumnOrName) -> Column:
    """Normalize a JSON document to a canonical form suitable for hashing.

    Keys are sorted recursively, separators are `, ` and `: `, non-ASCII text is unescaped and
    numeric literals are preserved. Documents with duplicate keys keep their original key order.
    """
    encoded = encode_json_scalars(document)
    text = decode_json_scalars(coalesce(to_json(try_parse_json(encoded)), encoded))
    for hex_digit in "ABCDEF":
        control_escape = rf"(?<!\\)((?:\\\\)*+\\u00[01]){hex_digit}"
        text = regexp_replace(text, control_escape, f"$1{hex_digit.lower()}")
    return regexp_replace(text, _UP_TO_SEPARATOR, "$0 ")
