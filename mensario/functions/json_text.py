"""Strict JSON parsing and canonical JSON serialization."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_JSON_TOKEN = r"\\u[0-9A-F]{4}|\\.|[^\\]++"
_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                 'maxStringLen', '2147483647')"""


def is_single_json_value(text: str) -> Column:
    """Check whether the text is exactly one valid JSON value, of any size.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the text
    is parsed as the first element of an array that ends with the text's hash as a sentinel.
    """
    sentinel = f"string(xxhash64({text}))"
    items = f"from_json(concat('[', {text}, ',', {sentinel}, ']'), 'array<string>', {_STRICT_JSON_OPTIONS})"
    return expr(f"slice({items}, 2, 2) <=> array({sentinel}) AND is_valid_utf8({text})")


def parse_json_object(text: str, schema: str) -> Column:
    """Parse the ``schema`` fields from a JSON object; fields with a mismatched type are null.

    Variants have a size limit, so the schema should use them only for small parts of a
    document. Use :func:`is_single_json_value` to validate the rest of the text.
    """
    return expr(f"from_json({text}, '{schema}', {_STRICT_JSON_OPTIONS})")


def to_json_string(text: str) -> Column:
    """Encode a string column as a JSON string, which is also a double-quoted YAML scalar."""
    return expr(f"btrim(to_json(array({text})), '[]')")


def to_ascii_json_string(text: str) -> Column:
    """Encode a string column as JSON, using lowercase escapes for all but printable ASCII."""
    options = "map('writeNonAsciiCharacterAsCodePoint', 'true')"
    escaped = f"btrim(to_json(array({text}), {options}), '[]')"
    return expr(
        rf"""CASE WHEN {text} RLIKE r'\A[ !#-\[\]-~]*+\z' THEN concat('"', {text}, '"')
             ELSE replace(
                 array_join(transform(
                     regexp_extract_all({escaped}, r'{_JSON_TOKEN}', 0),
                     t -> if(startswith(t, r'\u'), translate(t, 'ABCDEF', 'abcdef'), t)
                 ), ''),
                 chr(127), r'\u007f') END"""
    )
