"""Build and parse entry keys (``<family>/<period>``) and data paths (``data/<key>.parquet``)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    nullif,
    regexp_extract,
    split,
    substring_index,
)

_DATA_PATH_PATTERN = r"\Adata/([^/]*/[^/]*)\.parquet\z"
_SAFE_KEY_PATTERN = r"(?!\.\.?/)[^/\x00]+/[^/\x00]*"


def entry_key(family: Column | str, period: Column | str) -> Column:
    return concat(family, lit("/"), period)


def key_family(key: Column | str) -> Column:
    """Return the text before the first slash, or the whole key if it has no slash."""
    return substring_index(key, "/", 1)


def key_period(key: Column | str) -> Column:
    """Return the text after the first slash, or '' if the key has no slash."""
    return coalesce(get(split(key, "/", 2), 1), lit(""))


def parse_entry_key(key: Column | str = "entry_key") -> dict[str, Column]:
    """Split a key into ``family_key`` and ``period`` expressions for ``withColumns``."""
    return {"family_key": key_family(key), "period": key_period(key)}


def key_path(key: Column | str) -> Column:
    return concat(lit("data/"), key, lit(".parquet"))


def path_key(path: Column | str) -> Column:
    """Extract the key from ``data/<family>/<period>.parquet``; null for any other path format."""
    return nullif(regexp_extract(path, _DATA_PATH_PATTERN, 1), lit(""))


def is_safe_key(key: str) -> Column:
    """Check whether a key maps to a file in its family's folder, which rules out path traversal."""
    return col(key).rlike(rf"\A{_SAFE_KEY_PATTERN}\z")


def is_safe_path(path: str) -> Column:
    """Check whether a path is the data path of a key that passes :func:`is_safe_key`."""
    return col(path).rlike(rf"\Adata/{_SAFE_KEY_PATTERN}\.parquet\z")
