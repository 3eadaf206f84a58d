"""Parse resource URLs and build download cache paths."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, regexp_extract, substring_index

CACHE_FOLDER = "files"
CACHE_PREFIX = f"{CACHE_FOLDER}/"


def url_file_name(url: Column | str) -> Column:
    """Return the URL's last path segment, without the query string."""
    return substring_index(substring_index(url, "?", 1), "/", -1)


def url_folder(url: Column | str) -> Column:
    """Return the URL through the last slash before the query string, or '' if there is no slash."""
    return regexp_extract(url, r"\A[^?]*/", 0)


def url_extension(url: Column | str) -> Column:
    """Return the file extension including the dot, or '' if there is none."""
    return regexp_extract(url_file_name(url), r"\.[^.]*\z", 0)


def cache_name() -> Column:
    """Build ``<family>/<resource id>__<resource name><extension>`` from a catalog row."""
    return concat(
        expr("concat(family_key, '/', resource_id, '__', resource_name)"),
        url_extension("url"),
    )


def cache_path(name: Column | str) -> Column:
    return concat(lit(CACHE_PREFIX), name)
