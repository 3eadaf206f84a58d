"""Digests recorded at download time, retained after the files are gone to avoid re-downloading."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, every, expr, when

from mensario.conventions import REGISTRY_FILE
from mensario.functions.json_text import is_single_json_value
from mensario.functions.urls import CACHE_PREFIX
from mensario.operators.execution import create_empty_df
from mensario.schemas import TABLES
from mensario.storage.files import exists, escape_glob, open_file
from mensario.storage.scratch import qualify_location
from mensario.storage.versions import VersionedTable

_PARSE_ENTRIES_EXPR = "from_json(body, 'map<string, string>')"
_EDGE_BYTES = 1024


def get_valid_digests(registry: DataFrame) -> DataFrame:
    """Return ``cache_name`` and ``registered_sha256`` for registry rows with a non-empty digest."""
    return registry.filter("source_sha256 <> ''").selectExpr(
        "registry_key AS cache_name", "source_sha256 AS registered_sha256"
    )


class DigestRegistry:
    """The digest registry for the download cache at ``root``.

    It is initialized from ``rows`` if given, otherwise from ``registry.json`` in ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, rows: DataFrame | None = None):
        self.root = qualify_location(spark, root)
        self._spark = spark
        self._rows = rows

    @property
    def rows(self) -> DataFrame:
        return self._table.read()

    @property
    def digests(self) -> DataFrame:
        return get_valid_digests(self.rows)

    def note(self, downloads: DataFrame) -> None:
        """Upsert the ``source_sha256`` of each ``cache_path``, leaving other rows unchanged."""
        key_expr = f"substring(cache_path, {len(CACHE_PREFIX) + 1}) AS registry_key"
        self._table.upsert(downloads.selectExpr(key_expr, "source_sha256"))

    @cached_property
    def _table(self) -> VersionedTable:
        initial_df = self._read_document() if self._rows is None else self._rows
        return VersionedTable(f"{self.root}/_registry", "registry_key", initial_df)

    def _read_document(self) -> DataFrame:
        location = f"{self.root}/{REGISTRY_FILE}"
        if not exists(location):
            return create_empty_df(self._spark, TABLES["digest_registry"])
        json_df = _read_in_chunks(self._spark, location)
        if json_df is None:
            json_df = self._spark.read.text(escape_glob(location), wholetext=True).toDF(
                "body"
            )
        return json_df.selectExpr(
            f"explode({_PARSE_ENTRIES_EXPR}) AS (registry_key, source_sha256)"
        )


def _read_in_chunks(spark: SparkSession, location: str) -> DataFrame | None:
    """Split a flat JSON object, indented or not, after each string value for parallel parsing.

    Each chunk is wrapped as a standalone JSON object in ``body``. Returns None if any chunk is
    invalid, which happens when the document is corrupt or a split falls inside a string.
    """
    with open_file(location) as stream:
        head = stream.read_at(_EDGE_BYTES, 0)
        tail = stream.read_at(_EDGE_BYTES, max(stream.size() - _EDGE_BYTES, 0))
    if not (head.lstrip().startswith(b"{") and tail.rstrip().endswith(b"}")):
        return None
    text = col("value")
    is_first = text.rlike(r"\A\s*\{")
    is_last = text.rlike(r"\}\s*\z")
    chunks = spark.read.text(escape_glob(location), lineSep='",').select(
        concat_ws("", when(~is_first, "{"), text, when(~is_last, '"}')).alias("body"),
        is_first.alias("opens"),
        is_last.alias("closes"),
    )
    all_valid = every(
        is_single_json_value("body")
        & expr(f"coalesce(size({_PARSE_ENTRIES_EXPR}), 0) > 0")
    )
    is_single_object = expr("count_if(opens) = 1 AND count_if(closes) = 1")
    return chunks if chunks.agg(all_valid & is_single_object).first()[0] else None
