"""``manifest.json``: the manifest as the canonical document that consumers and other tools read."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, regexp_count, when

from mensario.conventions import SCHEMA_VERSION
from mensario.errors import UntrustedState
from mensario.functions.json_text import to_ascii_json_string
from mensario.schemas import COUNTS, ENTRY_FIELDS, PROVENANCE
from mensario.sources.state import (
    JSON_MEMBERS,
    normalize_entries,
    explode_entries,
    validate_manifests,
)
from mensario.storage.files import file_size, escape_glob, open_file
from mensario.storage.scratch import stage
from mensario.storage.text_file import write_document

# Canonical format: sorted keys, two-space indentation, ASCII only.
_HEADER = '{\n  "entries": {\n'
_FOOTER = f'\n  }},\n  "schema_version": {SCHEMA_VERSION}\n}}'
_EMPTY_MANIFEST = f'{{\n  "entries": {{}},\n  "schema_version": {SCHEMA_VERSION}\n}}'
_ENTRY_END = "\n    }"
_ENTRY_SEPARATOR = ",\n"


def entry_json(*, indented: bool = False) -> Column:
    """Serialize an entry to key-sorted JSON, keeping null counts and ``adopted`` only if true."""
    colon, comma = (": ", ",\n      ") if indented else (":", ",")
    prefix, suffix = ("{\n      ", _ENTRY_END) if indented else ("{", "}")
    values = {"adopted": expr("if(adopted, 'true', NULL)")}
    for name in PROVENANCE:
        count_json = expr(f"coalesce(string({name}), 'null')")
        values[JSON_MEMBERS[name][0]] = (
            count_json if name in COUNTS else to_ascii_json_string(name)
        )
    members = (concat(lit(f'"{name}"{colon}'), values[name]) for name in sorted(values))
    return concat(lit(prefix), concat_ws(comma, *members), lit(suffix))


def write_manifest(entries: DataFrame, location: str) -> None:
    """Write the manifest atomically. The same entries always produce byte-identical output."""
    key = to_ascii_json_string("entry_key")
    entry = entry_json(indented=True)
    write_document(
        entries.orderBy("entry_key").select(concat(lit("    "), key, lit(": "), entry)),
        location,
        head=_HEADER,
        separator=_ENTRY_SEPARATOR,
        tail=_FOOTER,
        without_items=_EMPTY_MANIFEST,
    )


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read a manifest's entries. Raises :class:`UntrustedState` if any part of it is invalid.

    A manifest in the canonical format is split at entry boundaries and parsed in parallel. Any
    other format has to be parsed as a single document.
    """
    if not file_size(location):
        raise UntrustedState(f"{location} is refused: unreadable")
    parsed_df = read_manifest_in_chunks(spark, location)
    if parsed_df is None:
        raw_df = spark.read.text(escape_glob(location), wholetext=True).toDF("body")
        parsed_df = stage(validate_manifests(raw_df), "manifest")
        validation_status = parsed_df.select("verdict").first().verdict
        if validation_status != "ok":
            raise UntrustedState(f"{location} is refused: {validation_status}")
    return normalize_entries(explode_entries(parsed_df)).select(
        "entry_key", *ENTRY_FIELDS
    )


def read_manifest_in_chunks(spark: SparkSession, location: str) -> DataFrame | None:
    """Parse each entry as a standalone manifest. Return None for non-canonical or invalid input."""
    with open_file(location) as stream:
        head = stream.read_at(len(_HEADER), 0)
        tail = stream.read_at(len(_FOOTER), max(stream.size() - len(_FOOTER), 0))
    if (head, tail) != (_HEADER.encode(), _FOOTER.encode()):
        return None
    text = col("value")
    is_first = text.startswith(_HEADER)
    is_last = text.endswith(_FOOTER)
    body = concat_ws(
        "", when(~is_first, _HEADER), text, when(~is_last, _ENTRY_END + _FOOTER)
    )
    chunks = spark.read.text(
        escape_glob(location), lineSep=_ENTRY_END + _ENTRY_SEPARATOR
    ).select(
        body.alias("body"),
        is_first.cast("int").alias("openings"),
        regexp_count(text, lit(r"\n  \}")).alias("closings"),
    )
    validated_df = stage(validate_manifests(chunks), "manifest")
    all_valid_expr = "every(verdict = 'ok') AND sum(openings) = 1 AND sum(closings) = 1"
    return validated_df if validated_df.selectExpr(all_valid_expr).first()[0] else None
