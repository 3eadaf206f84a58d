"""Manifest entries and build records: their defaults, and the JSON documents that hold them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mensario.conventions import RECIPE, SCHEMA_VERSION
from mensario.functions.json_text import is_single_json_value, parse_json_object
from mensario.functions.keys import key_path
from mensario.schemas import COUNTS, PROVENANCE

# The members of an entry in a JSON document, by the column each one fills.
JSON_MEMBERS = {
    "source_sha256": ("source_sha256", "string"),
    "source_url": ("source_url", "string"),
    "resource_id": ("resource_id", "string"),
    "row_count": ("rows", "bigint"),
    "column_count": ("columns", "int"),
    "parquet_bytes": ("parquet_bytes", "bigint"),
    "conversion": ("conversion", "string"),
    "built_at": ("built_at", "string"),
}


def normalize_entries(rows: DataFrame) -> DataFrame:
    """Manifest rows with absent texts as '' and ``adopted`` false; unknown counts stay null."""
    texts = {name: "" for name in PROVENANCE if name not in COUNTS}
    return rows.fillna({**texts, "adopted": False})


def normalize_build_records(rows: DataFrame) -> DataFrame:
    """Index rows that name their source, with absent texts as '' and absent counts as 0."""
    defaults = {name: 0 if name in COUNTS else "" for name in (*PROVENANCE, "built_at")}
    return rows.filter("source_sha256 IS NOT NULL").fillna(defaults)


def with_build_files(records: DataFrame, files: DataFrame) -> DataFrame:
    """Join build records with the cache's listing, and say which builds are ``intact``.

    A build is intact if it has the present recipe and its file has the recorded size.
    """
    return (
        records.withColumn("file_path", key_path("entry_key"))
        .join(files, "file_path", "left")
        .selectExpr(
            "*", f"conversion = '{RECIPE}' AND size_bytes <=> parquet_bytes AS intact"
        )
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Replace ``body`` by ``is_json``, ``schema_version`` and ``entries``, a map of variants.

    ``entries`` is null unless the text is a JSON object with an object of that name, in which no
    key repeats. Each entry is a variant of its own, so a document may be of any size.
    """
    found = parse_json_object(
        "body", "schema_version variant, entries map<string, variant>"
    )
    sound = "is_json AND size(array_distinct(map_keys(found.entries))) = size(found.entries)"
    return documents.withColumns(
        {"is_json": is_single_json_value("body"), "found": found}
    ).selectExpr(
        "* EXCEPT (body, found)",
        "found.schema_version",
        f"if({sound}, found.entries, NULL) AS entries",
    )


def validate_manifests(documents: DataFrame) -> DataFrame:
    """Parse manifests strictly: add ``verdict``, and ``entry_count`` for those that are 'ok'.

    A damaged manifest has no entries and no count, rather than none and zero: it must never
    pass for that of an empty repository.
    """
    verdict = f"""CASE
        WHEN NOT is_json THEN 'unreadable'
        WHEN entries IS NULL THEN 'no_entries'
        WHEN NOT try_cast(to_json(schema_version) AS double) <=> {SCHEMA_VERSION} THEN 'bad_version'
        WHEN exists(map_values(entries), entry -> try_cast(entry AS struct<>) IS NULL)
             THEN 'bad_entry'
        ELSE 'ok' END"""
    return (
        parse_documents(documents)
        .withColumn("verdict", expr(verdict))
        .withColumn("entries", expr("if(verdict = 'ok', entries, NULL)"))
        .withColumn("entry_count", expr("nvl2(entries, bigint(size(entries)), NULL)"))
        .drop("is_json", "schema_version")
    )


def explode_entries(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per member of ``entries``, with typed fields that are null where absent."""
    return parsed.selectExpr(
        *keep, "explode(entries) AS (entry_key, entry)"
    ).selectExpr(
        *keep,
        "entry_key",
        *(
            f"try_variant_get(entry, '$.{member}', '{kind}') AS {column}"
            for column, (member, kind) in JSON_MEMBERS.items()
        ),
        "to_json(try_variant_get(entry, '$.adopted')) = 'true' AS adopted",
    )
