"""Schemas of a mirror's input tables, and shared column lists."""

TABLES = {
    "dataset_families": "family_key string, title string, package_slugs array<string>",
    "catalog_resources": (
        "resource_id string, family_key string, period string, resource_name string, url string, "
        "declared_format string, package_slug string, listed_at timestamp_ntz"
    ),
    "source_files": "file_id bigint, file_uri string, modified_at timestamp_ntz",
    "source_lines": "file_id bigint, line_no bigint, raw_bytes binary",
    "digest_registry": "registry_key string, source_sha256 string",
    "manifest_entries": (
        "entry_key string, source_sha256 string, source_url string, resource_id string, "
        "row_count bigint, column_count int, parquet_bytes bigint, conversion string, "
        "adopted boolean"
    ),
    "build_records": (
        "entry_key string, source_sha256 string, source_url string, resource_id string, "
        "row_count bigint, column_count int, parquet_bytes bigint, conversion string, "
        "built_at string"
    ),
    "build_files": "file_path string, size_bytes bigint",
    "repo_files": "file_path string, size_bytes bigint",
    "published_rows": (
        "file_path string, row_no bigint, cells array<struct<name: string, value: string>>"
    ),
    "state_documents": (
        "document_id bigint, store_name string, file_name string, saved_at timestamp_ntz, "
        "body string"
    ),
    "run_requests": (
        "request_id bigint, requested_at timestamp_ntz, opt_push boolean, opt_sample boolean, "
        "opt_no_hub boolean, opt_force boolean, opt_reconcile boolean, opt_prune boolean, "
        "families array<string>, periods array<string>, upload_limit int, commit_size int"
    ),
    "portal_responses": (
        "response_id bigint, package_slug string, fetched_at timestamp_ntz, body string"
    ),
    "build_blocks": "file_path string, block_no bigint, raw_bytes binary",
    "stored_editions": (
        "edition_id bigint, store string, entry_key string, written_at timestamp_ntz, "
        "files array<struct<name: string, size_bytes: bigint>>"
    ),
    "edition_changes": (
        "change_id bigint, store string, entry_key string, edition_id bigint, "
        "changed_at timestamp_ntz, status string"
    ),
}

# Per-month columns shared by build records and manifest entries.
PROVENANCE = (
    "source_sha256",
    "source_url",
    "resource_id",
    "row_count",
    "column_count",
    "parquet_bytes",
    "conversion",
)
COUNTS = ("row_count", "column_count", "parquet_bytes")
ENTRY_FIELDS = (*PROVENANCE, "adopted")

MONTH = ["family_key", "period"]
