"""Snapshot a folder-backed mirror as the tables that the built-in queries read."""

from mensario.consumer.tables import published_rows
from mensario.jobs.mirror import Mirror
from mensario.operators.execution import create_empty_df
from mensario.schemas import TABLES
from mensario.storage.scratch import save_table


def save_snapshot(mirror: Mirror, folder: str, *, contents: bool = False) -> None:
    """Write the catalog, file listings, registry, build index and manifest as tables in ``folder``.

    ``contents`` also writes all source lines and published rows, which the digest, format and
    value queries require. Those two tables are as large as the full dataset.
    """
    tables = {
        "dataset_families": mirror.catalog.families,
        "catalog_resources": mirror.catalog.resources,
        "source_files": mirror.sources.files,
        "digest_registry": mirror.registry.rows,
        "build_records": mirror.builds.records,
        "build_files": mirror.builds.files,
        "manifest_entries": mirror.repository.entries,
        "repo_files": mirror.repository.files,
    }
    if contents:
        tables["source_lines"] = mirror.sources.lines()
        tables["published_rows"] = published_rows(mirror.repository)
    for name, df in tables.items():
        schema = create_empty_df(mirror.spark, TABLES[name]).schema
        save_table(df.to(schema), f"{folder}/{name}.parquet")
