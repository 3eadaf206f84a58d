"""Test that jobs that repair mirror state are idempotent."""

import pytest

from mensario import Mirror, Tables
from mensario.consumer.schemas import get_monthly_shapes
from mensario.jobs.download import download_missing
from mensario.jobs.repair import backfill_counts, upsert_manifest_entries
from mensario.queries.documents import build_index_load_tolerant
from tests.support.compare import assert_same_rows
from tests.support.plain_mirror import get_reference_mirror
from tests.support.site import snapshot


@pytest.fixture
def tables(spark, odd_tables):
    return Tables(spark, odd_tables)


@pytest.fixture
def reopen(tables, tmp_path):
    return lambda: Mirror.from_tables(tables, str(tmp_path), listing=True)


def test_backfill_is_idempotent_and_only_changes_counts(reopen, tables):
    shapes = get_monthly_shapes(tables.families, tables.read("published_rows"))
    assert (
        not backfill_counts(reopen().repository, shapes)
        .filter("outcome = 'filled'")
        .isEmpty()
    )
    assert (
        backfill_counts(reopen().repository, shapes)
        .filter("outcome = 'filled'")
        .isEmpty()
    )
    expected = tables.entries.drop("row_count", "column_count")
    assert_same_rows(
        reopen().repository.entries.select(expected.columns), expected.collect()
    )


def test_manifest_upsert_is_idempotent(reopen, tables):
    upsert_manifest_entries(reopen().repository, tables.builds)
    second_run = upsert_manifest_entries(reopen().repository, tables.builds)
    assert {row.action for row in second_run.collect()} == {"unchanged", "kept"}


def test_download_is_idempotent_and_preserves_bytes(
    reopen, odd_tables, tmp_path, tiny_chunks
):
    download_missing(reopen())
    mirror = get_reference_mirror(odd_tables)
    fetched = {
        m.cache_name: m.source for m in mirror.months if m.source and not m.cached
    }
    cache = tmp_path / "cache/files"
    stored = {
        str(path.relative_to(cache)): path.read_bytes() for path in snapshot(cache)
    }
    assert stored == {name: source.content for name, source in fetched.items()}

    registry = {
        row.registry_key: row.source_sha256 for row in mirror.table("digest_registry")
    }
    registry |= {name: source.digest for name, source in fetched.items()}
    assert_same_rows(reopen().registry.rows, registry.items())
    assert download_missing(reopen()).filter("outcome = 'downloaded'").isEmpty()


def test_truncated_warning_includes_omitted_count_and_report_path(
    spark, odd_tables, caplog
):
    unusable = (
        build_index_load_tolerant(spark, odd_tables).filter("NOT usable").collect()
    )
    assert f"... and {len(unusable) - 10} more" in caplog.text
    report_path = caplog.text.partition("all are in ")[2].partition(")")[0]
    assert_same_rows(
        spark.read.parquet(report_path), [(row.document_id,) for row in unusable]
    )
