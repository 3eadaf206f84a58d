"""Tests for file storage, versioned tables and metadata files. Corrupt inputs are synthetic."""

import json
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import yaml

from mensario import Tables, UntrustedState
from mensario.operators.execution import create_empty_df, run_concurrently
from mensario.queries.manifest import dataset_card, manifest_json_export
from mensario.sources.state import validate_manifests
from mensario.storage import manifest_file, registry
from mensario.storage.card import build_dataset_index
from mensario.storage.files import resolve_filesystem, write_blocks
from mensario.storage.manifest_file import read_manifest, write_manifest
from mensario.storage.scratch import get_checkpoint_folder, stage, temporary_scratch
from mensario.storage.splice import concat_parquet_files
from mensario.storage.versions import VersionedTable
from tests.support.compare import assert_same_rows
from tests.support.site import write

ENTRIES = {
    "f/2024-01": {"rows": 1},
    "f/2024-02": {"rows": 2, "x": {"y": {}}},
    "g": {"rows": 3},
}


def canonical(document):
    return json.dumps(document, indent=2, sort_keys=True)


VALID_MANIFEST = canonical({"entries": ENTRIES, "schema_version": 1})


def test_failed_write_preserves_original_and_leaves_no_temp_files(tmp_path):
    def yield_then_fail():
        yield b"new"
        raise OSError("disk full")

    target = write(tmp_path / "file", b"old")
    with pytest.raises(OSError, match="disk full"):
        write_blocks(str(target), yield_then_fail())
    assert list(tmp_path.iterdir()) == [target]
    assert target.read_bytes() == b"old"


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_locations_are_not_url_decoded(prefix):
    assert resolve_filesystem(f"{prefix}/a b/100%25/c:d#e")[1] == "/a b/100%25/c:d#e"


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (staged_file,) = stage(spark.range(1, numPartitions=1), "rows").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in staged_file


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_temporary_scratch_removes_only_tables_staged_in_its_scope(spark):
    outer_df = stage(spark.range(1), "outside")
    with temporary_scratch(spark):
        (inner_df,) = run_concurrently(spark, lambda: stage(spark.range(1), "inside"))
    assert not Path(resolve_filesystem(inner_df.inputFiles()[0])[1]).exists()
    assert outer_df.count() == 1


def test_version_is_visible_only_after_commit(spark, tmp_path):
    table = VersionedTable(
        str(tmp_path), "id", create_empty_df(spark, "id bigint, text string")
    )
    table.upsert(spark.range(2).selectExpr("id", "'old' AS text"))
    first_version_df = table.read()
    write(tmp_path / "00000002" / "part-0.parquet", b"cut off")
    assert table.version == 1

    table.upsert(spark.range(1, 3).selectExpr("id", "'new' AS text"))
    assert_same_rows(table.read(), [(0, "old"), (1, "new"), (2, "new")])
    assert_same_rows(first_version_df, [(0, "old"), (1, "old")])


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = VersionedTable(
        str(tmp_path), "id", create_empty_df(spark, "id bigint, text string")
    )
    table.write(spark.range(20_000).selectExpr("id", "sha1(string(id)) AS text"))
    for change in range(10):
        table.upsert(spark.sql(f"SELECT {change % 4} AS id, 'change {change}' AS text"))
    row_counts = [
        pq.read_table(version).num_rows for version in sorted(tmp_path.iterdir())
    ]
    assert row_counts == [20_000, *[1] * 8, 4, 1]
    assert table.read().count() == 20_000
    assert_same_rows(
        table.read().filter("id < 4"), [(n % 4, f"change {n}") for n in range(6, 10)]
    )


def test_concatenated_parquet_is_readable_by_pyarrow_spark_and_duckdb(spark, tmp_path):
    part_paths, expected = [], []
    for part_no, row_count in enumerate([0, 3000, 1, 0, *[7] * 16]):
        values = [
            f"{part_no}-{row % 50}" if row % 9 else None for row in range(row_count)
        ]
        table = pa.table(
            {f"c{column}": pa.array(values, pa.string()) for column in range(17)}
        )
        part_paths.append(str(tmp_path / str(part_no)))
        pq.write_table(
            table, part_paths[-1], row_group_size=1000, use_dictionary=part_no % 2 == 1
        )
        expected += values
    output_path = tmp_path / "whole.parquet"
    assert (
        concat_parquet_files(part_paths, str(output_path)) == output_path.stat().st_size
    )
    assert pq.read_table(output_path)["c16"].to_pylist() == expected
    assert [
        row.c16 for row in spark.read.parquet(str(output_path)).collect()
    ] == expected
    assert [
        row[16] for row in duckdb.read_parquet(str(output_path)).fetchall()
    ] == expected


def test_accepts_valid_manifest_exceeding_variant_size_limit(spark):
    entry_expr = """concat('"f/', n, '": {"source_url": "', repeat('u', 100000 + int(id)), '"}')"""
    entries_expr = f"array_join(transform(sequence(1, 1400), n -> {entry_expr}), ',')"
    body_expr = f"""concat('{{"schema_version": 1, "entries": {{', {entries_expr}, '}}}}') AS body"""
    validated_df = validate_manifests(
        spark.range(1, numPartitions=1).selectExpr(body_expr)
    )
    assert validated_df.select("entry_count").first()[0] == 1400


def test_exported_manifest_is_canonical_and_round_trips(
    spark, odd_tables, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.files.maxPartitionBytes", "1000")
    rows = manifest_json_export(spark, odd_tables, str(tmp_path)).collect()
    entries = {row.entry_key: json.loads(row.entry_json) for row in rows}
    manifest_path = tmp_path / "manifest.json"
    assert manifest_path.read_text() == canonical(
        {"entries": entries, "schema_version": 1}
    )

    assert manifest_file.read_manifest_in_chunks(
        spark, str(manifest_path)
    ).count() == len(rows)
    original_rows = Tables(spark, odd_tables).entries.collect()
    assert_same_rows(read_manifest(spark, str(manifest_path)), original_rows)


def test_empty_manifest_round_trips(spark, odd_tables, tmp_path):
    manifest_path = tmp_path / "manifest.json"
    write_manifest(Tables(spark, odd_tables).entries.limit(0), str(manifest_path))
    assert manifest_path.read_text() == canonical({"entries": {}, "schema_version": 1})
    assert read_manifest(spark, str(manifest_path)).isEmpty()


@pytest.mark.parametrize(
    "text",
    [
        VALID_MANIFEST,
        VALID_MANIFEST + "\n",
        json.dumps({"schema_version": 1, "entries": ENTRIES}),
        canonical(
            {
                "entries": ENTRIES,
                "other": ENTRIES | {"z": {"rows": 9}},
                "schema_version": 1,
            }
        ),
    ],
    ids=["canonical", "final break", "compact", "member that looks like entries"],
)
def test_reads_valid_manifest_in_any_json_layout(spark, tmp_path, text):
    entries_df = read_manifest(
        spark, str(write(tmp_path / "manifest.json", text.encode()))
    )
    expected = [(key, entry["rows"]) for key, entry in ENTRIES.items()]
    assert_same_rows(entries_df.select("entry_key", "row_count"), expected)


CORRUPT_MANIFESTS = {
    "empty": (b"", "unreadable"),
    "cut off": (VALID_MANIFEST[:90].encode(), "unreadable"),
    "twice": (VALID_MANIFEST.encode() * 2, "unreadable"),
    "broken inside": (
        VALID_MANIFEST.replace('"rows": 2,', '"rows": 2').encode(),
        "unreadable",
    ),
    "not UTF-8": (VALID_MANIFEST.replace('"g"', '"ç"').encode("latin-1"), "unreadable"),
    "list": (b"[]", "no_entries"),
    "key twice": (
        b'{"schema_version": 1, "entries": {"a": {}, "a": {}}}',
        "no_entries",
    ),
    "newer": (VALID_MANIFEST.replace('n": 1', 'n": 2').encode(), "bad_version"),
    "stray value": (VALID_MANIFEST.replace('"g"', '"a": 1, "g"').encode(), "bad_entry"),
}


@pytest.mark.parametrize(
    ("content", "verdict"), CORRUPT_MANIFESTS.values(), ids=CORRUPT_MANIFESTS
)
def test_corrupt_manifest_raises_instead_of_reading_as_empty(
    spark, tmp_path, content, verdict
):
    with pytest.raises(UntrustedState, match=verdict):
        read_manifest(spark, str(write(tmp_path / "manifest.json", content)))


def test_dataset_card_lists_configs_and_is_overwritten_only_on_update(
    spark, odd_tables, tmp_path
):
    card_path = write(tmp_path / "README.md", b"edited by hand")
    dataset_card(spark, odd_tables, str(tmp_path))
    assert card_path.read_text() == "edited by hand"

    configs_df = dataset_card(spark, odd_tables, str(tmp_path), update=True).orderBy(
        "config_no"
    )
    assert next(yaml.safe_load_all(card_path.read_text(encoding="utf-8")))[
        "configs"
    ] == [
        {
            "config_name": row.family_key,
            "data_files": [{"split": "train", "path": row.data_glob}],
        }
        for row in configs_df.collect()
    ]


def test_dataset_card_lists_all_families_when_none_are_published(spark, odd_tables):
    tables = Tables(spark, odd_tables)
    unmatched_df = tables.entries.filter("entry_key LIKE 'stranger/%'")
    assert (
        build_dataset_index(tables.families, unmatched_df).count()
        == tables.families.count()
    )


@pytest.mark.parametrize("layout", [{}, {"indent": 2}, {"separators": (",", ":")}])
def test_registry_is_parsed_in_parallel_for_common_json_layouts(
    spark, tmp_path, configure, layout
):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    digests = {
        f"f/{n}__março, {{{n}}}.csv": f"sha256:{n}" if n % 9 else None
        for n in range(100)
    }
    write(
        tmp_path / "registry.json",
        json.dumps(digests, ensure_ascii=False, **layout).encode(),
    )
    registry_df = registry.DigestRegistry(spark, tmp_path).rows
    rows = registry_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted(row[:2] for row in rows) == sorted(digests.items())
    assert len({row.task for row in rows}) > 2


@pytest.mark.parametrize(
    ("document", "noted"),
    [
        (r'{"say \"a\", b": "1", ",c": "2}"}', {'say "a", b': "1", ",c": "2}"}),
        ('{"a": "1",}', {}),
        ('{"a": "1", "b": "2", "c": "3', {}),
        ('{"a": "1", {"b": "2"}', {}),
        ("{}", {}),
        ("", {}),
    ],
)
def test_unsplittable_registry_is_fully_parsed_or_ignored(
    spark, tmp_path, document, noted
):
    write(tmp_path / "registry.json", document.encode())
    assert dict(registry.DigestRegistry(spark, tmp_path).rows.collect()) == noted
