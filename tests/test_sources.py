"""Tests for reading source files, using randomly generated synthetic text."""

import errno
import io
import json
import random
from types import SimpleNamespace

import pytest

from mensario import Tables
from mensario.operators import archives, byte_streams, profiles
from mensario.operators.byte_streams import split_stream_lines, store_file
from mensario.operators.records import inspect_sources, with_fields
from mensario.settings import CHUNK_BYTES, CHUNK_LINES, MAX_RECORD_BYTES
from mensario.sources import store
from mensario.sources.folder import FolderSourceStore
from mensario.sources.portal import read_packages
from tests.support.builders import (
    PortalBuilder,
    digest,
    make_workbook_from_xml,
    make_zip,
)
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import ARCHIVES, TEXTS
from tests.support.plain_reader import read_source
from tests.support.site import write

FRAGMENTS = [
    b";",
    b";",
    b",",
    b"|",
    b"\t",
    b'"',
    b'"',
    b'""',
    b"\n",
    b"\n",
    b"\r\n",
    b"\r",
    b" ",
]
FRAGMENTS += [b"a", b"0", b"\\", "ç".encode(), b"\xef\xbb\xbf"]
INVALID_UTF8 = [
    b"\xe9",
    b"\x80",
    b"\x81",
    b"\xc2",
    b"\xc0\xaf",
    b"\xed\xa0\x80",
    b"\xf4\x91\x80\x80",
]


def random_files(count):
    rng = random.Random(11)
    for n in range(count):
        fragments = FRAGMENTS + rng.sample(INVALID_UTF8, n % 4)
        body = b"".join(rng.choices(fragments, k=rng.randrange(120)))
        header = b"a;b;c;d;e;f;g;h;i;j\n" if n % 3 else b""
        content = header + body + b'"' * (body.count(b'"') % 2)
        yield make_zip({"d.csv": content}) if n % 10 == 0 else content


def table_store(spark, folder, contents):
    portal = PortalBuilder()
    for n, content in enumerate(contents):
        portal.file(f"files/f/_{n}", content)
    return Tables(spark, portal.write(folder)).sources


def folder_store(spark, folder, contents):
    for n, content in enumerate(contents):
        write(folder / f"files/f/_{n}", content)
    return FolderSourceStore(spark, folder)


def assert_matches_reference_reader(sources, contents):
    file_ids = {
        int(row.file_uri.split("_")[1]): row.file_id for row in sources.files.collect()
    }
    expected = {file_ids[n]: read_source(content) for n, content in enumerate(contents)}
    digests_df = sources.with_digests(sources.files.select("file_id"))
    assert_same_rows(
        digests_df, ((file_ids[n], len(c), digest(c)) for n, c in enumerate(contents))
    )

    inspection = inspect_sources(sources, sources.files)
    assert_same_rows(
        inspection.files.select("file_id", "kind", "verdict"),
        (
            (file_id, source.kind, source.refusal or "ok")
            for file_id, source in expected.items()
        ),
    )
    records_df = inspection.records(sources.file_ids())
    row_number_expr = "row_number() OVER (PARTITION BY file_id ORDER BY line_no)"
    assert_same_rows(
        with_fields(records_df).selectExpr("file_id", row_number_expr, "fields"),
        (
            (file_id, n, [field or "" for field in record.fields])
            for file_id, source in expected.items()
            if source.refusal != "open_quote"
            for n, record in enumerate(source.records, 1)
        ),
    )


@pytest.mark.parametrize("open_store", [table_store, folder_store])
def test_chunked_read_matches_whole_file_read(spark, tmp_path, tiny_chunks, open_store):
    contents = [
        *random_files(400),
        *(text for text in TEXTS if len(text) < 1000),
        *ARCHIVES,
    ]
    assert_matches_reference_reader(open_store(spark, tmp_path, contents), contents)


def test_reads_without_broadcasts_per_file_windows_or_in_memory_archives(
    spark, tmp_path, tiny_chunks, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(store, "_LISTED_FILE_IDS", 0)
    monkeypatch.setattr(store, "_BROADCAST_FILE_IDS", 0)
    monkeypatch.setattr(byte_streams, "_BROADCAST_FILES", 0)
    monkeypatch.setattr(profiles, "_CHUNKS_PER_TASK", 0)
    monkeypatch.setattr(archives, "_IN_MEMORY_BYTES", 50)
    contents = [*TEXTS, *ARCHIVES]
    assert_matches_reference_reader(table_store(spark, tmp_path, contents), contents)


@pytest.mark.parametrize("open_store", [table_store, folder_store])
@pytest.mark.parametrize("width", [16, 10**6])
def test_long_quoted_value_validation_is_independent_of_chunk_size(
    spark, tmp_path, configure, open_store, width
):
    for setting, value in {
        CHUNK_LINES: width,
        CHUNK_BYTES: width,
        MAX_RECORD_BYTES: 300,
    }.items():
        configure(setting.name, value)
    unescaped_quotes = b'a;b\n5" disk;1\n' + b"x;2\n" * 100 + b'3" disk;3\n'
    long_values = b"a;b\n" + (b'1;"' + b"x;2\n" * 40 + b'"\n') * 10
    contents = [
        unescaped_quotes,
        unescaped_quotes + b"1;2;3\n",
        long_values,
        b"a\n" + b"x" * 301,
    ]
    files_df = inspect_sources(
        open_store(spark, tmp_path, contents), kinds=["text"]
    ).files
    assert_same_rows(
        files_df.select("verdict", "data_records", "obstacle"),
        [
            ("ok", 1, "record_too_large"),
            ("lost_columns", 2, "lost_columns"),
            ("ok", 10, None),
            ("record_too_large", 1, "record_too_large"),
        ],
    )


def test_stream_without_newlines_is_not_fully_buffered():
    lengths = [
        len(line.as_py())
        for _, lines in split_stream_lines([b"x" * 40] * 7, 100)
        for line in lines
    ]
    assert lengths == [120, 120, 40]


def test_storage_errors_are_not_reported_as_download_or_archive_errors(
    tmp_path, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError(errno.ENOSPC, "disk full")

    monkeypatch.setattr(byte_streams, "write_blocks", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        store_file(str(tmp_path), "file", [b"content"])
    stream = archives._BoundedStream(
        SimpleNamespace(size=lambda: 100, read_at=raise_disk_full)
    )
    with pytest.raises(archives.StorageFailure):
        list(archives._unpack(1, stream, ["zip"], 100))


def test_skips_hashing_only_when_registry_is_trusted(spark, tmp_path):
    folder_store(spark, tmp_path, [b"noted", b"new"])
    write(
        tmp_path / "registry.json", b'{"f/_0": "sha256:noted", "f/gone": "sha256:gone"}'
    )
    for trusted, expected_digest in {
        True: "sha256:noted",
        False: digest(b"noted"),
    }.items():
        sources = FolderSourceStore(spark, tmp_path, trust_registry=trusted)
        digests_df = sources.with_digests(sources.file_ids()).drop("file_id")
        assert_same_rows(digests_df, [(5, expected_digest), (3, digest(b"new"))])


def test_reads_sheets_with_rich_text_formulas_and_missing_cell_references(
    spark, tmp_path
):
    workbook = make_workbook_from_xml(
        '<row><c t="s"><v>0</v></c><c t="inlineStr"><is><r><t>b</t></r></is></c></row>'
        '<row><c r="A2" s="1"/><c t="str"><f>A1&amp;"!"</f><v>007</v></c></row>',
        "<si><r><t>a</t></r><r><t>1</t></r><rPh><t>hint</t></rPh></si>",
    )
    sources = table_store(spark, tmp_path, [workbook])
    records_df = inspect_sources(sources).records(sources.file_ids())
    assert_same_rows(
        with_fields(records_df).select("fields"), [(["a1", "b"],), (["", "007"],)]
    )


@pytest.mark.parametrize("block_size", [1, 3, 1000])
def test_line_splitting_is_independent_of_block_size(block_size):
    for content in random_files(50):
        blocks = [
            content[i : i + block_size] for i in range(0, len(content), block_size)
        ]
        lines_with_offsets = [
            (offset.as_py(), line.as_py())
            for offsets, lines in split_stream_lines(blocks, 1000, 5)
            for offset, line in zip(offsets, lines, strict=True)
        ]
        assert [line for _, line in lines_with_offsets] == io.BytesIO(
            content
        ).readlines()
        assert all(
            content.startswith(line, offset - 5) for offset, line in lines_with_offsets
        )


def test_read_packages_raises_on_error_response(spark, tmp_path):
    write(tmp_path / "package.json", json.dumps({"success": False}).encode())
    with pytest.raises(Exception, match="lists no resources"):
        read_packages(spark, str(tmp_path)).collect()
