"""Test that many small or rejected sources add little overhead. All files are synthetic."""

import pytest

from mensario import Tables
from mensario.jobs.convert import convert_months
from mensario.operators import archives
from mensario.operators.records import Inspection, inspect_sources
from tests.support.builders import PortalBuilder, make_zip
from tests.support.compare import assert_same_rows


def test_small_archives_are_batched_together(spark, monkeypatch):
    batches = []

    def fake_map_files(lines, handle, schema):
        batches.extend(
            handle((n, iter([make_zip({"d.csv": b"%d\n" % n})])) for n in range(600))
        )
        return spark.createDataFrame([], schema)

    monkeypatch.setattr(archives, "map_files", fake_map_files)
    archives.unpack_archives(spark.range(0), ["zip"])
    lines = [line for batch in batches for line in batch[2].to_pylist() if line]
    assert lines == [b"%d\n" % n for n in range(600)]
    assert len(batches) < 5


def test_no_records_are_read_when_all_sources_are_rejected(
    spark, tmp_path, monkeypatch
):
    portal = PortalBuilder("units")
    portal.month("units/2024-01", b"a\n1;2\n")
    portal.month("units/2024-02", make_zip({"d.csv": b'a\n"1\n'}))
    tables = Tables(spark, portal.write(tmp_path / "tables"))
    monkeypatch.setattr(
        Inspection, "records", lambda *_: pytest.fail("records were read")
    )
    converted = convert_months(
        inspect_sources(tables.sources), tables.located, str(tmp_path)
    )
    assert_same_rows(
        converted.select("period", "failure", "row_count"),
        [("2024-01", "lost_columns", None), ("2024-02", "open_quote", None)],
    )
