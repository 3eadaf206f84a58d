"""Tests for batched commits. Build files are placeholders, not valid Parquet."""

import json
import posixpath

import pytest
from pyspark.sql import DataFrameReader

from mensario import CommitRejected, Repository
from tests.support.compare import assert_same_rows
from tests.support.site import snapshot, write


def test_commit_shards_drafts_and_does_not_reread_commit_log(
    spark, tmp_path, monkeypatch
):
    def guard(commit):
        if commit["commit_no"] > 3:
            raise CommitRejected("busy")

    write(tmp_path / "builds/month", b"data")
    months = spark.range(40).selectExpr(
        "'a' AS family_key",
        "string(id) AS period",
        "concat('a/', id) AS entry_key",
        "concat('data/a/', id, '.parquet') AS file_path",
        *(
            f"'' AS {name}"
            for name in ("source_sha256", "source_url", "resource_id", "conversion")
        ),
        "id AS row_count",
        "1 AS column_count",
        "4L AS parquet_bytes",
        "false AS adopted",
        "'month' AS location",
        "int(id DIV 10 + 1) AS commit_no",
    )
    monkeypatch.setattr(
        DataFrameReader, "json", lambda *_, **__: pytest.fail("commits were read")
    )
    root = tmp_path / "repository"
    Repository(spark, root, guard=guard).commit(months, str(tmp_path / "builds"))

    entries = Repository(spark, root).entries.select(
        "entry_key", "row_count", "commit_no"
    )
    assert_same_rows(entries, [(f"a/{n}", n, n // 10 + 1) for n in range(30)])
    assert len(snapshot(root / "data")) == 30 and not snapshot(root / "_incoming")
    commits = [json.loads(path.read_text()) for path in snapshot(root / "_commits")]
    folders = {
        posixpath.dirname(move["draft"])
        for commit in commits
        for move in commit["moves"]
    }
    assert len(folders) > 20
