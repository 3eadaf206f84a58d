"""Test the behavior required on a cluster: data skew handling and idempotent task retries."""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, input_file_name, spark_partition_id

from mensario import Catalog, Mirror, Repository, RunOptions, Tables, run
from mensario.audits.cache import find_cross_family_duplicates
from mensario.audits.catalog import rank_conflicting_resources, shared_links
from mensario.operators import byte_streams, profiles
from mensario.operators.ordering import with_running_totals
from mensario.queries import all_queries
from mensario.settings import PART_BYTES
from mensario.storage import month_files
from mensario.storage.scratch import stage
from mensario.streaming.monitors import find_late_listings
from tests.support.builders import PortalBuilder, digest
from tests.support.compare import assert_same_rows

HOT_ROWS = 60_000
HOT_MONTH = b"cid;text\n" + b"".join(b'%06d;"a\nb"\n' % n for n in range(HOT_ROWS))


@pytest.fixture
def skewed(spark, tmp_path, configure):
    """Return skewed tables in which one month contains nearly all source lines."""
    configure(PART_BYTES.name, 100_000)
    portal = PortalBuilder("units")
    portal.month("units/2024-01", HOT_MONTH)
    portal.month("units/2024-02", b"cid\n1\n")
    return Tables(spark, portal.write(tmp_path / "tables"))


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_large_file_sort_buckets_are_balanced_despite_line_number_gaps(skewed):
    sparse_line_no = expr("if(line_no = 7, 4e18, line_no * 1e6)").cast("long")
    lines = skewed.sources.lines().withColumn("line_no", sparse_line_no)
    strides = byte_streams._find_large_files(lines, "file_id")
    buckets = (
        lines.join(strides, "file_id").groupBy(expr("floor(line_no / stride)")).count()
    )
    assert strides.count() == 1
    assert max(bucket["count"] for bucket in buckets.collect()) < HOT_ROWS / 50


@pytest.mark.parametrize(("gap", "value"), [(10**12, b"0"), (100, b"0" * 199)])
def test_parts_are_sized_by_bytes_with_sparse_line_numbers_and_long_lines(
    spark, tmp_path, configure, monkeypatch, gap, value
):
    configure(PART_BYTES.name, 20_000)
    monkeypatch.setattr(profiles, "_CHUNKS_PER_TASK", 100)
    portal = PortalBuilder("units")
    content = b"cid\n" + (value + b"\n") * 500
    portal.month("units/2024-01", content)
    lines = portal.rows["source_lines"]
    lines[:] = [(file_id, (n - 50) * gap, raw) for file_id, n, raw in lines]
    mirror = Mirror.from_tables(Tables(spark, portal.write(tmp_path)), str(tmp_path))
    run(mirror, RunOptions(sample=True))
    assert mirror.builds.records.first().source_sha256 == digest(content)
    metadata = pq.read_metadata(tmp_path / "builds/data/units/2024-01.parquet")
    row_counts = [
        metadata.row_group(group).num_rows for group in range(metadata.num_row_groups)
    ]
    assert sum(row_counts) == 500 and max(row_counts) * len(value) < 25_000
    assert len(row_counts) <= len(content) // 20_000 + 1


@pytest.mark.parametrize(("name", "scans"), [("source_validation", 2)])
def test_query_avoids_redundant_raw_bytes_scans(
    spark, odd_tables, monkeypatch, capsys, name, scans
):
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args):
        writer._df.explain("formatted")
        write_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    stage(all_queries()[name](spark, odd_tables), "result")
    scan_pattern = (
        r"source_lines\.parquet\]\n(?:PushedFilters.*\n)?ReadSchema.*raw_bytes"
    )
    assert len(re.findall(scan_pattern, capsys.readouterr().out)) == scans


def test_file_filter_is_pushed_down_when_reading_few_files(skewed, capsys):
    selected_files = skewed.sources.files.filter("file_uri LIKE '%2024-02%'")
    skewed.sources.lines(selected_files).explain("formatted")
    assert (
        f"EqualTo(file_id,{selected_files.first().file_id})" in capsys.readouterr().out
    )


def test_skewed_month_is_split_and_survives_task_failures_after_write(
    spark, skewed, tmp_path, monkeypatch, configure
):
    write_part = month_files._write_part

    def fail_on_first_attempt(*_):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    def write_then_fail_once(*args):
        write_result = write_part(*args)
        fail_on_first_attempt()
        return write_result

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(month_files, "_write_part", write_then_fail_once)
    repository = Repository(spark, tmp_path / "repository", guard=fail_on_first_attempt)
    mirror = replace(Mirror.from_tables(skewed, str(tmp_path)), repository=repository)
    assert run(mirror, RunOptions(push=True)).exit_code == 0

    hot_month = repository.months.filter("period = '2024-01'")
    entry = hot_month.first()
    assert (entry.source_sha256, entry.row_count) == (digest(HOT_MONTH), HOT_ROWS)
    assert pq.read_metadata(tmp_path / "repository" / entry.location).num_row_groups > 5
    assert_same_rows(
        month_files.read_rows(hot_month, repository.root, "period"),
        (("2024-01", n + 1, ["2024-01", f"{n:06d}", "a\nb"]) for n in range(HOT_ROWS)),
    )


@pytest.mark.parametrize("groups", [[], ["group"]])
def test_running_totals_match_window_sum_and_stay_distributed(spark, configure, groups):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    df = spark.range(6000).selectExpr(
        "if(id % 10 = 0, id % 70, -1) AS group", "-id AS position"
    )
    totals = {"number": "1", "total": "position % 7"}
    actual = with_running_totals(df, totals, ["position"], groups).select(
        *df.columns, *totals
    )

    window = f"OVER (PARTITION BY {', '.join([*groups, 'true'])} ORDER BY position)"
    expected = df.selectExpr(
        "*", *(f"sum({value}) {window}" for value in totals.values())
    )
    assert_same_rows(actual, expected.collect())
    assert max_partition_rows(actual.filter("number > 0")) < 6000 / 3


HOT_KEY_CHECKS = {
    "one month claimed by all": lambda df: rank_conflicting_resources(
        Catalog(df, _in_one_family(df))
    ),
    "one family listed late": lambda df: find_late_listings(_in_one_family(df), df),
    "one link": shared_links,
    "one digest": lambda df: find_cross_family_duplicates(df, df.limit(0)),
}


def _in_one_family(df):
    return df.withColumn("family_key", expr("left(family_key, 2)"))


@pytest.mark.parametrize("check", HOT_KEY_CHECKS.values(), ids=HOT_KEY_CHECKS)
def test_hot_key_is_distributed_without_aqe_or_auto_broadcast(spark, configure, check):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(4000).selectExpr(
        "if(id = 0, 'f1', concat('f1', id)) AS family_key",
        "if(id = 0, '2024-02', '2024-01') AS period",
        "string(id) AS resource_id",
        "string(id) AS entry_key",
        "timestamp_seconds(id) AS listed_at",
        *(f"'same' AS {name}" for name in ("package_slug", "url", "source_sha256")),
        "1 AS size_bytes",
    )
    result = stage(check(stage(df, "rows")), "result")
    assert result.count() >= 3999
    assert result.groupBy(input_file_name()).count().filter("count > 2000").isEmpty()
