"""End-to-end publishing tests on real directories. All files, even corrupt ones, are synthetic."""

import json
import shutil
from copy import deepcopy
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import yaml
from pyspark.errors import PythonException

from mensario import (
    CommitRejected,
    Repository,
    RunOptions,
    UntrustedState,
    UsageError,
    run,
)
from mensario.audits.manifest import compare_listing_with_manifest
from mensario.consumer.by_card import summarize_card_configs
from mensario.consumer.tables import published_rows
from mensario.consumer.values import run_acceptance_checks
from mensario.conventions import PERIOD_COLUMN, RECIPE
from mensario.jobs import publish
from mensario.jobs.convert import convert_months
from mensario.jobs.download import download_missing
from mensario.operators.batches import assign_commit_numbers
from mensario.operators.records import inspect_sources
from mensario.settings import CHUNK_BYTES, PART_BYTES, WAVE_BYTES_PER_CORE
from mensario.storage import repository as repository_module
from mensario.storage.versions import VersionedTable
from tests.support.builders import digest, make_workbook, make_zip
from tests.support.compare import assert_same_rows
from tests.support.site import Site, outcomes, snapshot, write

JUNE_CSV = "cid;descrição\r\n01234;a – b\r\n00987;NA\r\n".encode("cp1252")
JULY_CSV = b"novo,cid\nx,007\n"
ALL_MONTHS = ("units/2024-06", "units/2024-07", "units/2024-08", "staff/2024-06")


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    site = Site(spark, tmp_path_factory.mktemp("loaded"), "units", "staff")
    contents = (
        JUNE_CSV,
        make_zip({"d.csv": JULY_CSV}),
        b"cid\n",
        make_workbook([["a", "b"], ["01", 2]]),
    )
    for key, content in zip(ALL_MONTHS, contents, strict=True):
        site.month(key, content)
    return site, site.run(push=True)


@pytest.fixture
def site(spark, first_load, tmp_path):
    """Copy the loaded mirror to a directory with special characters in its name."""
    root = shutil.copytree(first_load[0].root, tmp_path / "a copy [1] 100%")
    site_copy = Site(spark, root)
    site_copy.portal = deepcopy(first_load[0].portal)
    return site_copy


@pytest.fixture
def no_conversion(monkeypatch):
    monkeypatch.setattr(
        publish, "build_months", lambda *_: pytest.fail("a source was parsed")
    )


def test_family_reads_as_one_table_of_string_columns(first_load):
    site, result = first_load
    assert outcomes(result) == dict.fromkeys(ALL_MONTHS, "converted")
    assert result.exit_code == 0
    table = site.read("units")
    assert {dtype for _, dtype in table.dtypes} == {"string"}
    assert_same_rows(
        table.select(PERIOD_COLUMN, "cid", "descrição", "novo"),
        [
            ("2024-06", "01234", "a – b", None),
            ("2024-06", "00987", "NA", None),
            ("2024-07", "007", None, "x"),
        ],
    )


def test_month_files_use_zstd_and_keep_their_own_schema(first_load):
    site, _ = first_load
    entries = json.loads((site.repo / "manifest.json").read_text())["entries"]
    for period, columns in {"2024-07": ["novo", "cid"], "2024-08": ["cid"]}.items():
        path = site.repo / f"data/units/{period}.parquet"
        assert pq.read_schema(path).names == [PERIOD_COLUMN, *columns]
        assert entries[f"units/{period}"]["parquet_bytes"] == path.stat().st_size
    june_path = site.repo / "data/units/2024-06.parquet"
    assert (
        june_path.read_bytes()
        == (site.builds / "data/units/2024-06.parquet").read_bytes()
    )
    assert pq.read_metadata(june_path).row_group(0).column(1).compression == "ZSTD"
    assert entries["units/2024-06"]["source_sha256"] == digest(JUNE_CSV)
    assert entries["units/2024-08"]["rows"] == 0


def test_published_data_passes_acceptance_checks(first_load):
    mirror = first_load[0].open()
    rows = published_rows(mirror.repository)
    results = run_acceptance_checks(
        mirror.catalog.families, rows, mirror.repository.entries
    )
    assert [month.accepted for month in results.collect()] == [True] * 3


def test_second_push_only_writes_report(site, no_conversion):
    before = snapshot(site.repo), snapshot(site.builds)
    assert outcomes(site.run(push=True)) == dict.fromkeys(ALL_MONTHS, "skipped")
    assert snapshot(site.repo) == before[0]
    changed = snapshot(site.builds).items() ^ before[1].items()
    assert all("_reports" in path.parts for path, _ in changed)


def test_dry_run_changes_nothing(site, tmp_path, no_conversion):
    site.month("units/2024-09", url=write(tmp_path / "new.csv", JULY_CSV).as_uri())
    site.catalog_folder()
    before = snapshot(site.root)
    result = site.run(prune=True, reconcile=True, force=True, families=["units"])
    assert snapshot(site.root) == before
    assert outcomes(result, "reason") == {
        **dict.fromkeys(ALL_MONTHS[:3], "forcado"),
        "units/2024-09": "fonte nao baixada",
    }


def test_changed_source_replaces_only_its_month(site):
    before = snapshot(site.repo / "data")
    (site.repo / "README.md").write_text("edited by hand")
    site.month("units/2024-06", b"cid\n1\n", listed=2)
    site.month("units/2024-09", b"a\n1;2\n")
    result = site.run(push=True)

    assert outcomes(result, "reason")["units/2024-06"] == "origem mudou"
    assert_same_rows(result.failures, [("units/2024-09", "lost_columns")])
    assert result.exit_code == 1
    assert_same_rows(site.read("units").select("cid"), [("1",), ("007",)])
    assert not list(site.root.glob("*/data/*/2024-09*"))
    assert (site.repo / "README.md").read_text() == "edited by hand"
    changed = {
        path for path, _ in snapshot(site.repo / "data").items() ^ before.items()
    }
    assert changed == {site.repo / "data/units/2024-06.parquet"}


def test_rejected_commit_is_not_visible_and_retry_reuses_build(
    spark, site, no_conversion
):
    def guard(commit):
        if commit["commit_no"] == 2:
            raise CommitRejected("busy")

    site.repo = site.root / "second"
    mirror = replace(site.open(), repository=Repository(spark, site.repo, guard=guard))
    result = run(mirror, RunOptions(push=True, commit_size=1))
    assert_same_rows(result.failures, [("units/2024-07", "commit_rejected: busy")])
    assert not (site.repo / "data/units/2024-07.parquet").exists()
    assert not snapshot(site.repo / "_incoming")
    assert site.read("units").count() == 2
    assert "units/2024-07" not in (site.repo / "manifest.json").read_text()

    retry_outcomes = outcomes(site.run(push=True))
    assert retry_outcomes == {
        **dict.fromkeys(ALL_MONTHS, "skipped"),
        "units/2024-07": "reused",
    }
    assert site.read("units").count() == 3


def test_commits_survive_crash_before_manifest_compaction(
    site, monkeypatch, no_conversion
):
    def crash(*_):
        raise SystemExit

    site.repo = site.root / "second"
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(VersionedTable, "write", crash)
        site.run(push=True)
    assert site.read("units").count() == 3

    assert outcomes(site.run(push=True)) == dict.fromkeys(ALL_MONTHS, "skipped")
    assert set(json.loads((site.repo / "manifest.json").read_text())["entries"]) == set(
        ALL_MONTHS
    )


def test_truncated_or_missing_build_is_reconverted(site):
    truncated_path = site.builds / "data/units/2024-06.parquet"
    truncated_path.write_bytes(truncated_path.read_bytes()[:10])
    (site.builds / "data/units/2024-08.parquet").unlink()
    assert outcomes(site.run(sample=True)) == {
        **dict.fromkeys(ALL_MONTHS, "reused"),
        "units/2024-06": "converted",
        "units/2024-08": "converted",
    }


def test_source_deleted_after_listing_fails_only_its_month(site, no_conversion):
    mirror = site.open()
    source_file = mirror.sources.files.filter("file_uri LIKE 'files/staff/%'").first()
    (site.cache / source_file.file_uri).unlink()
    assert_same_rows(
        run(mirror, RunOptions(push=True)).failures, [("staff/2024-06", "unreadable")]
    )


def test_source_modified_after_hashing_is_rejected(site):
    mirror = site.open()
    located = mirror.sources.locate(mirror.catalog.months, download=False)
    months = mirror.sources.with_digests(located)
    (june_path,) = site.cache.glob("files/units/*2024-06*")
    june_path.write_bytes(JUNE_CSV + b"1;2\n")
    inspection = inspect_sources(mirror.sources, months, ["text"])
    assert_same_rows(
        convert_months(inspection, months, mirror.builds.root).select(
            "period", "failure"
        ),
        [("2024-06", "changed_while_read"), ("2024-08", None)],
    )


def test_build_with_mismatched_source_digest_is_not_reused(site):
    build = site.builds / "data/units/2024-06.parquet"
    build.write_bytes(
        build.read_bytes().replace(digest(JUNE_CSV).encode(), digest(JULY_CSV).encode())
    )
    assert (
        site.open().builds.builds().filter("NOT intact").first().entry_key
        == "units/2024-06"
    )


def test_build_truncated_after_planning_is_not_committed(spark, site):
    mirror = site.open()
    builds = mirror.catalog.months.select("entry_key", "family_key", "period")
    builds = builds.join(mirror.builds.builds(), "entry_key").selectExpr(
        "*", "false AS adopted"
    )
    (site.builds / "data/staff/2024-06.parquet").write_bytes(b"PAR1")
    repository = Repository(spark, site.root / "second")
    commits = repository.commit(assign_commit_numbers(builds), mirror.builds.root)
    rejected = commits.selectExpr("family_key", "rejection IS NOT NULL")
    assert_same_rows(rejected, [("staff", True), ("units", False)])
    assert repository.entries.count() == 3


@pytest.mark.parametrize("damaged", ["manifest.json", "_manifest/*/*.parquet"])
def test_corrupt_manifest_aborts_run(site, damaged, no_conversion):
    for path in site.repo.glob(damaged):
        path.write_bytes(path.read_bytes()[:-9])
    before = snapshot(site.repo)
    with pytest.raises(UntrustedState):
        site.run(push=True, force=True)
    assert snapshot(site.repo) == before
    assert set(outcomes(site.run(no_hub=True), "reason").values()) == {"novo"}


def test_corrupt_build_index_is_treated_as_empty(site, caplog):
    for path in site.builds.glob("_index/*/*.parquet"):
        path.write_bytes(b"")
    assert site.open().builds.builds().isEmpty()
    assert "counts as empty" in caplog.text


def test_unknown_family_raises_usage_error(site):
    with pytest.raises(UsageError, match="unknown_family"):
        site.run(push=True, families=["units", "Units"])


def test_missed_periods_fail_run(site):
    periods = ["2024-6", "2024-07", "2024-08", "2099-01"]
    result = site.run(
        force=True, families=["units", "staff"], periods=periods, upload_limit=1
    )
    assert outcomes(result) == {"units/2024-06": "planned"}
    assert (result.missed_periods, result.exit_code) == (["2024-08", "2099-01"], 1)


def test_upload_limit_bounds_extra_downloads(spark, tmp_path):
    site = Site(spark, tmp_path / "site", "units")
    for month in range(1, 13):
        source_path = tmp_path / f"{month}.csv"
        site.month(f"units/2024-{month:02d}", url=source_path.as_uri())
        if month > 3:
            write(source_path, b"a\n%d\n" % month)
    exclusions = spark.createDataFrame(
        [("units", "2024-04")], "family_key string, period string"
    )
    result = site.run(push=True, upload_limit=1, exclusions=exclusions)

    failed = {f"units/2024-0{month}": "failed" for month in (1, 2, 3)}
    assert outcomes(result) == {**failed, "units/2024-05": "converted"}
    cached = sorted(path.stem[-2:] for path in site.cache.glob("files/units/*"))
    assert cached == ["05", "06", "07", "08", "09"]
    assert site.open().registry.digests.count() == 5


def test_downloads_isolate_failures_and_block_path_traversal(spark, tmp_path):
    site = Site(spark, tmp_path / "site", "units")
    url = f"file://{write(tmp_path / 'março de 2024.csv', JUNE_CSV)}"
    cached_path = site.month("units/2024-01", url=url)
    site.month("units/2024-02", url=url, name="x/../../../../escaped")
    site.month("units/2024-03", url=url, name="too long" * 50)
    site.month("units/2024-04", url="ftp://portal.test/not-allowed.csv")
    assert_same_rows(
        download_missing(site.open()).select("period", "source_sha256"),
        [
            ("2024-01", digest(JUNE_CSV)),
            ("2024-02", None),
            ("2024-03", None),
            ("2024-04", None),
        ],
    )
    assert list(snapshot(site.cache / "files")) == [cached_path]
    assert cached_path.read_bytes() == JUNE_CSV
    assert not list(tmp_path.rglob("escaped*"))
    assert download_missing(site.open()).filter("outcome = 'downloaded'").isEmpty()


def test_existing_files_and_json_metadata_are_adopted(spark, tmp_path, no_conversion):
    site = Site(spark, tmp_path, "units")
    sink = pa.BufferOutputStream()
    pq.write_table(pa.table({PERIOD_COLUMN: ["x"], "cid": ["01"]}), sink)
    parquet = sink.getvalue().to_pybytes()

    missing_path = site.month("units/2024-05").relative_to(site.cache / "files")
    write(
        site.cache / "registry.json",
        json.dumps({str(missing_path): "sha256:noted"}).encode(),
    )
    site.month("units/2024-06", JUNE_CSV)
    for period in ("2024-05", "2024-06"):
        write(site.repo / f"data/units/{period}.parquet", parquet)
    site.month("units/2024-07", JULY_CSV)
    write(site.builds / "data/units/2024-07.parquet", parquet)
    record = {
        "source_sha256": digest(JULY_CSV),
        "conversion": RECIPE,
        "parquet_bytes": len(parquet),
    }
    index = {"schema_version": 1, "entries": {"units/2024-07": record, "broken": 1}}
    write(site.builds / "build-index.json", json.dumps(index).encode())

    result = site.run(push=True, reconcile=True, update_card=True)
    origins = result.orphans.select("period", "digest_origin")
    assert_same_rows(origins, [("2024-05", "registry"), ("2024-06", "cache")])
    assert list(dict(sorted(outcomes(result).items())).values()) == [
        "failed",
        "skipped",
        "reused",
    ]
    assert site.read("units").count() == 3
    assert site.open().repository.files.count() == 3
    card = next(yaml.safe_load_all((site.repo / "README.md").read_text()))
    assert [config["config_name"] for config in card["configs"]] == ["units"]


def test_commit_interrupted_before_renames_is_readable_and_recoverable(
    site, monkeypatch
):
    def failing_move(*_):
        raise OSError("stopped on purpose")

    site.repo = site.root / "second"
    with monkeypatch.context() as patch, pytest.raises(
        PythonException, match="on purpose"
    ):
        patch.setattr(repository_module, "move_file", failing_move)
        site.run(push=True, families=["units"])
    assert site.read("units").count() == 3
    repository = site.open().repository
    assert repository.abandoned_drafts().isEmpty()
    repository.write_manifest()
    assert len(list(site.repo.glob("data/units/*.parquet"))) == 3


def test_interrupted_run_resumes_after_completed_waves(
    spark, tmp_path, configure, monkeypatch
):
    site = Site(spark, tmp_path, "a", "b")
    content = b"cid\n" + b"01\n" * 10_000
    keys = [*(f"a/2024-0{month}" for month in range(1, 8)), "b/2024-01"]
    for key in keys:
        site.month(key, content)
    configure(
        WAVE_BYTES_PER_CORE.name,
        3 * len(content) // spark.sparkContext.defaultParallelism,
    )
    build_months = publish.build_months
    keys_per_call = []

    def crash_on_second_call(sources, months, root):
        keys_per_call.append(sorted(row.entry_key for row in months.collect()))
        if len(keys_per_call) == 2:
            raise SystemExit
        return build_months(sources, months, root)

    monkeypatch.setattr(publish, "build_months", crash_on_second_call)
    with pytest.raises(SystemExit):
        site.run(push=True, commit_size=2)
    assert (
        list(json.loads((site.repo / "manifest.json").read_text())["entries"])
        == keys[:2]
    )

    months = site.run(push=True, commit_size=2).months.orderBy("entry_key").collect()
    assert keys_per_call == [keys[:3], keys[3:6], keys[3:6], keys[6:]]
    assert [month.outcome for month in months] == ["skipped"] * 2 + ["reused"] + [
        "converted"
    ] * 5
    assert [month.commit_no for month in months] == [None, None, 1, 1, 2, 2, 3, 1]
    assert site.read("a").count() == 70_000


def test_multipart_month_reads_correctly_before_and_after_shrinking(
    spark, tmp_path, configure
):
    configure(CHUNK_BYTES.name, 5000)
    configure(PART_BYTES.name, 60_000)
    site = Site(spark, tmp_path, "units")
    for listed, row_count in enumerate([40_000, 2], 1):
        codes = [f"{n:06d}" for n in range(row_count)]
        site.month("units/2024-06", "\n".join(["cid", *codes]).encode(), listed=listed)
        site.run(push=True, language=["pt"], license="mit")

        assert (
            pq.read_table(site.repo / "data/units/2024-06.parquet")["cid"].to_pylist()
            == codes
        )
        assert_same_rows(site.read("units").select("cid"), zip(codes))
        expected = [
            ("units", "2024-06", row_count, row_count, 6 * row_count, ["pt"], "mit")
        ]
        assert_same_rows(summarize_card_configs(spark, site.repo), expected)
        families = site.open().catalog.families
        repository = site.open().repository
        audit = compare_listing_with_manifest(
            families, repository.files, repository.entries
        )
        assert_same_rows(audit.select("state"), [("ok",)])


def test_duplicate_headers_are_readable_and_report_lists_all_failures(spark, tmp_path):
    site = Site(spark, tmp_path, "units", "..")
    for month, header in enumerate([f"{PERIOD_COLUMN};y;z", "a;a;a.1", "UF;uf;y"], 1):
        site.month(f"units/2024-0{month}", f"{header}\n1;2;3\n".encode())
    for month in range(1, 13):
        site.month(f"units/2023-{month:02d}", b"")
    site.month("../2024-01")
    result = site.run(push=True)

    rows = [row.asDict() for row in site.read("units").orderBy(PERIOD_COLUMN).collect()]
    assert [{name: value for name, value in row.items() if value} for row in rows] == [
        {PERIOD_COLUMN: "2024-01", f"{PERIOD_COLUMN}.1": "1", "y": "2", "z": "3"},
        {PERIOD_COLUMN: "2024-02", "a": "1", "a.2": "2", "a.1": "3"},
        {PERIOD_COLUMN: "2024-03", "UF": "1", "uf": "2", "y": "3"},
    ]
    (report,) = (site.builds / "_reports").iterdir()
    assert pq.read_table(report / "months")["failure"].to_pylist().count("empty") == 12
    summary = json.loads((report / "summary.json").read_text())
    assert summary == result.summary
    assert summary["outcome_counts"] == {"converted": 3, "failed": 13}
