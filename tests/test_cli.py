"""CLI tests, from saved portal responses to a hosted mirror. All input is synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from mensario.cli import main
from tests.support.site import snapshot, write


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("portal")
    resource_paths = {
        "Unidades Junho 2024": write(root / "june.csv", b"cid;n\n01234;1\n"),
        "Unidades JUL/2024": root / "missing.csv",
        "Glossário": root / "glossary.pdf",
    }
    resources = [
        {
            "id": f"r{n}",
            "name": name,
            "url": path.as_uri(),
            "created": "2024-08-01T10:00:00.123",
        }
        for n, (name, path) in enumerate(resource_paths.items())
    ]
    package = {"success": True, "result": {"name": "unidades", "resources": resources}}
    family = {"family_key": "units", "title": "Units", "package_slugs": ["unidades"]}
    write(root / "packages/unidades.json", json.dumps(package, indent=1).encode())
    write(root / "families.json", json.dumps(family).encode())
    command = [
        "catalog",
        f"--families={root}/families.json",
        f"--output={root}/catalog",
    ]
    assert main([*command, f"--portal=file://{root}/elsewhere/{{slug}}.json"]) == 2
    assert main([*command, f"--portal=file://{root}/packages/{{slug}}.json"]) == 0
    return root / "catalog"


@pytest.fixture
def folders(catalog, tmp_path):
    storage_args = [f"--repo={tmp_path}/repo", f"--build-dir={tmp_path}/builds"]
    return [*storage_args, f"--cache-dir={tmp_path}/cache", f"--catalog={catalog}"]


def test_defaults_to_dry_run(spark, folders, tmp_path, capsys):
    checkpoints_before = snapshot(spark.conf.get("spark.checkpoint.dir"))
    assert main([*folders, "--exclude=units/2024-7"]) == 0
    stdout = capsys.readouterr().out
    assert "units/2024-06\tplanned\tfonte nao baixada" in stdout
    assert "2024-07" not in stdout
    assert not snapshot(tmp_path)
    assert snapshot(spark.conf.get("spark.checkpoint.dir")) == checkpoints_before


@pytest.mark.parametrize(
    "options",
    [
        "--push --sample",
        "--reconciliar --no-hub",
        "--periodo 2024-13",
        "--push --familia nobody",
    ],
)
def test_invalid_options_exit_with_2_without_writing(folders, tmp_path, options):
    assert main([*folders, *options.split()]) == 2
    assert not snapshot(tmp_path)


def test_corrupt_manifest_exits_with_2(folders, tmp_path):
    manifest = write(tmp_path / "repo/manifest.json", b"{ cut off")
    assert main([*folders, "--push", "--download-schemes", "file"]) == 2
    assert list(snapshot(tmp_path)) == [manifest]


def test_query_saves_result_and_refuses_to_overwrite(spark, odd_tables, tmp_path):
    command = [
        "query",
        "catalog_coverage_gaps",
        f"--tables={odd_tables}",
        f"--output={tmp_path}/o",
    ]
    assert main(command) == 0
    assert pq.read_table(tmp_path / "o").num_rows == 7
    assert main(command) == 2


def test_query_prints_all_rows_and_saves_findings(spark, odd_tables, tmp_path, capsys):
    query = ["query", "build_index_load_tolerant", f"--tables={odd_tables}"]
    assert main([*query, f"--report-dir={tmp_path}"]) == 0
    (findings,) = tmp_path.iterdir()
    assert (
        capsys.readouterr().out.count("\tFalse\t")
        == pq.read_table(findings).num_rows
        > 10
    )
