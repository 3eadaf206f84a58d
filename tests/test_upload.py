"""Tests for uploading to a folder and to a fake Hugging Face Hub client with a dummy token."""

import json
import sys
from dataclasses import dataclass
from pathlib import Path
from types import SimpleNamespace

import pytest

from mensario import CommitRejected, Repository, UntrustedState, UsageError
from mensario.jobs.upload import upload
from mensario.storage.hosts import HostedRepository, HubHost
from tests.support.compare import assert_same_rows
from tests.support.site import Site, write


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    loaded_site = Site(spark, tmp_path_factory.mktemp("site"), "units")
    loaded_site.month("units/2024-06", b"cid\njune\n")
    loaded_site.month("units/2024-07", b"cid\njuly\n")
    loaded_site.run(push=True)
    return loaded_site


def folder_destination(spark, folder, refused):
    def reject_matching_commit(commit):
        if refused in commit["message"]:
            raise CommitRejected("busy")

    return Repository(spark, folder, guard=reject_matching_commit)


def hosted_destination(spark, folder, refused):
    class FakeHost:
        def has(self, path):
            return (folder / path).exists()

        def read(self, path):
            return [(folder / path).read_bytes()]

        def send(self, path, location):
            return path.encode() + b"\0" + Path(location).read_bytes()

        def commit(self, tickets, message):
            if refused in message:
                raise CommitRejected("busy")
            files = dict(ticket.split(b"\0", 1) for ticket in tickets)
            assert b"manifest.json" in files or list(files) == [b"README.md"]
            for path, content in files.items():
                (folder / path.decode()).parent.mkdir(parents=True, exist_ok=True)
                (folder / path.decode()).write_bytes(content)

    return HostedRepository(spark, FakeHost())


@pytest.mark.parametrize("destination", [folder_destination, hosted_destination])
def test_data_and_manifest_are_committed_atomically(spark, site, tmp_path, destination):
    repository = Repository(spark, site.repo)
    commits_df = upload(
        repository, destination(spark, tmp_path, "2024-07"), max_files=1
    )
    assert_same_rows(
        commits_df.select("commit_no", "rejection"), [(1, None), (2, "busy")]
    )
    assert [path.name for path in tmp_path.glob("data/*/*")] == ["2024-06.parquet"]
    manifest = json.loads((tmp_path / "manifest.json").read_text())
    assert list(manifest["entries"]) == ["units/2024-06"]

    retry_destination = destination(spark, tmp_path, "nothing")
    assert [
        commit.files for commit in upload(repository, retry_destination).collect()
    ] == [1]
    for name in ("manifest.json", "README.md", "data/units/2024-07.parquet"):
        assert (tmp_path / name).read_bytes() == (site.repo / name).read_bytes()

    (tmp_path / "README.md").write_text("edited on the host")
    assert upload(repository, retry_destination).isEmpty()
    assert (tmp_path / "README.md").read_text() == "edited on the host"


def test_upload_preserves_remote_entries_and_fails_on_corrupt_remote_manifest(
    spark, tmp_path
):
    def make_manifest(key):
        return json.dumps({"schema_version": 1, "entries": {key: {}}}).encode()

    write(tmp_path / "repo/manifest.json", make_manifest("units/2024-06"))
    write(tmp_path / "repo/data/units/2024-06.parquet", b"PAR1")
    repository = Repository(spark, tmp_path / "repo")
    remote = Repository(spark, tmp_path / "hosted")
    remote_manifest = write(
        tmp_path / "hosted/manifest.json", make_manifest("units/2020-01")[:-1]
    )
    with pytest.raises(UntrustedState):
        upload(repository, remote)

    write(remote_manifest, make_manifest("units/2020-01"))
    upload(repository, remote)
    assert list(json.loads(remote_manifest.read_text())["entries"]) == [
        "units/2020-01",
        "units/2024-06",
    ]


@dataclass
class FakeCommitOperationAdd:
    path_in_repo: str
    path_or_fileobj: object


@pytest.fixture
def hub(monkeypatch):
    """Replace `huggingface_hub` with a fake that records client calls."""
    calls = SimpleNamespace(tokens=set(), blobs={}, commits=[])

    class FakeHfApi:
        def __init__(self, token):
            calls.tokens.add(token)

        def preupload_lfs_files(self, repo_id, additions, *, repo_type):
            for addition in additions:
                if addition.path_in_repo.endswith(".parquet"):
                    calls.blobs[addition.path_in_repo] = addition.path_or_fileobj.read()
                    addition.path_or_fileobj = b""

        def create_commit(self, repo_id, operations, *, commit_message, repo_type):
            if commit_message == "too many":
                raise OSError("429")
            calls.commits.append((repo_id, repo_type, commit_message, operations))

    fake_module = SimpleNamespace(
        HfApi=FakeHfApi,
        CommitOperationAdd=FakeCommitOperationAdd,
        get_token=lambda: None,
    )
    monkeypatch.setitem(sys.modules, "huggingface_hub", fake_module)
    monkeypatch.delenv("HF_TOKEN", raising=False)
    return calls


def test_hub_requires_token(hub):
    with pytest.raises(UsageError, match="no_token"):
        HubHost.connect("owner/data")


def test_hub_preuploads_data_and_inlines_small_files_in_commit(
    hub, tmp_path, monkeypatch
):
    monkeypatch.setenv("HF_TOKEN", "made-up-token")
    host = HubHost.connect("owner/data")
    files = {"data/f/2024-06.parquet": b"PAR1", "manifest.json": b"{}"}
    tickets = [
        host.send(path, str(write(tmp_path / path, data)))
        for path, data in files.items()
    ]
    host.commit(tickets, "message")

    additions = [
        FakeCommitOperationAdd("data/f/2024-06.parquet", b""),
        FakeCommitOperationAdd("manifest.json", b"{}"),
    ]
    assert hub.commits == [("owner/data", "dataset", "message", additions)]
    assert hub.blobs == {"data/f/2024-06.parquet": b"PAR1"}
    assert hub.tokens == {"made-up-token"}
    assert "made-up-token" not in repr(host)
    with pytest.raises(CommitRejected):
        host.commit(tickets, "too many")
