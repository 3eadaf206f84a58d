"""Sync one repository to another: a folder, a bucket or a hosted dataset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from mensario.conventions import CARD_FILE, COMMIT_FILES
from mensario.functions.keys import key_path, parse_entry_key
from mensario.operators.batches import assign_commit_numbers
from mensario.schemas import ENTRY_FIELDS
from mensario.storage.files import exists
from mensario.storage.hosts import HostedRepository
from mensario.storage.repository import Repository


def upload(
    repository: Repository,
    destination: Repository | HostedRepository,
    *,
    max_files: int = COMMIT_FILES,
    update_card: bool = False,
) -> DataFrame:
    """Incrementally update ``destination`` in bounded commits, and return one row per commit.

    The destination's manifest determines what to upload; an invalid manifest raises before
    anything is sent. Data files and their manifest entries are committed together, so after a
    rejection the destination contains exactly the accepted commits, and the next upload retries
    the rest.
    """
    metadata_only = repository.entries.filter(
        "commit_no IS NOT NULL AND location IS NULL"
    )
    months = repository.months.unionByName(
        metadata_only.withColumns(
            {**parse_entry_key(), "file_path": key_path("entry_key")}
        )
    )
    entry = struct("entry_key", *ENTRY_FIELDS).alias("entry")
    pending = months.select("*", entry).join(
        destination.entries.select(entry), "entry", "left_anti"
    )
    batched = assign_commit_numbers(pending.drop("entry", "commit_no"), max_files)
    commits = destination.commit(batched, repository.root)
    destination.write_manifest()
    if exists(card_path := f"{repository.root}/{CARD_FILE}"):
        destination.copy_card(card_path, update=update_card)
    return commits
