"""In-memory reference implementation of the mirror that processes months sequentially."""

import re
from collections import defaultdict
from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq

from mensario.conventions import RECIPE
from tests.support.builders import get_extension
from tests.support.plain_reader import read_source


class ReferenceMirror:
    def __init__(self, folder):
        self.folder = folder
        self.families = sorted(row.family_key for row in self.table("dataset_families"))
        self.lines = defaultdict(list)
        for line in sorted(self.table("source_lines"), key=lambda line: line.line_no):
            self.lines[line.file_id].append(line)
        self.file_ids = {
            row.file_uri: row.file_id for row in self.table("source_files")
        }
        self.sources = {n: read_source(self.content(n)) for n in self.file_ids.values()}
        self.entries = {
            row.entry_key: _fill_defaults(row) for row in self.table("manifest_entries")
        }
        self.records = {
            row.entry_key: _fill_defaults(row, counts=0)
            for row in self.table("build_records")
            if row.source_sha256 is not None
        }
        self.build_files = {
            row.file_path: row.size_bytes for row in self.table("build_files")
        }
        self.months = self._resolve_months()

    def table(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return [SimpleNamespace(**row) for row in rows]

    def content(self, file_id):
        return b"".join(line.raw_bytes for line in self.lines.get(file_id, []))

    def intact(self, key):
        record = self.records.get(key)
        size = self.build_files.get(f"data/{key}.parquet")
        return (
            bool(record)
            and record.conversion == RECIPE
            and size == record.parquet_bytes
        )

    def reusable(self, key, source):
        return (
            source
            and self.intact(key)
            and self.records[key].source_sha256 == source.digest
        )

    def held_rows(self):
        """Return the published rows as dictionaries, grouped by (family, period)."""
        rows_by_month = defaultdict(list)
        for row in self.table("published_rows"):
            match = re.fullmatch(r"data/([^/]*)/([^/]*)\.parquet", row.file_path)
            if match and match[1] in self.families:
                rows_by_month[match.groups()].append(
                    {cell["name"]: cell["value"] for cell in row.cells}
                )
        return rows_by_month

    def push(self, entries, months=None, *, force=False, builds=True, limit=None):
        """Simulate a push and return the per-month results and updated manifest entries."""
        entries, results = dict(entries), []
        for month in self.months if months is None else months:
            if limit is not None and sum(result.upload for result in results) >= limit:
                break
            source, failure = month.source, None
            reason = (
                get_upload_reason(entries.get(month.key), source, force)
                if source
                else None
            )
            if not source:
                outcome, failure = "failed", "download_failed"
            elif reason == "inalterado":
                outcome = "skipped"
            elif builds and not force and self.reusable(month.key, source):
                outcome, entries[month.key] = "reused", self.records[month.key]
            elif source.refusal:
                outcome, failure = "failed", source.refusal
            else:
                outcome, entries[month.key] = "converted", new_entry(
                    source.digest, *source.counts
                )
            needs_upload = reason not in (None, "inalterado")
            uploaded = outcome in ("reused", "converted")
            details = {"reason": reason, "outcome": outcome, "failure": failure}
            results.append(
                SimpleNamespace(
                    **vars(month), **details, upload=needs_upload, sent=uploaded
                )
            )
        return results, entries

    def _resolve_months(self):
        months = {}
        resources = self.table("catalog_resources")
        for row in sorted(resources, key=lambda row: (row.listed_at, row.resource_id)):
            if row.family_key in self.families and row.period is not None:
                row.pair, row.key = (
                    row.family_key,
                    row.period,
                ), f"{row.family_key}/{row.period}"
                file_name = (
                    f"{row.resource_id}__{row.resource_name}{get_extension(row.url)}"
                )
                row.cache_name = f"{row.family_key}/{file_name}"
                row.cached_id = self.file_ids.get(f"files/{row.cache_name}")
                row.file_id = row.cached_id or self.file_ids.get(row.url)
                row.cached = self.sources.get(row.cached_id)
                row.source = self.sources.get(row.file_id)
                row.readable = bool(row.source) and not row.source.refusal
                months[row.pair] = row
        return [months[pair] for pair in sorted(months)]


get_reference_mirror = cache(ReferenceMirror)


def get_upload_reason(entry, source, force=False):
    if entry is None:
        return "novo"
    if entry.source_sha256 != source.digest:
        return "origem mudou"
    if entry.conversion != RECIPE:
        return "conversao mudou"
    return "forcado" if force else "inalterado"


def new_entry(sha, row_count=None, column_count=None):
    counts = {"row_count": row_count, "column_count": column_count, "parquet_bytes": 0}
    return SimpleNamespace(
        source_sha256=sha, conversion=RECIPE, adopted=False, **counts
    )


def get_fields(entry, *names):
    return [getattr(entry, name, None) for name in names]


def split_commits(items, get_size=lambda item: 0, max_files=25):
    commits, batch = [], []
    for item in items:
        batch.append(item)
        if len(batch) >= max_files or sum(map(get_size, batch)) >= 2**31:
            commits.append(batch)
            batch = []
    return [*commits, batch] if batch else commits


def group_by_family(months):
    families = defaultdict(list)
    for month in months:
        families[month.family_key].append(month)
    return families


def _fill_defaults(row, counts=None):
    for name in ("source_sha256", "source_url", "resource_id", "conversion"):
        setattr(row, name, getattr(row, name) or "")
    for name in ("row_count", "column_count", "parquet_bytes"):
        if getattr(row, name) is None:
            setattr(row, name, counts)
    row.adopted = bool(getattr(row, "adopted", False))
    return row
