"""Brute-force expected results for the queries. Each function is named after its query."""

import itertools
import json
import re
from collections import Counter, defaultdict

from mensario.conventions import PERIOD_COLUMN, RECIPE
from tests.support.plain_mirror import (
    group_by_family,
    get_fields,
    new_entry,
    get_upload_reason,
    split_commits,
)
from tests.support.plain_reader import can_decode, detect_encoding, detect_separator

_DIGEST_AND_COUNT_FIELDS = ("source_sha256", "row_count", "column_count")
_STATUS = ("CONCLUIDO COM SUCESSO", "CONCLUIDO COM FALHAS")


def source_encodings(mirror):
    for file_id, source in _text_files(mirror):
        lines = mirror.lines.get(file_id, [])
        invalid_lines = [
            line.line_no for line in lines if not can_decode(line.raw_bytes, "utf-8")
        ]
        first_invalid = min(invalid_lines, default=None)
        offset = (
            sum(len(x.raw_bytes) for x in lines if x.line_no < first_invalid)
            if invalid_lines
            else None
        )
        has_bom = source.content.startswith(b"\xef\xbb\xbf")
        yield file_id, detect_encoding(source.content), has_bom, len(
            invalid_lines
        ), first_invalid, offset


def source_dialects(mirror):
    for file_id, source in _text_files(mirror):
        if content := source.content:
            lf = content.count(b"\n")
            crlf = content.count(b"\r\n")
            line_ending = (
                "none"
                if not lf
                else "CRLF" if lf == crlf else "mixed" if crlf else "LF"
            )
            quote_counts = (
                line.raw_bytes.count(b'"') for line in mirror.lines[file_id][:-1]
            )
            continuation_count = sum(
                total % 2 for total in itertools.accumulate(quote_counts)
            )
            has_quotes = b'"' in content
            ends_with_lf = content.endswith(b"\n")
            yield file_id, detect_separator(
                content
            ), line_ending, has_quotes, continuation_count, ends_with_lf


def source_format_check(mirror):
    for month in mirror.months:
        if month.source:
            declared = (month.declared_format or "").strip(" ").upper() or None
            detected = {"text": "CSV", "zip": "ZIP", "xlsx": "XLSX"}[month.source.kind]
            yield *month.pair, declared, detected, declared and declared != detected


def source_headers(mirror):
    for month in _readable_months(mirror):
        header = month.source.header
        for i, (field, name) in enumerate(
            zip(header, month.source.labels, strict=True)
        ):
            is_duplicate = field is not None and field in header[:i]
            yield *month.pair, i + 1, name, field is None, is_duplicate, None in header


def source_validation(mirror):
    for file_id, source in mirror.sources.items():
        counts = [None] * 4
        if source.refusal in (None, "lost_columns"):
            width, *widths = (len(record.fields) for record in source.records)
            short_count = sum(w < width for w in widths)
            wide_count = sum(w > width for w in widths)
            counts = [width, len(widths), short_count, wide_count]
        yield file_id, source.kind, source.refusal or "ok", *counts


def ragged_records(mirror):
    for file_id, source in _text_files(mirror):
        for record in source.records if source.refusal != "open_quote" else []:
            expected_width = len(source.header)
            actual_width = len(record.fields)
            if actual_width != expected_width:
                line_no = mirror.lines[file_id][record.line_index].line_no
                problem = "wide" if actual_width > expected_width else "short"
                yield file_id, line_no, expected_width, actual_width, problem, record.text


def convert_text_sources(mirror):
    return ((*month.pair, n, row) for month, n, row in _rows_of_kind(mirror, "text"))


def convert_zipped_sources(mirror):
    for month, n, row in _rows_of_kind(mirror, "zip"):
        yield *month.pair, n, month.source.member_name, row


def convert_spreadsheets(mirror):
    for month, n, row in _rows_of_kind(mirror, "xlsx"):
        yield *month.pair, n, month.source.names, row


def conversion_round_trip(mirror):
    for month in _readable_months(mirror):
        rows = [[month.period, *row] for row in month.source.rows]
        for i, name in enumerate([PERIOD_COLUMN, *month.source.names]):
            values = [row[i] for row in rows if row[i] is not None]
            leading_zero_count = sum(
                bool(re.fullmatch("0[0-9]+", value)) for value in values
            )
            stats = (
                len(rows),
                len(rows) - len(values),
                leading_zero_count,
                sum(map(len, values)),
            )
            yield *month.pair, i, name, "string", *stats, True


def convert_cached_months(mirror):
    for month in mirror.months:
        source = month.cached
        if not source:
            yield *month.pair, "not_cached", None, None, None, None, None
        elif mirror.reusable(month.key, source):
            record = get_fields(mirror.records[month.key], *_DIGEST_AND_COUNT_FIELDS)
            yield *month.pair, "reused", "inalterado", None, *record
        elif source.refusal:
            yield *month.pair, "failed", "amostra", source.refusal, None, None, None
        else:
            yield *month.pair, "converted", "amostra", None, source.digest, *source.counts


def source_revision_diff(mirror):
    published_by_month = mirror.held_rows()
    for month in _readable_months(mirror):
        if published := published_by_month.get(month.pair):
            names, rows = month.source.names, month.source.rows
            old_cols, new_cols = set(published[0]) - {PERIOD_COLUMN}, set(names) - {
                PERIOD_COLUMN
            }
            before = Counter(
                tuple(row[n] for n in sorted(old_cols & new_cols)) for row in published
            )
            after = Counter(
                tuple(row[names.index(n)] for n in sorted(old_cols & new_cols))
                for row in rows
            )
            unchanged = (before & after).total() if old_cols & new_cols else 0
            counts = (
                len(published),
                len(rows),
                unchanged,
                len(published) - unchanged,
                len(rows) - unchanged,
            )
            yield *month.pair, sorted(new_cols - old_cols), sorted(
                old_cols - new_cols
            ), *counts


def unused_editions(mirror):
    changes = sorted(
        mirror.table("edition_changes"), key=lambda c: (c.changed_at, c.change_id)
    )
    current_editions, superseded = {}, {}
    for change in (change for change in changes if change.status == "landed"):
        previous_id = current_editions.get((change.store, change.entry_key))
        current_editions[change.store, change.entry_key] = change.edition_id
        if previous_id != change.edition_id:
            cause = "pruned" if change.edition_id is None else "replaced"
            superseded[previous_id] = cause, change.change_id
    rejected = {change.edition_id for change in changes if change.status == "rejected"}
    for edition in mirror.table("stored_editions"):
        if (edition_id := edition.edition_id) not in current_editions.values():
            reason = superseded.get(
                edition_id,
                ("rejected" if edition_id in rejected else "uncommitted", None),
            )
            size = sum(file["size_bytes"] or 0 for file in edition.files)
            yield edition_id, edition.store, edition.entry_key, *reason, len(
                edition.files
            ), size


def commit_batches(mirror):
    def get_size(key):
        return mirror.records[key].parquet_bytes

    for family in mirror.families:
        keys = [
            key
            for key in mirror.records
            if key.split("/")[0] == family and mirror.intact(key)
        ]
        for commit_no, commit in enumerate(split_commits(sorted(keys), get_size), 1):
            first, last = (f"data/{key}.parquet" for key in (commit[0], commit[-1]))
            path_range = first if first == last else f"{first} ... {last}"
            message = f"Publicar {len(commit)} arquivo(s): {path_range}"
            yield family, commit_no, len(commit), sum(
                map(get_size, commit)
            ), first, last, message


def publish_first_load(mirror):
    for months in group_by_family(_readable_months(mirror)).values():
        for commit_no, commit in enumerate(split_commits(months), 1):
            for m in commit:
                row_count, column_count = m.source.counts
                provenance = m.source.digest, m.url, m.resource_id
                yield m.key, *provenance, row_count, column_count, RECIPE, row_count, commit_no


def publish_incremental(mirror):
    results, entries = mirror.push(mirror.entries)
    for r in results:
        entry = get_fields(
            entries.get(r.key), *_DIGEST_AND_COUNT_FIELDS, "conversion", "adopted"
        )
        yield *r.pair, r.reason, r.outcome, r.failure, *entry


def publish_forced_period(mirror):
    months = [
        month for month in mirror.months if "2026-05" <= month.period <= "2026-07"
    ]
    results, entries = mirror.push(mirror.entries, months, force=True)
    for r in results:
        entry = get_fields(r.sent and entries[r.key], *_DIGEST_AND_COUNT_FIELDS)
        yield *r.pair, r.reason, r.outcome, r.failure, *entry


def publish_limited_load(mirror, limit=30):
    results, entries = mirror.push(mirror.entries, limit=limit)
    for n, r in enumerate(results, 1):
        upload_count = sum(result.upload for result in results[:n])
        yield *r.pair, n, r.outcome, upload_count, (
            entries[r.key].row_count if r.sent else None
        )


def column_count_notes(mirror):
    for r in mirror.push(mirror.entries)[0]:
        if r.outcome == "converted":
            history = [
                (key.partition("/")[2], key, entry.column_count)
                for key, entry in mirror.entries.items()
                if key.split("/")[0] == r.family_key and entry.column_count is not None
            ]
            period, _, old_count = max(
                (e for e in history if e[0] < r.period), default=[None] * 3
            )
            new_count = r.source.counts[1]
            if old_count in (None, new_count):
                note = None
            elif 2 * new_count <= old_count:
                note = f"queda de {old_count} para {new_count} colunas; confira antes de publicar"
            else:
                note = (
                    f"{old_count} colunas no mes anterior publicado, {new_count} agora"
                )
            yield *r.pair, new_count, period, old_count, note


def publish_run_summary(mirror):
    results, entries = mirror.push(mirror.entries)
    months_with_notes = {row[:2] for row in column_count_notes(mirror) if row[-1]}
    for scope, scope_results in {**group_by_family(results), "*": results}.items():
        outcomes = Counter(r.outcome for r in scope_results)
        reusable = [
            mirror.records[r.key]
            for r in scope_results
            if mirror.reusable(r.key, r.source)
        ]
        commit_count = sum(
            len(split_commits(uploaded, lambda r: entries[r.key].parquet_bytes))
            for uploaded in group_by_family(r for r in scope_results if r.sent).values()
        )
        yield (
            scope,
            sum(r.upload for r in scope_results),
            outcomes["skipped"],
            outcomes["failed"],
            sum(r.pair in months_with_notes for r in scope_results),
            sum(record.parquet_bytes for record in reusable),
            commit_count,
            scope_results[-1].key if scope_results else None,
            _STATUS[outcomes["failed"] > 0],
        )


def maintenance_run(mirror):
    pruned_sizes, adopted, entries = defaultdict(list), Counter(), dict(mirror.entries)
    for key, record in mirror.records.items():
        match_fields = ("source_sha256", "conversion")
        size = mirror.build_files.get(f"data/{key}.parquet")
        is_published = get_fields(entries.get(key), *match_fields) == get_fields(
            record, *match_fields
        )
        if is_published and record.conversion == RECIPE and size:
            pruned_sizes[key.split("/")[0]].append(size)
    repo_paths = {row.file_path for row in mirror.table("repo_files")}
    registry = {
        row.registry_key: row.source_sha256 for row in mirror.table("digest_registry")
    }
    for m in mirror.months:
        sha = registry.get(m.cache_name) or (m.source and m.source.digest)
        if sha and m.key not in entries and f"data/{m.key}.parquet" in repo_paths:
            entries[m.key] = new_entry(sha)
            adopted[m.family_key] += 1
    results, entries = mirror.push(entries)
    for family in mirror.families:
        n = Counter(r.outcome for r in results if r.family_key == family)
        entry_count = sum(key.split("/")[0] == family for key in entries)
        counts = (
            adopted[family],
            n["skipped"],
            n["reused"] + n["converted"],
            n["failed"],
            entry_count,
        )
        yield family, len(pruned_sizes[family]), sum(pruned_sizes[family]), *counts


def rewrite_adopted_months(mirror):
    adopted = {key: entry for key, entry in mirror.entries.items() if entry.adopted}
    months = {month.key: month for month in mirror.months if month.key in adopted}
    _, entries = mirror.push(mirror.entries, months.values(), force=True)
    for key, old_entry in adopted.items():
        source = months[key].source if key in months else None
        if source:
            outcome = "refused" if source.refusal else "rewritten"
        else:
            outcome = "no_source" if key in months else "no_resource"
        is_stale = source and old_entry.source_sha256 != source.digest
        yield key, outcome, is_stale, *get_fields(
            entries[key], *_DIGEST_AND_COUNT_FIELDS, "adopted"
        )


def backfill_rounds(mirror):
    for family, months in group_by_family(mirror.months).items():
        pending = [month for month in months if month.source]
        for round_no in itertools.count(1):
            batch = pending[:10]
            converted = [month for month in batch if month.readable]
            pending = [month for month in batch if not month.readable] + pending[10:]
            row_count = sum(m.source.counts[0] for m in converted)
            remaining = sum(m.readable for m in pending)
            yield family, round_no, len(batch), len(converted), len(batch) - len(
                converted
            ), row_count, remaining
            if not converted:
                break


def run_request_validation(mirror):
    for request in mirror.table("run_requests"):
        error, options = _resolve_request(mirror, request)
        yield request.request_id, error, 2 if error else 0, *options


def directed_run_plans(mirror):
    for request, _, _, results in _simulate_requests(mirror):
        for n, (month, reason, needs_upload, _) in enumerate(results, 1):
            yield request.request_id, *month.pair, n, reason, needs_upload


def directed_run_outcomes(mirror):
    for request, periods, selected, results in _simulate_requests(mirror):
        unmatched = periods - {month.period for month in selected}
        unreached = (
            periods
            - unmatched
            - {month.period for month in selected[: len(results) + 1]}
        )
        uploads = sum(r[2] for r in results)
        failures = sum(r[3] for r in results)
        exit_code = int(bool(failures or unmatched or unreached))
        last_key = results[-1][0].key if results else None
        missed = sorted(unmatched), sorted(unreached)
        yield request.request_id, len(
            results
        ), uploads, failures, last_key, *missed, exit_code, _STATUS[exit_code]


def manifest_json_export(mirror):
    for n, key in enumerate(sorted(mirror.entries), 1):
        entry = mirror.entries[key]
        names = (
            "conversion",
            "parquet_bytes",
            "resource_id",
            "source_sha256",
            "source_url",
        )
        payload = {name: getattr(entry, name) for name in names}
        payload |= {"rows": entry.row_count, "columns": entry.column_count}
        payload |= {"adopted": True} if entry.adopted else {}
        yield key, n, json.dumps(payload, sort_keys=True, separators=(",", ":"))


def manifest_load_strict(mirror):
    for row, status, entries in _validate_manifests(mirror):
        entry_count, exit_code = (None, 2) if entries is None else (len(entries), 0)
        yield row.document_id, row.store_name, status, entry_count, exit_code


def manifest_decode_entries(mirror):
    for row, _, entries in _validate_manifests(mirror):
        for key, entry in (entries or {}).items():
            yield row.document_id, key, *key.partition("/")[::2], *entry


def manifest_version_diff(mirror):
    latest_by_store = {}
    for row, _, new_entries in _validate_manifests(mirror):
        if new_entries is None:
            continue
        previous_id, old_entries = latest_by_store.get(row.store_name, (None, {}))
        latest_by_store[row.store_name] = row.document_id, new_entries
        for key in {*old_entries, *new_entries}:
            before = old_entries.get(key)
            after = new_entries.get(key)
            if before == after:
                continue
            if not (before and after):
                change_type = "added" if after else "removed"
            elif before[0] != after[0]:
                change_type = "source_changed"
            else:
                change_type = (
                    "recipe_changed" if before[6] != after[6] else "details_changed"
                )
            digests = before and before[0], after and after[0]
            yield row.document_id, key, row.store_name, previous_id, change_type, *digests


def build_index_load_tolerant(mirror):
    for row in mirror.table("state_documents"):
        if row.file_name == "build-index.json":
            entries = _parse_document(row.body)[2]
            records = {
                key: entry
                for key, entry in (entries or {}).items()
                if isinstance(entry, dict) and entry.get("source_sha256") is not None
            }
            sums = (
                sum(r.get(n) or 0 for r in records.values())
                for n in ("rows", "parquet_bytes")
            )
            last_built_at = max(
                (r.get("built_at") or "" for r in records.values()), default=None
            )
            dropped_count = len(entries or {}) - len(records)
            yield row.document_id, entries is not None, sorted(
                records
            ), dropped_count, *sums, last_built_at


def stream_trusted_manifest(mirror):
    stores = defaultdict(list)
    for row, _, entries in _validate_manifests(mirror):
        stores[row.store_name].append(
            None if entries is None else (row.document_id, len(entries))
        )
    for store, versions in stores.items():
        latest_valid = next(filter(None, reversed(versions)), (None, None))
        yield store, len(versions), versions.count(None), *latest_valid, versions[
            -1
        ] is None


def stream_source_encodings(mirror):
    for file_id, lines in mirror.lines.items():
        content = mirror.content(file_id)
        is_archive = content.startswith(b"PK\x03\x04")
        encoding = None if is_archive else detect_encoding(content)
        yield file_id, len(lines), len(content), lines[-1].line_no, is_archive, encoding


def stream_publish_catalog(mirror):
    for m in mirror.months:
        if m.readable:
            row_count, column_count = m.source.counts
            yield *m.pair, m.resource_id, "published", m.source.digest, row_count, column_count, row_count
        else:
            yield *m.pair, m.resource_id, "failed", None, None, None, None


def stream_convert_landed_files(mirror):
    results = {r.cached_id: r for r in mirror.push(mirror.entries, builds=False)[0]}
    for file_id, source in mirror.sources.items():
        if not (r := results.get(file_id)):
            yield file_id, None, "ignored", None, None, None, None
        elif r.sent:
            yield file_id, r.key, "published", None, source.digest, *source.counts
        else:
            yield file_id, r.key, r.outcome, r.failure, source.digest, None, None


def _text_files(mirror):
    return (
        (n, source) for n, source in mirror.sources.items() if source.kind == "text"
    )


def _readable_months(mirror):
    return (month for month in mirror.months if month.readable)


def _rows_of_kind(mirror, kind):
    for month in _readable_months(mirror):
        if month.source.kind == kind:
            yield from ((month, n, row) for n, row in enumerate(month.source.rows, 1))


def _resolve_request(mirror, request):
    period_matches = [
        re.fullmatch(r"([0-9]{4})-([0-9]{1,2})", period or "")
        for period in request.periods or []
    ]
    offline = request.opt_sample or request.opt_no_hub
    errors = {
        "unknown_family": not set(request.families or []) <= set(mirror.families),
        "no_hub_with_push": request.opt_no_hub and request.opt_push,
        "sample_with_push": request.opt_sample and request.opt_push,
        "reconcile_offline": request.opt_reconcile and offline,
        "prune_offline": request.opt_prune and offline,
        "bad_period": not all(
            match and 1 <= int(match[2]) <= 12 for match in period_matches
        ),
    }
    if error := next(filter(errors.get, errors), None):
        return error, [None] * 6
    mode = "sample" if request.opt_sample else "push" if request.opt_push else "dry-run"
    families = list(dict.fromkeys(request.families or [])) or None
    periods = (
        sorted({f"{match[1]}-{match[2].zfill(2)}" for match in period_matches}) or None
    )
    return None, [
        mode,
        families,
        periods,
        not offline,
        request.upload_limit or None,
        request.commit_size or 25,
    ]


def _simulate_requests(mirror):
    """Yield each valid request with its periods, selected months in order, and per-month results."""
    months = group_by_family(mirror.months)
    for request in mirror.table("run_requests"):
        error, (mode, families, periods, _, limit, _) = _resolve_request(
            mirror, request
        )
        if error:
            continue
        candidates = (
            month for family in families or mirror.families for month in months[family]
        )
        selected = [
            month for month in candidates if not periods or month.period in periods
        ]
        results = []
        for month in selected:
            if limit is not None and sum(result[2] for result in results) >= limit:
                break
            results.append((month, *_simulate_month(mirror, request, mode, month)))
        yield request, set(periods or []), selected, results


def _simulate_month(mirror, request, mode, month):
    source = month.source if mode == "push" else month.cached
    reuse_build = mirror.reusable(month.key, source) and not request.opt_force
    if not source:
        reason = "fonte nao baixada" if mode == "dry-run" else None
    elif mode == "sample":
        reason = "inalterado" if reuse_build else "amostra"
    else:
        entry = None if request.opt_no_hub else mirror.entries.get(month.key)
        reason = get_upload_reason(entry, source, request.opt_force)
    needs_upload = reason not in (None, "inalterado")
    is_rejected = (
        needs_upload and mode != "dry-run" and bool(source.refusal) and not reuse_build
    )
    return reason, needs_upload, is_rejected or (mode == "push" and not source)


def _parse_document(body):
    """Return (is valid JSON, schema version, entries), the last two only if entries is an object."""
    try:
        document = json.loads(body)
    except (TypeError, ValueError):
        return False, None, None
    if isinstance(document, dict) and isinstance(document.get("entries"), dict):
        return True, document.get("schema_version"), document["entries"]
    return True, None, None


def _validate_manifests(mirror):
    for row in sorted(
        mirror.table("state_documents"), key=lambda r: (r.saved_at, r.document_id)
    ):
        if row.file_name != "manifest.json":
            continue
        is_valid_json, version, entries = _parse_document(row.body)
        if entries is None:
            yield row, "no_entries" if is_valid_json else "unreadable", None
        elif version != 1 or version is True:
            yield row, "bad_version", None
        elif not all(isinstance(entry, dict) for entry in entries.values()):
            yield row, "bad_entry", None
        else:
            yield row, "ok", {
                key: _decode_entry(entry) for key, entry in entries.items()
            }


def _decode_entry(entry):
    strings = (
        entry.get(name) or "" for name in ("source_sha256", "source_url", "resource_id")
    )
    counts = (entry.get(name) for name in ("rows", "columns", "parquet_bytes"))
    return (
        *strings,
        *counts,
        entry.get("conversion") or "",
        entry.get("adopted") is True,
    )
