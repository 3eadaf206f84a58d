"""Parse the lines of source files into records and headers, and validate each file.

Validation takes two scans. The first counts each chunk's lines by width (number of fields). The
second defers the few lines that can't be validated in isolation: headers, archives, and the range
of a chunk that contains multiline records. Only these deferred lines are shuffled.

Every join with lines is on file *and* chunk, and every window over lines is partitioned by chunk,
so a file of any size is distributed across the cluster like many small ones.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from mensario.functions.delimited import (
    SEPARATORS,
    UTF8,
    column_names,
    decode,
    count_fields,
    is_empty_line,
    split_fields,
    strip_line_ending,
)
from mensario.operators.archives import unpack_archives
from mensario.operators.execution import run_concurrently
from mensario.operators.profiles import (
    CHUNK_KEY,
    ByFile,
    count_preceding_odd_quote_lines,
    profile_chunks,
    count_quotes,
)
from mensario.operators.spreadsheets import SHEET_SEPARATOR
from mensario.settings import CHUNK_BYTES, MAX_RECORD_BYTES
from mensario.sources.store import SourceStore
from mensario.storage.scratch import stage

KINDS = ("text", "zip", "xlsx")
RECORD_TOO_LARGE = "record_too_large"

_DEFERRED_BOUNDS = ("top_line", "aside_from", "aside_to")
_IS_DEFERRED = (
    "(line_no <= top_line OR coalesce(line_no BETWEEN aside_from AND aside_to, false))"
)
# Within a file, multiline records are keyed by span number and single-line records by line number.
_RECORD_KEY = ("file_id", "span", "only_line")


@dataclass(frozen=True)
class _Text:
    """Scanned text files: their ``lines``, chunk ``layout`` and deferred lines (``aside``)."""

    lines: DataFrame
    layout: DataFrame
    aside: DataFrame
    by_file: ByFile

    def union(self, other: "_Text") -> "_Text":
        return _Text(
            self.lines.unionByName(other.lines),
            self.layout.unionByName(other.layout),
            self.aside.unionByName(other.aside),
            ByFile(self.by_file.crowded or other.by_file.crowded),
        )

    def pieces(self) -> DataFrame:
        """Return deferred lines with their record key; ``continued`` flags continuation lines."""
        strip_bom_expr = "if(line_no = marked_line, substring(raw_bytes, 4), raw_bytes)"
        return (
            self.aside.withColumns(
                {"odd": count_quotes() % 2, "raw_bytes": expr(strip_bom_expr)}
            )
            .withColumn("odd_before", count_preceding_odd_quote_lines())
            .selectExpr(
                "*",
                "odd_before % 2 = 1 AS continued",
                "if(odd = 1 OR odd_before % 2 = 1, odd_before DIV 2, NULL) AS span",
                "if(odd = 1 OR odd_before % 2 = 1, NULL, line_no) AS only_line",
            )
            .filter(expr("span IS NOT NULL") | ~is_empty_line("raw_bytes"))
        )


@dataclass(frozen=True)
class Inspection:
    """The result of scanning and validating a set of source files.

    ``files`` has one row per file: ``kind``, ``member_name``, ``source_bytes``, ``text_bytes``,
    ``verdict`` ('ok' or the rejection reason), ``header``, ``column_names``, ``header_fields`` and
    the counts ``data_records``, ``short_records`` and ``wide_records``. ``obstacle`` is the reason
    a file can't be converted: it was rejected, or a record is too large for Spark to hold.
    """

    files: DataFrame
    _text: _Text

    def records(self, selected_files: DataFrame) -> DataFrame:
        """Return the records, including headers, joined to ``selected_files`` on ``file_id``.

        Each has ``line_no``, ``encoding``, ``separator``, the undecoded ``raw_bytes``, and its
        chunk's byte offset, ``bytes_before``. Oversized records are excluded.
        """
        text = self._text
        files = self.files.select("file_id", "header_line", "oversized").dropna()
        layout = text.layout.select(
            *CHUNK_KEY,
            "unpacked",
            "encoding",
            "separator",
            "bytes_before",
            *_DEFERRED_BOUNDS,
        )
        chunks = stage(
            text.by_file.join(layout, files.join(selected_files, "file_id")), "chunks"
        )

        chunk_filter = chunks.selectExpr(
            "file_id AS of_file", "chunk_no AS of_chunk", "oversized"
        )
        join_condition = """file_id = of_file AND chunk_no = of_chunk
                  AND array_contains(oversized, span) IS NOT TRUE"""
        assembled = (
            text.pieces()
            .join(chunk_filter, expr(join_condition), "left_semi")
            .groupBy(*_RECORD_KEY, "unpacked")
            .agg(
                expr("min(chunk_no) AS chunk_no"),
                expr("min(line_no) AS line_no"),
                expr("listagg(raw_bytes) WITHIN GROUP (ORDER BY line_no) AS raw_bytes"),
                expr("true AS assembled"),
            )
            .drop("span", "only_line")
        )
        return (
            text.lines.filter(~is_empty_line("raw_bytes"))
            .selectExpr("*", "false AS assembled")
            .unionByName(assembled)
            .join(chunks, [*CHUNK_KEY, "unpacked"])
            .filter(f"assembled OR NOT {_IS_DEFERRED}")
            .withColumn("raw_bytes", strip_line_ending("raw_bytes"))
            .drop("assembled", "unpacked", "oversized", *_DEFERRED_BOUNDS)
        )

    def data_records(self, selected_files: DataFrame) -> DataFrame:
        """Return the :meth:`records` that follow the header."""
        return self.records(selected_files).filter("line_no > header_line")


def with_fields(records: DataFrame) -> DataFrame:
    """Add each record's decoded ``record_text`` and its ``fields``."""
    decoded = records.withColumn("record_text", decode("raw_bytes"))
    return decoded.withColumn("fields", split_fields("record_text"))


def inspect_sources(
    sources: SourceStore,
    selected_files: DataFrame | None = None,
    kinds: Collection[str] = KINDS,
) -> Inspection:
    """Fully scan ``selected_files`` (all files by default) and check that they can be converted.

    Files whose detected kind is not in ``kinds`` are excluded.
    """
    raw = _scan_text(sources.line_table(selected_files))
    files = sources.file_ids(selected_files)
    sizes = raw.layout.filter("first_chunk").select("file_id", "packed", "file_bytes")
    files = files.join(
        sizes.withColumnRenamed("file_bytes", "source_bytes"), "file_id", "left"
    )

    max_bytes = MAX_RECORD_BYTES.of(files.sparkSession)
    plain_dfs = (df.filter("NOT packed") for df in (raw.layout, raw.aside))
    plain = _Text(raw.lines, *plain_dfs, raw.by_file)

    def scan_archives() -> tuple[DataFrame, _Text]:
        archives, lines = unpack_archives(raw.aside.filter("packed"), kinds)
        chunk_no_expr = f"line_no DIV {CHUNK_BYTES.of(lines.sparkSession)} AS chunk_no"
        return archives, _scan_text(
            lines.selectExpr("*", chunk_no_expr), archives.dropna()
        )

    if set(kinds) == {"text"}:
        archives, text, metrics = None, plain, _measure_files(plain, max_bytes)
    elif "text" in kinds:
        # Archives need many short steps that leave cores idle, so measure plain files concurrently.
        (archives, members), metrics = run_concurrently(
            files.sparkSession,
            scan_archives,
            lambda: stage(_measure_files(plain, max_bytes), "measures"),
        )
        text = plain.union(members)
        metrics = metrics.union(_measure_files(members, max_bytes))
    else:
        archives, text = scan_archives()
        metrics = _measure_files(text, max_bytes)

    if archives is None:
        files = files.filter("packed IS NOT TRUE")
        files = files.selectExpr("*", "'text' AS kind", "string(NULL) AS member_name")
    else:
        files = files.join(archives, "file_id", "left").fillna({"kind": "text"})
        files = files.filter(col("kind").isin(*kinds))
    validation_results = _validate_files(files.drop("packed"), text, metrics, max_bytes)
    return Inspection(stage(validation_results, "verdicts"), text)


def _scan_text(lines: DataFrame, archives: DataFrame | None = None) -> _Text:
    """Profile chunks, then stage deferred lines. Pass ``archives`` for lines of archive members."""
    profiles = stage(profile_chunks(lines, by_width=True), "profiles")
    by_file = ByFile.suited_to(profiles)
    layout = stage(_compute_chunk_layout(profiles, by_file, archives), "layout")
    affected = layout.filter(
        "packed OR NOT open_quote AND (first_line <= top_line OR aside_from IS NOT NULL)"
    ).drop(
        "widths",
        "first_line",
        "first_chunk",
        "open_quote",
        "file_bytes",
        "file_longest_line",
    )
    if by_file.crowded:
        affected = stage(affected, "affected")
    deferred = stage(
        lines.join(affected, CHUNK_KEY).filter(f"packed OR {_IS_DEFERRED}"), "aside"
    )
    return _Text(
        lines.withColumn("unpacked", lit(archives is not None)),
        layout,
        deferred,
        by_file,
    )


def _compute_chunk_layout(
    profiles: DataFrame, by_file: ByFile, archives: DataFrame | None
) -> DataFrame:
    """Compute the metadata needed to split each chunk into records independently.

    The header starts at or before ``top_line``. Every line of the chunk outside the range
    ``aside_from`` to ``aside_to`` is a complete record.
    """
    file_cols = (
        "packed",
        "encoding",
        "separator",
        "open_quote",
        "file_bytes",
        "file_longest_line",
    )
    start_cols = (
        "has_bom",
        "file_first_line",
        "file_first_filled_line",
        "file_first_odd_line",
    )
    profiles = by_file.with_facts(profiles, *file_cols, *start_cols)
    if archives is not None:
        separator = expr(f"if(kind = 'xlsx', '{SHEET_SEPARATOR}', separator)")
        profiles = by_file.join(profiles, archives)
        profiles = profiles.withColumns({"separator": separator, "packed": lit(False)})

    width_cases = " ".join(
        f"WHEN '{sep}' THEN fields_by_{name}" for name, sep in SEPARATORS.items()
    )
    chunks = profiles.groupBy(*CHUNK_KEY, *file_cols, *start_cols).agg(
        *(expr(f"min({name}) AS {name}") for name in ("first_line", "first_odd_line")),
        *(expr(f"max({name}) AS {name}") for name in ("last_line", "last_odd_line")),
        *(expr(f"sum({name}) AS {name}") for name in ("size_bytes", "odd_lines")),
        expr(
            f"collect_list(struct(CASE separator {width_cases} END AS width, lines)) AS widths"
        ),
    )
    chunks = by_file.with_sums_before(
        chunks, odd_before="odd_lines", bytes_before="size_bytes"
    )
    return chunks.selectExpr(
        *CHUNK_KEY,
        *file_cols,
        "widths",
        "odd_before",
        "bytes_before",
        "first_line",
        f"{archives is not None} AS unpacked",
        "first_line = file_first_line AS first_chunk",
        f"if(has_bom AND encoding = '{UTF8}', file_first_line, NULL) AS marked_line",
        "coalesce(file_first_filled_line, last_line) AS top_line",
        "file_first_odd_line = file_first_filled_line AS header_spans",
        "if(odd_before % 2 = 1, first_line, first_odd_line) AS aside_from",
        "if((odd_before + odd_lines) % 2 = 1, last_line, last_odd_line) AS aside_to",
    )


def _measure_records(text: _Text, max_bytes: int) -> DataFrame:
    """Compute the field count (``width``) of each deferred record by summing over its lines.

    Only header candidates are reassembled, in the ``top`` column.
    """
    balance_quotes_expr = """concat(if(continued, X'22', X''), raw_bytes,
                       if(continued = (odd = 1), X'', X'22')) AS closed"""
    in_header_expr = "line_no <= top_line OR span = 0 AND header_spans AS in_header"
    header_part_expr = f"if(in_header AND bytes_before <= {max_bytes}, raw_bytes, NULL)"
    header_expr = (
        f"if(length(start) = size AND size <= {max_bytes}, start, NULL) AS raw_bytes"
    )
    return (
        text.pieces()
        .selectExpr("*", balance_quotes_expr, in_header_expr)
        .groupBy(*_RECORD_KEY, "encoding", "separator")
        .agg(
            (F.sum(count_fields("closed") - 1) + 1).alias("width"),
            expr("min(line_no) AS header_line"),
            expr("sum(length(raw_bytes)) AS size"),
            expr("max(in_header) AS in_header"),
            expr(
                f"listagg({header_part_expr}) WITHIN GROUP (ORDER BY line_no) AS start"
            ),
        )
        .selectExpr(
            "file_id",
            "width",
            "1 AS lines",
            f"if(in_header, struct(header_line, width, encoding, separator, {header_expr}), NULL) AS top",
            f"if(size > {max_bytes}, span, NULL) AS oversized",
        )
    )


def _measure_files(text: _Text, max_bytes: int) -> DataFrame:
    """Compare each record's field count with its header's, shuffling only counts and headers."""
    line_counts = text.layout.filter("NOT open_quote").selectExpr(
        "file_id", "inline(widths)"
    )
    retractions = text.aside.filter(~is_empty_line("raw_bytes")).select(
        "file_id", count_fields("raw_bytes").alias("width"), expr("-1 AS lines")
    )

    def count_records(condition: str) -> str:
        return f"aggregate(widths, 0L, (sum, w) -> sum + if({condition}, w.lines, 0))"

    return (
        _measure_records(text, max_bytes)
        .unionByName(
            line_counts.dropna().unionByName(retractions), allowMissingColumns=True
        )
        .groupBy("file_id", "width")
        .agg(
            expr("sum(lines) AS lines"),
            expr("min(top) AS top"),
            expr("collect_list(oversized) AS oversized"),
        )
        .groupBy("file_id")
        .agg(
            expr("collect_list(struct(width, lines)) AS widths"),
            expr("min(top) AS top"),
            expr("flatten(collect_list(oversized)) AS oversized"),
        )
        .filter("top IS NOT NULL")
        .selectExpr("*", "top.*")
        .withColumn("raw_bytes", strip_line_ending("raw_bytes"))
        .transform(with_fields)
        .selectExpr(
            "file_id",
            "oversized",
            "header_line",
            "fields AS header",
            "int(width) AS header_fields",
            f"{count_records('true')} - 1 AS data_records",
            f"{count_records('w.width < top.width')} AS short_records",
            f"{count_records('w.width > top.width')} AS wide_records",
        )
        .withColumn("column_names", column_names("header"))
    )


def _validate_files(
    files: DataFrame, text: _Text, metrics: DataFrame, max_bytes: int
) -> DataFrame:
    file_stats = text.layout.filter("first_chunk").selectExpr(
        "file_id", "open_quote", "file_longest_line", "file_bytes AS text_bytes"
    )
    status_expr = f"""CASE WHEN kind <> 'text' AND member_name IS NULL THEN 'bad_archive'
                       WHEN open_quote THEN 'open_quote'
                       WHEN header_fields IS NULL THEN 'empty'
                       WHEN file_longest_line > {max_bytes} THEN '{RECORD_TOO_LARGE}'
                       WHEN wide_records > 0 THEN 'lost_columns'
                       ELSE 'ok' END AS verdict"""
    failure_reason_expr = f"""CASE WHEN verdict <> 'ok' THEN verdict
                        WHEN size(oversized) > 0 OR header IS NULL THEN '{RECORD_TOO_LARGE}' END"""
    return (
        files.join(file_stats, "file_id", "left")
        .join(metrics, "file_id", "left")
        .selectExpr("* EXCEPT (open_quote, file_longest_line)", status_expr)
        .withColumn("obstacle", expr(failure_reason_expr))
    )
