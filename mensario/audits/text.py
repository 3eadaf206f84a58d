"""Profile source text files: encodings, CSV dialects, headers, ragged records and line sizes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mensario.functions.delimited import (
    SEPARATORS,
    UTF8,
    decode,
    count_fields,
    normalize_header_names,
)
from mensario.operators.profiles import (
    CHUNK_KEY,
    ByFile,
    count_preceding_odd_quote_lines,
    profile_chunks,
    count_quotes,
)
from mensario.operators.records import Inspection
from mensario.schemas import MONTH
from mensario.storage.scratch import stage

_PERCENTILES = (50, 90, 99)


def detect_encodings(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Detect each text file's encoding and the position of its first invalid UTF-8 line."""
    flags = ("starts_packed", "starts_marked", "invalid_cp1252")
    chunks, by_file = _select_chunk_profiles(
        lines, *flags, "invalid_utf8_lines", "first_invalid_line"
    )
    chunks = by_file.with_facts(
        chunks, "packed", "encoding", "has_bom", "file_first_invalid_line"
    )
    chunks = stage(chunks, "chunks")
    prefix_chunks = chunks.filter("NOT packed AND first_line < file_first_invalid_line")
    byte_offsets = (
        lines.join(
            prefix_chunks.select(*CHUNK_KEY, "file_first_invalid_line"), CHUNK_KEY
        )
        .filter("line_no < file_first_invalid_line")
        .groupBy("file_id")
        .agg(expr("sum(length(raw_bytes)) AS bytes_before"))
    )
    encoding_stats = chunks.groupBy("file_id", "packed", "encoding", "has_bom").agg(
        expr("sum(invalid_utf8_lines) AS invalid_utf8_lines"),
        expr("min(first_invalid_line) AS first_invalid_line"),
    )
    return (
        files.join(encoding_stats, "file_id", "left")
        .join(byte_offsets, "file_id", "left")
        .filter("packed IS NOT TRUE")
        .fillna(
            {
                "encoding": UTF8,
                "has_bom": False,
                "invalid_utf8_lines": 0,
                "bytes_before": 0,
            }
        )
        .selectExpr(
            "file_id",
            "encoding",
            "has_bom",
            "invalid_utf8_lines",
            "first_invalid_line",
            "nvl2(first_invalid_line, bytes_before, NULL) AS bytes_before_invalid",
        )
    )


def detect_dialects(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Detect each text file's separator, line endings and quoting, and count continuation lines."""
    counters = ("breaks", "crlf_breaks", "quotes", "odd_lines", *SEPARATORS)
    chunks, by_file = _select_chunk_profiles(
        lines, "starts_packed", "ends_with_break", *counters
    )
    chunks = by_file.with_facts(chunks, "packed", "separator").filter("NOT packed")
    chunks = stage(by_file.with_sums_before(chunks, odd_before="odd_lines"), "chunks")
    multiline_chunks = chunks.filter("odd_before % 2 = 1 OR odd_lines > 0")
    continuation_counts = (
        lines.join(multiline_chunks.select(*CHUNK_KEY, "odd_before"), CHUNK_KEY)
        .withColumn("odd", count_quotes() % 2)
        .withColumn("continued", count_preceding_odd_quote_lines() % 2 == 1)
        .groupBy("file_id")
        .agg(expr("count_if(continued) AS continued_lines"))
    )
    return (
        chunks.groupBy("file_id", "separator")
        .agg(
            expr("""CASE WHEN sum(breaks) = 0 THEN 'none'
                        WHEN sum(crlf_breaks) = sum(breaks) THEN 'CRLF'
                        WHEN sum(crlf_breaks) = 0 THEN 'LF'
                        ELSE 'mixed' END AS line_ending"""),
            expr("sum(quotes) > 0 AS has_quotes"),
            expr("max_by(ends_with_break, chunk_no) AS ends_with_break"),
        )
        .join(files, "file_id", "left_semi")
        .join(continuation_counts, "file_id", "left")
        .selectExpr(
            "file_id",
            "separator",
            "line_ending",
            "has_quotes",
            "coalesce(continued_lines, 0) AS continued_lines",
            "ends_with_break",
        )
    )


def list_header_columns(
    resolved_months: DataFrame, inspection: Inspection
) -> DataFrame:
    """List the header columns of each readable month.

    An unnamed column suggests that the header was read from the wrong line.
    """
    return (
        resolved_months.join(inspection.files.filter("verdict = 'ok'"), "file_id")
        .withColumn("column_names", normalize_header_names("header"))
        .selectExpr(
            *MONTH,
            "array_contains(header, '') AS suspect_header",
            "posexplode(arrays_zip(header, column_names)) AS (position, named)",
        )
        .selectExpr(
            *MONTH,
            "position + 1 AS column_no",
            "named.column_names AS column_name",
            "named.header = '' AS unnamed",
            "named.header NOT IN ('', named.column_names) AS repeated",
            "suspect_header",
        )
    )


def find_ragged_records(inspection: Inspection) -> DataFrame:
    """Return the records whose field count differs from the header's, with their decoded text."""
    ragged_files = inspection.files.filter("short_records + wide_records > 0")
    return (
        inspection.data_records(ragged_files.select("file_id", "header_fields"))
        .withColumn("record_fields", count_fields("raw_bytes"))
        .filter("record_fields <> header_fields")
        .withColumn("record_text", decode("raw_bytes"))
        .selectExpr(
            "file_id",
            "line_no",
            "header_fields",
            "record_fields",
            "if(record_fields > header_fields, 'wide', 'short') AS problem",
            "record_text",
        )
    )


def compute_line_size_quantiles(
    resolved_months: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute the median, upper percentiles and maximum line size of each family's text sources.

    Lines are aggregated map-side into a histogram of sizes. A family of n bytes has at most
    sqrt(2n) distinct sizes, so this is as cheap as a quantile sketch but gives exact results.
    """
    chunks, by_file = _select_chunk_profiles(lines, "starts_packed")
    chunks = by_file.with_facts(chunks, "packed").filter("NOT packed")
    family_chunks = by_file.join(
        chunks, resolved_months.select("file_id", "family_key")
    )
    weights = family_chunks.groupBy(*CHUNK_KEY, "family_key").agg(
        expr("count(*) AS months")
    )
    size_histogram = (
        lines.selectExpr(*CHUNK_KEY, "bigint(length(raw_bytes)) AS size")
        .join(stage(weights, "weights"), CHUNK_KEY)
        .groupBy("family_key", "size")
        .agg(expr("sum(months) AS lines"))
    )
    return (
        size_histogram.selectExpr(
            "*",
            "sum(lines) OVER (PARTITION BY family_key ORDER BY size) AS up_to",
            "sum(lines) OVER (PARTITION BY family_key) AS line_count",
        )
        .groupBy("family_key", "line_count")
        .agg(
            expr("max(size) AS max_bytes"),
            *(
                expr(
                    f"min(if(100 * up_to >= {p} * line_count, size, NULL)) AS p{p}_bytes"
                )
                for p in _PERCENTILES
            ),
        )
    )


def _select_chunk_profiles(lines: DataFrame, *metrics: str) -> tuple[DataFrame, ByFile]:
    """Materialize the requested metrics for each chunk; column pruning skips computing the rest."""
    chunks = stage(
        profile_chunks(lines).select(*CHUNK_KEY, "first_line", *metrics), "profiles"
    )
    return chunks, ByFile.suited_to(chunks)
