"""Deduplicate lines across documents by removing blocks that appear in an earlier document.

Each document is represented by its line hashes. A *rare* line shared by several documents pairs
each of them with the first document that contains it, so the number of pairs is linear in the
number of lines rather than quadratic in the group size. The overlapping regions of each pair are
aligned with patience diff, and the common blocks are removed from the later document.

Frequent lines, such as boilerplate or text with thousands of copies, are mostly removed as part of
the surrounding blocks. The remaining ones are aligned with their first document in a second pass,
so the rarity threshold reduces work without missing duplicates.

The first document that contains a short line may not contain the surrounding block. To handle this,
the shortest runs of lines that meet the minimum block size are also hashed and matched to their own
first occurrence. Shorter runs are removed in the same way if they appear in many documents. The
texts are shuffled only once, to apply the deletions.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    row_number,
)

from mensario.llm.line_runs import iter_shortest_runs
from mensario.llm.patience import find_common_blocks
from mensario.llm.skew import salted_join
from mensario.llm.texts import map_slices
from mensario.storage.scratch import stage

_DOCUMENT_KEY = "struct(doc_id AS id, xxhash64(text) AS variant)"
_ALIGNMENT_COLUMNS = ["ours", "theirs", "sizes", "seeds"]
_RUNS_SCHEMA = "array<struct<start:int,lines:int,chars:int,digest:binary>>"
_RUN_ARROW_TYPE = pa.struct(
    dict.fromkeys(["start", "lines", "chars"], pa.int32()) | {"digest": pa.binary()}
)
_SLICE_ITEMS = 100_000


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_chars: int = 30,
    rare: int = 100,
    boilerplate_docs: int = 20,
    count_column: str | None = "removed_lines",
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove repeated blocks from ``text`` and store the removed line count in ``count_column``.

    See :func:`find_repeated_blocks` for the matching rules. The remaining lines are preserved byte
    for byte, and null text stays null. If ``drop_emptied`` is set, rows left blank by the removal
    are dropped.
    """
    blocks = _find_blocks(docs, min_chars, rare, boilerplate_docs)
    spans = blocks.groupBy("doc").agg(
        expr("collect_list(struct(start, lines)) AS spans")
    )
    deleted_lines_sql = "flatten(transform(spans, span -> sequence(span.start, span.start + span.lines - 1)))"
    deletions = spans.selectExpr(
        "doc", f"array_distinct({deleted_lines_sql}) AS deleted"
    )

    rows = docs.selectExpr("struct(*) AS row", f"{_DOCUMENT_KEY} AS doc").join(
        deletions, "doc", "left"
    )
    # Wrap the split in an array so it is evaluated once per row instead of once per line.
    remaining_text_sql = r"""transform(array(split(row.text, '\n')), lines -> array_join(transform(
        array_except(sequence(0, size(lines) - 1), deleted), kept -> lines[kept]), '\n'))[0]"""
    updated_row = col("row").withField(
        "text", expr(f"if(deleted IS NULL, row.text, {remaining_text_sql})")
    )
    if count_column:
        updated_row = updated_row.withField(
            count_column, expr("coalesce(array_size(deleted), 0)")
        )
    rows = rows.withColumn("row", updated_row)
    if drop_emptied:
        rows = rows.filter(col("deleted").isNull() | col("row.text").rlike(r"\S"))
    return rows.select("row.*")


def find_repeated_blocks(
    docs: DataFrame, *, min_chars: int = 30, rare: int = 100, boilerplate_docs: int = 20
) -> DataFrame:
    """Find the duplicate blocks of lines to remove from each document.

    The result has ``doc_id``, ``start``, ``lines``, ``earlier_id`` and ``earlier_start`` columns.

    Lines are split on LF, indexed from 0, and compared after trimming spaces, tabs and CR. A block
    is a run of consecutive lines that also appears in a document with a smaller ``doc_id``. It must
    have at least ``min_chars`` characters, which preserves short lines that repeat by chance. If it
    appears in at least ``boilerplate_docs`` documents, one character is enough. Blank lines alone
    never form a block. Blocks may overlap. A line is rare if it occurs at most ``rare`` times.

    The first document that contains a line always keeps every occurrence of it. Duplicate rows
    count as one document, and different texts with the same ``doc_id`` are ordered by hash. Rows
    with null or empty text or a null ``doc_id`` are ignored.
    """
    return _find_blocks(docs, min_chars, rare, boilerplate_docs).selectExpr(
        "doc.id AS doc_id",
        "start",
        "lines",
        "partner.id AS earlier_id",
        "earlier_start",
    )


def _find_blocks(
    docs: DataFrame, min_chars: int, max_rare_occurrences: int, boilerplate_docs: int
) -> DataFrame:
    if min_chars < 1:
        raise ValueError("a block needs at least one character")
    hashed_docs = stage(_hash_document_lines(docs), "outlines")
    seeds = stage(_find_seed_matches(hashed_docs, min_chars), "seeds")
    is_rare = col("occurrences") <= max_rare_occurrences
    rare_seed_blocks = stage(
        _align_seed_matches(seeds.filter(is_rare), hashed_docs, min_chars), "blocks"
    )
    covered_lines = rare_seed_blocks.selectExpr(
        "doc", "explode(sequence(start, start + lines - 1)) AS line"
    )
    remaining_seeds = seeds.filter(~is_rare).join(
        covered_lines, ["doc", "line"], "left_anti"
    )
    aligned_blocks = rare_seed_blocks.unionByName(
        stage(_align_seed_matches(remaining_seeds, hashed_docs, min_chars), "blocks")
    )
    return _drop_nested_blocks(
        aligned_blocks.unionByName(
            _find_repeated_runs(hashed_docs, min_chars, boilerplate_docs)
        )
    )


def _drop_nested_blocks(blocks: DataFrame) -> DataFrame:
    """Drop blocks contained in another block. For identical spans, keep the earliest source."""
    end = col("start") + col("lines")
    sort_keys = "start", desc("lines"), "partner", "earlier_start"
    preceding_window = (
        Window.partitionBy("doc")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_previous_end = coalesce(F.max(end).over(preceding_window), lit(0))
    return (
        blocks.withColumn("reached", max_previous_end)
        .filter(end > col("reached"))
        .drop("reached")
    )


def _find_repeated_runs(
    hashed_docs: DataFrame, min_chars: int, boilerplate_docs: int
) -> DataFrame:
    """Return blocks for the runs from :func:`iter_shortest_runs` found in an earlier document.

    A run must have at least ``min_chars`` characters or appear in at least ``boilerplate_docs``
    documents.
    """

    def extract_runs(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [list(iter_shortest_runs(*row, (1, min_chars))) for row in rows],
            pa.list_(_RUN_ARROW_TYPE),
        )

    runs_column = map_slices(
        extract_runs, _RUNS_SCHEMA, col("hashes"), col("sizes"), limit=_SLICE_ITEMS
    )
    docs_with_short_lines = hashed_docs.filter(array_min("sizes") < min_chars)
    runs = stage(docs_with_short_lines.select("doc", inline(runs_column)), "runs")
    run_stats = runs.groupBy("digest").agg(
        expr("min(struct(doc, start)) AS first"),
        expr("count(*) AS count"),
        expr("count(DISTINCT doc) AS holders"),
        expr(f"if(min(chars) >= {min_chars}, 2, {boilerplate_docs}) AS needed"),
    )
    run_stats = stage(
        run_stats.filter("holders >= needed").select("digest", "first", "count"),
        "shared",
    )
    repeated_runs = salted_join(
        runs, run_stats, "digest", ["doc", "start"], counts=run_stats
    )
    return repeated_runs.filter("first.doc < doc").selectExpr(
        "doc", "first.doc AS partner", "start", "first.start AS earlier_start", "lines"
    )


def _hash_document_lines(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc`` with the 128-bit ``hashes`` and ``sizes`` of its trimmed lines."""
    trimmed = docs.filter("doc_id IS NOT NULL AND text != ''").selectExpr(
        f"{_DOCUMENT_KEY} AS doc",
        r"transform(split(text, '\n'), line -> btrim(line, ' \t\r')) AS lines",
    )
    return trimmed.selectExpr(
        "doc",
        "transform(lines, line -> unhex(md5(line))) AS hashes",
        "transform(lines, line -> length(line)) AS sizes",
    ).dropDuplicates(["doc"])


def _find_seed_matches(hashed_docs: DataFrame, min_chars: int) -> DataFrame:
    """Match each non-blank ``line`` to its first occurrence in an earlier document (``partner``).

    A common block cannot extend beyond the surrounding ``run`` of repeated lines or beyond either
    end of the earlier document. ``back`` and ``ahead`` give the maximum number of lines it can
    extend in each direction.
    """
    lines = hashed_docs.selectExpr(
        "doc",
        "size(sizes) AS length",
        "posexplode(arrays_zip(hashes, sizes)) AS (line, content)",
    ).selectExpr(
        "doc", "length", "line", "content.hashes AS hash", "content.sizes AS size"
    )
    line_stats = lines.groupBy("hash").agg(
        expr("min(struct(doc, line, length)) AS first"), expr("count(*) AS count")
    )
    line_stats = stage(line_stats.filter("count > 1"), "shared")
    repeated_lines = salted_join(
        lines, line_stats, "hash", ["doc", "line"], counts=line_stats
    )

    doc_window = Window.partitionBy("doc").orderBy("line")
    runs = repeated_lines.filter("first.doc < doc").withColumn(
        "run", col("line") - row_number().over(doc_window)
    )
    run_window_sql = "OVER (PARTITION BY doc, run)"
    return runs.selectExpr(
        "doc",
        "line",
        "run",
        "count AS occurrences",
        "first.doc AS partner",
        "first.line AS their_line",
        f"least(line - min(line) {run_window_sql}, first.line) AS back",
        f"least(max(line) {run_window_sql} - line, first.length - 1 - first.line) AS ahead",
        f"size > 0 AND sum(size) {run_window_sql} >= {min_chars} AS promising",
    ).filter("promising")


def _align_seed_matches(
    seeds: DataFrame, hashed_docs: DataFrame, min_chars: int
) -> DataFrame:
    """Align the regions around the seed matches and return their common blocks."""

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks_per_pair = [
                list(find_common_blocks(*(value.as_py() for value in pair), min_chars))
                for pair in zip(*batch.select(_ALIGNMENT_COLUMNS).columns)
            ]
            blocks = pa.array(blocks_per_pair, pa.list_(pa.list_(pa.int32())))
            yield batch.drop_columns(_ALIGNMENT_COLUMNS).append_column("blocks", blocks)

    overlaps = seeds.groupBy("doc", "run", "partner").agg(
        expr("min(line - back) AS start"),
        expr("max(line + ahead) + 1 AS end"),
        expr("min(their_line - back) AS their_start"),
        expr("max(their_line + ahead) + 1 AS their_end"),
        expr("sort_array(collect_list(array(line, their_line))) AS seeds"),
    )
    overlaps = overlaps.join(hashed_docs, "doc").selectExpr(
        "* EXCEPT (hashes, sizes)",
        "slice(hashes, start + 1, end - start) AS ours",
        "slice(sizes, start + 1, end - start) AS sizes",
    )
    earlier_docs = hashed_docs.selectExpr("doc AS partner", "hashes")
    pairs = salted_join(
        stage(overlaps, "overlaps"), earlier_docs, "partner", ["doc", "run"]
    )
    pairs = pairs.selectExpr(
        "doc",
        "partner",
        "start",
        "their_start",
        "ours",
        "slice(hashes, their_start + 1, their_end - their_start) AS theirs",
        "sizes",
        "transform(seeds, seed -> array(seed[0] - start, seed[1] - their_start)) AS seeds",
    )
    output_template = pairs.drop(*_ALIGNMENT_COLUMNS).selectExpr(
        "*", "CAST(NULL AS array<array<int>>) AS blocks"
    )
    aligned = pairs.mapInArrow(align_batches, output_template.schema)
    return aligned.withColumn("block", explode("blocks")).selectExpr(
        "doc",
        "partner",
        "start + block[0] AS start",
        "their_start + block[1] AS earlier_start",
        "block[2] AS lines",
    )
