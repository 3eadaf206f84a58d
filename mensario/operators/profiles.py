"""What the bytes of each file say about it: kind, encoding, separator, quoting, line ends.

Lines are reduced map-side to a few rows of counters per chunk, so their bytes are not shuffled.
Whatever depends on order, such as the quotes before a line, is settled on those rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, when

from mensario.functions.delimited import (
    BYTE_ORDER_MARK,
    CRLF,
    LF,
    SEPARATORS,
    ZIP_SIGNATURE,
    is_invalid_cp1252,
    is_invalid_utf8,
    choose_encoding,
    is_empty_line,
    occurrences,
    strip_quoted_sections,
)
from mensario.operators.joins import join_salted
from mensario.operators.ordering import with_running_totals

CHUNK_KEY = ["file_id", "chunk_no"]

_CHUNKS_PER_TASK = 1_000_000
# A line that holds nothing, or nothing but a byte order mark.
_BLANK_LINE_LITERALS = "X'', X'0A', X'0D0A', X'EFBBBF', X'EFBBBF0A', X'EFBBBF0D0A'"


def count_quotes() -> Column:
    """The number of double quotes in ``raw_bytes``."""
    return occurrences("raw_bytes", """'"'""")


def compute_file_sizes(lines: DataFrame) -> DataFrame:
    """``line_count``, ``size_bytes`` and ``packed`` (starts like a ZIP archive) per file."""
    return lines.groupBy("file_id").agg(
        expr("count(*) AS line_count"),
        expr("sum(length(raw_bytes)) AS size_bytes"),
        expr(f"min_by(startswith(raw_bytes, {ZIP_SIGNATURE}), line_no) AS packed"),
    )


def profile_chunks(lines: DataFrame, *, by_width: bool = False) -> DataFrame:
    """One row of counters per chunk. All are of fixed width, which keeps aggregation hashed.

    A line is *odd* if it has an odd number of quotes. With ``by_width``, lines are told apart by
    the ``fields_by_<separator>`` they would have, for each separator that the file may elect.
    """
    counts = {
        name: occurrences("raw_bytes", f"'{mark}'") for name, mark in SEPARATORS.items()
    }
    marked = lines.withColumns(
        {**counts, "quotes": count_quotes(), "invalid": is_invalid_utf8("raw_bytes")}
    )
    widths = []
    if by_width:
        bare = f"if(quotes = 0, '', {strip_quoted_sections('raw_bytes')})"
        marked = marked.withColumn("bare", expr(bare))
        for name, mark in SEPARATORS.items():
            marks = when(expr("quotes = 0"), col(name))
            fields = marks.otherwise(occurrences("bare", f"'{mark}'")) + 1
            widths.append(
                when(~is_empty_line("raw_bytes"), fields).alias(f"fields_by_{name}")
            )
    return marked.groupBy(*CHUNK_KEY, *widths).agg(
        expr("count(*) AS lines"),
        expr("min(line_no) AS first_line"),
        expr("max(line_no) AS last_line"),
        expr(
            f"min(if(length(raw_bytes) <= 5 AND raw_bytes IN ({_BLANK_LINE_LITERALS}), NULL, line_no))"
            " AS first_filled_line"
        ),
        expr(
            f"min_by(startswith(raw_bytes, {ZIP_SIGNATURE}), line_no) AS starts_packed"
        ),
        expr(
            f"min_by(startswith(raw_bytes, {BYTE_ORDER_MARK}), line_no) AS starts_marked"
        ),
        expr(f"max_by(endswith(raw_bytes, {LF}), line_no) AS ends_with_break"),
        expr("sum(length(raw_bytes)) AS size_bytes"),
        expr("max(length(raw_bytes)) AS longest_line"),
        expr(f"count_if(endswith(raw_bytes, {LF})) AS breaks"),
        expr(f"count_if(endswith(raw_bytes, {CRLF})) AS crlf_breaks"),
        expr("count_if(invalid) AS invalid_utf8_lines"),
        expr("min(if(invalid, line_no, NULL)) AS first_invalid_line"),
        F.max(is_invalid_cp1252("raw_bytes")).alias("invalid_cp1252"),
        expr("sum(quotes) AS quotes"),
        expr("count_if(quotes % 2 = 1) AS odd_lines"),
        expr("min(if(quotes % 2 = 1, line_no, NULL)) AS first_odd_line"),
        expr("max(if(quotes % 2 = 1, line_no, NULL)) AS last_odd_line"),
        *(expr(f"sum({name}) AS {name}") for name in SEPARATORS),
    )


@dataclass(frozen=True)
class ByFile:
    """Steps that relate the chunks of a file to each other, or to rows about the file.

    While all chunks together are few enough for one task, these are windows and plain joins. Once
    they are ``crowded``, by a huge file or by wide gaps between line numbers, no step gathers the
    chunks of a file. The results are the same.
    """

    crowded: bool

    @classmethod
    def suited_to(cls, staged_chunks: DataFrame) -> "ByFile":
        return cls(staged_chunks.count() > _CHUNKS_PER_TASK)

    def join(self, chunks: DataFrame, files: DataFrame) -> DataFrame:
        if self.crowded:
            return join_salted(chunks, files, ["file_id"], "chunk_no")
        return chunks.join(files, "file_id")

    def with_facts(self, profiles: DataFrame, *names: str) -> DataFrame:
        """Add to each profile the named facts of its whole file; see :func:`_file_facts`."""
        if self.crowded:
            facts = _build_file_aggregates(expr)
            files = profiles.groupBy("file_id").agg(
                *(facts[name].alias(name) for name in names)
            )
            return self.join(profiles, files)
        facts = _build_file_aggregates(
            lambda total: expr(f"{total} OVER (PARTITION BY file_id)")
        )
        return profiles.withColumns({name: facts[name] for name in names})

    def with_sums_before(self, chunks: DataFrame, **columns: str) -> DataFrame:
        """Add under each name the sum of a column over the file's earlier chunks."""
        if self.crowded:
            summed = with_running_totals(chunks, columns, ["chunk_no"], ["file_id"])
            return summed.withColumns(
                {n: expr(f"{n} - {c}") for n, c in columns.items()}
            )
        so_far = "OVER (PARTITION BY file_id ORDER BY chunk_no)"
        sums = {
            name: expr(f"sum({own}) {so_far} - {own}") for name, own in columns.items()
        }
        return chunks.withColumns(sums)


def _build_file_aggregates(total: Callable[[str], Column]) -> dict[str, Column]:
    counts = {mark: total(f"sum({name})") for name, mark in SEPARATORS.items()}
    most = greatest(*counts.values())
    not_utf8 = total("sum(invalid_utf8_lines)") > 0
    return {
        "packed": total("min_by(starts_packed, first_line)"),
        "has_bom": total("min_by(starts_marked, first_line)"),
        "encoding": choose_encoding(not_utf8, total("max(invalid_cp1252)")),
        "separator": coalesce(
            *(when(count == most, mark) for mark, count in counts.items())
        ),
        "open_quote": total("sum(odd_lines)") % 2 == 1,
        "file_bytes": total("sum(size_bytes)"),
        "file_longest_line": total("max(longest_line)"),
        **{
            f"file_{name}": total(f"min({name})")
            for name in (
                "first_line",
                "first_filled_line",
                "first_odd_line",
                "first_invalid_line",
            )
        },
    }


def count_preceding_odd_quote_lines() -> Column:
    """How many odd lines precede a line: ``odd_before`` its chunk, and those in it by ``odd``.

    A line starts inside quotes if that number is odd.
    """
    so_far = (
        Window.partitionBy(CHUNK_KEY)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return expr("odd_before - odd") + F.sum("odd").over(so_far)
