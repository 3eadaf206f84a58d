"""Group each family's months into commits limited by file count and size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from mensario.conventions import COMMIT_BYTES, COMMIT_FILES


def assign_commit_numbers(
    months: DataFrame, max_files: int = COMMIT_FILES, max_bytes: int = COMMIT_BYTES
) -> DataFrame:
    """Add ``commit_no``, starting at 1 within each family, and the ``commit_is_full`` flag.

    Months are assigned oldest first. A commit is full once it has ``max_files`` months or at
    least ``max_bytes`` of ``parquet_bytes``, so its last month may push it over the byte limit.
    Each commit boundary depends on the previous one, which a window function cannot express.
    Each family's months are therefore folded as an array, which stays small because it has at
    most one element per calendar month.
    """
    starts_expr = f"""aggregate(
        transform(months, m -> coalesce(m.month.parquet_bytes, 0)),
        struct(array(0) AS starts, 0 AS seen, 0L AS bytes),
        (state, size) -> if(
            state.seen + 1 - element_at(state.starts, -1) >= {max_files}
                OR state.bytes + size >= {max_bytes},
            struct(array_append(state.starts, state.seen + 1) AS starts,
                   state.seen + 1 AS seen, 0L AS bytes),
            struct(state.starts AS starts, state.seen + 1 AS seen, state.bytes + size AS bytes)),
        state -> state.starts) AS starts"""
    commits_expr = """posexplode(transform(starts, (start, i) -> struct(
        i + 1 < size(starts) AS is_full,
        slice(months, start + 1, coalesce(get(starts, i + 1), size(months)) - start).month AS months
    ))) AS (position, batch)"""
    return (
        months.selectExpr(
            "family_key", "struct(period, file_path, struct(*) AS month) AS ordered"
        )
        .groupBy("family_key")
        .agg(expr("sort_array(collect_list(ordered)) AS months"))
        .selectExpr("months", starts_expr)
        .selectExpr(commits_expr)
        .selectExpr(
            "inline(batch.months)",
            "position + 1 AS commit_no",
            "batch.is_full AS commit_is_full",
        )
    )


def describe_commits(assigned_months: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per commit with its size, first and last path, message and ``extra_aggs``."""
    return (
        assigned_months.groupBy("family_key", "commit_no")
        .agg(
            expr("int(count(*)) AS files"),
            expr("sum(parquet_bytes) AS total_bytes"),
            expr("min(struct(period, file_path)).file_path AS first_path"),
            expr("max(struct(period, file_path)).file_path AS last_path"),
            *extra_aggs,
        )
        .selectExpr(
            "*",
            "concat('Publicar ', files, ' arquivo(s): ', first_path,"
            " if(files > 1, concat(' ... ', last_path), '')) AS message",
        )
    )
