"""Mix sources into one training sequence whose proportions change over time.

A *schedule* assigns each ``source`` a ``weight`` at given values of ``progress``, which ranges from
0 to 1. Weights are linearly interpolated between these points and held constant outside them. The
area under a source's weight curve determines its share of the token budget, and the cumulative area
determines how many of its tokens should be consumed by a given progress. Each source's documents
are put in a seeded random order that repeats every epoch, and each document is positioned where the
cumulative token demand reaches its midpoint. Sorting by position interleaves the sources.

Only built-in Spark functions over narrow rows are used. No step collects a whole source, or the
list of sources, into a single partition or onto the driver.
"""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lead,
    least,
    length,
    lit,
    min_by,
    regexp_count,
    struct,
    try_divide,
    xxhash64,
)

from mensario.llm.skew import salted_join
from mensario.operators.ordering import with_running_totals
from mensario.storage.scratch import stage

# Null-safe join key: wrapping the source in an array makes null sources compare equal.
_SOURCE_KEY = "array(source) AS source_key"
_BROADCAST_FILES = 1_000_000


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    num_words = regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(num_words, lit(0)).cast("long")


def measure_documents(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` and ``identity``, scanning the text once.

    ``size`` is a token count in any unit and defaults to :func:`word_count`. Null and negative
    sizes are treated as 0.
    """
    size = greatest((word_count("text") if size is None else size).cast("long"), lit(0))
    return stage(
        docs.select("doc_id", "source", size.alias("size"), _build_document_key()),
        "sizes",
    )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan returned by :func:`plan_mix`.

    ``sources`` has one row per ``source`` with its ``source_size``, mean ``weight`` and ``target``.
    ``placements`` has one row per sampled copy of a document, with its ``identity``, zero-based
    ``epoch`` and ``position`` between 0 and 1.
    """

    sizes: DataFrame
    sources: DataFrame
    placements: DataFrame

    def sequence(
        self, docs: DataFrame, position_column: str | None = None
    ) -> DataFrame:
        """Return the measured ``docs`` in training order, with one row per sampled copy."""
        rows = docs.select(struct("*").alias("row"), _build_document_key())
        rows = rows.join(self.placements, "identity")
        if position_column:
            row_with_position = col("row").withField(position_column, col("position"))
            rows = rows.withColumn("row", row_with_position)
        return rows.orderBy("position", "identity", "epoch").select("row.*")

    def usage(self) -> DataFrame:
        """Return each measured row's source statistics, sampled tokens (``taken``) and ``starts``.

        ``starts`` holds the token offset of each copy of the document in the sequence.
        """
        cumulative_placements = with_running_totals(
            self.placements, {"through": "tokens"}, ["position", "identity", "epoch"]
        )
        token_offsets = cumulative_placements.groupBy("identity").agg(
            expr("sort_array(collect_list(through - tokens)) AS starts")
        )
        rows, sources = (
            df.selectExpr("*", _SOURCE_KEY) for df in (self.sizes, self.sources)
        )
        rows = salted_join(rows, sources.drop("source"), "source_key", ["identity"])
        return rows.join(token_offsets, "identity", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * coalesce(array_size(starts), 0) AS taken",
            "source",
            "coalesce(starts, array()) AS starts",
        )


def plan_mix(
    sizes: DataFrame,
    schedule: DataFrame,
    *,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` tokens (by default, the corpus total) across the measured documents.

    Each document is sampled at most ``max_epochs`` times; a source's shortfall is redistributed to
    the other sources by weight. Documents are never split, so a source can miss its target by at
    most half the size of its largest document. The result depends on ``seed`` but not on
    partitioning.

    A null source is treated like any other. Sources with no weight and documents with no tokens are
    never sampled. Rows with the same ``doc_id``, source and text are placed together, and ties in
    position are broken by hash. Schedule rows with a null or non-finite number, a negative weight
    or a progress outside [0, 1] are ignored, and weights at the same point are averaged.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError("the epochs must be positive, and the budget not negative")
    segments = stage(_build_schedule_segments(schedule), "segments")
    sources = stage(
        _allocate_token_budget(sizes, segments, budget, max_epochs), "targets"
    )

    doc_tokens = sizes.filter("size > 0").selectExpr("identity", "size", _SOURCE_KEY)
    doc_tokens = doc_tokens.groupBy("identity", "source_key").agg(
        F.sum("size").alias("tokens")
    )
    ordered_docs = with_running_totals(
        doc_tokens.withColumn("draw", xxhash64(lit(seed), "identity")),
        {"through": "tokens"},
        ["draw", "identity"],
        ["source_key"],
    )
    curves = segments.groupBy("source_key").agg(
        expr("sort_array(collect_list(struct(before, start, height, slope))) AS curve")
    )
    sources_with_curves = sources.selectExpr("* EXCEPT (source)", _SOURCE_KEY).join(
        curves, "source_key"
    )
    sampled_docs = (
        salted_join(
            stage(ordered_docs, "queue"),
            sources_with_curves,
            "source_key",
            ["identity"],
        )
        .withColumn("epoch", expr("explode(sequence(0, int(target / source_size)))"))
        .withColumn("demand", expr("epoch * source_size + through - tokens / 2"))
        .filter("demand < target")
        .withColumn("area", expr("demand / target * weight"))
        .withColumn(
            "part", expr("element_at(filter(curve, part -> part.before <= area), -1)")
        )
        .withColumn("rest", expr("area - part.before"))
    )
    # Solve height * x + slope * x**2 / 2 = rest for x, in a form that is also valid for zero slope.
    height_at_position_sql = (
        "sqrt(greatest(part.height * part.height + 2 * part.slope * rest, 0))"
    )
    segment_offset_sql = (
        f"coalesce(try_divide(2 * rest, part.height + {height_at_position_sql}), 0)"
    )
    placements = sampled_docs.selectExpr(
        "identity",
        "tokens",
        "epoch",
        f"least(part.start + {segment_offset_sql}, 1) AS position",
    )
    return MixPlan(sizes, sources, stage(placements, "placements"))


def add_sequence_index(df: DataFrame, column: str = "sequence_no") -> DataFrame:
    """Add a zero-based row index to :meth:`MixPlan.sequence` output that was saved and read back.

    Spark reads files in arbitrary order, so the write order is recovered from the file names and
    the row index within each file. The rows are not shuffled as long as the per-file offsets can be
    broadcast. A DataFrame without file metadata is staged first.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        location_columns = metadata["file_path"].alias("file"), metadata[
            "row_index"
        ].alias("place")
        rows_with_location = df.select(struct("*").alias("row"), *location_columns)
    except AnalysisException:
        return add_sequence_index(stage(df, "sequence"), column)
    file_row_counts = rows_with_location.groupBy("file").agg(
        expr("max(place) + 1 AS rows")
    )
    file_row_counts = with_running_totals(
        file_row_counts, {"through": "rows"}, [length("file"), "file"]
    )
    file_offsets = stage(
        file_row_counts.selectExpr("file", "through - rows AS start"), "starts"
    )
    if file_offsets.count() <= _BROADCAST_FILES:
        file_offsets = broadcast(file_offsets)
    indexed_row = col("row").withField(column, col("start") + col("place"))
    return (
        rows_with_location.join(file_offsets, "file")
        .select(indexed_row.alias("row"))
        .select("row.*")
    )


def _build_document_key() -> Column:
    return expr(
        "struct(xxhash64(doc_id, source, text) AS hash, doc_id, source) AS identity"
    )


def _build_schedule_segments(schedule: DataFrame) -> DataFrame:
    """Split each weight curve into linear segments, keeping those with a positive ``area``.

    ``before`` is the cumulative area of the preceding segments.
    """
    points = (
        schedule.selectExpr(
            _SOURCE_KEY, "double(progress) AS start", "double(weight) AS weight"
        )
        .filter("start BETWEEN 0 AND 1 AND weight >= 0 AND weight < double('inf')")
        .groupBy("source_key", "start")
        .agg(avg("weight").alias("height"))
    )
    source_window = Window.partitionBy("source_key").orderBy("start")
    initial_points = points.groupBy("source_key").agg(
        lit(0.0).alias("start"), min_by("height", "start").alias("height")
    )
    width = lead("start", default=1.0).over(source_window) - col("start")
    height_delta = coalesce(
        lead("height").over(source_window) - col("height"), lit(0.0)
    )
    area = (col("height") + height_delta / 2) * width
    preceding_window = source_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        points.unionByName(initial_points)
        .withColumns({"area": area, "slope": try_divide(height_delta, width)})
        .filter("area > 0")
        .withColumn("before", coalesce(F.sum("area").over(preceding_window), lit(0.0)))
    )


def _allocate_token_budget(
    sizes: DataFrame, segments: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Allocate the token budget across sources by weighted water-filling.

    Every source gets the same number of tokens per unit of weight (the fill level), capped at its
    capacity. Sources are sorted in descending order of the level at which they are exhausted.
    Assuming all sources after a given one are exhausted, the remaining budget divided by the
    cumulative weight through that source is a lower bound on the fill level. The largest of these
    bounds is the exact level.
    """
    weights = segments.groupBy("source_key").agg(expr("max(before + area) AS weight"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.selectExpr("*", _SOURCE_KEY).join(weights, "source_key", "left")
    sources = stage(sources.drop("source_key").fillna({"weight": 0.0}), "sources")

    capacity_sql = f"{max_epochs} * source_size"
    total_tokens, total_capacity = sources.selectExpr(
        "coalesce(sum(source_size), 0)",
        f"coalesce(sum(if(weight > 0, {capacity_sql}, 0)), 0)",
    ).first()
    ranked_sources = with_running_totals(
        sources.filter("weight > 0"),
        {"open_weight": "weight", "open_supply": capacity_sql},
        [expr(f"{capacity_sql} / weight").desc(), "source"],
    )
    excess_budget = (total_tokens if budget is None else budget) - total_capacity
    level_lower_bound = (col("open_supply") + excess_budget) / col("open_weight")
    fill_level = ranked_sources.agg(F.max(level_lower_bound)).first()[0] or 0.0
    return sources.withColumn(
        "target", least(expr(capacity_sql), col("weight") * fill_level)
    )
