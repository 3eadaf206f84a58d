"""Document quality classifier using boosted trees on document-level text statistics."""

import io
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from mensario.llm.boosting import BoostedTrees, fit_trees
from mensario.llm.text_statistics import STATISTICS, compute_text_statistics
from mensario.llm.texts import unflatten_lists, map_slices, whole_text
from mensario.storage.files import read_blocks, write_blocks
from mensario.storage.scratch import qualify_location, stage


def train_quality_model(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 100_000, **tree_options
) -> BoostedTrees:
    """Train the classifier on ``labels``, with columns ``doc_id`` and ``quality`` (1 good, 0 bad).

    Training runs on the driver with at most ``max_examples`` labelled documents, sampled by id
    hash, which also bounds the broadcast and collected data. Features come from the text only.

    Invalid labels, null labels and labels with no matching document are ignored. Conflicting labels
    resolve to bad, and documents are deduplicated by id. With no training examples, the model
    scores every text 0.5. ``tree_options`` are passed to :func:`fit_trees`.
    """
    if max_examples < 1:
        raise ValueError("the model needs room for at least one example")
    targets = labels.select("doc_id", col("quality").cast("int").alias("label"))
    targets = (
        targets.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    targets = stage(
        targets.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
    )

    # Downsample first so that the top-k does not collect max_examples rows from every partition.
    id_hash = pmod(xxhash64("doc_id"), lit(2**32))
    candidates = targets.filter(
        id_hash < 2**32 * (2 * max_examples + 100) / max(targets.count(), 1)
    )
    sampled_labels = candidates.orderBy(id_hash, "doc_id").limit(max_examples)

    def extract_features(texts):
        values = compute_text_statistics(texts)
        return unflatten_lists(
            values.ravel(), np.arange(len(values) + 1) * len(STATISTICS)
        )

    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn(
            "values", map_slices(extract_features, "array<float>", whole_text("text"))
        )
        .groupBy("doc_id", "label")
        .agg(F.min("values").alias("values"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_trees(features, examples["label"].to_numpy(), **tree_options)


def save_quality_model(spark: SparkSession, model: BoostedTrees, location: str) -> None:
    """Save the model as a single ``.npz`` file so that later batches are scored consistently."""
    buffer = io.BytesIO()
    np.savez(buffer, statistics=STATISTICS, **asdict(model))
    write_blocks(qualify_location(spark, location), [buffer.getvalue()])


def load_quality_model(spark: SparkSession, location: str) -> BoostedTrees:
    """Read a saved model. One that was fitted to other statistics is refused."""
    with np.load(
        io.BytesIO(b"".join(read_blocks(qualify_location(spark, location))))
    ) as archive:
        arrays = dict(archive)
    if list(arrays.pop("statistics")) != list(STATISTICS):
        raise ValueError(
            f"{location} was fitted to other statistics; train the model again"
        )
    return BoostedTrees(prior=float(arrays.pop("prior")), **arrays)


def quality_score(text: Column | str, model: BoostedTrees) -> Column:
    """The chance that a text is good. Null counts as empty, and equal texts score equally."""

    def score_batch(texts):
        return pa.array(model.probabilities(compute_text_statistics(texts)))

    return map_slices(score_batch, "double", whole_text(text))


def filter_by_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = 0.5
) -> DataFrame:
    """Filter to rows scoring at least ``threshold``, in a single pass with no shuffle."""
    return docs.filter(quality_score("text", model) >= threshold)
