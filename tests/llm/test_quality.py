import math

import numpy as np
import pyarrow as pa
import pytest

from mensario.llm import quality
from mensario.llm.boosting import fit_trees
from mensario.llm.quality import (
    filter_by_quality,
    load_quality_model,
    quality_score,
    save_quality_model,
    train_quality_model,
)
from mensario.llm.queries import quality_scores, read_table
from mensario.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, quality int"


def test_statistics_match_known_values():
    (values,) = compute_text_statistics(pa.array(["É b b.\nÉ b b.\n\n## ## 42"]))
    actual = dict(zip(STATISTICS, values, strict=True))
    expected = {
        "characters": 23,
        "upper_share": 2 / 23,
        "symbol_share": 4 / 23,
        "words": 9,
        "mean_word_length": 14 / 9,
        "stutter_share": 1 / 9,
        "repeated_word_share": 4 / 9,
        "repeated_pair_share": 2 / 8,
        "repeated_phrase_share": 0,
        "lines": 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_statistics_are_independent_of_batching():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS])
    unbatched = np.vstack(
        [compute_text_statistics(texts[i : i + 1]) for i in range(len(texts))]
    )
    assert np.array_equal(compute_text_statistics(texts), unbatched)
    assert not unbatched[0].any()


def test_trees_learn_feature_interaction_and_match_scalar_traversal():
    samples = np.random.default_rng(0).uniform(-1, 1, size=(4000, 6)).astype(np.float32)
    labels = (samples[:, 0] ** 2 + samples[:, 3] ** 2 < 0.6).astype(int)
    model = fit_trees(samples[:3000], labels[:3000])
    probabilities = model.probabilities(samples[3000:])
    assert np.mean((probabilities >= 0.5) == labels[3000:]) > 0.96

    for sample, probability in zip(samples[3000:3020], probabilities):
        margin = model.prior
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + math.exp(-margin)))


def test_filter_removes_only_low_quality_documents(spark):
    # Low-quality examples are synthetic: uppercase prose with symbols between words.
    texts = [
        prose(i) if i % 3 else prose(i).upper().replace(" ", " $$ ") for i in range(150)
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    edge_case_labels = [(1, 1), (3, 1), (None, 0), (2, None), (4, 7), (999, 0)]
    labels = spark.createDataFrame(
        [(i, int(i % 3 > 0)) for i in range(100)] + edge_case_labels, LABELS_SCHEMA
    )
    model = train_quality_model(docs.union(docs), labels, max_examples=60)
    filtered = filter_by_quality(docs, model)
    assert filtered.columns == docs.columns
    assert [row.doc_id for row in filtered.collect()] == [
        i for i in range(150) if i % 3
    ]

    retrained = train_quality_model(docs.repartition(3), labels, max_examples=60)
    assert np.array_equal(model.leaves, retrained.leaves)
    scored = documents(spark, EDGE_CASE_TEXTS).select(quality_score("text", model))
    scores = [score for (score,) in scored.collect()]
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)


def test_saved_model_round_trips_and_rejects_feature_mismatch(
    spark, tmp_path, monkeypatch
):
    features = compute_text_statistics(
        pa.array([prose(seed, words=seed) for seed in range(80)])
    )
    model = fit_trees(features, np.arange(80) // 40, trees=10)
    save_quality_model(spark, model, tmp_path / "model.npz")
    loaded = load_quality_model(spark, tmp_path / "model.npz")
    assert np.array_equal(loaded.probabilities(features), model.probabilities(features))

    monkeypatch.setattr(quality, "STATISTICS", list(STATISTICS)[::-1])
    with pytest.raises(ValueError, match="other statistics"):
        load_quality_model(spark, tmp_path / "model.npz")


def test_model_trained_on_empty_input_scores_one_half(spark):
    empty_docs = documents(spark, [])
    model = train_quality_model(empty_docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert (
        documents(spark, ["text"]).select(quality_score("text", model)).first()[0]
        == 0.5
    )
    assert filter_by_quality(empty_docs, model).count() == 0


def test_accuracy_on_held_out_sample_documents(spark, sample_tables):
    scores = quality_scores(spark, sample_tables).filter("held_out")
    labeled = scores.join(
        read_table(spark, sample_tables, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in labeled if row.quality == label])
            > 0.85
        )
