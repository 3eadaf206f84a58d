import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import length

from mensario.llm.mixing import measure_documents, add_sequence_index, plan_mix
from mensario.llm.queries import plan_ramped_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    with_conflicting_columns,
)

SCHEDULE_SCHEMA = "source string, progress double, weight double"


def reference_targets(sizes: dict, weights: dict) -> dict:
    targets = {}
    while True:
        remaining = [source for source in sizes if source not in targets]
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[s] for s in remaining
        )
        capped = {
            s: 3 * sizes[s] for s in remaining if scale * weights[s] > 3 * sizes[s]
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in remaining}
        targets |= capped


def test_source_totals_approximate_redistributed_targets(spark):
    rng = random.Random(0)
    names = ["B", "a", "b", "blank", "c", "é", None]
    sources = rng.choices(names, [60, 1, 8, 1, 25, 2, 10], k=700)
    texts = [
        "" if source == "blank" else "w " * rng.randrange(30) for source in sources
    ]
    texts, sources = texts + EDGE_CASE_TEXTS[:-1], sources + ["c"] * (
        len(EDGE_CASE_TEXTS) - 1
    )
    docs = with_conflicting_columns(documents(spark, texts, sources=sources))
    usage = plan_ramped_mix(docs).usage()
    rows = usage.orderBy("doc_id").collect()
    assert [row.size for row in rows] == [
        len((text or "").encode().split()) for text in texts
    ]

    sizes = {
        name: sum(row.size for row in rows if row.source == name) for name in names
    }
    targets = reference_targets(
        sizes, {name: i % 3 + 1 for i, name in enumerate(names)}
    )
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in {copies * row.size for copies in range(4)}
    for name in names:
        assert (
            abs(sum(row.taken for row in rows if row.source == name) - targets[name])
            <= 15
        )

    spans = sorted((start, row.size) for row in rows for start in row.starts)
    assert [start for start, _ in spans] == [0, *accumulate(size for _, size in spans)][
        :-1
    ]
    assert collect_sorted_rows(
        plan_ramped_mix(docs.repartition(3)).usage()
    ) == collect_sorted_rows(usage)


def test_positions_follow_schedule(spark):
    docs = documents(
        spark, ["word"] * 3000, sources=["early", "late", "unlisted"] * 1000
    )
    early = [("early", 0.0, 2.0), ("early", 1.0, 0.0)]
    late = [("late", 0.5, 0.0), ("late", 0.75, 3.0), ("late", 0.75, 5.0)]
    invalid = [
        ("late", *point)
        for point in ((2.0, 1.0), (0.1, -1.0), (None, 1.0), (0.2, math.nan))
    ]
    schedule = spark.createDataFrame(
        [*early, *late, *invalid, ("absent", 0.0, 9.0)], SCHEDULE_SCHEMA
    )
    mix = plan_mix(measure_documents(docs), schedule, budget=2500)
    sequence = mix.sequence(docs, "position").collect()
    assert [row.position for row in sequence] == sorted(
        row.position for row in sequence
    )

    expected_counts = {
        0.2: (360, 0),
        0.5: (750, 0),
        0.6: (840, 80),
        0.75: (937.5, 500),
        1: (1000, 1500),
    }
    for progress, expected in expected_counts.items():
        counts = Counter(row.source for row in sequence if row.position <= progress)
        assert (counts["early"], counts["late"]) == pytest.approx(expected, abs=0.6)
        assert "unlisted" not in counts
    assert (
        len({row.doc_id for row in [r for r in sequence if r.source == "late"][:1000]})
        == 1000
    )


def test_edge_case_rows_repeat_up_to_max_epochs(spark):
    texts = [EDGE_CASE_TEXTS[-1], "twice", "twice", "other", "no id", None]
    ids = [1, 2, 2, 2, None, 3]
    docs = with_conflicting_columns(documents(spark, texts, ids, [None] * 6))
    schedule = spark.createDataFrame([(None, 0.3, 1.0)], SCHEDULE_SCHEMA)
    mix = plan_mix(
        measure_documents(docs, length("text")), schedule, budget=1e9, max_epochs=2
    )
    non_null_docs = docs.filter("text IS NOT NULL")
    assert collect_sorted_rows(mix.sequence(docs)) == collect_sorted_rows(
        non_null_docs.union(non_null_docs)
    )


def test_sequence_index_preserves_write_order_when_files_are_read_by_size(
    spark, tmp_path
):
    skewed_df = spark.range(400, numPartitions=5).selectExpr(
        "id", "repeat(uuid(), int(id)) AS row"
    )
    skewed_df.write.parquet(str(tmp_path / "saved"), compression="none")
    for df in (spark.read.parquet(str(tmp_path / "saved")), skewed_df):
        indexed = add_sequence_index(df).select("id", "sequence_no").collect()
        assert sorted(indexed) == [(i, i) for i in range(400)]


def test_empty_input_produces_empty_mix(spark):
    docs = documents(spark, [])
    mix = plan_ramped_mix(docs)
    assert mix.usage().count() == mix.sequence(docs).count() == 0
