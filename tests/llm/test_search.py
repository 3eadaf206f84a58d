import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from mensario.llm import search
from mensario.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from mensario.llm.search import top_inner_products
from tests.llm.corpus import with_conflicting_columns


def reference_top_k(vectors: dict, queries: dict, k, exclude_self=False):
    results = []
    for query_id, query in sorted(queries.items()):
        candidate_ids = [i for i in vectors if not (exclude_self and i == query_id)]
        scores = {
            i: sum(a * b for a, b in zip(query, vectors[i])) for i in candidate_ids
        }
        top_ids = sorted(candidate_ids, key=lambda i: (-scores[i], i))[:k]
        results += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)]
    return results


def make_vectors_df(spark, rows, element_type="long"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


def make_skewed_vectors(count, dim, seed=0):
    """Generate vectors with widely varying norms and most variance in a few directions."""
    rng = np.random.default_rng(seed)
    latent = rng.normal(size=(count, dim)) * 0.6 ** np.arange(dim)
    return latent @ rng.normal(size=(dim, dim)) * rng.lognormal(size=(count, 1))


@pytest.mark.parametrize("block_values", [8 * 70, 2**20])
def test_results_match_brute_force_with_ties_and_duplicates(spark, block_values):
    values = make_skewed_vectors(900, 8).round().astype(int).tolist()
    vectors = dict(enumerate(values + [max(values)] * 400))
    queries = {i: vector for i, vector in vectors.items() if i % 10 == 0}
    input_dfs = make_vectors_df(spark, vectors.items()), make_vectors_df(
        spark, queries.items()
    )
    actual = top_inner_products(
        *input_dfs, 4, exclude_self=True, block_values=block_values
    )
    assert sorted(map(tuple, actual.collect())) == reference_top_k(
        vectors, queries, 4, exclude_self=True
    )


def test_handles_ragged_invalid_and_duplicate_vectors(spark):
    valid = {1: [1.5, -2.0], 2: [-1.0], 3: [], 4: [0.0, 0.0, 0.25], 5: [1.5, -2.0]}
    invalid = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [9.0]),
    ]
    duplicates = [(1, [0.5]), (2, [-1.0])]
    df = with_conflicting_columns(
        make_vectors_df(spark, [*valid.items(), *duplicates, *invalid], "float")
    )
    actual = top_inner_products(df, df, 9)
    assert sorted(map(tuple, actual.collect())) == reference_top_k(valid, valid, 9)


def test_integer_scores_are_exact_up_to_int64_limits(spark):
    df = make_vectors_df(spark, [(1, [2**31, 1]), (2, [2**31, 2]), (3, [-(2**62), 0])])
    actual = (
        top_inner_products(df, df.filter("vec_id = 1"), 3).orderBy("rank").collect()
    )
    assert [row[2:] for row in actual] == [
        (2, 2**62 + 2),
        (1, 2**62 + 1),
        (3, -(2**63)),
    ]


def test_empty_vector_table_returns_no_results(spark):
    assert (
        top_inner_products(
            make_vectors_df(spark, []), make_vectors_df(spark, [(1, [1])]), 3
        ).count()
        == 0
    )


def test_bounds_prune_most_inner_products(monkeypatch):
    vectors = make_skewed_vectors(5000, 32)
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    norms = np.linalg.norm(vectors, axis=1)
    table = pa.table({"id": range(5000), "vector": vectors.tolist(), "norm": norms})
    basis = np.linalg.svd(vectors, full_matrices=False)[2][:4].T
    pair_counts, original_scores = [], search._scores

    def spy_scores(queries, query_indices, *args):
        pair_counts.append(len(query_indices))
        return original_scores(queries, query_indices, *args)

    monkeypatch.setattr(search, "_scores", spy_scores)
    items = search._ProjectedBlock(table, basis)
    queries = search._ProjectedBlock(table[:100], basis)
    actual = search._search_top_k(items, queries, np.full(100, -np.inf), 5, False)
    assert np.array_equal(
        actual["vec_id"], np.argsort(-vectors[:100] @ vectors.T)[:, :5].ravel()
    )
    assert sum(pair_counts) < 0.02 * 100 * 5000


def test_sample_embedding_neighbours_match_duckdb(spark, sample_tables):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_tables}/embeddings.parquet").create_view(
        "embeddings"
    )
    actual = nearest_vectors(spark, sample_tables).collect()
    assert sorted(map(tuple, actual)) == sorted(
        connection.sql(NEAREST_VECTORS_SQL).fetchall()
    )
