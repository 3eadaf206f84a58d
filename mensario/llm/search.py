"""Exact top-k maximum inner product search (MIPS).

Vectors are sorted by descending norm and split into shards. A query scans them in that order and
stops early once the product of the norms falls below its k-th best score. Within a shard, vectors
are projected onto the collection's right singular vectors, which concentrates most of each inner
product in the leading dimensions. That partial product plus the product of the residual norms is an
upper bound (Cauchy-Schwarz), and pairs whose bound is below the k-th best score are pruned. See Li
et al., "FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender Systems" (2017).

Each task processes one query block and one shard. All queries search the first shard, and the
resulting score thresholds determine which remaining shards each query must search.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, size
from pyspark.sql.types import IntegralType

from mensario.llm.texts import flatten_lists, get_parent_indices
from mensario.operators.ordering import with_running_totals
from mensario.storage.scratch import stage

_TILE_SIZE = 512
# Bounds are widened by this fraction of the norm product, well above floating-point rounding error.
_TOLERANCE = 1e-9


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    exclude_self: bool = False,
    energy: float = 0.85,
    block_values: int = 2**20,
) -> DataFrame:
    """Return the top ``k`` vectors per query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need an integer ``vec_id`` and an array ``embedding``. If both hold integer arrays,
    scores are exact longs, clamped on overflow; otherwise they are doubles. Ties are broken by
    ascending ``vec_id``. With ``exclude_self``, a query skips the vector with the same id.

    Rows with a null id, a null vector, or a null or non-finite element are dropped. Shorter vectors
    are zero-padded. Rows are deduplicated by id, keeping the lexicographically largest vector.

    ``energy`` is the fraction of the squared singular values retained for the partial products, and
    ``block_values`` is the number of vector elements per shard or block. Neither affects results.
    """
    if k < 1:
        raise ValueError("k must be positive")
    dtypes = (
        df.select("embedding").schema[0].dataType.elementType
        for df in (vectors, queries)
    )
    value_type = (
        "long" if all(isinstance(dtype, IntegralType) for dtype in dtypes) else "double"
    )

    # Among duplicate vectors, only the k + 1 lowest ids can appear in any query's results.
    dup_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    items = (
        _filter_valid_vectors(vectors, value_type)
        .withColumn("copy", dup_rank)
        .filter(col("copy") <= k + 1)
    )
    items, probes = stage(items.drop("copy"), "vectors"), stage(
        _filter_valid_vectors(queries, value_type), "queries"
    )
    dim = items.unionByName(probes).agg(F.max(size("vector"))).first()[0] or 1
    block_rows = max(k + 1, block_values // dim)
    basis = _compute_top_singular_vectors(items, dim, energy)

    def assign_blocks(df, name):
        ranked = with_running_totals(df, {name: "1"}, [desc("norm"), "id"])
        return stage(
            ranked.withColumn(name, expr(f"({name} - 1) div {block_rows}")), name
        )

    def scan_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        shard = shard.sort_by([("norm", "descending"), ("id", "ascending")])
        thresholds = block["floor"].to_numpy().copy()
        return _search_top_k(
            _ProjectedBlock(shard, basis),
            _ProjectedBlock(block, basis),
            thresholds,
            k,
            exclude_self,
        )

    def search_shards(assignments):
        shards = items.join(assignments.select("shard", "block").distinct(), "shard")
        cogrouped = shards.groupBy("shard", "block").cogroup(
            _realias_columns(assignments).groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            scan_shard, f"query_id long, vec_id long, score {value_type}"
        )

    items, probes = assign_blocks(items, "shard"), assign_blocks(probes, "block")
    initial_hits = stage(
        search_shards(probes.selectExpr("*", "0L AS shard", "double('-inf') AS floor")),
        "first",
    )
    thresholds = initial_hits.groupBy(col("query_id").alias("id")).agg(
        expr(f"if(count(*) < {k}, double('-inf'), double(min(score))) AS floor")
    )
    max_norms = stage(
        items.groupBy("shard").agg(F.max("norm").alias("longest")), "lengths"
    )
    assignments = (
        probes.join(thresholds, "id")
        .withColumn("shard", expr(f"explode(sequence(0L, {max_norms.count()}L))"))
        .join(max_norms.filter("shard > 0"), "shard")
        .filter(col("norm") * col("longest") * (1 + _TOLERANCE) >= col("floor"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    hits = initial_hits.unionByName(search_shards(assignments))
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(rows: DataFrame, kind: str) -> DataFrame:
    rows = rows.selectExpr(
        "bigint(vec_id) AS id", f"CAST(embedding AS array<{kind}>) AS vector"
    )
    valid = rows.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )
    deduped = valid.groupBy("id").agg(F.max("vector").alias("vector"))
    return deduped.withColumn(
        "norm", expr("aggregate(vector, 0d, (norm, x) -> hypot(norm, x))")
    )


def _realias_columns(rows: DataFrame) -> DataFrame:
    """Re-alias all columns to avoid ambiguous references between the two sides of a cogroup."""
    return rows.toDF(*rows.columns)


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    values = values.to_numpy()
    row_idx = get_parent_indices(offsets)
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[row_idx, np.arange(len(values)) - offsets[row_idx]] = values
    return matrix


def _compute_top_singular_vectors(
    items: DataFrame, dim: int, energy: float
) -> np.ndarray:
    """Compute the leading right singular vectors, as columns, from the items' Gram matrix."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            _to_matrix(batch["vector"], dim).astype(np.float64) for batch in batches
        )
        gram = sum(
            (matrix.T @ matrix for matrix in matrices), np.zeros((dim, dim))
        ).ravel()
        yield pa.record_batch({"cell": np.flatnonzero(gram), "value": gram[gram != 0]})

    partials = items.select("vector").mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    cells = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros((dim, dim))
    gram.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    basis, eigenvalues, _ = np.linalg.svd(
        np.nan_to_num(gram, posinf=0, neginf=0), hermitian=True
    )
    return basis[
        :, : np.searchsorted(np.cumsum(eigenvalues), energy * eigenvalues.sum()) + 1
    ]


class _ProjectedBlock:
    """Vectors with their projections onto ``basis`` (``heads``) and residual norms (``tails``)."""

    def __init__(self, rows: pa.Table, basis: np.ndarray):
        self.ids = rows["id"].to_numpy()
        self.norms = rows["norm"].to_numpy()
        self.vectors = _to_matrix(rows["vector"].combine_chunks(), len(basis))
        self.heads = self.vectors @ basis
        self.tails = np.linalg.norm(self.vectors - self.heads @ basis.T, axis=1)


def _search_top_k(
    items: _ProjectedBlock,
    queries: _ProjectedBlock,
    thresholds: np.ndarray,
    k: int,
    exclude_self: bool,
) -> pa.Table:
    """Return the top k items per query, pruning with ``thresholds`` and updating them in place."""
    results = []
    for tile_start in range(0, len(queries.ids), _TILE_SIZE):
        active = np.arange(tile_start, min(tile_start + _TILE_SIZE, len(queries.ids)))
        top_k = (active[:0], items.ids[:0], items.vectors[:0, 0])
        # Start with small tiles to establish a threshold before most pairs are evaluated.
        start, stop = 0, k + 1
        while start < len(items.ids):
            norm_bounds = queries.norms[active] * items.norms[start]
            keep_mask = ~(norm_bounds * (1 + _TOLERANCE) < thresholds[active])
            active = active[keep_mask]
            norm_bounds = norm_bounds[keep_mask]
            if not len(active):
                break
            bounds = queries.heads[active] @ items.heads[start:stop].T
            bounds += np.outer(queries.tails[active], items.tails[start:stop])
            query, item = np.nonzero(
                ~(bounds < (thresholds[active] - norm_bounds * _TOLERANCE)[:, None])
            )
            query, item = active[query], start + item
            if exclude_self:
                not_self = queries.ids[query] != items.ids[item]
                query, item = query[not_self], item[not_self]
            candidates = (query, items.ids[item], _scores(queries, query, items, item))
            top_k = _keep_top_k(
                *map(np.concatenate, zip(top_k, candidates)), thresholds, k
            )
            start, stop = stop, stop + min(stop, _TILE_SIZE)
        results.append(top_k)
    query, ids, scores = map(np.concatenate, zip(*results))
    return pa.table({"query_id": queries.ids[query], "vec_id": ids, "score": scores})


def _scores(
    queries: _ProjectedBlock,
    query: np.ndarray,
    items: _ProjectedBlock,
    item: np.ndarray,
) -> np.ndarray:
    scores = np.empty(len(query), items.vectors.dtype)
    for start in range(0, len(query), _TILE_SIZE):
        tile = slice(start, start + _TILE_SIZE)
        scores[tile] = (queries.vectors[query[tile]] * items.vectors[item[tile]]).sum(
            axis=1
        )
    if scores.dtype == np.int64:
        for pair in np.flatnonzero(queries.norms[query] * items.norms[item] >= 2**62):
            exact_score = (
                queries.vectors[query[pair]].astype(object) @ items.vectors[item[pair]]
            )
            scores[pair] = min(max(exact_score, -(2**63)), 2**63 - 1)
    return scores


def _keep_top_k(
    query, ids, scores, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the top k rows per query, tightening ``thresholds`` in place for queries with k rows."""
    order = np.lexsort((~ids, scores, ~query))[::-1]
    query = query[order]
    ids = ids[order]
    scores = scores[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    is_kth = rank == k - 1
    thresholds[query[is_kth]] = np.maximum(thresholds[query[is_kth]], scores[is_kth])
    return query[rank < k], ids[rank < k], scores[rank < k]
