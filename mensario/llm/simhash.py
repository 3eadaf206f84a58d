"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated first, then globally sorted by Gray rank and split into pages of
bounded size, which form the lower levels of a hierarchical index. Each task searches a page with
:class:`GrayIndex`. The upper levels are tables of shared bits, traversed top-down with joins to
find the candidate page pairs to compare.

Differences in the leading bits could fan a search out over hundreds of pages. By the pigeonhole
principle, however, fingerprints within distance k match exactly on one of k + 1 bit blocks. The
index is therefore built once per block, with that block rotated to the front and required to match
exactly. No matching pair is missed.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    min_by,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
)

from mensario.llm.components import connected_components
from mensario.llm.gray_index import GrayIndex, label_components
from mensario.llm.skew import salted_join
from mensario.llm.texts import map_slices, whole_text
from mensario.storage.scratch import stage

_SEED = 42
# Largest batch whose per-bit counts fit in a uint16.
_SHINGLE_BATCH_SIZE = 2**16 - 1
_FAN_OUT_BITS = 4


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a signed long.

    The text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words``
    words (or all words, if there are fewer) is joined with spaces and hashed with XXH64. A
    fingerprint bit is set if it is set in more than half of the hashes, so ties give 0. A text
    with no words has fingerprint 0.
    """

    def compute_fingerprint(text_bytes: bytes) -> int:
        words = text_bytes.lower().split()
        shingles = zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        )
        hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
        bit_counts, num_hashes = np.zeros(64, np.int64), 0
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
            bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
            bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
            num_hashes = num_hashes + len(batch)
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_hashes), "little", signed=True
        )

    def compute_simhashes(texts):
        return pa.array(
            map(compute_fingerprint, texts.cast(pa.large_binary()).to_pylist()),
            pa.int64(),
        )

    return map_slices(compute_simhashes, "long", whole_text(text))


def group_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Each
    connected component is identified by its smallest ``doc_id``. Null texts and texts with no words
    have fingerprint 0 and are matched like any other. Rows with a duplicate ``doc_id`` are all
    returned; rows with a null ``doc_id`` are dropped.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprints = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, max_distance=max_distance)


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest ``doc_id`` in each near-duplicate group.

    Rows that share a ``doc_id`` are evaluated separately by their text, so every group retains a
    row. If they also share a fingerprint, one row with the smallest text is kept. Rows with a null
    ``doc_id`` are always kept.
    """
    groups = group_near_duplicates(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    id_flags = groups.groupBy("doc_id").agg(
        expr("bool_or(doc_id = component_id) AS leads"), expr("count(*) > 1 AS repeats")
    )
    affected_ids = stage(id_flags.filter("repeats OR NOT leads"), "affected")
    unaffected_docs = docs.join(
        affected_ids, docs["doc_id"] == affected_ids["doc_id"], "left_anti"
    )
    if (ambiguous_ids := affected_ids.filter("leads")).isEmpty():
        return unaffected_docs

    candidates = docs.selectExpr("struct(*) AS row", "doc_id").join(
        ambiguous_ids, "doc_id", "left_semi"
    )
    representatives = (
        candidates.withColumn("fingerprint", simhash("row.text", shingle_words))
        .groupBy("doc_id", "fingerprint")
        .agg(min_by("row", whole_text("row.text")).alias("row"))
        .join(
            groups.filter("doc_id = component_id"),
            ["doc_id", "fingerprint"],
            "left_semi",
        )
    )
    return unaffected_docs.union(representatives.select("row.*"))


def group_fingerprints(
    fingerprints: DataFrame, *, max_distance: int = 3, page_size: int = 2**17
) -> DataFrame:
    """Cluster non-null (``doc_id``, ``fingerprint``) rows as in :func:`group_near_duplicates`.

    ``page_size`` bounds the number of fingerprints a task holds and does not affect the result.
    """
    if not 0 <= max_distance < 32 or page_size < 1:
        raise ValueError(
            "the distance must be from 0 to 31, and the page size positive"
        )
    doc_fingerprints = stage(
        fingerprints.select("doc_id", "fingerprint"), "fingerprints"
    )
    distinct_fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), expr("count(*) AS count")
    )
    distinct_fingerprints = stage(distinct_fingerprints, "distinct")
    components = connected_components(
        _build_similarity_edges(distinct_fingerprints, max_distance, page_size)
    )
    component_lookup = distinct_fingerprints.join(
        components, col("first_id") == col("node"), "left"
    ).select("fingerprint", coalesce("component", "first_id").alias("component_id"))
    grouped = salted_join(
        doc_fingerprints,
        component_lookup,
        "fingerprint",
        ["doc_id"],
        counts=distinct_fingerprints,
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def _build_similarity_edges(
    distinct_fingerprints: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    """Build ``first_id`` edges connecting all similar fingerprints, one spanning forest per search."""
    block_bits = 64 // (max_distance + 1)
    leading_block_mask = 2**64 - 2 ** (64 - block_bits)

    def search_page_pair(group_key: tuple, entries: pa.Table) -> pa.Table:
        entries = entries.sort_by([("page", "ascending"), ("rank", "ascending")])
        bits = entries["bits"].to_numpy().view(np.uint64)
        ids = entries["id"].to_numpy()
        num_indexed = np.count_nonzero(
            entries["page"].to_numpy() == group_key[0].as_py()
        )
        queries, query_offset = (
            (bits[num_indexed:], num_indexed) if num_indexed < len(bits) else (None, 0)
        )
        matches = GrayIndex(bits[:num_indexed]).matches(
            max_distance, leading_block_mask, queries
        )
        roots = ids[
            label_components(
                len(ids), ((query + query_offset, entry) for query, entry in matches)
            )
        ]
        return pa.table({"a": ids[ids != roots], "b": roots[ids != roots]})

    entries = stage(
        _assign_pages(distinct_fingerprints, max_distance + 1, block_bits, page_size),
        "pages",
    )
    page_pairs = _find_candidate_page_pairs(entries, max_distance)
    exploded_pairs = page_pairs.withColumn("page", explode(array("left", "right")))
    same_page_entries = entries.withColumns({"left": col("page"), "right": col("page")})
    search_entries = same_page_entries.unionByName(
        entries.join(exploded_pairs, ["tree", "root", "page"])
    )
    return search_entries.groupBy("left", "right", "tree").applyInArrow(
        search_page_pair, "a long, b long"
    )


def _assign_pages(
    distinct_fingerprints: DataFrame, num_trees: int, block_bits: int, page_size: int
) -> DataFrame:
    """Compute rotated ``bits``, ``root`` block, ``rank`` and ``page`` per fingerprint and ``tree``."""
    rotation = f"tree * {block_bits}"
    rotated = distinct_fingerprints.selectExpr(
        "*", f"explode(sequence(0, {num_trees - 1})) AS tree"
    ).selectExpr(
        "tree",
        "CAST(first_id AS long) AS id",
        f"shiftleft(fingerprint, {rotation}) | shiftrightunsigned(fingerprint, 64 - {rotation}) AS bits",
    )
    ranked = rotated.withColumns(
        {"root": shiftrightunsigned("bits", 64 - block_bits), "rank": col("bits")}
    )
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    ordered = ranked.repartitionByRange("tree", "rank").sortWithinPartitions(
        "tree", "rank"
    )
    return ordered.withColumn(
        "page", expr(f"monotonically_increasing_id() div {page_size}")
    )


def _find_candidate_page_pairs(entries: DataFrame, max_distance: int) -> DataFrame:
    """Find page pairs (``left`` < ``right``) that may hold similar entries under the same root."""
    root_keys = ["tree", "root"]
    cells = entries.groupBy(*root_keys, "page").agg(
        expr("bit_and(bits) AS ones"), expr("bit_and(~bits) AS zeros")
    )
    root_window = Window.partitionBy(*root_keys)
    cell_index = row_number().over(root_window.orderBy("page")) - 1
    cells = cells.withColumns(
        {"cell": cell_index, "cells": count("*").over(root_window)}
    )
    cells = stage(cells.filter("cells > 1"), "cells")
    max_cell_index = cells.agg(F.max("cell")).first()[0] or 1

    node_summary = expr(
        "struct(bit_and(ones) AS ones, bit_and(zeros) AS zeros, min(page) AS page)"
    )
    pairs = cells.filter("cell = 0").selectExpr(
        *root_keys, "0 AS left_node", "0 AS right_node"
    )
    for shift in reversed(range(0, max_cell_index.bit_length(), _FAN_OUT_BITS)):
        nodes = cells.groupBy(*root_keys, shiftright("cell", shift).alias("node")).agg(
            node_summary
        )
        for side in ("left", "right"):
            first_child = shiftleft(f"{side}_node", _FAN_OUT_BITS)
            children = sequence(first_child, first_child + 2**_FAN_OUT_BITS - 1)
            pairs = pairs.drop(side).withColumn(f"{side}_node", explode(children))
            pairs = pairs.join(
                nodes.toDF(*root_keys, f"{side}_node", side),
                [*root_keys, f"{side}_node"],
            )
        min_distance = expr(
            "bit_count((left.ones & right.zeros) | (left.zeros & right.ones))"
        )
        pairs = pairs.filter("left_node <= right_node").filter(
            min_distance <= max_distance
        )
    return pairs.filter("left_node < right_node").selectExpr(
        *root_keys, "left.page AS left", "right.page AS right"
    )
