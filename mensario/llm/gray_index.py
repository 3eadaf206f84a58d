"""A task-local hierarchical index over 64-bit fingerprints in Gray code order.

Adjacent fingerprints in Gray order differ in few bits, so a contiguous range shares many. Each
tree node covers one range and stores, as a mask and a pattern, the bits common to that range but
not to its parent's. A search accumulates Hamming distance as it descends and prunes a subtree
once the distance exceeds the limit. See Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).
"""

from collections.abc import Iterable, Iterator

import numpy as np

_MAX_FRONTIER_SIZE = 2**15


class GrayIndex:
    """A binary tree over unsigned fingerprints that are sorted by Gray rank."""

    def __init__(self, fingerprints: np.ndarray):
        self._fingerprints = fingerprints
        # One entry per level, leaves first: masks of bits not fixed by the parent, and their values.
        self._levels = []
        ones, zeros = fingerprints, ~fingerprints
        while len(ones) > 1:
            left_children = np.arange(0, len(ones), 2)
            parent_bits = [
                np.bitwise_and.reduceat(bits, left_children) for bits in (ones, zeros)
            ]
            parent_masks = np.repeat(parent_bits[0] | parent_bits[1], 2)[: len(ones)]
            self._levels.append(((ones | zeros) & ~parent_masks, ones))
            ones, zeros = parent_bits
        self._levels.append((ones | zeros, ones))

    def matches(
        self, max_distance: int, exact_bits: int = 0, queries: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of query and entry indices within Hamming distance ``max_distance``.

        Bits set in ``exact_bits`` must match exactly. If ``queries`` is omitted, performs a
        self-join on the entries and yields each pair once.
        """
        is_self_join = queries is None
        queries = self._fingerprints if is_self_join else queries
        query_indices = np.arange(len(queries))
        zeros = np.zeros_like(query_indices)
        stack = [(len(self._levels) - 1, query_indices, zeros, zeros.astype(np.uint8))]
        while stack:
            level, query, node, distance = stack.pop()
            masks, patterns = self._levels[level]
            is_candidate = node << level < query if is_self_join else node < len(masks)
            query = query[is_candidate]
            node = node[is_candidate]
            distance = distance[is_candidate]
            diff_bits = (queries[query] ^ patterns[node]) & masks[node]
            distance += np.bitwise_count(diff_bits)
            is_match = (distance <= max_distance) & (
                diff_bits & np.uint64(exact_bits) == 0
            )
            query = query[is_match]
            node = node[is_match]
            distance = distance[is_match]
            if level == 0:
                yield query, node
                continue
            for start in range(0, len(query), _MAX_FRONTIER_SIZE):
                batch = slice(start, start + _MAX_FRONTIER_SIZE)
                children = (2 * node[batch, None] + (0, 1)).ravel()
                child_queries = query[batch].repeat(2)
                child_distances = distance[batch].repeat(2)
                stack.append((level - 1, child_queries, children, child_distances))


def label_components(
    num_nodes: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Label each node with the smallest index in its connected component, using union-find."""
    parents = np.arange(num_nodes)

    def find_roots(nodes):
        while not np.array_equal(
            grandparents := parents[parents[nodes]], parents[nodes]
        ):
            parents[nodes] = grandparents
        return grandparents

    for a, b in edge_batches:
        while len(a):
            a, b = np.split(find_roots(np.concatenate([a, b])), 2)
            a, b = a[a != b], b[a != b]
            np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
    return find_roots(np.arange(num_nodes))
