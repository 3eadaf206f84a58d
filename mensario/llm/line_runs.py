"""Rolling hashes over minimal runs of lines, used to detect duplicate blocks of short lines."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, product

_PRIME = 2**127 - 1
_BASE = 0x5851F42D4C957F2D14057B7EF767814F


def iter_shortest_runs(
    hashes: Sequence[bytes], sizes: Sequence[int], size_thresholds: Sequence[int]
) -> Iterator[tuple[int, int, int, bytes]]:
    """Yield (start, line count, character count, hash) of the shortest runs meeting each threshold.

    Runs start or end at each line shorter than the largest threshold. If such a line is in a block
    that meets a threshold, it is covered by one of these runs within the block: the run starting at
    the line, the run ending at it, or the run starting at the block's first line. A run's hash is
    computed from two prefix hashes in constant time, so blank lines within a run add no extra cost.
    """
    prefix_sums, runs = [0, *accumulate(sizes)], set()
    short_line_indices = [
        index for index, size in enumerate(sizes) if size < max(size_thresholds)
    ]
    for min_chars, index in product(size_thresholds, short_line_indices):
        runs.add((index, bisect_left(prefix_sums, prefix_sums[index] + min_chars)))
        runs.add(
            (
                bisect_right(prefix_sums, prefix_sums[index + 1] - min_chars) - 1,
                index + 1,
            )
        )
    prefix_hashes, powers = [0], [1]
    for digest in hashes:
        prefix_hashes.append(
            (prefix_hashes[-1] * _BASE + int.from_bytes(digest)) % _PRIME
        )
        powers.append(powers[-1] * _BASE % _PRIME)
    for start, end in sorted(runs):
        if start >= 0 and end <= len(sizes):
            run_hash = (
                prefix_hashes[end] - prefix_hashes[start] * powers[end - start]
            ) % _PRIME
            yield start, end - start, prefix_sums[end] - prefix_sums[
                start
            ], run_hash.to_bytes(16)
