"""Patience diff of two sequences of line hashes."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import accumulate, chain

Lines = Sequence[Hashable]


def find_patience_matches(left: Lines, right: Lines) -> list[tuple[int, int]]:
    """Return the index pairs of matching lines, in increasing order on both sides.

    Lines that occur exactly once on each side are candidate anchors, and their longest increasing
    subsequence is kept. Each gap between anchors is aligned in the same way after matching its
    common prefix and suffix.
    """
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_end, right_start, right_end = gaps.pop()
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_start] == right[right_start]
        ):
            matches.append((left_start, right_start))
            left_start = left_start + 1
            right_start = right_start + 1
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        if left_start == left_end or right_start == right_end:
            continue
        left_unique, right_unique = _index_unique_lines(
            left, left_start, left_end
        ), _index_unique_lines(right, right_start, right_end)
        anchors = _longest_increasing_subsequence(
            [
                (left_unique[line], right_unique[line])
                for line in left_unique
                if line in right_unique
            ]
        )
        for left_index, right_index in anchors:
            gaps.append((left_start, left_index, right_start, right_index))
            left_start = left_index + 1
            right_start = right_index + 1
        if anchors:
            gaps.append((left_start, left_end, right_start, right_end))
        matches += anchors
    return sorted(matches)


def find_common_blocks(
    left: Lines,
    right: Lines,
    sizes: Sequence[int],
    seeds: Iterable[tuple[int, int]],
    min_chars: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (left start, right start, line count) for common blocks of at least ``min_chars``.

    ``sizes`` holds the length of each line in ``left``. A diff preserves order and matches each
    line at most once, so it misses moved or repeated blocks. These are recovered afterwards by
    extending any ``seeds`` (index pairs of known matching lines) that are not yet covered.
    """
    prefix_sums = [0, *accumulate(sizes)]
    covered = [False] * len(left)
    last_block_by_offset = {}
    for left_index, right_index in chain(find_patience_matches(left, right), seeds):
        offset = right_index - left_index
        if covered[left_index] or left_index in last_block_by_offset.get(offset, ()):
            continue
        start, end = left_index, left_index + 1
        while start > max(0, -offset) and left[start - 1] == right[start - 1 + offset]:
            start -= 1
        while (
            end < min(len(left), len(right) - offset)
            and left[end] == right[end + offset]
        ):
            end += 1
        last_block_by_offset[offset] = range(start, end)
        if prefix_sums[end] - prefix_sums[start] >= min_chars:
            covered[start:end] = [True] * (end - start)
            yield start, start + offset, end - start


def _index_unique_lines(lines: Lines, start: int, end: int) -> dict[Hashable, int]:
    counts = Counter(lines[start:end])
    return {
        lines[index]: index for index in range(start, end) if counts[lines[index]] == 1
    }


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, piles = [], []
    for pair in pairs:
        pile_index = bisect_left(pile_tops, pair[1])
        pile_tops[pile_index : pile_index + 1] = [pair[1]]
        piles[pile_index : pile_index + 1] = [
            (pair, piles[pile_index - 1] if pile_index else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
