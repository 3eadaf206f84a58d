"""Vectorized Viterbi segmentation over batches of words.

Words of equal length are stacked into a matrix and processed as a batch. All substrings are hashed
and looked up in the sorted piece hashes. At each position, the forward pass stores a backpointer
for the best candidate piece ending there, and backtracking then runs for the whole batch.

For a unigram model, the best path maximizes the sum of piece scores. BPE scores only encode merge
priority, so their sum is meaningless. However, a piece sequence is the BPE output if and only if
every adjacent pair, encoded in isolation, yields those same two pieces. For BPE, the search
therefore allows only transitions between such pairs, which leaves exactly one valid path.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from mensario.llm.texts import sizes_to_offsets

NO_PIECE = -1
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Characters per lattice: either a batch of short words or a chunk of a long word.
_LATTICE_CHARACTERS = 2**14
_LONG_WORD_THRESHOLD = 1024
# Stride and overlap for chunking long words, in multiples of the maximum piece length.
_STRIDE, _OVERLAP = 15, 3


class PieceLattice:
    """Segments words using ``pieces``, a mapping of piece text -> (id, score).

    A character with no single-character piece may be encoded as ``unknown_id``.
    """

    def __init__(
        self, pieces: Mapping[str, tuple[int, float]], unknown_id: int, *, merges: bool
    ):
        vocab_size = (
            max([unknown_id, *(piece_id for piece_id, _ in pieces.values())]) + 1
        )
        self.unknown_id = unknown_id
        self._longest = max(map(len, pieces), default=1)
        ids = np.array([piece_id for piece_id, _ in pieces.values()], np.int32)
        lengths = np.zeros(vocab_size, np.int32)
        lengths[ids] = list(map(len, pieces))
        self._spellings = np.zeros((vocab_size, self._longest), np.uint32)
        padded = np.array(list(pieces), f"U{self._longest}")
        self._spellings[ids] = padded.view(np.uint32).reshape(-1, self._longest)

        hashes = np.zeros(vocab_size, np.uint64)
        for pos, code_points in enumerate(self._spellings.T):
            hashes = np.where(
                pos < lengths, _extend_hashes(hashes, code_points), hashes
            )
        self._ids = ids[np.argsort(hashes[ids])]
        self._keys = hashes[self._ids]
        if not len(ids) or not np.diff(self._keys).all():
            raise ValueError(
                "the model has no pieces, or two of them with the same hash"
            )

        # The last entry is for NO_PIECE. Unknown characters score 10 below the minimum piece score.
        self._scores = np.full(vocab_size + 1, -np.inf)
        self._scores[ids] = 0 if merges else [score for _, score in pieces.values()]
        self._scores[unknown_id] = self._scores[ids].min() - 10
        self._merge_order = _MergeOrder(pieces, vocab_size) if merges else None

    def segment(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the piece ending at each code point of the words, or ``NO_PIECE``."""
        piece_ids = np.full(len(code_points), NO_PIECE, np.int32)
        lengths = np.diff(offsets)
        for length in np.unique(lengths[lengths > 0]).tolist():
            starts = offsets[:-1][lengths == length]
            if self._merge_order and length > _LONG_WORD_THRESHOLD:
                for word_slice in (slice(start, start + length) for start in starts):
                    piece_ids[word_slice] = self._stitched_path(code_points[word_slice])
                continue
            batch_size = max(1, _LATTICE_CHARACTERS // length)
            for batch_start in range(0, len(starts), batch_size):
                indices = (
                    np.arange(length)[:, None]
                    + starts[batch_start : batch_start + batch_size]
                )
                piece_ids[indices] = self._best_paths(code_points[indices])
        return piece_ids

    def _stitched_path(self, word: np.ndarray) -> np.ndarray:
        """Compute the BPE path for a long word by segmenting overlapping chunks in batches.

        Two paths can be spliced at a shared piece, since that creates no new adjacent pairs. If
        they share none (e.g. a chunk is misaligned with a repeating pattern), the search resumes at
        the start of a resolved piece. If that also fails, it falls back to the whole word.
        """
        stride = _STRIDE * self._longest
        overlap = _OVERLAP * self._longest
        batch_size = max_batch_size = max(1, _LATTICE_CHARACTERS // (stride + overlap))
        path = np.full(len(word), NO_PIECE, np.int32)
        path_end = stride
        path[:path_end] = self._best_paths(word[:path_end, None])[:, 0]
        while path_end < len(word):
            resume_pos = path_end - overlap
            while path[resume_pos - 1] == NO_PIECE:
                resume_pos -= 1
            width = min(stride + overlap, len(word) - resume_pos)
            starts = range(resume_pos, len(word) - width + 1, stride)[:batch_size]
            chunks = self._best_paths(word[np.arange(width)[:, None] + starts]).T
            num_spliced = 0
            for start, chunk in zip(starts, chunks):
                suffix = path[start:path_end]
                shared = np.flatnonzero(
                    (suffix == chunk[: len(suffix)]) & (suffix != NO_PIECE)
                )
                if not len(shared):
                    break
                path_end = start + width
                num_spliced = num_spliced + 1
                path[start + shared[0] : path_end] = chunk[shared[0] :]
            if not num_spliced:
                return self._best_paths(word[:, None])[:, 0]
            batch_size = min(2 * num_spliced, max_batch_size)
        return path

    def _best_paths(self, words: np.ndarray) -> np.ndarray:
        """Run the Viterbi search for :meth:`segment` on a matrix with one word per column."""
        length, num_words = words.shape
        max_len = min(self._longest, length)
        columns = np.arange(num_words)
        # Row max_len + i holds the prefix ending at character i. A step is a piece length minus 1.
        best_scores = np.full((max_len + length, num_words), -np.inf)
        best_scores[max_len - 1] = 0
        steps = np.zeros((max_len + length, num_words), np.int16)
        last_piece = np.empty((length, num_words), np.int32)
        all_steps = np.arange(max_len)[:, None]

        for start in range(0, length, _LATTICE_CHARACTERS):
            offset = max(0, start - 2 * max_len)
            stop = min(length, start + _LATTICE_CHARACTERS)
            pieces = self._candidates(words[offset:stop], max_len)
            scores = self._scores[pieces]
            invalid = self._merge_order and self._merge_order.barred_steps(pieces)
            for end in range(start, stop):
                totals = best_scores[end : end + max_len][::-1] + scores[end - offset]
                if invalid is not None:
                    prev_steps = steps[end : end + max_len][::-1]
                    totals[invalid[end - offset, all_steps, columns, prev_steps]] = (
                        -np.inf
                    )
                # Break ties in favour of the longest final piece.
                steps[max_len + end] = step = max_len - 1 - totals[::-1].argmax(axis=0)
                best_scores[max_len + end] = totals[step, columns]
            best_steps = steps[max_len + start : max_len + stop, None]
            last_piece[start:stop] = np.take_along_axis(
                pieces[start - offset :], best_steps, 1
            )[:, 0]

        path = np.full_like(last_piece, NO_PIECE)
        ends = np.full(num_words, length - 1)
        while len(ends):
            path[ends, columns] = last_piece[ends, columns]
            ends = ends - steps[max_len + ends, columns] - 1
            ends, columns = ends[ends >= 0], columns[ends >= 0]
        return path

    def _candidates(self, words: np.ndarray, max_len: int) -> np.ndarray:
        """Return the ids of the pieces ending at each position, indexed by ``[end, step, word]``."""
        pieces = np.full((len(words), max_len, words.shape[1]), NO_PIECE, np.int32)
        hashes = np.zeros((len(words) + 1, words.shape[1]), np.uint64)
        for step in range(max_len):
            hashes = _extend_hashes(hashes[:-1], words[step:])
            slots = np.searchsorted(self._keys[:-1], hashes)
            starts, columns = hits = np.nonzero(self._keys[slots] == hashes)
            ids = self._ids[slots[hits]]
            substrings = sliding_window_view(words, step + 1, axis=0)[hits]
            is_exact_match = (substrings == self._spellings[ids, : step + 1]).all(
                axis=1
            )
            pieces[starts + step, step, columns] = np.where(
                is_exact_match, ids, NO_PIECE
            )
        single_char_ids = pieces[:, 0]
        single_char_ids[single_char_ids == NO_PIECE] = self.unknown_id
        return pieces


def _extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    return hashes * _HASH_BASE + code_points + np.uint64(1)


class _MergeOrder:
    """Determines which pieces can be adjacent in a BPE segmentation.

    Each piece's merge history is a sequence of (first symbol, last symbol, next merge score)
    states. The histories of two pieces are replayed together, highest-priority merge first. The
    pair is valid unless a merge across their boundary takes priority at some point.
    """

    def __init__(self, pieces: Mapping[str, tuple[int, float]], size: int):
        self._size = size
        self._reachable = np.ones(size, bool)
        # Out-of-vocabulary symbols get the sentinel id ``size``, which never merges.
        histories = [[(size, size, -np.inf)]] * size
        merge_scores = {(size + 1) ** 2: -np.inf}
        for piece, (piece_id, score) in pieces.items():
            histories[piece_id] = list(self._states(piece, pieces))
            self._reachable[piece_id] = histories[piece_id][-1][0] == piece_id
            for split in range(1, len(piece)):
                if (left := pieces.get(piece[:split])) and (
                    right := pieces.get(piece[split:])
                ):
                    merge_scores[left[0] * (size + 1) + right[0]] = score
        self._first_state = sizes_to_offsets(list(map(len, histories)))
        first, last, scores = zip(
            *(state for history in histories for state in history)
        )
        self._first = np.array(first, np.int32)
        self._last = np.array(last, np.int32)
        self._next_score = np.array(scores, np.float32)
        self._join_keys = np.array(sorted(merge_scores), np.int64)
        self._join_scores = np.array(
            [merge_scores[key] for key in sorted(merge_scores)], np.float32
        )

    def _states(self, piece: str, pieces: Mapping[str, tuple[int, float]]):
        symbols, oov = list(piece), (self._size, -np.inf)
        while True:
            scores = [pieces.get(a + b, oov)[1] for a, b in pairwise(symbols)]
            best_score = max(scores, default=-np.inf)
            yield pieces.get(symbols[0], oov)[0], pieces.get(symbols[-1], oov)[
                0
            ], best_score
            if best_score == -np.inf:
                return
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    def barred_steps(self, pieces: np.ndarray) -> np.ndarray:
        """Return a ``[end, step, word, previous step]`` mask of transitions BPE cannot produce."""
        invalid = np.ones((*pieces.shape, pieces.shape[1]), bool)
        ends, steps, words = hits = np.nonzero(
            (pieces != NO_PIECE) & self._reachable[pieces]
        )
        is_word_start = (ends == steps)[:, None]
        prev_pieces = np.where(
            is_word_start, NO_PIECE, pieces[ends - steps - 1, :, words]
        )
        transitions = np.nonzero(prev_pieces != NO_PIECE)
        pairs, inverse = np.unique(
            self._pair(prev_pieces[transitions], pieces[hits][transitions[0]]),
            return_inverse=True,
        )
        would_merge = np.zeros(prev_pieces.shape, bool)
        would_merge[transitions] = self._would_join(*np.divmod(pairs, self._size + 1))[
            inverse
        ]
        invalid[hits] = would_merge
        return invalid

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self._size + 1) + right

    def _would_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        would_merge = np.zeros(len(left), bool)
        pairs = np.arange(len(left))
        left = self._first_state[left]
        right = self._first_state[right]
        while len(pairs):
            keys = self._pair(self._last[left], self._first[right])
            slots = np.searchsorted(self._join_keys, keys)
            cross_score = np.where(
                self._join_keys[slots] == keys, self._join_scores[slots], -np.inf
            )
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            # Break ties in favour of the leftmost merge.
            would_merge[pairs] = merged = (cross_score > left_score) & (
                cross_score >= right_score
            )
            active = ~merged & (np.maximum(left_score, right_score) > -np.inf)
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            pairs = pairs[active]
            left = left[active]
            right = right[active]
        return would_merge
