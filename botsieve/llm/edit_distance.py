"""Vectorized filtering and verification of candidate pairs for the edit distance join."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MAX_EDITS = 30
# Number of characters compared per step, and the padding at each end of the code point buffer.
STRIDE = 32


class PackedTexts:
    """Texts concatenated into one code point buffer. Pairs are specified as two arrays of text indices."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self._starts = STRIDE + np.cumsum(self.lengths) - self.lengths
        self._points = np.zeros(2 * STRIDE + self.lengths.sum(), np.uint32)
        self._parities = np.zeros(len(texts), np.uint64)
        for i, (text, start) in enumerate(
            zip(texts, self._starts.tolist(), strict=True)
        ):
            code_points = np.frombuffer(f"\n{text}\n".encode("utf-32-le"), "<u4")
            self._points[start : start + len(text)] = code_points[1:-1]
            bigram_hashes = (
                code_points[:-1] * 0x85EBCA6B + code_points[1:]
            ) * 0x9E3779B1
            self._parities[i] = np.bitwise_xor.reduce(
                np.uint64(1) << (bigram_hashes >> 26)
            )

    def may_be_within(
        self, left: np.ndarray, right: np.ndarray, max_edits: int
    ) -> np.ndarray:
        """Cheaply reject most distant pairs. There are no false negatives, as an edit changes at most four bigrams."""
        return (
            np.bitwise_count(self._parities[left] ^ self._parities[right])
            <= 4 * max_edits
        )

    def distances(
        self, left: np.ndarray, right: np.ndarray, max_edits: int
    ) -> np.ndarray:
        """Return each pair's Levenshtein distance if within ``max_edits``, otherwise some value above that limit.

        Uses the banded bit-parallel algorithm (Hyyrö, "A bit-vector algorithm for computing Levenshtein
        and Damerau edit distances", 2003). One machine word stores the 2 * max_edits + 1 relevant cells of a DP matrix
        column as deltas between adjacent cells, and the band shifts down one row per column.

        If no diagonal increases in a column, that column repeats while the texts match on the diagonals that are local
        minima. These runs are skipped, so the iteration count depends on ``max_edits`` rather than on text length.
        """
        left_start, right_start, left_len, right_len = self._without_common_ends(
            left, right
        )
        distance = np.abs(left_len - right_len)
        final_diagonal = max_edits + left_len - right_len
        band_offsets = np.arange(-max_edits, max_edits + 1)
        bits = 1 << np.arange(len(band_offsets))
        band_mask = bits.sum()

        active = np.flatnonzero((distance <= max_edits) & (right_len > 0))
        vert_neg = np.full(len(active), (1 << max_edits) - 1)
        vert_pos = band_mask ^ vert_neg
        column = np.zeros_like(right_len)
        while len(active):
            rows = column[active, None] + band_offsets
            right_chars = self._points[right_start[active] + column[active], None]
            is_equal = (
                self._points.take(left_start[active, None] + rows, mode="clip")
                == right_chars
            )
            match_mask = (
                is_equal & (rows >= 0) & (rows < left_len[active, None])
            ) @ bits
            diag_zero = (
                (((match_mask & vert_pos) + vert_pos) ^ vert_pos)
                | match_mask
                | vert_neg
            ) & band_mask
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            vert_pos = (
                (diag_zero & vert_pos) | ~((diag_zero >> 1) | horiz_pos)
            ) & band_mask
            vert_neg = (diag_zero >> 1) & horiz_pos
            distance[active] += ~diag_zero >> final_diagonal[active] & 1
            column[active] += 1

            stable, local_minima = np.nonzero(
                np.where(diag_zero == band_mask, ~(vert_neg | vert_pos << 1), 0)[
                    :, None
                ]
                & bits
            )
            pair = active[stable]
            start_col = column[pair]
            start_row = column[pair] + band_offsets[local_minima]
            max_skip = np.minimum(
                left_len[pair] - start_row, right_len[pair] - start_col
            )
            match_lengths = _common_prefix_lengths(
                self._points,
                np.stack([left_start[pair] + start_row, right_start[pair] + start_col]),
                max_skip,
            )
            column[pair] = right_len[pair]
            np.minimum.at(column, pair, start_col + match_lengths)

            still_active = (distance[active] <= max_edits) & (
                column[active] < right_len[active]
            )
            active = active[still_active]
            vert_pos = vert_pos[still_active]
            vert_neg = vert_neg[still_active]
        return distance

    def _without_common_ends(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start offsets and lengths of both texts after trimming their common prefix and suffix."""
        starts = self._starts[[left, right]]
        lengths = self.lengths[[left, right]]
        prefix_len = _common_prefix_lengths(self._points, starts, lengths.min(axis=0))
        suffix_len = _common_prefix_lengths(
            self._points[::-1],
            len(self._points) - starts - lengths,
            lengths.min(axis=0) - prefix_len,
        )
        return *(starts + prefix_len), *(lengths - prefix_len - suffix_len)


def _common_prefix_lengths(
    code_points: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of start offsets, capped at ``max_lengths``."""
    windows = sliding_window_view(code_points, STRIDE)
    lengths = np.zeros_like(max_lengths)
    active = np.flatnonzero(max_lengths)
    while len(active):
        is_equal = (
            windows[starts[0, active] + lengths[active]]
            == windows[starts[1, active] + lengths[active]]
        )
        all_equal = is_equal.all(axis=1)
        lengths[active] += np.where(all_equal, STRIDE, is_equal.argmin(axis=1))
        active = active[all_equal & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)
