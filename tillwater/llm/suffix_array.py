"""Find long token runs repeated across pages, using a suffix array over the concatenated pages."""

import numpy as np

from tillwater.llm.arrays import (
    offsets_to_row_indices,
    concat_ranges,
    reduce_rows,
    find_run_offsets,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling.

    Tokens must be between 0 and 2 ** 31. Returns the sorted positions and the offsets of the
    intervals of suffixes that share a prefix of at least ``depth`` tokens. Positions are in
    ascending order within each interval.
    """
    positions = np.arange(len(tokens))
    rank, prefix_len = tokens.astype(np.int64) + 1, 1
    while prefix_len < depth:
        step = min(prefix_len, depth - prefix_len)
        rank_pairs = rank << 31
        rank_pairs[:-step] |= rank[step:]
        rank = np.unique(rank_pairs, return_inverse=True)[1] + 1
        prefix_len = prefix_len + step
    rank, order = np.divmod(np.sort(rank << 31 | positions), 1 << 31)
    return order, find_run_offsets(rank)


def _rolling_hashes(token_hashes: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(max(0, len(token_hashes) - length + 1), np.uint64)
    for step in range(length):
        hashes ^= token_hashes[step : step + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes.view(np.int64)


def hash_token_runs(
    token_hashes: np.ndarray, page_offsets: np.ndarray, length: int
) -> np.ndarray:
    """Combine token hashes into a 64-bit hash for every ``length``-token window within a page."""
    starts = concat_ranges(
        page_offsets[:-1], np.maximum(0, np.diff(page_offsets) - length + 1)
    )
    return _rolling_hashes(token_hashes, length)[starts]


class PageRuns:
    """Index of distinct runs of ``length`` tokens, where run ``i`` occurs on ``n_pages[i]`` pages.

    Any longer repeat is covered by its sub-runs of that length, so no deeper sort is needed. Pages
    excluded by ``count_mask`` have their runs indexed but do not contribute to ``n_pages``.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        page_offsets: np.ndarray,
        length: int,
        count_mask: np.ndarray | None = None,
    ):
        n_pages = len(page_offsets) - 1
        self._length = length
        # Append a unique separator to each page so repeats cannot cross page boundaries.
        separators = tokens.max(initial=0) + 1 + np.arange(n_pages)
        self._stream = np.insert(tokens.astype(np.int64), page_offsets[1:], separators)
        stream_offsets = page_offsets + np.arange(n_pages + 1)
        self._order, intervals = build_suffix_array(self._stream, length)

        self._run, page_idx = (
            offsets_to_row_indices(intervals),
            offsets_to_row_indices(stream_offsets)[self._order],
        )
        is_new_page = np.zeros(len(page_idx), bool)
        is_new_page[find_run_offsets(self._run, page_idx)[:-1]] = True
        if count_mask is not None:
            is_new_page &= count_mask[page_idx]
        self.n_pages = reduce_rows(np.add, is_new_page, intervals)
        first_page = page_idx[intervals[:-1]]
        self._page_ends = stream_offsets[1:] - 1
        self._starts = self._order[intervals[:-1]] - first_page
        self._is_whole = self._starts + length <= page_offsets[1:][first_page]

    def hashes(self, token_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ``hash_token_runs`` hashes of the runs that fit within a page."""
        run_idx = np.flatnonzero(self._is_whole)
        return (
            run_idx,
            _rolling_hashes(token_hashes, self._length)[self._starts[run_idx]],
        )

    def sharing(self) -> np.ndarray:
        """Return the maximum ``n_pages`` among the runs covering each token."""
        counts_by_start = np.empty(len(self._stream), np.int64)
        counts_by_start[self._order] = self.n_pages[self._run]
        max_counts = counts_by_start.copy()
        for shift in range(1, self._length):
            max_counts[shift:] = np.maximum(
                max_counts[shift:], counts_by_start[:-shift]
            )
        return np.delete(max_counts, self._page_ends)


def count_pages_sharing_runs(
    tokens: np.ndarray, page_offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the maximum page count among runs of at least ``min_length`` covering each token."""
    return PageRuns(tokens, page_offsets, min_length).sharing()
