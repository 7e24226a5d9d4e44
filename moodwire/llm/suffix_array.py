"""Suffix array over concatenated page token streams, for finding substrings repeated across pages."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E37_79B9_7F4A_7C15)


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix start positions sorted by their first `depth` tokens, using prefix doubling.

    Also returns each entry's LCP interval id: adjacent entries share an id if and only if their
    common prefix is at least `depth` tokens long. Sorting deeper would not change the intervals.
    """
    ranks = tokens.astype(np.int64) + 1
    sorted_depth = 1
    while True:
        step = min(sorted_depth, depth - sorted_depth)
        sort_keys = ranks * (ranks.max(initial=0) + 1)
        sort_keys[: max(len(sort_keys) - step, 0)] += ranks[step:]
        suffix_array = np.argsort(sort_keys)
        interval_ids = np.cumsum(np.diff(sort_keys[suffix_array], prepend=-1) != 0)
        sorted_depth += step
        if sorted_depth >= depth:
            return suffix_array, interval_ids
        ranks[suffix_array] = interval_ids


class PageTokenStreams:
    """The concatenated token streams of pages given as lines of space-separated tokens.

    A window is `window_size` consecutive tokens within one page. A longer substring repeats only
    where all its windows do, so repeated windows cover exactly the repeats of at least that length.
    """

    def __init__(self, lines: pa.ListArray, page_numbers: np.ndarray, window_size: int):
        """`lines` holds one list per row. Rows with the same page number count as one page."""
        tokens = pc.split_pattern(lines.flatten(), " ")
        encoded = tokens.flatten().dictionary_encode()
        self._width = window_size
        self._tokens = encoded.indices.to_numpy()
        self.line_starts = tokens.offsets.to_numpy()
        row_starts = self.line_starts[
            lines.offsets.to_numpy() - lines.offsets[0].as_py()
        ]
        row_sizes = np.diff(row_starts)
        self._pages = np.repeat(page_numbers, row_sizes)
        self._fits = np.arange(len(self._tokens)) + window_size <= np.repeat(
            row_starts[1:], row_sizes
        )
        vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        token_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)[
            self._tokens
        ]
        window_hashes = token_hashes.copy()
        for shift in range(1, window_size):
            window_hashes *= _ROLLING_HASH_MULTIPLIER
            window_hashes[:-shift] += token_hashes[shift:]
        self._windows = window_hashes.view(np.int64)

    def repeated_windows(self, min_pages: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and page counts of windows on at least `min_pages` distinct pages."""
        suffix_array, interval_ids = build_suffix_array(self._tokens, self._width)
        is_candidate = (
            np.bincount(interval_ids)[interval_ids] >= min_pages
        ) & self._fits[suffix_array]
        starts = suffix_array[is_candidate]
        interval_ids = interval_ids[is_candidate]
        page_counts = self._count_pages(interval_ids, starts, 0)[interval_ids]
        is_selected = (np.diff(interval_ids, prepend=0) != 0) & (
            page_counts >= min_pages
        )
        return self._windows[starts[is_selected]], page_counts[is_selected]

    def pages_with(self, window_hashes: np.ndarray) -> np.ndarray:
        """Count the distinct pages containing each window hash. The hashes must be unique."""
        return self._count_pages(*self._find(window_hashes), len(window_hashes))

    def coverage(self, window_hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return, for each token, the maximum weight of the given windows covering it, or 0."""
        hash_indices, starts = self._find(window_hashes)
        max_weights = np.zeros(len(self._tokens), np.int64)
        for shift in range(self._width):
            max_weights[starts + shift] = np.maximum(
                max_weights[starts + shift], weights[hash_indices]
            )
        return max_weights

    def _find(self, window_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into `window_hashes` and the start position of every match."""
        hash_indices = (
            pc.index_in(self._windows, pa.array(window_hashes, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        starts = np.flatnonzero((hash_indices >= 0) & self._fits)
        return hash_indices[starts].astype(np.int64), starts

    def _count_pages(
        self, group_ids: np.ndarray, starts: np.ndarray, n_groups: int
    ) -> np.ndarray:
        return np.bincount(
            np.unique(group_ids << 32 | self._pages[starts]) >> 32, minlength=n_groups
        )
