"""Suffix arrays and longest-previous-factor arrays (Crochemore and Ilie, 2008) within a task."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes; each must be at least that long.

    Returns the sort order and each suffix's longest common prefix (LCP) length with its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"V{depth}").ravel())
    prefixes = prefixes[order]
    mismatches = prefixes[1:] != prefixes[:-1]
    first_mismatch = mismatches.argmax(axis=1)
    return order, np.append(
        0,
        np.where(
            mismatches[np.arange(len(first_mismatch)), first_mismatch],
            first_mismatch,
            depth,
        ),
    )


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each of the ascending `starts`, find its longest match at an earlier start, up to `depth`.

    Returns the match lengths and, where those are positive, the index of the earlier start. The
    best match is the nearest suffix with a smaller position on either side in suffix order.
    """
    order, lcp = build_suffix_array(data, starts, depth)
    prev_smaller, prev_lcp = _previous_smaller(order, lcp)
    reverse_pass = _previous_smaller(order[::-1], np.append(0, lcp[:0:-1]))
    next_smaller, next_lcp = (values[::-1] for values in reverse_pass)
    lengths, match_idx = np.empty((2, len(order)), np.int64)
    lengths[order] = np.maximum(prev_lcp, next_lcp)
    match_idx[order] = np.where(prev_lcp >= next_lcp, prev_smaller, next_smaller)
    return lengths, match_idx


def _previous_smaller(
    order: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each entry's previous smaller value in `order` and its LCP with it, by pointer jumping."""
    pointers = np.arange(-1, len(order) - 1)
    lcp = lcp.copy()
    ranks = np.arange(len(order))
    while len(
        ranks := ranks[(lcp[ranks] > 0) & (order[pointers[ranks]] > order[ranks])]
    ):
        skipped = pointers[ranks]
        lcp[ranks], pointers[ranks] = (
            np.minimum(lcp[ranks], lcp[skipped]),
            pointers[skipped],
        )
    return order[pointers], lcp
