"""Split sequences into segments so that identical windows can be co-located without comparing all shards.

A window's anchor is its minimizer: the smallest hash among its n-grams (Roberts et al., "Reducing
Storage Requirements for Biological Sequence Comparison", 2004). Identical windows have the same
anchor, and adjacent windows usually do too, so one row represents a whole segment of windows.
Anchors are only used for partitioning: a hash collision adds work but never changes the result.
"""

from dataclasses import dataclass

import numpy as np

from clickloom.llm.arrays import GOLDEN_GAMMA, change_mask, hash_ngrams, concat_ranges


@dataclass(frozen=True)
class Segments:
    """Runs of consecutive windows that share an anchor. `start` is an offset within sequence `row`.

    A segment can contain duplicate windows only if its anchor occurs more than once, as flagged by `recurs`.
    """

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def split_into_segments(
    symbols: np.ndarray, offsets: np.ndarray, window_size: int, anchor_length: int
) -> Segments:
    """Assign each window of each sequence to one segment of at most `window_size - anchor_length + 1` windows."""
    ngrams_per_window = window_size - anchor_length + 1
    ngram_hashes = hash_ngrams(symbols, anchor_length) * GOLDEN_GAMMA
    anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)

    start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    is_boundary = np.zeros(len(symbols) + 1, bool)
    is_boundary[: len(anchors)] = change_mask(anchors)
    is_boundary[offsets] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    row_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1

    segments_per_run = np.where(
        boundaries[:-1] < start_limits[row_idx],
        -(-np.diff(boundaries) // ngrams_per_window),
        0,
    )
    run_idx = np.repeat(np.arange(len(segments_per_run)), segments_per_run)
    starts = boundaries[run_idx] + ngrams_per_window * concat_ranges(
        np.zeros_like(segments_per_run), segments_per_run
    )
    ends = np.minimum(starts + ngrams_per_window, boundaries[run_idx + 1])

    # An anchor at the first position of a window is only in the next window if it occurs again.
    leading_anchors = np.flatnonzero(ngram_hashes[: len(anchors)] == anchors)
    recurs = np.searchsorted(leading_anchors, starts) < np.searchsorted(
        leading_anchors, ends - 1
    )
    return Segments(
        row_idx[run_idx],
        starts - offsets[row_idx[run_idx]],
        ends - starts,
        anchors[starts].view(np.int64),
        recurs,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
