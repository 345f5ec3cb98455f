"""An R-tree over count vectors that generates candidates for set similarity search.

Tokens are hashed into buckets, and each set is represented as a point whose coordinates are its token
counts per bucket (Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using Tree
Structure Indexes", 2017). The intersection size of two sets is at most the sum of their element-wise
minima, and the union size is at least the sum of the maxima. The corners of a bounding box give the
same bounds for all points inside it.
"""

from fractions import Fraction

import numpy as np

from clickloom.llm.arrays import offsets_to_row_indices

FANOUT = 8


def count_vectors(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one count vector per set of hashed tokens, targeting two tokens per bucket to keep the bounds tight."""
    num_sets = len(offsets) - 1
    num_buckets = max(16, len(tokens) // (2 * num_sets))
    counts = np.bincount(
        offsets_to_row_indices(offsets) * num_buckets + tokens % num_buckets,
        minlength=num_sets * num_buckets,
    )
    return counts.astype(np.min_scalar_type(counts.max())).reshape(
        num_sets, num_buckets
    )


class CountTree:
    """A packed R-tree. The children of node i start at index `FANOUT * i` in the level below."""

    def __init__(self, points: np.ndarray):
        self._order = _packing_order(points, np.arange(len(points)))
        low = high = points[self._order]
        self._levels = [(low, high)]
        while len(low) > FANOUT:
            child_starts = np.arange(0, len(low), FANOUT)
            low = np.minimum.reduceat(low, child_starts)
            high = np.maximum.reduceat(high, child_starts)
            self._levels.append((low, high))

    def search(
        self, query: np.ndarray, threshold: Fraction, candidate_mask: np.ndarray
    ) -> np.ndarray:
        """Return the indices of candidates whose Jaccard similarity to `query` may meet the threshold.

        Results are sorted by similarity upper bound, highest first.
        """
        positions = np.flatnonzero(candidate_mask[self._order])
        upper_bounds = np.empty(0)
        for height, (low, high) in reversed(list(enumerate(self._levels))):
            nodes, inverse = np.unique(positions // FANOUT**height, return_inverse=True)
            overlap = np.minimum(high[nodes], query).sum(axis=1, dtype=np.int64)
            union = np.maximum(low[nodes], query).sum(axis=1, dtype=np.int64)
            meets_threshold = (
                overlap * threshold.denominator >= union * threshold.numerator
            )[inverse]
            positions = positions[meets_threshold]
            upper_bounds = (overlap / union)[inverse][meets_threshold]
        return self._order[positions[np.argsort(-upper_bounds)]]


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for top-down bulk loading: sort by the highest-variance dimension and split into full subtrees."""
    if len(indices) <= FANOUT:
        return indices
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    split_dim = points[indices].var(axis=0, dtype=np.float32).argmax()
    indices = indices[np.argsort(points[indices, split_dim], kind="stable")]
    return np.concatenate(
        [
            _packing_order(points, indices[i : i + subtree_size])
            for i in range(0, len(indices), subtree_size)
        ]
    )
