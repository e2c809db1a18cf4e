"""An R-tree over the count vectors of sets, for Jaccard similarity joins (based on Zhang et al., ICDE 2017).

Tokens are hashed into buckets, and each set is represented by its counts per bucket. The overlap
of two sets is at most the sum of their element-wise minima. The same bound holds for the
upper corners of two bounding boxes, so a join can prune entire pairs of subtrees.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

FAN_OUT = 8

_CHILD_PAIRS = np.divmod(np.arange(FAN_OUT**2, dtype=np.int32), FAN_OUT)
_COORDINATES_PER_BATCH = 1 << 20


def reaches(overlap: np.ndarray, sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Check in exact arithmetic that Jaccard similarity meets ``threshold``. ``sizes`` is the sum of both set sizes."""
    return overlap * threshold.denominator >= (sizes - overlap) * threshold.numerator


class _Boxes(NamedTuple):
    """Bounding boxes for one tree level. Lower corners store only the set size, which is all that pruning needs."""

    upper: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Boxes":
        starts = np.arange(0, len(self.upper), FAN_OUT)
        reducers = (np.maximum, np.minimum, np.maximum)
        return _Boxes(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )


class CountTree:
    """A bulk-loaded R-tree. The children of box i start at index ``i * FAN_OUT`` in the level below."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self._order = _sort_into_leaf_order(np.arange(len(points)), points, sizes)
        self._levels = [
            _Boxes(points[self._order], sizes[self._order], sizes[self._order])
        ]
        while len(self._levels[-1].upper) > FAN_OUT:
            self._levels.append(self._levels[-1].parents())

    def join(
        self, other: "CountTree", threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate pairs whose similarity upper bound meets ``threshold``. A self-join returns each pair once."""
        left = right = np.zeros(1, np.int32)
        for height in reversed(range(max(len(self._levels), len(other._levels)))):
            left_level = self._level(height)
            right_level = other._level(height)
            left, right = (
                (boxes[:, None] * FAN_OUT + child).ravel()
                for boxes, child in zip((left, right), _CHILD_PAIRS)
            )
            is_valid = (left < len(left_level.upper)) & (right < len(right_level.upper))
            if other is self:
                is_valid &= left <= right if height else left < right
            left, right = left[is_valid], right[is_valid]
            max_overlap = np.minimum(
                left_level.largest[left], right_level.largest[right]
            )
            max_overlap = np.minimum(
                max_overlap,
                _sum_pairwise_minima(left_level.upper, left, right_level.upper, right),
            )
            is_candidate = reaches(
                max_overlap,
                left_level.smallest[left] + right_level.smallest[right],
                threshold,
            )
            left, right = left[is_candidate], right[is_candidate]
        left, right = self._order[left], other._order[right]
        return (
            (np.minimum(left, right), np.maximum(left, right))
            if other is self
            else (left, right)
        )

    def _level(self, height: int) -> _Boxes:
        return (
            self._levels[height]
            if height < len(self._levels)
            else self._levels[-1].parents()
        )


def _sort_into_leaf_order(
    indices: np.ndarray, points: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Sort ``indices`` into leaf order by recursively splitting on the highest-variance coordinate or on set size."""
    if len(indices) <= FAN_OUT:
        return indices
    variances = points[indices].var(axis=0, dtype=np.float32)
    sort_key = (
        sizes[indices]
        if sizes[indices].var() > variances.sum()
        else points[indices, variances.argmax()]
    )
    ordered = indices[np.argsort(sort_key, kind="stable")]
    split = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _sort_into_leaf_order(ordered[:split], points, sizes),
            _sort_into_leaf_order(ordered[split:], points, sizes),
        ]
    )


def _sum_pairwise_minima(
    left_counts: np.ndarray,
    left: np.ndarray,
    right_counts: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    sums = np.empty(len(left), np.int64)
    batch_size = max(1, _COORDINATES_PER_BATCH // left_counts.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        sums[batch] = np.minimum(
            left_counts.take(left[batch], 0), right_counts.take(right[batch], 0)
        ).sum(axis=1, dtype=np.uint32)
    return sums
