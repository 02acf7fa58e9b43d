"""Equal-average nearest-neighbour search of a codebook for integer points.

Two ``d``-dimensional points whose component sums differ by ``gap`` have a squared distance of at
least ``gap ** 2 / d`` (Guan and Kamel, "Equal-average hyperplane partitioning method for vector
quantization of image data", 1992). Entries are therefore sorted by sum, and the search expands
outward from each point's sum until this lower bound strictly exceeds the best distance so far.
The strict comparison ensures that potential ties are still evaluated.
"""

from typing import NamedTuple

import numpy as np

STRIDE = 16


class NearestResult(NamedTuple):
    """Each point's nearest entry and squared distance, and the total number of distances computed."""

    index: np.ndarray
    distance: np.ndarray
    tried: int


def nearest_entries(
    points: np.ndarray, entries: np.ndarray, stride: int = STRIDE
) -> NearestResult:
    """Find the nearest row of ``entries`` for each row of ``points``, breaking ties by lowest index.

    Entries are scanned in blocks of ``stride``, so all points that reach a block share one matrix
    product. ``stride`` affects only performance. The result is exact for integers of any size.
    """
    n_entries, n_dims = entries.shape
    max_abs = max(int(np.abs(matrix).max(initial=0)) for matrix in (points, entries))
    fits_float64 = ((2 * max_abs * n_dims) ** 2 + 1) * n_entries < 2**53
    exact_dtype = float if fits_float64 else object
    points, entries = points.astype(exact_dtype), entries.astype(exact_dtype)

    order = np.argsort(entries.sum(axis=1), kind="stable")
    entries, order = entries[order], order.astype(entries.dtype)
    entry_sums, point_sums = entries.sum(axis=1), points.sum(axis=1)
    # A score is distance * n_entries + index, so taking the minimum also breaks ties.
    factors, entry_offsets = (
        entries * (-2 * n_entries),
        (entries * entries).sum(axis=1) * n_entries + order,
    )
    point_offsets = (points * points).sum(axis=1) * n_entries
    best_scores, n_computed = np.full(len(points), np.inf, points.dtype), 0

    def scan_block(start: int, point_indices: np.ndarray) -> None:
        nonlocal n_computed
        block = slice(start, start + stride)
        scores = factors[block] @ points[point_indices].T + entry_offsets[block, None]
        best_scores[point_indices] = np.minimum(
            best_scores[point_indices],
            scores.min(axis=0) + point_offsets[point_indices],
        )
        n_computed += scores.size

    def is_within_bound(entry_index: int) -> np.ndarray:
        return (
            entry_sums[entry_index] - point_sums
        ) ** 2 * n_entries <= n_dims * best_scores

    block_starts = range(0, n_entries, stride)
    initial_starts = (
        np.minimum(np.searchsorted(entry_sums, point_sums), n_entries - 1)
        // stride
        * stride
    )
    for start in block_starts:
        scan_block(start, np.flatnonzero(initial_starts == start))
    for start in block_starts[1:]:
        scan_block(
            start, np.flatnonzero((initial_starts < start) & is_within_bound(start))
        )
    for start in reversed(block_starts[:-1]):
        scan_block(
            start,
            np.flatnonzero(
                (initial_starts > start) & is_within_bound(start + stride - 1)
            ),
        )
    scores = best_scores.astype(np.int64) if fits_float64 else best_scores
    return NearestResult(
        (scores % n_entries).astype(np.int64), scores // n_entries, n_computed
    )
