"""Level-wise regression tree training from histograms over blocks of binned rows.

Each numeric bin and each category has a histogram slot, and a row stores one slot index per column.
At each level, tasks sum the weights and weighted labels of their rows by node and slot. These
histograms are shuffled by node, and only each node's best split is collected. The cost per row
therefore scales with the number of columns, not the number of one-hot features they expand to.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from gatecast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Nodes are batched into groups of roughly this many slots in total.
_SLOTS_PER_GROUP = 500_000
# Rows are processed in chunks small enough for the working arrays to fit in the CPU cache.
_ROWS_PER_CHUNK = 16_384
# Bitmask traversal uses one bit of a uint64 per destination node.
_MAX_BITMASK_LEAVES = 64

# A row goes to node `left`, or to `left + 1` if its slot in `column` is within [`low`, `high`].
# A leaf points to itself. `gain` is the variance reduction of the split.
NODE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("tree", "left", "column", "low", "high")]
    + [(name, np.float64) for name in ("weight", "total", "gain")]
)


class Block(NamedTuple):
    """A block of binned rows: per-column ``slots``, per-tree ``weights``, and ``labels``."""

    slots: np.ndarray
    weights: np.ndarray
    labels: np.ndarray


class Slots:
    """Histogram layout: category slots, then numeric bin slots, then one slot for the total."""

    def __init__(
        self, cardinalities: Sequence[int], bin_edges: Sequence[Sequence[float]]
    ):
        sizes = [*cardinalities, *(len(edges) + 1 for edges in bin_edges), 1]
        self.starts = np.cumsum([0, *sizes])
        self.count = sum(sizes)
        self.indicators = sum(cardinalities)
        self.features, self.dtype = self.indicators + len(
            bin_edges
        ), np.min_scalar_type(self.count - 1)
        self.column = np.repeat(np.arange(len(sizes)), sizes)
        slot_ids = np.arange(self.count)
        is_categorical = self.column < len(cardinalities)
        self.feature = np.where(
            is_categorical, slot_ids, self.indicators + self.column - len(cardinalities)
        )
        self.last = np.where(is_categorical, slot_ids, self.starts[self.column + 1] - 1)
        lower_bounds = ([-math.inf, *edges] for edges in bin_edges)
        self.threshold = np.concatenate(
            [np.full(self.indicators, 0.5), *lower_bounds, [-math.inf]]
        )
        self.bins = [
            slice(*self.starts[i : i + 2])
            for i in range(len(cardinalities), len(sizes) - 1)
        ]
        self.group = max(_SLOTS_PER_GROUP // self.count, 1)


def grow(
    blocks: RDD,
    layout: Slots,
    num_trees: int,
    max_depth: int,
    subset_size: int,
    seed: int,
) -> np.ndarray:
    """Grow all trees and return their nodes, roots first.

    Each node considers a random subset of ``subset_size`` features.
    """
    nodes = _find_leaf_nodes(np.arange(num_trees), 0)
    level_start = 0
    for depth in range(max(max_depth, 1)):
        num_groups = math.ceil((len(nodes) - level_start) / layout.group)
        build_histograms = _make_histogram_builder(
            nodes, level_start, depth, layout, subset_size, seed
        )
        histograms = blocks.flatMap(build_histograms).partitionBy(
            num_groups, lambda group: group
        )
        best_splits = histograms.mapPartitions(
            lambda partition: _find_best_splits(partition, layout)
        ).collect()
        nodes, level_start = _split_nodes(
            nodes, level_start, best_splits, layout, depth < max_depth
        ), len(nodes)
        if level_start == len(nodes):
            break
    return nodes


def compute_node_predictions(nodes: np.ndarray) -> np.ndarray:
    """Return each node's weighted mean label. A tree with an empty sample predicts 0."""
    return nodes["total"] / np.maximum(nodes["weight"], 1)


def runs(block: Block) -> Iterator[slice]:
    return (
        slice(i, i + _ROWS_PER_CHUNK)
        for i in range(0, len(block.labels), _ROWS_PER_CHUNK)
    )


def make_tree_traversal(
    nodes: np.ndarray, root: int, layout: Slots, depth: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps each row's slots to the node it reaches after ``depth`` steps."""
    frontier, bitmasks, mask_depth = _build_traversal_bitmasks(
        nodes, root, layout, depth
    )
    left, column, low, high = (
        nodes[name].copy() for name in ("left", "column", "low", "high")
    )

    def traverse(row_slots: np.ndarray) -> np.ndarray:
        row_masks = np.bitwise_and.reduce(
            bitmasks.take(row_slots[:-1]), initial=bitmasks[-1]
        )
        node_ids = frontier.take(np.bitwise_count(row_masks - np.uint64(1)))
        num_rows = row_slots.shape[1]
        for _ in range(mask_depth, depth):
            slot = row_slots.take(
                column.take(node_ids) * num_rows + np.arange(num_rows)
            )
            node_ids = left.take(node_ids) + (
                (slot >= low.take(node_ids)) & (slot <= high.take(node_ids))
            )
        return node_ids

    return traverse


def _build_traversal_bitmasks(
    nodes: np.ndarray, root: int, layout: Slots, depth: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Precompute bitmasks that traverse the top levels of a tree in a single step.

    Return the frontier nodes, one bitmask per slot, and the number of levels covered. A slot's
    mask has a bit set for each frontier node that a row with that slot can reach. The bitwise AND
    of a row's masks has exactly one bit set.
    """
    frontier = np.array([root])
    reachable = np.ones((1, layout.count), bool)
    mask_depth = 0
    slot_ids = np.arange(layout.count)
    while mask_depth < depth:
        current = nodes[frontier]
        is_split = current["high"] >= 0
        if len(frontier) + is_split.sum() > min(_MAX_BITMASK_LEAVES, layout.group):
            break
        goes_right = (slot_ids >= current["low"][:, None]) & (
            slot_ids <= current["high"][:, None]
        )
        other_column = layout.column != current["column"][:, None]
        reachable = np.concatenate(
            [
                reachable & ~goes_right,
                (reachable & (goes_right | other_column))[is_split],
            ]
        )
        frontier = np.append(current["left"], current["left"][is_split] + 1)
        mask_depth = mask_depth + 1
    return (
        frontier,
        (np.uint64(1) << np.arange(len(frontier), dtype=np.uint64)) @ reachable,
        mask_depth,
    )


def _find_leaf_nodes(tree_ids: np.ndarray, start_id: int) -> np.ndarray:
    leaves = np.zeros(len(tree_ids), NODE_DTYPE)
    leaves["tree"], leaves["left"], leaves["high"] = (
        tree_ids,
        start_id + np.arange(len(tree_ids)),
        -1,
    )
    return leaves


def _make_histogram_builder(
    nodes: np.ndarray,
    level_start: int,
    depth: int,
    layout: Slots,
    subset_size: int,
    seed: int,
) -> Callable[[Block], Iterator[tuple]]:
    """Return a function that yields a block's partial histograms, keyed by node group.

    Only the nodes of the current level, from ``level_start`` onward, are included.
    """
    group_slots = layout.group * layout.count

    def build_tree_histogram(block: Block, tree: int) -> tuple[np.ndarray, np.ndarray]:
        # Rows that already reached a leaf go to a sentinel position before the tree's first node.
        sentinel, last_node = (
            np.searchsorted(nodes["tree"][level_start:], [tree, tree + 1]) - 1
        )
        traverse = make_tree_traversal(nodes, tree, layout, depth)

        def to_key_values(chunk: slice) -> tuple[np.ndarray, np.ndarray]:
            row_ids = chunk.start + np.flatnonzero(block.weights[tree, chunk] > 0)
            keys = block.slots.take(row_ids, axis=1).astype(np.intp)
            keys += (
                np.maximum(traverse(keys) - (level_start + sentinel), 0) * layout.count
            )
            values = block.weights[tree].take(row_ids).astype(complex)
            values.imag = values.real * block.labels.take(row_ids)
            return keys, values

        key_range = (last_node - sentinel + 1) * layout.count
        keys, values = _sum_by_key(
            map(to_key_values, runs(block)), key_range, block.slots.size
        )
        start = np.searchsorted(keys, layout.count)
        return keys[start:] + sentinel * layout.count, values[:, start:]

    def build_histograms(block: Block) -> Iterator[tuple]:
        per_tree = [
            build_tree_histogram(block, tree)
            for tree in np.unique(nodes["tree"][level_start:])
        ]
        keys, values = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*per_tree, strict=True)
        )
        bounds = np.searchsorted(
            keys, np.arange(0, keys.max(initial=0) + group_slots + 1, group_slots)
        )
        for group in np.flatnonzero(np.diff(bounds)).tolist():
            group_slice = slice(*bounds[group : group + 2])
            offsets = (keys[group_slice] % group_slots).astype(np.int32)
            is_sampled = _sample_feature_mask(
                layout, subset_size, (seed, depth, group)
            )[offsets]
            yield group, (offsets[is_sampled], values[:, group_slice][:, is_sampled])

    return build_histograms


def _sum_by_key(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]], key_range: int, max_keys: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the summed weights and weighted labels for each.

    The input has at most ``max_keys`` keys, all below ``key_range``. A row's weight and weighted
    label are packed into one complex number so that a single pass sums both.
    """
    unique_keys = None
    if key_range > max(max_keys, _SLOTS_PER_GROUP):
        keys, values = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*chunks, strict=True)
        )
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        chunks, key_range = [(inverse.reshape(keys.shape), values)], len(unique_keys)
    sums = np.zeros(key_range, complex)
    for keys, values in chunks:
        for column_keys in keys:
            np.add.at(sums, column_keys, values)
    nonzero = np.flatnonzero(sums.real > 0)
    return nonzero if unique_keys is None else unique_keys[nonzero], np.array(
        [sums.real[nonzero], sums.imag[nonzero]]
    )


def _sample_feature_mask(
    layout: Slots, subset_size: int, seed: tuple[int, ...]
) -> np.ndarray:
    """Return a mask of the slots whose feature is sampled, for each node in a group.

    Sampling is seeded, so every task computes the same mask.
    """
    mask = np.ones((layout.group, layout.features + 1), bool)
    if subset_size < layout.features:
        draws = np.random.default_rng([1, *seed]).random(
            (layout.group, layout.features)
        )
        mask[:, :-1] = (
            draws <= np.partition(draws, subset_size - 1)[:, [subset_size - 1]]
        )
    return mask[:, layout.feature].ravel()


def _find_best_splits(partition: Iterable[tuple], layout: Slots) -> Iterator[tuple]:
    """Yield one group's node indices with their best split slots, gains, and left/right sums."""
    group = None
    histogram = np.zeros((2, layout.group * layout.count))
    for group, (offsets, values) in partition:
        histogram[:, offsets] += values
    if group is None:
        return
    histogram = histogram.reshape(2, layout.group, layout.count)
    active_nodes = np.flatnonzero(histogram[0, :, -1])
    right = histogram[:, active_nodes]
    for bins in layout.bins:
        right[..., bins] = right[..., bins][..., ::-1].cumsum(axis=-1)[..., ::-1]
    total = right[..., -1:]
    left = total - right
    mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    gains = left[0] * right[0] * (mean_diff / total[0]) ** 2
    # Use a tolerance so that rounding errors from the summation order cannot break ties.
    best_slots = (gains >= gains.max(axis=1, keepdims=True) * (1 - 1e-9)).argmax(axis=1)
    indices = np.arange(len(active_nodes))
    child_sums = left[:, indices, best_slots], right[:, indices, best_slots]
    yield group * layout.group + active_nodes, best_slots, gains[
        indices, best_slots
    ], *child_sums


def _split_nodes(
    nodes: np.ndarray,
    level_start: int,
    best_splits: Sequence[tuple],
    layout: Slots,
    can_split: bool,
) -> np.ndarray:
    """Record the current level's sums and, if ``can_split``, split nodes with a positive gain."""
    if not best_splits:
        return nodes
    node_ids, slot, gain, left, right = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*best_splits)
    )
    nodes = nodes.copy()
    node_ids = level_start + node_ids
    is_split = (gain > 0) & can_split
    nodes["weight"][node_ids], nodes["total"][node_ids] = left + right
    node_ids = node_ids[is_split]
    slot = slot[is_split]
    children = _find_leaf_nodes(nodes["tree"][node_ids].repeat(2), len(nodes))
    children["weight"], children["total"] = np.dstack([left, right])[
        :, is_split
    ].reshape(2, -1)
    nodes["left"][node_ids], nodes["gain"][node_ids] = (
        children["left"][::2],
        gain[is_split],
    )
    nodes["column"][node_ids], nodes["low"][node_ids] = layout.column[slot], slot
    nodes["high"][node_ids] = layout.last[slot]
    return np.concatenate([nodes, children])
