"""Compare per-level tree histograms with a row-by-row traversal and check their peak memory."""

import tracemalloc
from collections import defaultdict

import numpy as np
import pytest

from gatecast.models import tree_levels
from gatecast.models.tree_levels import NODE_DTYPE, Block, Slots


def random_block(layout: Slots, num_rows: int, num_trees: int) -> Block:
    rng = np.random.default_rng(1)
    slot_indices = [
        rng.integers(low, high, num_rows)
        for low, high in zip(layout.starts, layout.starts[1:])
    ]
    weights = rng.poisson(1, (num_trees, num_rows)).astype(np.uint8)
    return Block(
        np.array(slot_indices, np.uint16),
        weights,
        rng.integers(-50, 50, num_rows).astype(float),
    )


def random_trees(layout: Slots, num_trees: int, depth: int) -> tuple[np.ndarray, int]:
    """Return random tree nodes and the index of the first node at ``depth``.

    Some branches end in a leaf before reaching ``depth``.
    """
    rng, level_start = np.random.default_rng(2), 0
    nodes = [[tree, tree, 0, 0, -1, 0, 0, 0] for tree in range(num_trees)]
    for level in range(depth):
        parents, level_start = nodes[level_start:], len(nodes)
        for node in (node for node in parents if level < 2 or rng.random() < 0.9):
            column = rng.integers(len(layout.starts) - 2)
            slot = rng.integers(*layout.starts[column : column + 2])
            node[1:5] = len(nodes), column, slot, layout.last[slot]
            nodes += [
                [node[0], len(nodes) + child_offset, 0, 0, -1, 0, 0, 0]
                for child_offset in (0, 1)
            ]
    return np.array([tuple(node) for node in nodes], NODE_DTYPE), level_start


def reference_node_sums(nodes: np.ndarray, level_start: int, block: Block) -> dict:
    sums, nodes = defaultdict(complex), nodes.tolist()
    for tree, weights in enumerate(block.weights.tolist()):
        for row, weight, label in zip(
            block.slots.T.tolist(), weights, block.labels, strict=True
        ):
            node_id = tree
            while nodes[node_id][1] != node_id:
                _, left, column, low, high, *_ = nodes[node_id]
                node_id = left + (low <= row[column] <= high)
            for slot in row if weight and node_id >= level_start else ():
                sums[node_id - level_start, slot] += complex(weight, weight * label)
    return sums


@pytest.mark.parametrize(
    "codes", [[], [3, 5], [20_000, 2]], ids=["none", "few", "many"]
)
@pytest.mark.parametrize("depth", [0, 3, 9])
def test_level_histograms_match_row_by_row_traversal(codes, depth):
    layout = Slots(codes, [range(31), range(7)])
    block, (nodes, level_start) = random_block(layout, 17_000, 2), random_trees(
        layout, 2, depth
    )
    histograms = tree_levels._make_histogram_builder(
        nodes, level_start, depth, layout, layout.features, 0
    )(block)
    actual = {
        divmod(group * layout.group * layout.count + index, layout.count): complex(
            *pair
        )
        for group, (indices, values) in histograms
        for index, pair in zip(indices.tolist(), values.T.tolist(), strict=True)
    }
    assert actual == reference_node_sums(nodes, level_start, block)


def test_building_level_histograms_does_not_copy_entire_block():
    layout = Slots([300, 300], [range(31), range(31)])
    block, (nodes, level_start) = random_block(layout, 500_000, 2), random_trees(
        layout, 2, 4
    )
    tracemalloc.start()
    try:
        assert list(
            tree_levels._make_histogram_builder(
                nodes, level_start, 4, layout, layout.features, 0
            )(block)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < sum(array.nbytes for array in block)
