"""Test histogram aggregation for tree split selection on synthetic data."""

import tracemalloc

import numpy as np

from cellarwork.features.sparse import SparseRows
from cellarwork.models import splitting, trees
from cellarwork.models.conditions import BINS, Conditions

ROWS, ENTRIES, WIDTH, NODES = 20_000, 30, 90, 4


def make_block_aggregator(weights, features_per_node):
    """Return a function that builds one block's histograms for a tree with active nodes and a leaf."""
    rng = np.random.default_rng(5)
    indices = (
        np.argsort(rng.random((ROWS, WIDTH)))[:, :ENTRIES].astype(np.uint8).ravel()
    )
    targets = rng.normal(size=ROWS)
    row_sizes = np.full(ROWS, ENTRIES)
    block = splitting.Block(
        targets, weights[None], row_sizes, np.arange(WIDTH) * BINS, indices
    )
    level = splitting.Level(NODES, WIDTH, features_per_node, 1, 3, 2, (0,))
    node_ids = rng.integers(-1, NODES, (1, ROWS))
    ranks = rng.permutation(WIDTH)
    windows = rng.integers(WIDTH, size=NODES)
    return lambda: list(level._histograms(block, node_ids, targets, ranks, windows))


def peak_bytes_per_entry(count):
    count()
    tracemalloc.start()
    try:
        count()
        return tracemalloc.get_traced_memory()[1] / ROWS / ENTRIES
    finally:
        tracemalloc.stop()


def test_boosted_tree_histograms_use_under_eight_bytes_per_entry():
    assert (
        peak_bytes_per_entry(make_block_aggregator(np.ones(ROWS, np.uint8), WIDTH)) < 8
    )


def test_split_task_count_scales_with_nodes_not_rows():
    def count_tasks(num_blocks, num_nodes):
        root_level = splitting.Level(1, 30_000, 30_000, 1, 3, num_blocks, (0,))
        return root_level.with_nodes(num_nodes, cores=12).shares

    assert [count_tasks(num_blocks, num_nodes=16) for num_blocks in (1, 50, 5000)] == [
        1,
        12,
        12,
    ]
    assert [
        count_tasks(num_blocks, num_nodes=4096) for num_blocks in (1, 50, 5000)
    ] == [1, 50, 235]


def test_feature_uses_one_entry_regardless_of_thresholds_exceeded():
    conditions = Conditions([[-1.0, 0.5, 1.0, 2.0]], np.array([0, 0.5, 0]))
    rows = SparseRows(
        np.array([3, 0, 1]), np.array([0, 1, 2, 0]), np.array([3, 1.5, 0, -2])
    )
    row_sizes, condition_ids = conditions.met_by(rows)
    assert (row_sizes.tolist(), condition_ids.tolist()) == ([2, 1, 0], [3, BINS + 2, 0])


def test_small_tree_fast_path_finds_same_leaves_as_traversal(monkeypatch):
    rng = np.random.default_rng(9)
    num_splits = 30
    num_features = 5
    split_conditions = np.append(
        rng.integers(num_features * BINS, size=num_splits), [splitting.NO_SPLIT] * 33
    )
    left_children = np.append(
        2 + 2 * np.arange(num_splits), np.arange(num_splits, len(split_conditions))
    )
    nodes = trees.Nodes(
        np.array([0, 1, len(split_conditions) - 1]), split_conditions, left_children
    )
    bin_indices = rng.integers(BINS, size=(2 * ROWS, num_features))
    condition_ids = (np.arange(num_features) * BINS + bin_indices - 1)[bin_indices > 0]
    rows = (bin_indices > 0).sum(axis=1), np.arange(num_features * BINS), condition_ids
    with monkeypatch.context() as patch:
        patch.setattr(trees, "SMALL_TREE_NODES", 0)
        expected = nodes.leaves(*rows)
    monkeypatch.delattr(trees.Nodes, "_walked")
    assert (
        np.array_equal(nodes.leaves(*rows), expected) and len(np.unique(expected)) > 10
    )
