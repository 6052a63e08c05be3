"""Random forests and gradient-boosted trees on sparse inputs.

MLlib's trees densify every row, so their cost scales with row count times vocabulary size. These
trees use the same rules and settings and are grown level by level over all rows, but their cost
scales with the number of stored entries.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cellarwork.errors import SettingError
from cellarwork.features.sparse import SparseRows
from cellarwork.functions.vectors import vector_values
from cellarwork.models.conditions import BINS, Conditions
from cellarwork.models.examples import (
    Arrays,
    Examples,
    compute_vector_column,
    compute_top_class,
    factorize,
)
from cellarwork.models.splitting import NO_SPLIT, Block, Level
from cellarwork.sources.state import State

BLOCK_ROWS = 1 << 17
LOOKUP_BYTES = 8 << 20
LOOKUP_ROWS = 2048
# Up to this many nodes per tree, it is faster to evaluate every split on all rows.
SMALL_TREE_NODES = 256
FILTER_BATCH_ROWS = 1 << 15
TREE_SETTINGS = {"maxDepth", "minInstancesPerNode", "featureSubsetStrategy", "seed"}
# Probability that a row appears at most 0, 1, 2, ... times in a bootstrap sample.
POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(16)])


class BinLookup(NamedTuple):
    """Bin indices for a batch of ``rows``, as a flat ``table`` with one segment per split feature.

    For each node, ``starts`` holds its feature's offset and ``bars`` holds the bin threshold above
    which rows go right. No row can exceed a leaf's threshold.
    """

    table: np.ndarray
    rows: int
    starts: np.ndarray
    bars: np.ndarray


@dataclass(frozen=True, eq=False)
class Nodes:
    """Node arrays for an ensemble. A right child is at ``left + 1``; a leaf points to itself."""

    roots: np.ndarray
    conditions: np.ndarray
    lefts: np.ndarray

    def with_leaves(self, count: int) -> "Nodes":
        lefts = np.append(self.lefts, len(self.lefts) + np.arange(count))
        return Nodes(
            self.roots, np.append(self.conditions, np.full(count, NO_SPLIT)), lefts
        )

    def leaves(
        self, sizes: np.ndarray, conditions: np.ndarray, places: np.ndarray
    ) -> np.ndarray:
        """Return each row's leaf in each tree. Inputs use the sparse layout of a ``Block``."""
        used_slots, segments = factorize(self.conditions // BINS - NO_SPLIT)
        slots = conditions // BINS - NO_SPLIT
        bins = (conditions % BINS + 1).astype(np.uint8)
        is_small = len(self.lefts) <= SMALL_TREE_NODES * len(self.roots)
        traverse, max_rows = (
            (self._sifted, FILTER_BATCH_ROWS)
            if is_small
            else (self._walked, LOOKUP_ROWS)
        )
        stride = min(1 + LOOKUP_BYTES // len(used_slots), max_rows)
        is_used = np.isin(slots, used_slots)
        offsets = np.searchsorted(used_slots, slots) * stride
        starts = segments * np.int64(stride)
        thresholds = (self.conditions % BINS).astype(np.uint8)
        table = np.zeros(len(used_slots) * stride, np.uint8)
        indptr = np.append(0, np.cumsum(sizes))
        leaves = np.empty((len(self.roots), len(sizes)), np.int64)
        for start in range(0, len(sizes), stride):
            end = min(start + stride, len(sizes))
            indices = places[indptr[start] : indptr[end]]
            entries = np.flatnonzero(is_used.take(indices))
            entry_rows = np.repeat(
                np.arange(end - start, dtype=np.int32), sizes[start:end]
            )
            cells = offsets.take(indices[entries]) + entry_rows[entries]
            table[cells] = bins.take(indices[entries])
            leaves[:, start:end] = traverse(
                BinLookup(table, end - start, starts, thresholds)
            )
            table[cells] = 0
        return leaves

    def _sifted(self, lookup: BinLookup) -> np.ndarray:
        """Find leaves bottom-up, selecting one child's result per row at each node."""
        leaves = np.empty((len(self.roots), lookup.rows), np.int64)
        lefts = self.lefts.tolist()
        starts = lookup.starts.tolist()
        for tree, root in enumerate(self.roots.tolist()):
            tree_nodes = [root]
            for node in tree_nodes:
                if lefts[node] != node:
                    tree_nodes += [lefts[node], lefts[node] + 1]
            local_ids = np.arange(
                len(tree_nodes), dtype=np.min_scalar_type(len(tree_nodes))
            )
            leaves_by_node = dict(zip(tree_nodes, local_ids))
            for node in (node for node in reversed(tree_nodes) if lefts[node] != node):
                left = leaves_by_node.pop(lefts[node])
                right = leaves_by_node.pop(lefts[node] + 1)
                goes_right = (
                    lookup.table[starts[node] :][: lookup.rows] > lookup.bars[node]
                )
                leaves_by_node[node] = left ^ (left ^ right) * goes_right.view(np.uint8)
            leaves[tree] = np.take(tree_nodes, leaves_by_node[root])
        return leaves

    def _walked(self, lookup: BinLookup) -> np.ndarray:
        """Find leaves top-down, advancing all rows one level at a time."""
        nodes = self.roots[:, None]
        previous = None
        rows = np.arange(lookup.rows)
        while not np.array_equal(nodes, previous):
            bins = lookup.table.take(lookup.starts.take(nodes) + rows)
            previous = nodes
            nodes = self.lefts.take(nodes) + (bins > lookup.bars.take(nodes))
        return nodes


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A tree ensemble that predicts by summing leaf ``values``.

    ``output`` specifies whether the sum is a regression value, class probabilities or a margin.
    ``values`` has one row per node and one slot per class. ``gains`` holds each split's impurity
    reduction.
    """

    output: str
    classes: int
    conditions: Conditions
    nodes: Nodes
    gains: np.ndarray
    values: SparseRows

    @classmethod
    def empty(cls, output: str, classes: int, conditions: Conditions) -> "TreeModel":
        empty = np.zeros(0, np.int32)
        nodes = Nodes(empty, empty, empty)
        values = SparseRows(empty, empty, np.zeros(0))
        return cls(output, classes, conditions, nodes, np.zeros(0), values)

    def summed(self, leaves: np.ndarray) -> np.ndarray:
        """Sum the per-class values of each row's ``leaves``."""
        values = self.values
        rows = np.arange(leaves.shape[1])
        if self.classes == 1:
            by_node = values.row_sums(values.values)
            return sum(map(by_node.take, leaves), np.zeros(len(rows)))[:, None]
        total = np.zeros((len(rows), self.classes))
        ends = np.cumsum(values.sizes)
        for leaf_ids in leaves:
            sizes = values.sizes[leaf_ids]
            entries = np.repeat(ends[leaf_ids] - np.cumsum(sizes), sizes) + np.arange(
                sizes.sum()
            )
            total[np.repeat(rows, sizes), values.slots[entries]] += values.values[
                entries
            ]
        return total

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``_prediction``, or a classifier's ``rawPrediction`` and ``probability``."""
        raw = compute_vector_column(self._scores)
        if self.output == "number":
            return rows.withColumn("_prediction", vector_values(raw)[0])
        probability = compute_vector_column(
            lambda features: self._chances(self._scores(features))
        )
        return rows.withColumns({"rawPrediction": raw, "probability": probability})

    def winner(self, tolerance: float) -> Column:
        return compute_top_class(self._scores, self._chances, tolerance)

    def _scores(self, features: SparseRows) -> np.ndarray:
        sizes, conditions = self.conditions.met_by(features)
        total = self.summed(self.nodes.leaves(sizes, *factorize(conditions)))
        return np.hstack([-total, total]) if self.output == "margin" else total

    def _chances(self, scores: np.ndarray) -> np.ndarray:
        return (1 + np.tanh(scores)) / 2 if self.output == "margin" else scores

    def gains_by_slot(self) -> np.ndarray:
        is_split = self.nodes.conditions != NO_SPLIT
        slots = self.nodes.conditions[is_split] // BINS
        return np.bincount(slots, self.gains[is_split], len(self.conditions.units))

    def state(self) -> State:
        offsets = np.append(0, np.cumsum(self.values.sizes)).astype(np.int32)
        nodes = {
            "node": np.arange(len(self.gains)),
            "condition": self.nodes.conditions,
            "left": self.nodes.lefts,
            "gain": self.gains,
            "classes": pa.ListArray.from_arrays(offsets, self.values.slots),
            "values": pa.ListArray.from_arrays(offsets, self.values.values),
        }
        meta = {
            "output": self.output,
            "classes": self.classes,
            "roots": self.nodes.roots.tolist(),
        }
        return (
            State({"trees": meta}, {"nodes": pa.table(nodes)}) | self.conditions.state()
        )

    @classmethod
    def from_state(cls, state: State) -> "TreeModel":
        meta = state.parameters["trees"]
        table = state.tables["nodes"].toArrow().sort_by("node")
        _, conditions, lefts, gains, *values = (
            column.combine_chunks() for column in table.columns
        )
        return cls(
            meta["output"],
            meta["classes"],
            Conditions.from_state(state),
            Nodes(np.array(meta["roots"]), conditions.to_numpy(), lefts.to_numpy()),
            gains.to_numpy(),
            SparseRows.from_arrow(*values),
        )


def fit_forest(examples: Examples, settings: dict[str, Any]) -> TreeModel:
    """Average ``numTrees`` trees, each fit on its own sample unless ``bootstrap`` is disabled."""
    _validate_settings(settings, "numTrees", "bootstrap")
    count = settings["numTrees"]
    classes = examples.classes
    settings = {"featureSubsetStrategy": "sqrt" if classes else "onethird"} | settings
    start = TreeModel.empty(
        "chances" if classes else "number", classes or 1, examples.conditions()
    )
    with _tree_grower(
        examples, start, settings, count, settings.get("bootstrap", True)
    ) as grow:
        model = grow(start, lambda labels, _: labels, 1.0)
    # Drop trees whose bootstrap sample was empty, which can happen on very small datasets.
    roots = model.nodes.roots[model.values.sizes[model.nodes.roots] > 0]
    if not len(roots):
        return fit_forest(examples, settings | {"bootstrap": False})
    values = replace(model.values, values=model.values.values / len(roots))
    model = replace(model, nodes=replace(model.nodes, roots=roots), values=values)
    return _prune(model) if classes else model


def _prune(model: TreeModel) -> TreeModel:
    """Prune splits whose two leaves have the same majority class, working bottom-up."""
    values = model.values
    conditions = model.nodes.conditions
    lefts = model.nodes.lefts
    node_ids = np.arange(len(values))
    entry_nodes = values.owners()
    ranked_classes = values.slots[np.lexsort((-values.values, entry_nodes))]
    majority = ranked_classes.take(np.cumsum(values.sizes) - values.sizes, mode="clip")
    while True:
        is_leaf = conditions == NO_SPLIT
        rights = lefts + ~is_leaf
        prune = (
            ~is_leaf
            & is_leaf[lefts]
            & is_leaf[rights]
            & (majority[lefts] == majority[rights])
        )
        if not prune.any():
            break
        conditions = np.where(prune, NO_SPLIT, conditions)
        lefts = np.where(prune, node_ids, lefts)
    leaf_mask = is_leaf[entry_nodes]
    values = SparseRows(
        values.sizes * is_leaf, values.slots[leaf_mask], values.values[leaf_mask]
    )
    return replace(
        model, nodes=Nodes(model.nodes.roots, conditions, lefts), values=values
    )


def fit_boosted(examples: Examples, settings: dict[str, Any]) -> TreeModel:
    """Fit ``maxIter`` gradient-boosted trees with squared or logistic loss.

    The first tree is fit on the labels, and later trees on the pseudo-residuals.
    """
    _validate_settings(settings, "maxIter", "stepSize")
    if examples.classes > 2:
        raise SettingError("Boosted trees tell only two classes apart.")
    is_classifier = examples.classes == 2

    def encode_labels(labels: np.ndarray, _: np.ndarray) -> np.ndarray:
        return 2 * labels - 1 if is_classifier else labels

    def compute_residuals(labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return 2 * (
            encode_labels(labels, scores)
            - (np.tanh(scores) if is_classifier else scores)
        )

    model = TreeModel.empty(
        "margin" if is_classifier else "number", 1, examples.conditions()
    )
    with _tree_grower(
        examples, model, {"featureSubsetStrategy": "all"} | settings, 1, False
    ) as grow:
        model = grow(model, encode_labels, 1.0)
        for _ in range(settings["maxIter"] - 1):
            model = grow(model, compute_residuals, settings["stepSize"])
    return model


def _validate_settings(settings: dict[str, Any], *extra_keys: str) -> None:
    if unknown := settings.keys() - TREE_SETTINGS - set(extra_keys):
        raise SettingError(f"These trees have no setting {', '.join(sorted(unknown))}.")


@contextmanager
def _tree_grower(
    examples: Examples,
    start: TreeModel,
    settings: dict[str, Any],
    count: int,
    bootstrap: bool,
) -> Iterator[Callable[..., TreeModel]]:
    """Yield a function that grows ``count`` trees per call. Blocks stay cached until exit."""
    seed, width = settings["seed"], examples.width

    def build_block(
        labels: np.ndarray, keys: np.ndarray, features: SparseRows
    ) -> Arrays:
        weights = (
            _bootstrap_counts(keys, count, seed)
            if bootstrap
            else np.ones((count, len(keys)))
        )
        sizes, conditions = start.conditions.met_by(features)
        return labels, weights.astype(np.uint8), sizes, *factorize(conditions)

    strategy = settings["featureSubsetStrategy"]
    named = {
        "all": width,
        "onethird": width / 3,
        "sqrt": width**0.5,
        "log2": math.log2(width + 1),
    }
    subset_size = named.get(strategy) or float(strategy) * (
        1 if strategy.isdigit() else width
    )
    subset_size = math.ceil(subset_size)
    min_rows = settings["minInstancesPerNode"]
    with examples.blocks(build_block, BLOCK_ROWS) as blocks:
        level = Level(
            count, width, subset_size, start.classes, min_rows, blocks.count(), (seed,)
        )
        yield partial(_grow, blocks, level, settings["maxDepth"])


def _bootstrap_counts(keys: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Draw Poisson row counts for ``count`` samples by hashing the row keys with SplitMix64."""
    salts = np.random.default_rng(seed).integers(
        1 << 64, size=(count, 1), dtype=np.uint64
    )
    bits = keys.view(np.uint64) + salts
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ bits >> shift) * np.uint64(factor)
    return np.searchsorted(POISSON_CDF, bits / 2.0**64)


def _grow(
    blocks: DataFrame,
    top: Level,
    depth: int,
    model: TreeModel,
    target: Callable[[np.ndarray, np.ndarray], np.ndarray],
    weight: float,
) -> TreeModel:
    """Add trees scaled by ``weight``, fit on ``target`` of the labels and current model scores."""
    if depth < 1:
        raise SettingError("Trees need a maxDepth of at least 1.")
    offset, num_prior_trees = len(model.gains), len(model.nodes.roots)
    roots = np.append(model.nodes.roots, offset + np.arange(top.nodes))
    nodes = replace(model.nodes, roots=roots).with_leaves(top.nodes)
    gains = np.append(model.gains, np.zeros(top.nodes))
    means = []

    def assign_nodes(block: Block) -> tuple[np.ndarray, np.ndarray]:
        leaves = nodes.leaves(block.sizes, block.conditions, block.places)
        scores = model.summed(leaves[:num_prior_trees])[:, 0]
        return leaves[num_prior_trees:] - offset, target(block.labels, scores)

    def record_means(node_ids: np.ndarray, best: pa.Table, side: str) -> None:
        means.append(
            pa.table({"node": node_ids, "classes": best["classes"], "mean": best[side]})
        )

    cores = blocks.sparkSession.sparkContext.defaultParallelism
    for _ in range(depth):
        level = replace(
            top.with_nodes(len(gains) - offset, cores), seed=(*top.seed, offset + 1)
        )
        best = level.best_splits(blocks, assign_nodes)
        node_ids = offset + best["node"].to_numpy()
        is_split = best["condition"].to_numpy() != NO_SPLIT
        record_means(node_ids, best, "whole")
        parents, splits, offset = node_ids[is_split], best.filter(is_split), len(gains)
        nodes, gains = nodes.with_leaves(2 * len(splits)), np.pad(
            gains, (0, 2 * len(splits))
        )
        nodes.conditions[parents] = splits["condition"].to_numpy()
        nodes.lefts[parents] = offset + 2 * np.arange(len(splits))
        gains[parents] = splits["gain"].to_numpy()
        if not len(splits):
            break
    record_means(nodes.lefts[parents], splits, "left")
    record_means(nodes.lefts[parents] + 1, splits, "right")
    node_ids, *lists = (
        x.combine_chunks() for x in pa.concat_tables(means).sort_by("node").columns
    )
    old = model.values
    new = SparseRows.from_arrow(*lists)
    sizes = np.pad(old.sizes, (0, len(gains) - len(old)))
    sizes[node_ids.to_numpy()] = new.sizes
    slots = np.append(old.slots, new.slots)
    values = np.append(old.values, weight * new.values)
    return replace(
        model, nodes=nodes, gains=gains, values=SparseRows(sizes, slots, values)
    )
