"""Find the best split for each active node of several trees in one scan and one shuffle.

Map tasks build histograms by node, split condition and class. Only the highest condition that a row
satisfies for each feature is counted. Lower conditions are derived from those sums, and the other
side of a split from the node's totals. Histograms are partitioned by node, and also by feature when
there are few nodes. Only the best splits are collected to the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellarwork.models.conditions import BINS
from cellarwork.models.examples import iter_block_arrays

NO_SPLIT = -1
# Key ranges up to this size are aggregated in a dense array; larger ones are aggregated by sorting.
DENSE_KEYS = 1 << 21
MERGED_KEYS = 1 << 21
# Target number of (node, feature, class) combinations per split selection task.
KEYS_PER_SHARD = 1 << 19
# Rows per aggregation batch, sized so that their conditions fit in the CPU cache.
COUNTED_ROWS = 512
# A gain below this fraction of a node's sum of squares is floating-point noise.
NEGLIGIBLE_GAIN = 1e-13
SPLIT_SCHEMA = (
    "node long, condition long, gain double, classes array<int>, "
    "whole array<double>, left array<double>, right array<double>"
)


class Block(NamedTuple):
    """A sparse batch of training rows with per-tree ``weights``.

    ``sizes`` holds each row's entry count, and ``places`` each entry's index into ``conditions``.
    """

    labels: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray
    conditions: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class Level:
    """A tree level whose ``nodes`` each consider ``offered`` random features out of ``width``.

    Each side of a split needs at least ``min_rows`` rows. If ``classes`` is 1, targets are numeric
    and the gain is the reduction in squared error. Otherwise, the same measure is applied to the
    one-hot class labels, which is equivalent to Gini gain.
    """

    nodes: int
    width: int
    offered: int
    classes: int
    min_rows: int
    shares: int
    seed: tuple[int, ...]

    def with_nodes(self, num_nodes: int, cores: int) -> "Level":
        """Return a level with ``num_nodes`` nodes and a capped shard count (``shares``).

        The cap is the larger of ``cores`` and the number of shards the histograms need. Every block
        sends a row to every shard, so one shard per block would be quadratic in the input size.
        """
        needed = -(-num_nodes * self.offered * self.classes // KEYS_PER_SHARD)
        return replace(
            self, nodes=num_nodes, shares=min(self.shares, max(needed, cores))
        )

    def best_splits(
        self,
        blocks: DataFrame,
        assign_nodes: Callable[[Block], tuple[np.ndarray, np.ndarray]],
    ) -> pa.Table:
        """Return the best split of each non-empty node, sorted by node.

        Each result includes the mean targets of the node and both children. ``assign_nodes``
        returns each row's node per tree (negative if inactive) and its target. Rows that satisfy
        ``condition`` go right. With ``NO_SPLIT``, all rows go left.
        """

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rng = np.random.default_rng(self.seed)
            ranks = rng.permutation(self.width).astype(np.int32)
            subset_starts = rng.integers(self.width, size=self.nodes, dtype=np.int32)
            for block in map(Block._make, iter_block_arrays(batches)):
                yield from self._histograms(
                    block, *assign_nodes(block), ranks, subset_starts
                )

        def select_splits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partials, pending_keys = [], 0
            for payload in (payload for batch in batches for payload in batch["cells"]):
                partials.append(
                    _unpack_sums(payload.as_buffer(), 2 if self.classes == 1 else 1)
                )
                pending_keys += len(partials[-1][0])
                if pending_keys > max(MERGED_KEYS, len(partials[0][0])):
                    partials = [_merge_partial_sums(partials)]
                    pending_keys = 0
            if partials:
                yield self._winners(*self._with_implied(*_merge_partial_sums(partials)))

        histograms = blocks.mapInArrow(build_histograms, "share int, cells binary")
        if self.shares > 1:
            histograms = histograms.repartitionById(self.shares, "share")
        splits = histograms.mapInArrow(select_splits, SPLIT_SCHEMA).toArrow()
        splits = splits.sort_by([("node", "ascending"), ("condition", "ascending")])
        return splits.take(
            _argmax_per_node(splits["node"].to_numpy(), splits["gain"].to_numpy())
        )

    @property
    def _always(self) -> int:
        """The always-true sentinel condition used to store a node's totals."""
        return self.width * BINS

    def _histograms(
        self,
        block: Block,
        nodes_by_tree: np.ndarray,
        targets: np.ndarray,
        ranks: np.ndarray,
        subset_starts: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        """Yield the block's partial histograms for each tree.

        A node samples the ``offered`` features whose random ``ranks`` run consecutively from its
        entry in ``subset_starts``, wrapping around at ``width``.
        """
        conditions = np.append(block.conditions, self._always)
        condition_ranks = np.append(ranks[block.conditions // BINS], 0).astype(np.int32)

        def is_sampled(nodes: np.ndarray, indices: np.ndarray) -> np.ndarray:
            offset = condition_ranks.take(indices) - subset_starts.take(
                nodes, mode="clip"
            )
            return (offset >= 0) & (offset < self.offered) | (
                offset < self.offered - self.width
            )

        for nodes, weights in zip(nodes_by_tree, block.weights):
            weights = np.where(nodes >= 0, weights, 0.0)
            if not weights.any():
                continue
            min_node = nodes[weights > 0].min()
            local_nodes = (nodes - min_node).clip(min=0)
            if (
                self.classes == 1
                and (local_nodes.max() + 1) * len(conditions) <= DENSE_KEYS
            ):
                keys, sums = _sum_by_node_and_position(
                    block, local_nodes, weights, targets
                )
            else:
                entry_mask = is_sampled(np.repeat(nodes, block.sizes), block.places)
                keys, sums = self._sums_of_entries(
                    block, local_nodes, weights, targets, entry_mask
                )
            pairs, classes = np.divmod(keys, self.classes)
            nodes, indices = np.divmod(
                pairs + min_node * len(conditions), len(conditions)
            )
            keep = np.flatnonzero(
                is_sampled(nodes, indices) | (indices == len(block.conditions))
            )
            yield self._dealt(
                nodes[keep], conditions[indices[keep]], classes[keep], sums[:, keep]
            )

    def _sums_of_entries(
        self,
        block: Block,
        nodes: np.ndarray,
        weights: np.ndarray,
        targets: np.ndarray,
        entry_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum selected entries by node, condition index and class. The last index holds totals."""
        selected = np.flatnonzero(entry_mask & np.repeat(weights > 0, block.sizes))
        entry_rows = np.repeat(np.arange(len(nodes), dtype=np.int32), block.sizes)
        rows = np.append(entry_rows[selected], np.flatnonzero(weights))
        classes = targets.astype(np.int64) if self.classes > 1 else 0
        keys = (nodes * (len(block.conditions) + 1) * self.classes + classes)[rows]
        keys[: len(selected)] += block.places[selected] * np.int64(self.classes)
        keys[len(selected) :] += len(block.conditions) * self.classes
        values = [weights] if self.classes > 1 else [weights, weights * targets]
        return _sum_by_key(keys, [column[rows] for column in values])

    def _dealt(
        self,
        nodes: np.ndarray,
        conditions: np.ndarray,
        classes: np.ndarray,
        sums: np.ndarray,
    ) -> pa.RecordBatch:
        """Serialize the sums into one row per shard, replicating node totals for every salt."""
        num_salts = max(self.shares // self.nodes, 1)
        totals = np.flatnonzero(conditions == self._always)
        cells = np.append(np.arange(len(nodes)), np.tile(totals, num_salts - 1))
        replica_salts = np.repeat(self.width + np.arange(1, num_salts), len(totals))
        shards = (
            nodes[cells] * num_salts
            + np.append(conditions // BINS, replica_salts) % num_salts
        )
        shards = (shards % self.shares).astype(np.min_scalar_type(self.shares))
        counts = np.bincount(shards)
        nonempty = np.flatnonzero(counts).astype(np.int32)
        parts = np.split(
            cells[np.argsort(shards, kind="stable")], np.cumsum(counts[nonempty])[:-1]
        )
        keys = (nodes * (self._always + 1) + conditions) * self.classes + classes
        packed = [_pack_sums(keys[part], sums[:, part]) for part in parts]
        return pa.record_batch({"share": nonempty, "cells": packed})

    def _with_implied(
        self, keys: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Accumulate each condition's sums into the lower conditions of the same feature."""
        repeats = keys // self.classes % (self._always + 1) % BINS + 1
        cells = np.repeat(np.arange(len(keys)), repeats)
        bin_offsets = np.repeat(np.cumsum(repeats), repeats) - 1 - np.arange(len(cells))
        return _sum_by_key(
            keys[cells] - bin_offsets * self.classes, list(sums[:, cells])
        )

    def _winners(self, keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        """Select each node's best split from the fully merged histograms of one shard."""
        pairs, classes = np.divmod(keys, self.classes)
        starts = _run_starts(pairs)
        nodes, conditions = np.divmod(pairs[starts], self._always + 1)
        split_idx = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(keys)))
        sentinels = np.flatnonzero(conditions == self._always)
        node_idx = np.searchsorted(nodes[sentinels], nodes)
        total_cells = np.flatnonzero(conditions[split_idx] == self._always)
        node_classes = node_idx[split_idx] * self.classes + classes
        total_idx = np.searchsorted(node_classes[total_cells], node_classes)

        right, totals = sums[-1], sums[-1][total_cells]
        right_rows = np.add.reduceat(sums[0], starts)
        right_squares = np.add.reduceat(right * right, starts)
        rows = right_rows[sentinels][node_idx]
        squares = right_squares[sentinels][node_idx]
        cross_term = np.add.reduceat(right * totals[total_idx], starts)
        left_rows = rows - right_rows
        left_squares = squares - 2 * cross_term + right_squares
        gains = (
            right_squares / right_rows
            + left_squares / left_rows.clip(min=1)
            - squares / rows
        )
        is_too_small = np.minimum(left_rows, right_rows) < self.min_rows
        gains[is_too_small | (gains <= NEGLIGIBLE_GAIN * squares / rows)] = 0

        best = _argmax_per_node(nodes, gains)
        is_split = gains[best] > 0
        best_cells = np.flatnonzero(
            np.where(is_split, best, -1)[node_idx][split_idx] == split_idx
        )
        best_right_sums = np.bincount(
            total_idx[best_cells], right[best_cells], len(totals)
        )
        total_node_idx = node_idx[split_idx[total_cells]]
        best_right_rows = (right_rows[best] * is_split)[total_node_idx]
        offsets = np.append(_run_starts(total_node_idx), len(totals)).astype(np.int32)
        by_class = {
            "classes": classes[total_cells].astype(np.int32),
            "whole": totals / rows[best][total_node_idx],
            "left": (totals - best_right_sums)
            / (rows[best][total_node_idx] - best_right_rows),
            "right": best_right_sums / best_right_rows.clip(min=1),
        }
        best_conditions = np.where(is_split, conditions[best], NO_SPLIT)
        lists = {
            name: pa.ListArray.from_arrays(offsets, flat)
            for name, flat in by_class.items()
        }
        by_node = {
            "node": nodes[best],
            "condition": best_conditions,
            "gain": gains[best],
        }
        return pa.record_batch(by_node | lists)


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _argmax_per_node(nodes: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Return the index of each node's first maximum gain, using float32 to mask rounding error."""
    starts = _run_starts(nodes)
    gains = gains.astype(np.float32)
    max_gains = np.repeat(
        np.maximum.reduceat(gains, starts), np.diff(starts, append=len(nodes))
    )
    best = np.flatnonzero(gains == max_gains)
    return best[_run_starts(nodes[best])]


def _sum_by_node_and_position(
    block: Block, nodes: np.ndarray, weights: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum weights and weighted targets by node and condition index. The last index holds totals.

    Both values are packed into one complex number, so each entry needs a single addition.
    """
    width = len(block.conditions) + 1
    is_active = weights > 0
    sizes = block.sizes[is_active]
    indices = block.places[np.repeat(is_active, block.sizes)]
    offsets = nodes[is_active] * width
    values = (weights + 1j * (weights * targets))[is_active]
    sums = np.zeros(offsets.max() + width, complex)
    starts = np.cumsum(sizes) - sizes
    np.add.at(sums, offsets + width - 1, values)
    for batch_start in range(0, len(sizes), COUNTED_ROWS):
        rows = slice(batch_start, batch_start + COUNTED_ROWS)
        keys = np.repeat(offsets[rows], sizes[rows])
        keys += indices[starts[batch_start] :][: len(keys)]
        np.add.at(sums, keys, np.repeat(values[rows], sizes[rows]))
    keys = np.flatnonzero(sums.real > 0)
    return keys, np.array([sums.real[keys], sums.imag[keys]])


def _sum_by_key(
    keys: np.ndarray, values: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct keys and a row of sums per array. ``values[0]`` must be positive."""
    if keys.max() >= DENSE_KEYS:
        order = np.argsort(keys)
        starts = _run_starts(keys[order])
        return keys[order[starts]], np.array(
            [np.add.reduceat(x[order], starts) for x in values]
        )
    sums = [np.bincount(keys, column) for column in values]
    distinct = np.flatnonzero(sums[0] > 0)
    return distinct, np.array([row[distinct] for row in sums])


def _merge_partial_sums(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, sums = zip(*parts)
    return _sum_by_key(np.concatenate(keys), list(np.hstack(sums)))


def _pack_sums(keys: np.ndarray, sums: np.ndarray) -> bytes:
    """Serialize delta-encoded keys and their sums as byte planes for better shuffle compression."""
    words = np.concatenate([np.diff(keys, prepend=0), sums.ravel().view(np.int64)])
    return words.view(np.uint8).reshape(-1, 8).T.copy().tobytes()


def _unpack_sums(buffer: pa.Buffer, sums_per_key: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(buffer, np.uint8).reshape(8, -1)
    words = planes.T.copy().view(np.int64).reshape(1 + sums_per_key, -1)
    return np.cumsum(words[0]), words[1:].view(float)
