"""A bidirectional LSTM that labels each block of a page as main text or boilerplate, in NumPy.

Each block's input concatenates the sum of its tag-path embeddings, the mean of its hashed-word
embeddings and its numeric features. The two directions cover the preceding and following blocks,
so every label depends on the whole page. Pages are processed as packed sequences and leave the
batch when they end, so no padding or truncation is needed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from cellarwork.llm.batches import lengths_to_offsets, sum_segments
from cellarwork.llm.block_features import (
    NUM_NUMERIC_FEATURES,
    PATH_BUCKETS,
    WORD_BUCKETS,
    HashedBags,
    BlockFeatures,
    join_features,
)

PATH_WIDTH, WORD_WIDTH, HIDDEN = 12, 4, 24
INPUT_WIDTH = PATH_WIDTH + WORD_WIDTH + NUM_NUMERIC_FEATURES
BOTH_DIRECTIONS = np.arange(2)[:, None]
BATCH_PAGES = 24
LEARNING_RATE = 0.02
MOMENTUM = 0.9
SQUARE_MOMENTUM = 0.99


@dataclass(frozen=True)
class BlockLabeller:
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "BlockLabeller":
        """Initialize a model with zero embeddings, so tokens unseen in training stay neutral."""
        gate_bias = np.zeros((2, 1, 4 * HIDDEN))
        gate_bias[..., HIDDEN : 2 * HIDDEN] = 1
        weights = {
            "paths": np.zeros((PATH_BUCKETS, PATH_WIDTH)),
            "words": np.zeros((WORD_BUCKETS, WORD_WIDTH)),
            "input": rng.normal(0, INPUT_WIDTH**-0.5, (2, INPUT_WIDTH, 4 * HIDDEN)),
            "recurrent": rng.normal(0, HIDDEN**-0.5, (2, HIDDEN, 4 * HIDDEN)),
            "gate_bias": gate_bias,
            "output": rng.normal(0, HIDDEN**-0.5, (2, HIDDEN)),
            "output_bias": np.zeros(1),
        }
        return cls({name: value.astype(np.float32) for name, value in weights.items()})

    @classmethod
    def train(
        cls, pages: Sequence[tuple[BlockFeatures, np.ndarray]], epochs: int, seed: int
    ) -> "BlockLabeller":
        """Train on labelled pages using Adam with linear learning rate decay."""
        rng = np.random.default_rng(seed)
        model = cls.untrained(rng)
        by_size = sorted(pages, key=lambda page: len(page[1]))
        groups = (
            zip(*by_size[i : i + BATCH_PAGES])
            for i in range(0, len(pages), BATCH_PAGES)
        )
        batches = [
            (join_features(features), np.concatenate(labels))
            for features, labels in groups
        ]
        batch_order = np.concatenate(
            [rng.permutation(len(batches)) for _ in range(epochs)]
        )
        exp_avg = {name: np.zeros_like(value) for name, value in model.weights.items()}
        exp_avg_sq = {
            name: np.zeros_like(value) for name, value in model.weights.items()
        }
        for step, batch_idx in enumerate(batch_order, start=1):
            lr = LEARNING_RATE * (1 - step / (len(batch_order) + 1))
            lr *= (1 - SQUARE_MOMENTUM**step) ** 0.5 / (1 - MOMENTUM**step)
            for name, gradient in model.gradients(*batches[batch_idx]).items():
                exp_avg[name] += (1 - MOMENTUM) * (gradient - exp_avg[name])
                exp_avg_sq[name] += (1 - SQUARE_MOMENTUM) * (
                    gradient**2 - exp_avg_sq[name]
                )
                model.weights[name] -= (
                    lr * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-4)
                )
        return model

    def logits(self, pages: BlockFeatures) -> np.ndarray:
        """Return the log odds that each block is main text."""
        return self._read_out(self._recur(self._embed(pages), pages.page_sizes))

    def gradients(
        self, pages: BlockFeatures, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
        weights = self.weights
        inputs = self._embed(pages)
        tape = []
        states = self._recur(inputs, pages.page_sizes, tape)
        d_logits = (_sigmoid(self._read_out(states)) - labels) / len(labels)
        d_states = weights["output"][:, None, :] * d_logits[:, None]
        d_gates = np.zeros((2, len(inputs), 4 * HIDDEN), inputs.dtype)
        prev_states = np.zeros_like(states)
        d_state, d_cell = np.zeros((2, 2, len(pages.page_sizes), HIDDEN), inputs.dtype)
        for blocks, gates, state, cell, cell_tanh in reversed(tape):
            num_active = blocks.shape[1]
            idx = (BOTH_DIRECTIONS, blocks)
            in_gate, forget_gate, out_gate, candidate = _split_gates(gates)
            d_hidden = d_state[:, :num_active] + d_states[idx]
            d_new_cell = d_cell[:, :num_active] + d_hidden * out_gate * (
                1 - cell_tanh**2
            )
            gate_grads = (
                d_new_cell * (2 * candidate - 1),
                d_new_cell * cell,
                d_hidden * cell_tanh,
                2 * d_new_cell * in_gate,
            )
            d_gates[idx] = d_step = (
                np.concatenate(gate_grads, axis=2) * gates * (1 - gates)
            )
            d_state[:, :num_active] = d_step @ weights["recurrent"].swapaxes(1, 2)
            d_cell[:, :num_active] = d_new_cell * forget_gate
            prev_states[idx] = state
        d_inputs = (d_gates @ weights["input"].swapaxes(1, 2)).sum(axis=0)
        d_paths, d_words, _ = np.split(
            d_inputs, [PATH_WIDTH, PATH_WIDTH + WORD_WIDTH], axis=1
        )
        return {
            "paths": _scatter_add_gradients(d_paths, pages.paths, PATH_BUCKETS),
            "words": _scatter_add_gradients(
                d_words / _word_counts(pages), pages.words, WORD_BUCKETS
            ),
            "input": inputs.T @ d_gates,
            "recurrent": prev_states.swapaxes(1, 2) @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "output": d_logits @ states,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _embed(self, pages: BlockFeatures) -> np.ndarray:
        paths, words = (
            sum_segments(
                self.weights[name].take(bags.buckets, axis=0),
                lengths_to_offsets(bags.sizes),
            )
            for name, bags in (("paths", pages.paths), ("words", pages.words))
        )
        return np.hstack([paths, words / _word_counts(pages), pages.measures])

    def _recur(
        self, inputs: np.ndarray, sizes: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return the forward and backward hidden states for each block.

        If ``tape`` is given, append the activations needed for backpropagation to it.
        """
        input_proj = inputs @ self.weights["input"] + self.weights["gate_bias"]
        states = np.zeros((2, len(inputs), HIDDEN), inputs.dtype)
        state = cell = np.zeros((2, len(sizes), HIDDEN), inputs.dtype)
        for blocks in _iter_time_steps(sizes):
            state = state[:, : blocks.shape[1]]
            cell = cell[:, : blocks.shape[1]]
            gates = _sigmoid(
                input_proj[BOTH_DIRECTIONS, blocks] + state @ self.weights["recurrent"]
            )
            in_gate, forget_gate, out_gate, candidate = _split_gates(gates)
            new_cell = forget_gate * cell + in_gate * (2 * candidate - 1)
            cell_tanh = np.tanh(new_cell)
            if tape is not None:
                tape.append((blocks, gates, state, cell, cell_tanh))
            state, cell = out_gate * cell_tanh, new_cell
            states[BOTH_DIRECTIONS, blocks] = state
        return states

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        return (
            np.einsum("dbh,dh->b", states, self.weights["output"])
            + self.weights["output_bias"]
        )


def _iter_time_steps(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each step's forward and backward block indices for active pages, longest page first."""
    order = np.argsort(-sizes, kind="stable")
    offsets = lengths_to_offsets(sizes)
    endpoints = np.array([offsets[:-1][order], offsets[1:][order] - 1])
    steps = np.arange(sizes.max(initial=0))
    for step, num_active in zip(steps, np.searchsorted(-sizes[order], -steps)):
        yield endpoints[:, :num_active] + [[step], [-step]]


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [
        gates[..., start : start + HIDDEN] for start in range(0, 4 * HIDDEN, HIDDEN)
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _word_counts(pages: BlockFeatures) -> np.ndarray:
    return pages.words.sizes[:, None].astype(np.float32)


def _scatter_add_gradients(
    d_blocks: np.ndarray, bags: HashedBags, num_buckets: int
) -> np.ndarray:
    """Accumulate each block's gradient into the embedding rows of its hash buckets."""
    columns = [
        np.bincount(bags.buckets, np.repeat(x, bags.sizes), num_buckets)
        for x in d_blocks.T
    ]
    return np.column_stack(columns).astype(d_blocks.dtype)
