"""Byte-level prediction by partial matching (PPM), trained on a full corpus.

Each byte is encoded in the longest context in which it was observed. Every longer context emits an
escape, whose count is the number of distinct bytes observed in that context (method C). Those
bytes are then excluded from the shorter contexts.

The context trie is stored as a table with one row per context and one per (context, byte) pair.
With complete counts, every byte observed in a longer context also appears in its shorter ones, so
exclusions can be precomputed. Each row therefore stores a log probability delta, and the code
length of a text is a simple sum over the rows it matches.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarwork.errors import SettingError
from cellarwork.execution import stage
from cellarwork.llm.batches import get_bytes_and_offsets
from cellarwork.llm.weight_tables import WeightTable, count_items

ALPHABET_SIZE = 256
# This byte never occurs in UTF-8. It pads the initial context and marks the end of a text.
BOUNDARY_BYTE = 0xFF
# Base log10 probability of a byte, before any context weights are applied.
UNIFORM_WEIGHT = -math.log10(ALPHABET_SIZE)
# A key packs up to seven bytes (most recent in the low byte) below a tag for order and node type.
MAX_ORDER = 6
TAG_SHIFT = 56
MAX_BROADCAST_NODES = 1 << 20


def train_ppm(
    docs: DataFrame,
    order: int,
    text_column: str = "text",
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> WeightTable:
    """Train a trie of all contexts of up to ``order`` bytes, lowercasing ASCII letters first."""
    if not 0 <= order <= MAX_ORDER:
        raise SettingError(f"The order must be 0 to {MAX_ORDER}.")
    windows = count_items(
        docs, text_column, partial(_encode_byte_windows, order=order), "long"
    )
    nodes = stage(_compute_node_weights(windows, order), "context-trie")
    return build_context_trie(nodes, order, max_broadcast_nodes)


def build_context_trie(
    nodes: DataFrame, order: int, max_broadcast_nodes: int
) -> WeightTable:
    """Build a model from stored ``nodes`` that were trained with the given ``order``."""
    split_fn = partial(_encode_byte_windows, order=order)
    keys_fn = partial(_get_node_keys, order=order)
    return WeightTable(nodes, split_fn, keys_fn, max_broadcast_nodes)


def _encode_byte_windows(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Pack each byte or end-of-text marker and its ``order`` preceding bytes into one integer."""
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    symbols = np.insert(data, offsets[1:], BOUNDARY_BYTE)
    offsets = offsets + np.arange(len(offsets))
    int64_windows = np.ndarray(
        len(symbols), ">i8", np.pad(symbols, (7, 0)), strides=(1,)
    )
    windows = int64_windows & _low_bytes_mask(order + 1)
    for position in range(order):
        indices_to_pad = offsets[:-1][np.diff(offsets) > position] + position
        windows[indices_to_pad] |= _low_bytes_mask(order + 1) ^ _low_bytes_mask(
            position + 1
        )
    return pa.array(windows), offsets


def _get_node_keys(windows: np.ndarray, order: int) -> np.ndarray:
    """Return each window's byte node key and context node key for every context length."""
    keys = []
    for length in range(order + 1):
        ngram = windows & _low_bytes_mask(length + 1)
        keys += [
            ngram | (2 * length) << TAG_SHIFT,
            (ngram >> 8) | (2 * length + 1) << TAG_SHIFT,
        ]
    return np.column_stack(keys)


def _low_bytes_mask(count: int) -> int:
    return (1 << 8 * count) - 1


def _compute_node_weights(windows: DataFrame, order: int) -> DataFrame:
    """Compute the log probability delta of each trie node.

    Every grouping and join key has at most one row per byte value, so there are no hot keys.
    """
    context_window = Window.partitionBy("length", "context")
    ngrams = (
        windows.withColumn("length", F.explode(F.sequence(F.lit(0), F.lit(order))))
        .groupBy(
            "length", F.expr("key & (shiftleft(256L, 8 * length) - 1)").alias("gram")
        )
        .agg(F.sum("n").alias("n"))
        .withColumn("context", F.shiftright("gram", 8))
        .withColumn("mass", F.sum(F.col("n") + 1).over(context_window))
    )
    ngrams = stage(ngrams, "byte-grams")
    lower_order_ngrams = ngrams.selectExpr(
        "length + 1 AS length",
        "gram AS suffix",
        "n AS shorter_n",
        "mass AS shorter_mass",
    )
    joined = (
        ngrams.withColumn("suffix", F.expr("gram & (shiftleft(1L, 8 * length) - 1)"))
        .join(lower_order_ngrams, ["length", "suffix"], "left")
        .fillna({"shorter_n": 1, "shorter_mass": ALPHABET_SIZE})
    )
    escape_prob = F.count("*").over(context_window) / F.col("mass")
    mass_after_exclusion = F.col("shorter_mass") - F.sum("shorter_n").over(
        context_window
    )
    joined = joined.withColumns(
        {
            "backoff": F.log10(
                escape_prob * F.col("shorter_mass") / mass_after_exclusion
            ),
            "is_first": F.col("gram") == F.min("gram").over(context_window),
        }
    )
    # A context node adds its escape cost on every match. A matching byte node cancels that cost
    # and replaces the probability assigned by the lower-order context.
    byte_node = F.struct(
        F.expr(f"gram | shiftleft(2L * length, {TAG_SHIFT})").alias("key"),
        "n",
        F.expr("log10(n / mass) - log10(shorter_n / shorter_mass) - backoff").alias(
            "weight"
        ),
    )
    context_node = F.struct(
        F.expr(f"context | shiftleft(2L * length + 1, {TAG_SHIFT})").alias("key"),
        F.col("mass").alias("n"),
        F.col("backoff").alias("weight"),
    )
    nodes = F.array_compact(F.array(byte_node, F.when(F.col("is_first"), context_node)))
    return joined.select(F.inline(nodes))
