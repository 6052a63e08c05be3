"""Count items in a corpus and score texts against arbitrarily large weight tables.

The most frequent keys (the head), up to a fixed limit, are broadcast and resolve nearly all lookups
map-side. The remaining keys (the tail) are joined, so no key is dropped and no text is shuffled.
Excluding the hot keys also prevents skew in that join.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarwork.execution import collect_bounded, stage
from cellarwork.llm.batches import (
    map_texts,
    lengths_to_offsets,
    sum_segments,
    iter_text_slices,
)
from cellarwork.llm.expressions import text_or_empty

BANDS_PER_DOUBLING = 8

Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


@dataclass(frozen=True)
class WeightTable:
    """A model that scores a text by summing weights.

    ``split`` returns the flattened items of a batch of texts and each text's offsets. ``keys_of``
    returns a row of keys for each item. ``weights`` is a materialized table of ``key``, its
    frequency ``n`` and its ``weight``. Missing keys have zero weight.
    """

    weights: DataFrame
    split: Splitter
    keys_of: Callable[[np.ndarray], np.ndarray]
    max_broadcast_keys: int
    max_broadcast_key_bytes: int = 64


def count_items(
    docs: DataFrame, text_column: str, split: Splitter, item_type: str
) -> DataFrame:
    """Count occurrences (``n``) of each item (``key``), pre-aggregating before the shuffle."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            items, _ = split(batch["text"])
            yield pa.record_batch(items.value_counts().flatten(), names=["key", "n"])

    texts = docs.select(text_or_empty(text_column).alias("text"))
    partial_counts = texts.mapInArrow(count_partition, f"key {item_type}, n long")
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n"))


def sum_weights(
    docs: DataFrame, tables: Mapping[str, WeightTable], id_column: str, text_column: str
) -> DataFrame:
    """Score texts in a single pass, returning each row's id and three columns per named table.

    The columns are ``<name>_items``, ``<name>_found`` (matched key count) and ``<name>_weight``.
    """
    head_lookups, fields, tails = [], [], {}
    for name, table in tables.items():
        head, tail = _split_head_and_tail(table)
        if not tail.isEmpty():
            tails[name] = tail
        head_lookups.append(_build_head_lookup(table, head, name in tails))
        key_type = head.schema["key"].dataType.simpleString()
        fields += [f"{name}_items long", f"{name}_found long", f"{name}_weight double"]
        fields.append(f"{name}_rest array<{key_type}>")

    def look_up(texts: pa.Array) -> list:
        return [column for head_lookup in head_lookups for column in head_lookup(texts)]

    partial = map_texts(docs, id_column, text_column, look_up, ", ".join(fields))
    unmatched_columns = [f"{name}_rest" for name in tables]
    if not tails:
        return partial.drop(*unmatched_columns)
    # Ids may not be unique, so add a surrogate key and materialize it to keep it stable.
    partial = stage(
        partial.withColumn("row_number", F.monotonically_increasing_id()), "head-sums"
    )
    sums = partial.drop(*unmatched_columns)
    for name, tail in tails.items():
        unmatched_keys = partial.select(
            "row_number", F.explode(f"{name}_rest").alias("key")
        )
        tail_sums = unmatched_keys.join(tail, "key").groupBy("row_number")
        tail_sums = tail_sums.agg(
            F.count("*").alias("found"), F.sum("weight").alias("weight")
        )
        totals = {
            f"{name}_{x}": F.col(f"{name}_{x}") + F.zeroifnull(x)
            for x in ("found", "weight")
        }
        sums = (
            sums.join(tail_sums, "row_number", "left")
            .withColumns(totals)
            .drop("found", "weight")
        )
    return sums.drop("row_number")


def _split_head_and_tail(table: WeightTable) -> tuple[DataFrame, DataFrame]:
    """Split at the lowest frequency band that keeps the head within the broadcast limits."""
    band = F.floor(F.log2("n") * BANDS_PER_DOUBLING)
    min_band, num_keys = 0, 0
    for band_id, band_size in sorted(
        table.weights.groupBy(band).count().collect(), reverse=True
    ):
        num_keys += band_size
        if num_keys > table.max_broadcast_keys:
            min_band = band_id + 1
            break
    is_short = (
        F.octet_length(F.col("key").cast("string")) <= table.max_broadcast_key_bytes
    )
    in_head = (band >= min_band) & is_short
    return tuple(
        table.weights.where(cond).select("key", "weight")
        for cond in (in_head, ~in_head)
    )


def _build_head_lookup(
    table: WeightTable, head: DataFrame, has_tail: bool
) -> Callable[[pa.Array], list]:
    collected = collect_bounded(head, table.max_broadcast_keys, "frequent keys")
    key_type = collected["key"].type
    split = table.split
    keys_of = table.keys_of
    # A lookup miss returns index -1, which selects the appended zero weight.
    head_broadcast = head.sparkSession.sparkContext.broadcast(
        (
            pd.Index(collected["key"].to_numpy()),
            np.append(collected["weight"].to_numpy(), 0.0),
        )
    )

    def look_up(texts: pa.Array) -> list:
        index, weights = head_broadcast.value
        items, offsets = split(texts)
        encoded = items.dictionary_encode()
        codes = encoded.indices.to_numpy()
        keys = keys_of(encoded.dictionary.to_numpy(zero_copy_only=False))
        positions = index.get_indexer(keys.ravel()).reshape(keys.shape)
        needs_join = (positions < 0) & has_tail
        tail_items = np.flatnonzero(needs_join.any(axis=1)[codes])
        is_tail = needs_join[codes[tail_items]]
        tail_offsets = lengths_to_offsets(is_tail.sum(axis=1))[
            np.searchsorted(tail_items, offsets)
        ]
        tail_keys = pa.array(keys[codes[tail_items]][is_tail], key_type)
        return [
            np.diff(offsets),
            sum_segments((positions >= 0).sum(axis=1)[codes], offsets),
            sum_segments(weights[positions].sum(axis=1)[codes], offsets),
            pa.ListArray.from_arrays(tail_offsets.astype(np.int32), tail_keys),
        ]

    return look_up
