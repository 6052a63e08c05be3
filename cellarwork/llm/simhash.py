"""Detect near-duplicate documents with SimHash and an exact Hamming distance search.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so exact
duplicates add no search cost.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cellarwork.errors import SettingError
from cellarwork.execution import stage
from cellarwork.llm.bit_slices import BITS, find_hamming_pairs, unpack_bits
from cellarwork.llm.components import min_per_component, union_sets
from cellarwork.llm.expressions import text_or_empty
from cellarwork.llm.joins import filter_by_ids, salted_join

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash settings. ``bucket_rows`` caps the bucket size and does not affect the result."""

    shingle_words: int = 3
    max_distance: int = 2
    bucket_rows: int = 4096

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.max_distance < 0:
            raise SettingError(
                "A shingle needs a word, and the distance cannot be negative."
            )
        if self.bucket_rows < 2**self.max_distance:
            raise SettingError("bucket_rows must be at least 2 ** max_distance.")


def simhash_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, 64-bit ``fingerprint`` and ``component_id`` (its group's smallest id).

    Fingerprints are connected if they differ in at most ``max_distance`` bits. A text shorter than
    a shingle is treated as one shingle. Null texts and texts without words have fingerprint zero,
    which is matched like any other. A bit set in exactly half of the shingles resolves to zero.
    Duplicate rows are preserved. Rows with a null id are grouped normally, but ``component_id`` is
    null only if every id in the group is null.
    """
    groups = _assign_groups(docs, settings, id_column, text_column)
    return groups.select(
        F.col("id").alias(id_column),
        F.col("node").alias("fingerprint"),
        F.col("minimum.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` group, preserving all columns.

    The row with the smallest id (nulls last) is kept. Ties are broken by fingerprint, then text.
    """
    is_first = F.col("id").eqNullSafe(F.col("minimum.id")) & F.expr(
        "node = minimum.node"
    )
    groups = _assign_groups(docs, settings, id_column, text_column)
    groups = stage(groups.select("id", "node", is_first.alias("is_first")), "verdicts")
    id_stats = groups.groupBy("id").agg(
        F.count("*").alias("n"), F.max("is_first").alias("wins")
    )
    flagged_ids = stage(id_stats.filter("n > 1 OR NOT wins"), "doubtful")
    retained_docs = filter_by_ids(
        docs, docs[id_column], flagged_ids.select("id"), keep=False
    )
    duplicate_ids = flagged_ids.filter("wins").select("id")
    if duplicate_ids.isEmpty():
        return retained_docs
    # A duplicate id does not identify which row to keep, so fingerprint those rows again.
    candidates = filter_by_ids(docs, docs[id_column], duplicate_ids, keep=True).select(
        F.struct(
            F.col(id_column).alias("id"),
            fingerprint(text_column, settings.shingle_words).alias("node"),
        ).alias("key"),
        text_or_empty(text_column).alias("text"),
        F.struct("*").alias("row"),
    )
    keys_to_keep = (
        groups.filter("is_first").select(F.struct("id", "node").alias("key")).distinct()
    )
    deduplicated = candidates.groupBy("key").agg(F.min_by("row", "text").alias("row"))
    return retained_docs.union(
        deduplicated.join(keys_to_keep, "key", "left_semi").select("row.*")
    )


def fingerprint(text_column: str, shingle_words: int) -> Column:
    """Compute the SimHash of a text's word shingles as a signed long, lowercasing ASCII only."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (_simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(fingerprints, pa.int64(), size=len(texts))

    return simhash(text_or_empty(text_column).cast("binary"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        votes += unpack_bits(hashes[start : start + SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def _assign_groups(
    docs: DataFrame, settings: SimHashSettings, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``id``, fingerprint (``node``) and its group's first row (``minimum``)."""
    hashed = docs.select(id_column, fingerprint(text_column, settings.shingle_words))
    fingerprints = stage(hashed.toDF("id", "node"), "fingerprints")
    nodes = stage(
        fingerprints.groupBy("node").agg(F.min("id").alias("id")),
        "distinct-fingerprints",
    )
    edges = (
        _assign_buckets(nodes.select("node"), settings)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "node")
        .mapInArrow(
            partial(_spanning_edges, radius=settings.max_distance),
            "node long, root long",
        )
    )
    ranked = nodes.withColumn(
        "rank", F.struct(F.isnull("id").alias("is_last"), "id", "node")
    )
    return salted_join(
        fingerprints, min_per_component(ranked, edges, "rank"), "node", "id"
    )


def _assign_buckets(nodes: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Assign distinct fingerprints to size-limited buckets so that every close pair shares one.

    With the bits split into ``max_distance + 1`` bands, a pair within ``max_distance`` matches on
    at least one band. The same holds for the bits that still vary within a bucket, so oversized
    buckets can be split repeatedly without missing a pair.
    """
    num_bands = settings.max_distance + 1
    bands = [
        sum(1 << bit for bit in range(band, BITS, num_bands))
        for band in range(num_bands)
    ]
    masks = F.lit(np.array(bands, np.uint64).view(np.int64))
    pending = nodes.withColumns({"bucket": F.lit(0), "masks": masks})
    final_buckets = []
    while True:
        sub_buckets = F.expr(
            "transform(masks, mask -> xxhash64(bucket, mask, node & mask))"
        )
        members = pending.select("node", F.explode(sub_buckets).alias("bucket"))
        bucket_stats = (
            members.groupBy("bucket")
            .agg(
                F.count("*").alias("n"),
                F.expr("bit_or(node) ^ bit_and(node)").alias("varying"),
            )
            .filter("n > 1")
        )
        masks = F.when(
            F.col("n") > settings.bucket_rows,
            _split_bit_mask(F.col("varying"), num_bands),
        )
        bucket_masks = bucket_stats.select("bucket", masks.alias("masks"))
        members = stage(salted_join(members, bucket_masks, "bucket", "node"), "buckets")
        final_buckets.append(members.filter("masks IS NULL").select("bucket", "node"))
        pending = members.filter("masks IS NOT NULL")
        if pending.isEmpty():
            return reduce(DataFrame.union, final_buckets)


def _split_bit_mask(bits: Column, num_bands: int) -> Column:
    """Distribute the set bits round-robin across an array of ``num_bands`` masks."""
    powers = F.expr(
        f"transform(sequence(0, {BITS - 1}), place -> shiftleft(1L, place))"
    )
    set_bits = F.filter(powers, lambda power: power.bitwiseAND(bits) != 0)

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, index: index % num_bands == band)
        return F.aggregate(
            band_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_bands - 1)), build_mask)


def _spanning_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per row, preserving the connectivity of pairs within ``radius``."""
    for buckets, nodes in _rebatch_by_bucket(batches):
        unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
        roots = np.arange(len(unique_nodes))
        bucket_ends = np.searchsorted(buckets, buckets, side="right")
        for left, right in find_hamming_pairs(
            nodes.view(np.uint64), bucket_ends, radius
        ):
            union_sets(roots, node_indices[left], node_indices[right])
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"node": unique_nodes[linked], "root": unique_nodes[roots[linked]]}
        )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup batches sorted by bucket so that no bucket spans multiple batches."""
    remainder = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([remainder, [column.to_numpy() for column in batch.columns]])
        last_bucket_start = np.searchsorted(rows[0], rows[0, -1])
        if last_bucket_start:
            yield rows[:, :last_bucket_start]
        remainder = rows[:, last_bucket_start:]
    if remainder.size:
        yield remainder
