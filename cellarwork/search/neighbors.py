"""Approximate nearest neighbors for every row of a large table.

Similar texts share their highest-weighted terms. Each vector is indexed by its top few terms and
ordered within each term by its other top terms. A single range sort then co-locates similar
vectors, and each window of adjacent vectors is scored with a small matrix product. The cost is
linear in the row count, and skew from frequent terms or duplicate texts is spread across more
windows and partitions.

Quality is estimated against the exact neighbors of a sample of probe queries. The search is widened
until it meets the quality threshold, retaining earlier matches. Queries with too few neighbors are
then backfilled from the highest-weighted postings of their terms. No step needs a full cross join.
"""

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarwork.errors import NotConvergedError
from cellarwork.execution import run_concurrently, stage
from cellarwork.functions.vectors import array_constant
from cellarwork.operators.lookups import Lookup
from cellarwork.operators.ranking import top_n_per_group
from cellarwork.search.exact import exact_neighbors
from cellarwork.search.scoring import (
    MATCH_SCHEMA,
    best_matches,
    drop_zero_vectors,
    rank_matches,
)

log = logging.getLogger(__name__)


class SearchParams(NamedTuple):
    """The number of index terms per vector and of adjacent vectors per comparison window."""

    terms: int
    run_rows: int


EFFORTS = (
    SearchParams(3, 512),
    SearchParams(6, 1024),
    SearchParams(12, 2048),
    SearchParams(24, 4096),
)
PROBES = 200
# Target a margin above the minimum quality, since the probes only provide an estimate.
MIN_QUALITY, QUALITY_MARGIN = 0.85, 0.05
SECONDARY_SORT_TERMS = 3
POSTINGS_PER_NEIGHBOR = 4


def approximate_neighbors(
    stored: DataFrame,
    count: int,
    queries: DataFrame | None = None,
    min_quality: float = MIN_QUALITY,
) -> DataFrame:
    """Return each query's approximate top ``count`` stored unit vectors, with exact cosine scores.

    Without ``queries``, each stored vector is matched against the others. ``min_quality`` is the
    minimum ratio of approximate to exact total similarity on the probe queries. Raises
    ``NotConvergedError`` if the widest search falls below it. Both inputs are read several times.
    """
    is_self_search = queries is None
    stored = drop_zero_vectors(stored)
    queries = stored if is_self_search else drop_zero_vectors(queries)
    vectors = _with_roles(stored, asks=is_self_search, is_stored=True)
    if not is_self_search:
        vectors = vectors.union(_with_roles(queries, asks=True, is_stored=False))

    probes = queries.select("id").orderBy(F.xxhash64("id")).take(PROBES)
    is_probe = F.array_contains(
        array_constant([row.id for row in probes], "long"), F.col("id")
    )

    def sum_probe_similarity(matches: DataFrame) -> float:
        return (
            matches.filter(is_probe).agg(F.zeroifnull(F.sum("similarity"))).first()[0]
        )

    def compute_exact_baseline() -> float:
        exact_matches = exact_neighbors(
            queries.filter(is_probe), stored, count, is_self_search
        )
        return sum_probe_similarity(exact_matches)

    def run_search(
        params: SearchParams, previous_matches: DataFrame | None = None
    ) -> DataFrame:
        pairs = _search(vectors, count, params, is_self_search)
        return stage(_merge_top_matches(pairs, previous_matches, count), "matches")

    initial_params, *remaining_params = EFFORTS
    baseline, top_matches = run_concurrently(
        stored.sparkSession, compute_exact_baseline, lambda: run_search(initial_params)
    )
    while True:
        quality = sum_probe_similarity(top_matches) / baseline if baseline else 1.0
        log.info(
            "The probes reach %.1f%% of their best possible similarity.", 100 * quality
        )
        if quality >= min_quality + (QUALITY_MARGIN if remaining_params else 0):
            return _backfill_neighbors(
                top_matches, queries, stored, count, is_self_search
            )
        if not remaining_params:
            raise NotConvergedError(
                f"The widest search reaches only {quality:.1%} of the best."
            )
        top_matches = run_search(remaining_params.pop(0), top_matches)


def _with_roles(vectors: DataFrame, asks: bool, is_stored: bool) -> DataFrame:
    return vectors.withColumns({"asks": F.lit(asks), "is_stored": F.lit(is_stored)})


def _index_by_top_terms(rows: DataFrame, num_terms: int) -> DataFrame:
    """Explode each vector to one row per top ``term``, with secondary sort terms in ``further``."""
    terms_by_weight = F.sort_array(F.arrays_zip("values", "slots"), asc=False)["slots"]
    return (
        rows.withColumn("heaviest", terms_by_weight)
        .withColumn("term", F.explode(F.slice("heaviest", 1, num_terms)))
        .withColumn(
            "further",
            F.slice(F.array_remove("heaviest", F.col("term")), 1, SECONDARY_SORT_TERMS),
        )
        .drop("heaviest")
    )


def _search(
    rows: DataFrame, count: int, params: SearchParams, skip_own_id: bool
) -> DataFrame:
    window_size = params.run_rows

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pad windows that have few stored vectors with the immediately preceding candidates.
        previous_candidates = []
        for batch in batches:
            for start in range(0, len(batch), window_size):
                window = batch.slice(start, window_size)
                candidates = pa.concat_batches(
                    [*previous_candidates, window.filter(window["is_stored"])]
                )[-window_size:]
                previous_candidates = [candidates]
                queries = window.filter(window["asks"])
                if len(queries) and len(candidates):
                    yield best_matches(
                        _deduplicate_vectors(queries),
                        _deduplicate_vectors(candidates),
                        count,
                        skip_own_id,
                    )

    sort_keys = ["term", "further", F.xxhash64("term", "id")]
    return (
        _index_by_top_terms(rows, params.terms)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("term", "further")
        .mapInArrow(match_partition, MATCH_SCHEMA)
    )


def _deduplicate_vectors(vectors: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate vectors by id.

    A window spanning several terms can contain duplicates, which would displace other matches.
    """
    return vectors.take(np.unique(vectors["id"].to_numpy(), return_index=True)[1])


def _merge_top_matches(
    pairs: DataFrame, previous_matches: DataFrame | None, count: int
) -> DataFrame:
    """Merge new pairs with ``previous_matches``, deduplicate, and keep the top ``count`` per id."""
    if previous_matches is not None:
        pairs = pairs.unionByName(previous_matches.drop("rank"))
    # Repartition by id so that deduplication and ranking share a single shuffle.
    grouped_pairs = pairs.repartition("id").groupBy("id", "neighbor_id")
    return rank_matches(
        grouped_pairs.agg(F.max("similarity").alias("similarity")), count
    )


def _backfill_neighbors(
    matches: DataFrame,
    queries: DataFrame,
    stored: DataFrame,
    count: int,
    skip_own_id: bool,
) -> DataFrame:
    """Backfill queries with fewer than ``count`` neighbors from a pruned inverted index.

    The index keeps each term's highest-weighted postings, capped at a small multiple of ``count``
    regardless of document frequency. A neighbor list therefore remains incomplete only if no other
    stored vector shares a term with the query.
    """
    complete_ids = matches.filter(F.col("rank") == count).select("id")
    incomplete_ids = Lookup.of(
        queries.select("id").join(complete_ids, "id", "left_anti")
    )
    if incomplete_ids.table.isEmpty():
        return matches
    postings = stored.select("id", F.inline(F.arrays_zip("slots", "values")))
    postings = postings.toDF("id", "term", "weight")
    sort_keys = [F.desc("weight"), "id"]
    top_postings = Lookup.of(
        top_n_per_group(postings, ["term"], sort_keys, POSTINGS_PER_NEIGHBOR * count)
    )
    inverted_index = top_postings.join_to(stored, ["id"], "inner").select(
        "term",
        F.col("id").alias("neighbor_id"),
        F.map_from_arrays("slots", "values").alias("held"),
    )
    query_terms = incomplete_ids.join_to(queries, ["id"], "inner").withColumn(
        "term", F.explode("slots")
    )
    products = F.zip_with(
        "slots", "values", lambda slot, value: value * F.zeroifnull(F.col("held")[slot])
    )
    cosine = F.aggregate(products, F.lit(0.0), lambda total, product: total + product)
    pairs = Lookup.stored(inverted_index).join_to(query_terms, ["term"], "inner")
    pairs = pairs.select("id", "neighbor_id", cosine.alias("similarity")).filter(
        "similarity > 0"
    )
    if skip_own_id:
        pairs = pairs.filter(F.col("id") != F.col("neighbor_id"))
    backfilled = _merge_top_matches(
        pairs, incomplete_ids.join_to(matches, ["id"], "inner"), count
    )
    return incomplete_ids.join_to(matches, ["id"], "left_anti").union(backfilled)
