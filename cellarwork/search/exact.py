"""Exact nearest neighbors for a moderate number of queries."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellarwork.execution import stage
from cellarwork.search.scoring import (
    MATCH_SCHEMA,
    best_matches,
    drop_zero_vectors,
    rank_matches,
)

# Limit the query vectors sent to a task to about 100 MB at a time.
BROADCAST_ENTRIES = 1 << 23
QUERY_BATCH_SIZE = 256
CANDIDATE_BATCH_SIZE = 10_000

Matcher = Callable[[pa.Table, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def exact_neighbors(
    queries: DataFrame, stored: DataFrame, count: int, skip_own_id: bool = False
) -> DataFrame:
    """Return the ``count`` most similar stored unit vectors for each query.

    Queries are broadcast to avoid shuffling the stored vectors; only each batch's top matches are
    shuffled. If the queries exceed the broadcast limit, they remain distributed and both sides are
    compared block by block. ``queries`` is read twice, so it should be cheap to read.
    """
    matcher = partial(_match_batches, count=count, skip_own_id=skip_own_id)
    queries = drop_zero_vectors(queries)
    stored = stored.select("id", "slots", "values")
    if (num_query_blocks := _block_count(queries)) > 1:
        return rank_matches(
            _match_blocks(queries, num_query_blocks, stored, matcher), count
        )
    broadcast_queries = stored.sparkSession.sparkContext.broadcast(queries.toArrow())
    matches = stored.mapInArrow(
        lambda batches: matcher(broadcast_queries.value, batches), MATCH_SCHEMA
    )
    return rank_matches(matches, count)


def _block_count(vectors: DataFrame) -> int:
    num_entries = vectors.agg(F.sum(F.size("slots"))).first()[0]
    return math.ceil((num_entries or 1) / BROADCAST_ENTRIES)


def _match_blocks(
    queries: DataFrame, num_query_blocks: int, stored: DataFrame, match: Matcher
) -> DataFrame:
    """Hash-partition both sides by id into bounded blocks and match each block pair in one call."""
    stored = drop_zero_vectors(stage(stored, "stored-vectors"))
    block_counts = {
        "query_block": num_query_blocks,
        "stored_block": _block_count(stored),
    }
    schema = to_arrow_schema(StructType.fromDDL(MATCH_SCHEMA))

    def group_by_block_pair(
        vectors: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        bucketed = vectors.withColumn(
            block_col, F.pmod(F.hash("id"), F.lit(block_counts[block_col]))
        )
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.lit(block_counts[other_block_col] - 1))
        )
        return bucketed.withColumn(other_block_col, other_block_ids).groupBy(
            *block_counts
        )

    def match_block_pair(query_block: pa.Table, stored_block: pa.Table) -> pa.Table:
        batches = stored_block.to_batches(CANDIDATE_BATCH_SIZE)
        return pa.Table.from_batches(match(query_block, batches), schema)

    query_groups = group_by_block_pair(queries, "query_block", "stored_block")
    stored_groups = group_by_block_pair(stored, "stored_block", "query_block")
    return query_groups.cogroup(stored_groups).applyInArrow(
        match_block_pair, MATCH_SCHEMA
    )


def _match_batches(
    queries: pa.Table, batches: Iterable[pa.RecordBatch], count: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    query_batches = queries.combine_chunks().to_batches(QUERY_BATCH_SIZE)
    for batch in batches:
        # Drop zero vectors here because a filter in the query plan would compute each vector twice.
        candidates = batch.drop_null()
        for query_batch in query_batches if len(candidates) else ():
            yield best_matches(query_batch, candidates, count, skip_own_id)
