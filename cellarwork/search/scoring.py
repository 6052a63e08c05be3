"""L2 normalization and top-k cosine similarity between batches of vectors.

The search modules represent vectors as tables with ``id``, ``slots`` and ``values`` columns.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarwork.features.sparse import CHUNK_CELLS, SparseRows
from cellarwork.functions.vectors import l2_norm
from cellarwork.operators.ranking import SCORE_SCALE, score_desc, top_n_per_group

MATCH_SCHEMA = "id long, neighbor_id long, similarity double"
# Dense multiplication is faster for slots present in more than this fraction of both batches.
DENSITY_THRESHOLD = 1 / 16


def l2_normalize(vectors: DataFrame) -> DataFrame:
    """Scale ``values`` to unit length. Zero vectors get null ``values`` and never match."""
    norm = F.col("_length")
    normalized = F.when(norm > 0, F.transform("values", lambda value: value / norm))
    vectors_with_norm = vectors.withColumn("_length", l2_norm(F.col("values")))
    return vectors_with_norm.withColumn("values", normalized).drop("_length")


def drop_zero_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.isnotnull("values")).select("id", "slots", "values")


def best_matches(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, count: int, skip_own_id: bool
) -> pa.RecordBatch:
    """Return each query's top ``count`` candidates with positive cosine similarity.

    Ties are broken by the lowest candidate id.
    """
    candidates = candidates.sort_by("id")
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    query_vectors = SparseRows.from_arrow(queries["slots"], queries["values"])
    candidate_vectors = SparseRows.from_arrow(candidates["slots"], candidates["values"])
    cosines = _dot_products(query_vectors, candidate_vectors)
    if skip_own_id:
        start, end = (
            np.searchsorted(candidate_ids, query_ids, side)
            for side in ("left", "right")
        )
        rows = np.repeat(np.arange(len(query_ids)), end - start)
        cosines[rows, (end - np.cumsum(end - start))[rows] + np.arange(len(rows))] = 0
    columns, similarities = _top_k_cosines(cosines, count)
    is_match = similarities > 0
    return pa.record_batch(
        [
            query_ids[np.nonzero(is_match)[1]],
            candidate_ids[columns[is_match]],
            similarities[is_match],
        ],
        ["id", "neighbor_id", "similarity"],
    )


def _top_k_cosines(cosines: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``count`` column indices and cosines, indexed by rank and row.

    Ties in quantized score are broken by the lowest column index. Only the top candidates are
    quantized, unless a row has a tie at the cutoff.
    """
    columns, top_cosines = _pop_top_k(cosines, count + 1)
    scores = _quantize_cosines(top_cosines)
    tied_rows = np.flatnonzero((scores[-1] == scores[-2]) & (top_cosines[-1] > 0))
    order = np.lexsort((columns, -scores), axis=0)[:count]
    cosines[tied_rows, columns[:, tied_rows]] = top_cosines[:, tied_rows]
    columns, top_cosines = (
        np.take_along_axis(array, order, axis=0) for array in (columns, top_cosines)
    )
    columns[:, tied_rows], _ = _pop_top_k(_quantize_cosines(cosines[tied_rows]), count)
    top_cosines[:, tied_rows] = cosines[tied_rows, columns[:, tied_rows]]
    return columns, top_cosines


def _quantize_cosines(cosines: np.ndarray) -> np.ndarray:
    """Scale and round cosines for comparison. Non-positive cosines get negative scores."""
    scores = cosines * SCORE_SCALE + 0.5
    np.floor(scores, out=scores)
    scores -= cosines <= 0
    return scores


def _pop_top_k(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``count`` column indices and values, indexed by rank and row.

    The selected entries of ``matrix`` are set to -1 in place.
    """
    columns = np.empty((count, len(matrix)), int)
    values = np.empty((count, len(matrix)))
    chunk_size = 1 + CHUNK_CELLS // matrix.shape[1]
    for start in range(0, len(matrix), chunk_size):
        chunk = matrix[rows := slice(start, start + chunk_size)]
        for rank in range(count):
            max_indices = np.arange(len(chunk)), chunk.argmax(axis=1)
            columns[rank, rows], values[rank, rows] = max_indices[1], chunk[max_indices]
            chunk[max_indices] = -1
    return columns, values


def _dot_products(left: SparseRows, right: SparseRows) -> np.ndarray:
    """Compute pairwise dot products between the rows of ``left`` and ``right``.

    Sparse slots are multiplied only for the row pairs that share them.
    """
    num_slots = 1 + max(left.slots.max(initial=0), right.slots.max(initial=0))
    left_counts, right_counts = (
        np.bincount(vectors.slots, minlength=num_slots) for vectors in (left, right)
    )
    is_dense = (left_counts > DENSITY_THRESHOLD * len(left)) & (
        right_counts > DENSITY_THRESHOLD * len(right)
    )
    dense_columns = np.cumsum(is_dense) - 1

    def split_by_density(vectors: SparseRows) -> tuple[np.ndarray, SparseRows]:
        matrix = np.zeros((len(vectors), dense_columns[-1] + 1))
        row_indices = vectors.owners()
        dense_entries = np.flatnonzero(is_dense[vectors.slots])
        sparse_entries = np.flatnonzero(~is_dense[vectors.slots])
        matrix[
            row_indices[dense_entries], dense_columns[vectors.slots[dense_entries]]
        ] = vectors.values[dense_entries]
        sizes = np.bincount(row_indices[sparse_entries], minlength=len(vectors))
        # Downcast the slots because 16-bit integers can be sorted in linear time.
        slots = vectors.slots[sparse_entries].astype(np.min_scalar_type(num_slots))
        return matrix, SparseRows(sizes, slots, vectors.values[sparse_entries])

    (dense_left, left), (dense_right, right) = split_by_density(left), split_by_density(
        right
    )
    products = dense_left @ dense_right.T
    postings = right.transposed(num_slots)
    pair_counts = postings.sizes[left.slots]
    posting_indices = np.repeat(
        np.cumsum(postings.sizes)[left.slots] - np.cumsum(pair_counts), pair_counts
    )
    posting_indices += np.arange(len(posting_indices))
    flat_indices = (
        np.repeat(left.owners() * len(right), pair_counts)
        + postings.slots[posting_indices]
    )
    partial_products = (
        np.repeat(left.values, pair_counts) * postings.values[posting_indices]
    )
    np.add.at(products.reshape(-1), flat_indices, partial_products)
    return products


def rank_matches(matches: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` matches for each id, with their ``rank``."""
    ranked = top_n_per_group(
        matches, ["id"], [score_desc(matches.similarity), "neighbor_id"], count
    )
    return ranked.select("id", "rank", "neighbor_id", "similarity")
