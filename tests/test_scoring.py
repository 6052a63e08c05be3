"""Tests for top-k similarity scoring between two batches of synthetic vectors."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from cellarwork.search.scoring import best_matches


def test_rare_terms_are_matched_without_densifying():
    size, terms_per_pair = 200, 50
    # One term appears in every vector; every other term appears in exactly one pair of vectors.
    indices = [
        [0, *(1 + i // 2 * terms_per_pair + np.arange(terms_per_pair))]
        for i in range(size)
    ]
    values = [[(terms_per_pair + 1) ** -0.5] * (terms_per_pair + 1)] * size
    vectors = pa.record_batch(
        {"id": np.arange(size), "slots": indices, "values": values}
    )
    best_matches(vectors, vectors, 2, True)
    tracemalloc.start()
    matches = best_matches(vectors, vectors, 2, True).to_pydict()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert matches["neighbor_id"] == [*(np.arange(size) ^ 1), 2, 2, *[0] * (size - 2)]
    assert np.allclose(
        matches["similarity"],
        np.repeat([1, 1 / (terms_per_pair + 1)], size),
        rtol=1e-12,
    )
    assert peak_bytes < 4 * size * (size // 2 * terms_per_pair)


def to_record_batch(matrix, ids):
    indices = [np.flatnonzero(row) for row in matrix]
    values = [row[row != 0] for row in matrix]
    return pa.record_batch({"id": ids, "slots": indices, "values": values})


def test_top_k_selection_does_not_copy_score_matrix():
    rng, size = np.random.default_rng(1), 1500
    vectors = to_record_batch(
        rng.random((size, 20)) * (rng.random((size, 20)) < 0.5), np.arange(size)
    )
    best_matches(vectors, vectors, 5, True)
    tracemalloc.start()
    best_matches(vectors, vectors, 5, True)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 1.5 * 8 * size**2


@pytest.mark.parametrize("size", [3, 12, 150])
def test_breaks_near_ties_by_lowest_id_and_excludes_self_matches(size):
    rng = np.random.default_rng(size)
    matrix = rng.poisson(0.5, (size, 6)) * (1 + 1e-13 * rng.random((size, 6)))
    ids = rng.integers(0, size, size)
    scores = matrix @ matrix.T
    rankings = [
        sorted(
            (-round(score, 9), neighbor_id)
            for score, neighbor_id in zip(row, ids)
            if score > 0 and neighbor_id != query_id
        )
        for query_id, row in zip(ids, scores)
    ]
    expected = [
        (query_id, ranking[i][1])
        for i in range(5)
        for query_id, ranking in zip(ids, rankings)
        if i < len(ranking)
    ]
    matches = best_matches(
        to_record_batch(matrix, ids), to_record_batch(matrix, ids), 5, True
    ).to_pydict()
    assert list(zip(matches["id"], matches["neighbor_id"])) == expected
