"""Tests for nearest-neighbor search against the full cosine similarity matrix."""

import logging

import numpy as np
import pandas as pd
import pytest

from cellarwork.errors import NotConvergedError
from cellarwork.plans import similarity
from cellarwork.search import exact, neighbors
from tests.comparison import to_pandas, normalize_rows, build_tfidf_matrix


def cosine_similarities(queries, corpus=None):
    candidates = queries if corpus is None else corpus
    matrix = (
        normalize_rows(queries.to_numpy()) @ normalize_rows(candidates.to_numpy()).T
    )
    if corpus is None:
        np.fill_diagonal(matrix, 0)
    return pd.DataFrame(matrix, queries.index, candidates.index)


def validate_and_score_results(result_df, ground_truth):
    """Assert result invariants and return total similarity as a fraction of the exact top-5 total."""
    matches = to_pandas(result_df.toDF("id", "rank", "neighbor_id", "similarity"))
    indices = ground_truth.index.get_indexer(
        matches["id"]
    ), ground_truth.columns.get_indexer(matches["neighbor_id"])
    assert np.allclose(
        matches["similarity"], ground_truth.to_numpy()[indices], rtol=0, atol=1e-12
    )
    assert (matches["similarity"] > 0).all()
    assert not matches.duplicated(["id", "neighbor_id"]).any()
    sorted_matches = matches.assign(key=-matches["similarity"].round(9)).sort_values(
        ["key", "neighbor_id"]
    )
    assert (sorted_matches["rank"] == sorted_matches.groupby("id").cumcount() + 1).all()
    expected_counts = (ground_truth > 0).sum(axis=1).clip(upper=5)
    assert (
        matches.groupby("id")
        .size()
        .reindex(ground_truth.index, fill_value=0)
        .equals(expected_counts)
    )
    return matches["similarity"].sum() / np.sort(ground_truth, axis=1)[:, -5:].sum()


def random_vectors(num_rows, seed):
    rng = np.random.default_rng(seed)
    return pd.DataFrame(
        rng.random((num_rows, 60)) * (rng.random((num_rows, 60)) < 0.08)
    )


def as_table(spark, vectors):
    rows = [
        (int(vector_id), np.flatnonzero(row).tolist(), row[row > 0].tolist() or None)
        for vector_id, row in zip(vectors.index, normalize_rows(vectors.to_numpy()))
    ]
    return spark.createDataFrame(
        rows, "id long, slots array<int>, values array<double>"
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_neighbors_are_near_optimal_for_existing_and_new_reviews(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    corpus = build_tfidf_matrix(folder)
    queries = build_tfidf_matrix(folder, "new_clean")
    assert (
        validate_and_score_results(
            similarity.similar_reviews(spark, folder), cosine_similarities(corpus)
        )
        > 0.9
    )
    assert (
        validate_and_score_results(
            similarity.similar_to_new_reviews(spark, folder),
            cosine_similarities(queries, corpus),
        )
        > 0.9
    )


@pytest.mark.parametrize("tables", ["blank_dir", "empty_dir"])
def test_reviews_without_terms_have_no_neighbors(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert similarity.similar_reviews(spark, folder).collect() == []
    assert similarity.similar_to_new_reviews(spark, folder).collect() == []


def test_exact_search_splits_queries_exceeding_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(exact, "BROADCAST_ENTRIES", 600)
    vectors = random_vectors(300, seed=1)
    df = as_table(spark, vectors)
    with monkeypatch.context() as patch:
        patch.setattr(
            type(df), "toArrow", lambda _: pytest.fail("Vectors were fetched.")
        )
        result_df = exact.exact_neighbors(df, df, 5, skip_own_id=True)
    assert validate_and_score_results(
        result_df, cosine_similarities(vectors)
    ) == pytest.approx(1)


def test_search_retains_matches_across_passes_and_raises_below_min_quality(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(
        neighbors,
        "EFFORTS",
        (neighbors.SearchParams(1, 16), neighbors.SearchParams(2, 3)),
    )
    df = as_table(spark, random_vectors(600, seed=2))
    with caplog.at_level(logging.INFO, "cellarwork"), pytest.raises(NotConvergedError):
        neighbors.approximate_neighbors(df, 5, min_quality=0.99)
    first_pass_quality, cumulative_quality = (
        record.args[0] for record in caplog.records
    )
    assert first_pass_quality < cumulative_quality


@pytest.mark.parametrize("rows", [900, 4500])
def test_search_meets_min_quality_with_one_third_duplicate_vectors(
    spark, monkeypatch, rows
):
    query_counts = []

    def spy_exact_neighbors(queries_df, *args):
        query_counts.append(queries_df.count())
        return exact.exact_neighbors(queries_df, *args)

    monkeypatch.setattr(neighbors, "exact_neighbors", spy_exact_neighbors)
    vectors = random_vectors(rows, seed=rows)
    vectors.iloc[: rows // 3] = vectors.iloc[0].to_numpy()
    result_df = neighbors.approximate_neighbors(as_table(spark, vectors), 5)
    assert validate_and_score_results(result_df, cosine_similarities(vectors)) > 0.85
    assert query_counts == [neighbors.PROBES]


def test_search_returns_complete_results_for_many_duplicate_queries(
    spark, monkeypatch, setting
):
    monkeypatch.setattr(neighbors, "EFFORTS", (neighbors.SearchParams(3, 64),))
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "16")
    corpus = random_vectors(300, seed=3)
    queries = random_vectors(1500, seed=4)
    queries.iloc[100:] = queries.iloc[0].to_numpy()
    result_df = neighbors.approximate_neighbors(
        as_table(spark, corpus), 5, as_table(spark, queries), min_quality=0
    )
    assert (
        validate_and_score_results(result_df, cosine_similarities(queries, corpus))
        > 0.85
    )
