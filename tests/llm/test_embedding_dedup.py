import math

import numpy as np
import pandas as pd
import pytest

from cellarwork.llm import queries
from cellarwork.llm.embedding_dedup import EmbeddingSettings, find_embedding_duplicates
from cellarwork.llm.shard_search import ShardIndex, normalize_vectors
from cellarwork.llm.small_world import SmallWorldGraph
from tests.llm.corpus import sort_rows
from tests.llm.test_components import reference_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(seed):
    """Generate isolated vectors, near-threshold pairs, a dense cluster, duplicates and an arc."""
    rng = np.random.default_rng(seed)
    base = normalize_vectors(rng.normal(size=(500, 32)))
    near_duplicates = base[:100] + rng.normal(0, 0.035, (100, 32))
    cluster = base[100] + rng.normal(0, 0.02, (300, 32))
    angles = np.arange(15)[:, None] * 0.15
    arc = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    return rng.permutation(
        np.vstack([base, near_duplicates, cluster, arc, [base[100]] * 50])
    )


def reference_groups(ids, vectors, labels):
    normalized = normalize_vectors(vectors)
    adjacency = (normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    roots = reference_components(
        ids.tolist(), ids[np.argwhere(np.triu(adjacency))].tolist()
    )
    return [(a, n, roots[a], a == roots[a]) for a, n in zip(ids, adjacency.sum(axis=1))]


def test_graph_search_finds_approximate_nearest_neighbors():
    rng = np.random.default_rng(0)
    vectors, query_vectors = np.split(
        normalize_vectors(rng.normal(size=(2200, 16))), [2000]
    )
    graph = SmallWorldGraph(vectors, degree=8)
    assert [layer.shape for layer in graph.layers] == [
        (2000, 16),
        (250, 8),
        (31, 8),
        (3, 8),
    ]
    nearest = np.argsort(-query_vectors @ vectors.T, axis=1)[:, :10]
    hits = [
        len(set(a) & set(b))
        for a, b in zip(graph.search(query_vectors, 40)[:, :10], nearest)
    ]
    assert np.mean(hits) > 9


def test_index_tunes_beam_width_for_recall_on_unseen_queries():
    rng = np.random.default_rng(1)
    vectors = normalize_vectors(rng.normal(size=(2000, 64)))
    index = ShardIndex(vectors, 0.98, min_recall=0.99, degree=6, beam=1)
    assert 1 < index.beam < 500
    hits = index.search(
        normalize_vectors(vectors[:500] + rng.normal(0, 0.015, (500, 64)))
    )
    assert sum(hit.is_linked.sum() for hit in hits) >= 0.96 * 500


@pytest.mark.parametrize("shard_rows", [20_000, 200])
def test_neighbor_counts_and_components_match_brute_force(spark, shard_rows):
    vectors = generate_clustered_vectors(2)
    ids = np.arange(len(vectors))
    labels = (ids % 10 == 0).astype(int)
    rows = list(zip(ids.tolist(), vectors.tolist(), labels.tolist()))
    settings = EmbeddingSettings(shard_rows=shard_rows, shards_per_task=2)
    actual = find_embedding_duplicates(
        spark.createDataFrame(rows, SCHEMA), settings
    ).collect()
    assert sorted(actual) == reference_groups(ids, vectors, labels)


def test_edge_case_vectors_stay_isolated_and_duplicates_are_grouped(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 2.0], None), (31, [1.0, 2.0], None), (32, [1.0, 2.0, 0.0], 1)]
    rows += [(33, [1.0, 2.0], 2), (34, [-1.0, -2.0], 1), (35, [3.0], 1)]
    duplicates = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
    ]
    df = spark.createDataFrame(rows + [(*row, 1) for row in duplicates], SCHEMA)
    actual = find_embedding_duplicates(
        df.selectExpr("*", "1 AS node", "2 AS kept", "3 AS id")
    ).collect()
    expected = [(row[0], 0, row[0], True) for row in rows]
    assert sort_rows(actual) == sort_rows(
        expected + [(i, 3, 1, i == 1) for i, _ in duplicates]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_duplicates(
            spark.createDataFrame([], SCHEMA), label_column=None
        ).collect()
        == []
    )


def test_sample_embeddings_match_brute_force(spark, data_dir):
    embeddings = pd.read_parquet(f"{data_dir}/embeddings.parquet").sort_values("vec_id")
    ids = embeddings["vec_id"].to_numpy()
    labels = embeddings["label"].to_numpy()
    actual = queries.embedding_near_duplicates(spark, data_dir).collect()
    assert sorted(actual) == reference_groups(
        ids, np.stack(embeddings["embedding"]), labels
    )
