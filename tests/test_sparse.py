"""Test the sparse vector and matrix operations used by Spark tasks on synthetic data."""

import tracemalloc

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from cellarwork.features import sparse
from cellarwork.features.projection import Projection
from cellarwork.features.space import FeatureSettings, FeatureSpace
from cellarwork.features.sparse import SparseRows
from cellarwork.features.vocabulary import TextSettings


def test_projection_handles_dense_and_sparse_vectors(spark):
    vectors = [
        Vectors.dense(1, 0, 2),
        Vectors.sparse(3, [1], [4]),
        Vectors.sparse(3, [], []),
    ] * 2
    axes = np.arange(6.0).reshape(3, 2)
    df = spark.createDataFrame([(vector,) for vector in vectors], ["vector"]).coalesce(
        1
    )
    actual = df.select(
        Projection(axes, np.ones(2), 2.0).project("vector", "reduced")
    ).collect()
    assert [list(row.reduced) for row in actual] == [
        list(x.toArray() @ axes) for x in vectors
    ]


def test_tfidf_and_projection_share_one_python_worker(spark, capsys):
    notes_df = spark.createDataFrame([("oak plum",), ("lime",)], ["description"])
    space = FeatureSpace.fit(
        notes_df, FeatureSettings.text_only(TextSettings(min_documents=1))
    )
    space.transform(notes_df).drop("tfidf").explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "projected(weights(" in plan


def to_sparse_rows(matrix):
    return SparseRows(
        (matrix != 0).sum(axis=1), np.nonzero(matrix)[1], matrix[matrix != 0]
    )


def test_unit_scaler_does_not_materialize_full_projection(spark):
    rng = np.random.default_rng(1)
    matrix = rng.poisson(0.1, (5000, 40)).astype(float)
    axes = rng.random((40, 500))
    scale = Projection(axes, np.ones(500), 500.0).unit_scaler()
    batch = to_sparse_rows(matrix)
    scale(batch)
    tracemalloc.start()
    scaled = scale(batch)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(
        np.linalg.norm(scaled.times(axes), axis=1), matrix.any(axis=1), rtol=1e-12
    )
    assert peak_bytes < (matrix @ axes).nbytes / 4


def test_gram_matrix_of_leading_features_fills_only_lower_triangle():
    matrix = np.random.default_rng(2).poisson(0.1, (500, 40)).astype(float)
    gram = np.zeros((25, 25))
    leading_columns = matrix[:, :25]
    to_sparse_rows(matrix).below(25).add_lower_products(gram)
    assert np.array_equal(gram, np.tril(leading_columns.T @ leading_columns))


def test_low_dimensional_fit_computes_tfidf_and_sums_in_one_python_worker(
    spark, monkeypatch, capsys
):
    sum_over_batches = sparse.sum_over_batches

    def explain_and_sum(df, shape, accumulate):
        df.explain()
        return sum_over_batches(df, shape, accumulate)

    monkeypatch.setattr(sparse, "sum_over_batches", explain_and_sum)
    notes_df = spark.createDataFrame(
        [("oak plum oak",), ("lime oak",), (None,)], ["description"]
    )
    space = FeatureSpace.fit(
        notes_df, FeatureSettings.text_only(TextSettings(min_documents=1))
    )
    plan = capsys.readouterr().out
    assert "description" in plan and "ArrowEvalPython" not in plan
    expected = Projection.fit(space.vocabulary.weigh(notes_df), "tfidf", 3)
    assert np.allclose(space.projection.variances, expected.variances, rtol=1e-12)


def test_projection_udf_does_not_materialize_full_batch_output(spark, monkeypatch):
    rng = np.random.default_rng(3)
    captured_funcs = []
    arrow_udf = F.arrow_udf
    matrix = rng.poisson(0.1, (10_000, 40)).astype(float)
    axes = rng.random((40, 500))

    def capture_udf(return_type):
        return lambda func: captured_funcs.append(func) or arrow_udf(func, return_type)

    monkeypatch.setattr(F, "arrow_udf", capture_udf)
    Projection(axes, np.ones(500), 500.0).project("vector", "reduced")
    (project,), vectors = captured_funcs, to_sparse_rows(matrix).as_vectors(40)
    tracemalloc.start()
    chunks = (
        chunk.field("values").flatten().to_numpy() for chunk in project(iter([vectors]))
    )
    row_sums = np.concatenate(
        [values.reshape(-1, 500).sum(axis=1) for values in chunks]
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(row_sums, (matrix @ axes).sum(axis=1), rtol=1e-12)
    assert peak_bytes < (matrix @ axes).nbytes / 3
