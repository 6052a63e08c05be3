"""Tests for PCA against NumPy's decomposition of the dense covariance matrix."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from cellarwork.errors import NotConvergedError, TooLargeError
from cellarwork.execution import ScratchDir
from cellarwork.features import portable, projection, tall_matrix
from cellarwork.features.projection import Projection
from cellarwork.features.space import FeatureSettings, FeatureSpace
from cellarwork.features.vocabulary import TextSettings
from cellarwork.functions.vectors import alias_with_width
from tests.comparison import to_pandas


def eigenvalues(matrix):
    return np.linalg.eigvalsh(np.cov(matrix, rowvar=False))[::-1]


@pytest.mark.parametrize("rows", [4, 400])
def test_refinement_finds_component_spanning_low_variance_features(
    spark, monkeypatch, rows
):
    monkeypatch.setattr(projection, "EXACT_WIDTH", 20)
    monkeypatch.setattr(projection, "SPARE_AXES", 10)
    rng = np.random.default_rng(3)
    high_variance = 3 * rng.poisson(0.5, (rows, 30))
    correlated_low_variance = np.outer(np.arange(rows) % 2, np.ones(200))
    matrix = np.hstack([high_variance, correlated_low_variance])
    df = spark.createDataFrame([(Vectors.dense(row),) for row in matrix], ["vector"])
    fitted = Projection.fit(
        df.select(alias_with_width(F.col("vector"), "vector", 230)), "vector", 8
    )
    assert fitted.variances == pytest.approx(
        eigenvalues(matrix)[:8], rel=0.02, abs=1e-9
    )
    assert fitted.axes.T @ fitted.axes == pytest.approx(np.eye(8), abs=1e-12)


def test_wide_fit_is_accurate_across_panels_and_enforces_limits(spark, monkeypatch):
    width, rng = 2600, np.random.default_rng(4)
    topics = rng.random((12, width)) < 0.02
    matrix = topics[rng.integers(0, 12, 500)] * rng.poisson(1, (500, width))
    matrix += rng.random((500, width)) < 0.01
    rows = [
        (Vectors.sparse(width, np.flatnonzero(row), row[row > 0]),) for row in matrix
    ]
    df = spark.createDataFrame(rows, ["vector"]).select(
        alias_with_width(F.col("vector"), "vector", width)
    )
    monkeypatch.setattr(tall_matrix, "PANEL_BYTES", 8 * width * 70)
    fitted = Projection.fit(df, "vector", 20)
    expected_variances = (
        np.linalg.svd(matrix - matrix.mean(axis=0), compute_uv=False)[:20] ** 2 / 499
    )
    assert width > projection.EXACT_WIDTH
    assert (matrix @ fitted.axes).var(axis=0, ddof=1) == pytest.approx(
        expected_variances, rel=0.01
    )
    assert fitted.axes.T @ fitted.axes == pytest.approx(np.eye(20), abs=1e-10)

    monkeypatch.setattr(projection, "MAX_PASSES", 0)
    with pytest.raises(NotConvergedError):
        Projection.fit(df, "vector", 20)
    monkeypatch.setattr(projection, "MAX_AXES_BYTES", 1000)
    with pytest.raises(TooLargeError):
        fitted.project("vector", "reduced")


@pytest.fixture
def wide_vectors(spark, monkeypatch):
    """Generate count vectors in four partitions, with full covariance for 200 of 1,024 features."""
    monkeypatch.setattr(projection, "EXACT_WIDTH", 200)
    matrix = np.random.default_rng(6).poisson(20 / np.arange(20, 1044), (300, 1024))
    df = spark.createDataFrame([(Vectors.dense(row),) for row in matrix], ["vector"])
    return df.select(alias_with_width(F.col("vector"), "vector", 1024))


def test_wide_fit_stages_aggregated_blocks_instead_of_partial_sums(
    wide_vectors, monkeypatch
):
    original_stage = ScratchDir.stage
    block_counts = []

    def spy_stage(self, df, name):
        staged_df = original_stage(self, df, name)
        if "block" in staged_df.columns:
            block_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(ScratchDir, "stage", spy_stage)
    Projection.fit(wide_vectors, "vector", 5)
    assert set(block_counts) == {1024 // tall_matrix.BLOCK_ROWS}


def test_wide_fit_collects_cells_only_for_final_components(wide_vectors, monkeypatch):
    original_to_arrow = type(wide_vectors).toArrow
    collected_bytes = []

    def spy_to_arrow(self):
        table = original_to_arrow(self)
        if "cells" in table.column_names:
            collected_bytes.append(sum(map(len, table["cells"].to_pylist())))
        return table

    monkeypatch.setattr(type(wide_vectors), "toArrow", spy_to_arrow)
    Projection.fit(wide_vectors, "vector", 5)
    *intermediate_bytes, component_bytes = collected_bytes
    assert intermediate_bytes == [] and component_bytes == 8 * 1024 * 5


def test_wide_fit_collects_only_half_of_each_symmetric_matrix(
    wide_vectors, monkeypatch
):
    original_to_arrow = type(wide_vectors).toArrow
    collected_bytes = []

    def spy_to_arrow(self):
        table = original_to_arrow(self)
        if "start" in table.column_names:
            collected_bytes.append(table.nbytes)
        return table

    monkeypatch.setattr(type(wide_vectors), "toArrow", spy_to_arrow)
    Projection.fit(wide_vectors, "vector", 5)
    (covariance_bytes, *pass_bytes), subspace_dim = collected_bytes, 2 * (
        5 + projection.SPARE_AXES
    )
    assert (
        covariance_bytes < 4.5 * 200**2 and max(pass_bytes) < 4.5 * 2 * subspace_dim**2
    )


def test_each_pass_stages_basis_and_covariance_products_once(wide_vectors, monkeypatch):
    original_stage = ScratchDir.stage
    column_counts = []

    def spy_stage(self, df, name):
        staged_df = original_stage(self, df, name)
        if "cells" in staged_df.columns:
            column_counts.append(
                len(staged_df.first().cells) // tall_matrix.COLUMN_BYTES
            )
        return staged_df

    monkeypatch.setattr(ScratchDir, "stage", spy_stage)
    Projection.fit(wide_vectors, "vector", 5)
    basis_size = 5 + projection.SPARE_AXES
    assert column_counts == [
        basis_size,
        2 * basis_size,
        *[basis_size, 4 * basis_size] * (len(column_counts) // 2 - 1),
        5,
    ]


@pytest.fixture
def wide_notes(spark, monkeypatch):
    """Return synthetic descriptions and feature settings for 5 principal components.

    The full covariance is limited to 200 of the 300 generated words.
    """
    monkeypatch.setattr(projection, "EXACT_WIDTH", 200)
    words = [
        first + second
        for first in "abcdefghijklmno"
        for second in "abcdefghijklmnopqrst"
    ]
    counts = np.random.default_rng(9).poisson(20 / np.arange(20, 320), (200, 300))
    rows = [(None,), ("",), *[(" ".join(np.repeat(words, row)),) for row in counts]]
    settings = FeatureSettings(TextSettings(min_documents=2), (), (), components=5)
    return spark.createDataFrame(rows, "description string").coalesce(2), settings


def test_wide_text_fit_does_not_stage_per_row_vectors(wide_notes, monkeypatch):
    (descriptions_df, settings), original_stage, first_columns = (
        wide_notes,
        ScratchDir.stage,
        [],
    )

    def spy_stage(self, df, name):
        first_columns.append(df.columns[0])
        return original_stage(self, df, name)

    monkeypatch.setattr(ScratchDir, "stage", spy_stage)
    space = FeatureSpace.fit(descriptions_df, settings)
    assert set(first_columns) == {"block"}
    tfidf = np.array(
        [
            row.tfidf.toArray()
            for row in space.vocabulary.weigh(descriptions_df).collect()
        ]
    )
    fitted = space.projection
    expected_variances = eigenvalues(tfidf)
    assert fitted.total_variance == pytest.approx(expected_variances.sum(), rel=1e-10)
    assert fitted.variances == pytest.approx(
        (tfidf @ fitted.axes).var(axis=0, ddof=1), rel=1e-10
    )
    assert fitted.variances == pytest.approx(expected_variances[:5], rel=0.01)


def test_staged_components_are_exported_without_collecting(
    spark, wide_notes, monkeypatch, tmp_path
):
    with monkeypatch.context() as patch:
        patch.setattr(
            tall_matrix.TallMatrix, "panels", lambda *_: pytest.fail("Cells fetched.")
        )
        space = FeatureSpace.fit(*wide_notes, fetch_axes=False)
        for _ in range(2):
            portable.export_models(spark, space, str(tmp_path))
    (model,), fitted = (
        PipelineModel.load(str(tmp_path / "projection")).stages,
        space.projection,
    )
    assert np.array_equal(model.pc.toArray(), fitted.axes)
    assert np.array_equal(
        model.explainedVariance, fitted.variances / fitted.total_variance
    )
    rows = portable.load_models(spark, str(tmp_path)).transform(wide_notes[0]).collect()
    tfidf = np.array([row.tfidf.toArray() for row in rows])
    projected = np.array([row.tfidf_pca.toArray() for row in rows])
    assert projected == pytest.approx(tfidf @ fitted.axes, abs=1e-12)
