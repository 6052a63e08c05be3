"""Tests for stored outer-product sums against NumPy, using synthetic vectors."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from cellarwork.execution import ScratchDir, staged
from cellarwork.features import outer_products
from cellarwork.features.outer_products import STRIPE_COLUMNS, OuterProducts
from cellarwork.features.tall_matrix import TallMatrix

SIZE, WIDTH = 60, 2 * STRIPE_COLUMNS + 100


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Store outer-product sums for sparse rows, including one empty and two much denser rows.

    The staged input rows are deleted once the sums are stored.
    """
    rng = np.random.default_rng(7)
    scratch = ScratchDir(str(tmp_path_factory.mktemp("sums")))
    matrix = rng.poisson(
        np.append([0, 0.4, 0.4], [0.01] * (SIZE - 3))[:, None], (SIZE, WIDTH)
    )
    rows = [
        (Vectors.sparse(WIDTH, np.flatnonzero(row), row[row > 0]),) for row in matrix
    ]
    with staged(spark.createDataFrame(rows, ["vector"]), "vectors") as df:
        sums = OuterProducts.store(df, "vector", SIZE, matrix.mean(axis=0), scratch)
    return matrix, sums, scratch


def test_covariance_product_does_not_require_input_rows(spark, stored):
    matrix, sums, scratch = stored
    columns = np.random.default_rng(8).random((WIDTH, 3), np.float32)
    basis = TallMatrix.of_rows(spark, WIDTH, np.arange(WIDTH), columns)
    (actual,) = basis.with_covariance_image(3, sums, scratch).panels(3, 6)
    centered = matrix - matrix.mean(axis=0)
    assert np.allclose(
        actual[:WIDTH], centered.T @ (centered @ columns) / (SIZE - 1), rtol=1e-10
    )


def test_covariance_of_feature_subset_matches_numpy(stored):
    (matrix, sums, _), indices = stored, np.arange(0, WIDTH, 7)
    assert np.allclose(
        sums.covariance(indices), np.cov(matrix[:, indices], rowvar=False), rtol=1e-10
    )


@pytest.mark.parametrize(
    ("value", "size"),
    [(255, 1), (256, 2), (1 << 16, 4), (1 << 32, 8), (0.5, 8), (-1, 8)],
)
def test_sums_are_encoded_losslessly_in_smallest_dtype(value, size):
    (batch,) = outer_products._encode_sparse_blocks(
        (np.array([3, 4]), np.array([1, 2]), np.array([1, value]))
    )
    (block,) = outer_products.decode_sparse_blocks([batch])
    assert block.sums.tolist() == [1, value]
    assert len(batch["sums"][0].as_py()) == 2 * size
