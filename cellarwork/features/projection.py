"""Principal component analysis (PCA) for high-dimensional sparse vectors.

MLlib's ``PCA`` builds and decomposes the full covariance matrix. At 31,000 terms that takes 8 GB
and hours on one machine, and more than 65,535 terms are unsupported. This module builds a dense
covariance matrix only for the ``EXACT_WIDTH`` highest-variance features. For wider vectors, its
eigenvectors initialize a few iterations that multiply by the full covariance, stored as a table of
sparse sums. The iterates are also stored, partitioned by feature range, so only small inner product
matrices are decomposed on the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.linalg import MatrixUDT, VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellarwork.errors import NotConvergedError, TooLargeError
from cellarwork.execution import ScratchDir, scratch_per_pass, stage, temporary_scratch
from cellarwork.features.outer_products import OuterProducts
from cellarwork.features.sparse import (
    SLICE_CELLS,
    SparseRows,
    VectorSource,
    to_arrow_lists,
    to_mllib_matrix,
    as_vectors,
    sum_over_rows,
)
from cellarwork.features.tall_matrix import TallMatrix, argmax_abs_rows
from cellarwork.functions.vectors import alias_with_width, get_vector_width
from cellarwork.sources.state import State

EXACT_WIDTH = 2048
SPARE_AXES = 100
MAX_PASSES = 40
# The axes are broadcast to every executor. This limit allows 500 for the largest vocabulary.
MAX_AXES_BYTES = 1 << 30
# The fit has converged when no variance grows by more than this fraction in one iteration.
CONVERGENCE_TOLERANCE = 0.003
# Variances below this fraction of the total are treated as floating-point noise.
MIN_VARIANCE_RATIO = 1e-9
# Eigenvalues of the normalized Gram matrix at or below this value indicate linear dependence.
LINEAR_DEPENDENCE_TOLERANCE = 1e-7


@dataclass(frozen=True, eq=False)
class StagedComponents:
    """Principal axes for ``width`` features, staged as a table before sign normalization."""

    matrix: TallMatrix
    width: int

    def fetch(self) -> np.ndarray:
        return _normalize_signs(
            np.hstack(list(self.matrix.panels(0, self.matrix.columns)))[: self.width]
        )

    def as_table(self, column: str) -> DataFrame:
        """Return the ``fetch`` result as a one-row MLlib matrix DataFrame, without collecting."""
        width = self.width

        def build_matrix_batch(padded_axes: np.ndarray) -> pa.RecordBatch:
            axes = padded_axes[:width]
            axes *= _component_signs(axes)
            return pa.record_batch({column: to_mllib_matrix(axes)})

        return self.matrix.as_one_row(
            build_matrix_batch, StructType().add(column, MatrixUDT())
        )

    def strongest(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        top_loadings = self.matrix.largest_cells(self.width, count).toArrow()
        top_loadings = top_loadings.sort_by(
            [("rank", "ascending"), ("column", "ascending")]
        )
        indices, values, signs = (
            top_loadings[x].to_numpy().reshape(-1, self.matrix.columns)
            for x in ("row", "value", "sign")
        )
        return indices, values * signs


@dataclass(frozen=True, eq=False)
class Projection:
    """A fitted PCA model with orthonormal ``axes`` as columns, ordered by descending variance."""

    loadings: np.ndarray | StagedComponents
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        vector_col: str,
        components: int,
        source: VectorSource | None = None,
        fetch_axes: bool = True,
    ) -> "Projection":
        """Fit the top ``components`` axes of the sample covariance, capped at the vector width.

        If ``source`` provides the same vectors, each task reads and aggregates them in one worker
        without staging a copy. If ``fetch_axes`` is false, a wide fit leaves its axes in a staged
        table until the full matrix is needed.
        """
        width = get_vector_width(rows, vector_col)
        count = min(components, width)
        if count == 0:
            return cls(np.zeros((width, 0)), np.zeros(0), 0.0)
        _validate_broadcast_size(width, count)
        if width <= max(EXACT_WIDTH, count + SPARE_AXES):
            return cls.of_covariance(
                _compute_covariance(rows, vector_col, width, source), count
            )
        with temporary_scratch(rows.sparkSession) as scratch:
            return _fit_wide_pca(
                *_compute_sufficient_stats(rows, vector_col, source, scratch),
                count,
                fetch_axes,
            )

    @classmethod
    def of_covariance(cls, covariance: np.ndarray, count: int) -> "Projection":
        variances, axes = _top_eigenpairs(covariance, count)
        return _build_projection(
            _normalize_signs(axes), variances, float(np.trace(covariance))
        )

    @property
    def components(self) -> int:
        return len(self.variances)

    @cached_property
    def axes(self) -> np.ndarray:
        return (
            self.loadings.fetch()
            if isinstance(self.loadings, StagedComponents)
            else self.loadings
        )

    def strongest(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and values of the top ``count`` loadings by magnitude, as (rank, axis)."""
        if isinstance(self.loadings, StagedComponents):
            return self.loadings.strongest(count)
        indices = argmax_abs_rows(self.axes, count)
        return indices, np.take_along_axis(self.axes, indices, axis=0)

    def project(
        self, vector_col: str, output: str, split_batches: bool = True
    ) -> Column:
        """Project a vector column onto the axes as dense vectors, without centering (as in MLlib).

        The vector is the UDF's only argument, so weighting and projection can run in one worker.
        Projections onto many axes are much larger than the sparse input, so ``split_batches`` emits
        them in smaller batches. Disabling it lets the UDF share a worker with non-iterator UDFs.
        """
        broadcast_axes = self.shared_axes
        batch_size = 1 + SLICE_CELLS // max(self.components, 1)

        def project_batch(vectors: pa.Array) -> pa.Array:
            return as_vectors(
                to_arrow_lists(
                    SparseRows.from_vectors(vectors).times(broadcast_axes.value)
                )
            )

        def project_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                for offset in range(0, len(vectors), batch_size):
                    yield project_batch(vectors.slice(offset, batch_size))

        project_udf = F.arrow_udf(VectorUDT())(
            project_slices if split_batches else project_batch
        )
        return alias_with_width(project_udf(vector_col), output, self.components)

    def unit_scaler(self) -> Callable[[SparseRows], SparseRows]:
        """Return an executor-side function that scales rows to a projected norm of 1 (or zero)."""
        broadcast_axes = self.shared_axes

        def normalize(batch: SparseRows) -> SparseRows:
            norms = np.repeat(batch.product_lengths(broadcast_axes.value), batch.sizes)
            return replace(
                batch, values=batch.values / np.where(norms > 0, norms, np.inf)
            )

        return normalize

    def projected_moments(
        self, rows: DataFrame, vector_col: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the mean and sample covariance of a vector column after projection."""
        broadcast_axes = self.shared_axes
        size = self.components + 1

        def accumulate(total: np.ndarray, batch: SparseRows) -> None:
            augmented = np.column_stack(
                [batch.times(broadcast_axes.value), np.ones(len(batch))]
            )
            total += augmented.T @ augmented

        return _compute_moments(
            sum_over_rows(rows, vector_col, (size, size), accumulate)
        )

    def explained_variance(self) -> pa.Table:
        """Return explained variance and its ratio per component; empty if total variance is 0."""
        variances = self.variances if self.total_variance > 0 else np.zeros(0)
        variance_ratios = variances / self.total_variance
        return pa.table(
            {
                "component": np.arange(1, len(variances) + 1, dtype=np.int32),
                "variance": variances,
                "share": variance_ratios,
                "cumulative_share": np.cumsum(variance_ratios),
            }
        )

    def state(self) -> State:
        indices = np.arange(len(self.axes), dtype=np.int32)
        return State(
            {
                "variances": self.variances.tolist(),
                "total_variance": self.total_variance,
            },
            {
                "axes": pa.table(
                    {"slot": indices, "loadings": to_arrow_lists(self.axes)}
                )
            },
        )

    @classmethod
    def from_state(cls, state: State) -> "Projection":
        variances = np.array(state.parameters["variances"])
        loadings = (
            state.tables["axes"].toArrow().sort_by("slot")["loadings"].combine_chunks()
        )
        axes = loadings.flatten().to_numpy().reshape(len(loadings), len(variances))
        return cls(axes, variances, state.parameters["total_variance"])

    @cached_property
    def shared_axes(self) -> Broadcast:
        _validate_broadcast_size(*self.axes.shape)
        return SparkSession.active().sparkContext.broadcast(self.axes)


def _validate_broadcast_size(width: int, components: int) -> None:
    if 8 * width * components > MAX_AXES_BYTES:
        raise TooLargeError(
            f"{components} axes of {width:,} slots are too large to broadcast."
        )


def _compute_moments(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and sample covariance from the Gram matrix of vectors augmented with a 1."""
    count, sums = gram[-1, -1], gram[-1, :-1]
    mean = sums / max(count, 1)
    return mean, (gram[:-1, :-1] - np.outer(sums, mean)) / max(count - 1, 1)


def _compute_covariance(
    rows: DataFrame, vector_col: str, width: int, source: VectorSource | None
) -> np.ndarray:
    def accumulate(total: np.ndarray, batch: SparseRows) -> None:
        batch.add_outer_products(total)
        total[-1] += np.append(
            np.bincount(batch.slots, batch.values, width), len(batch)
        )

    shape = width + 1, width + 1
    if source:
        return _compute_moments(source.summed(shape, accumulate))[1]
    return _compute_moments(sum_over_rows(rows, vector_col, shape, accumulate))[1]


def _top_eigenpairs(
    symmetric_matrix: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    return eigenvalues[::-1][:count], np.ascontiguousarray(
        eigenvectors[:, ::-1][:, :count]
    )


def _normalize_signs(axes: np.ndarray) -> np.ndarray:
    """Flip each axis so its largest-magnitude loading is positive, making signs reproducible."""
    return np.ascontiguousarray(axes * _component_signs(axes))


def _component_signs(axes: np.ndarray) -> np.ndarray:
    return np.sign([axis[np.abs(axis).argmax()] for axis in axes.T])


def _build_projection(
    axes: np.ndarray | StagedComponents, variances: np.ndarray, total: float
) -> Projection:
    return Projection(
        axes, np.where(variances >= MIN_VARIANCE_RATIO * total, variances, 0.0), total
    )


def _compute_sufficient_stats(
    rows: DataFrame, vector_col: str, source: VectorSource | None, scratch: ScratchDir
) -> tuple[OuterProducts, np.ndarray]:
    """Compute the summed outer products and per-feature variances needed for a wide fit."""
    if source:
        outer_products = OuterProducts.of_source(source, scratch)
        return outer_products, outer_products.variances()
    rows = scratch.stage(rows.select(vector_col), "vectors")
    summary = Summarizer.metrics("count", "mean", "variance").summary(F.col(vector_col))
    row_count, mean, variances = rows.select(summary).first()[0]
    return (
        OuterProducts.store(rows, vector_col, row_count, mean.toArray(), scratch),
        variances.toArray(),
    )


def _fit_wide_pca(
    outer_products: OuterProducts,
    feature_variances: np.ndarray,
    count: int,
    fetch_axes: bool,
) -> Projection:
    total = float(feature_variances.sum())
    num_axes = count + SPARE_AXES
    noise_floor = MIN_VARIANCE_RATIO * total
    mean = outer_products.mean
    spark = outer_products.pieces.sparkSession
    top_indices = np.sort(
        np.argsort(-feature_variances, kind="stable")[: max(EXACT_WIDTH, num_axes)]
    )
    _, initial_axes = _top_eigenpairs(outer_products.covariance(top_indices), num_axes)
    # Each iteration takes the axes, their covariance products and their residuals. It multiplies
    # the residuals by the covariance and keeps the top axes in the span of the axes and residuals.
    # The initial axes and residuals are only search directions, so rounding loses no accuracy.
    directions = TallMatrix.of_rows(
        spark, len(mean), top_indices, np.float32(initial_axes)
    )
    axes_and_products, variances = None, -np.inf
    with scratch_per_pass(spark) as next_scratch:
        for _ in range(MAX_PASSES):
            scratch = next_scratch()
            matrix = directions.stored(scratch).with_covariance_image(
                num_axes, outer_products, scratch, axes_and_products
            )
            prev_variances, (variances, axis_coeffs) = (
                variances,
                _solve_subspace_eigenproblem(matrix, num_axes, noise_floor),
            )
            if np.all(
                (
                    variances - prev_variances
                    <= CONVERGENCE_TOLERANCE * variances + noise_floor
                )[:count]
            ):
                final_axes = matrix.times(axis_coeffs[:, :count])
                if fetch_axes:
                    axes = StagedComponents(
                        final_axes.stored(next_scratch()), len(mean)
                    ).fetch()
                else:
                    axes = StagedComponents(
                        replace(final_axes, tiles=stage(final_axes.tiles, "axes")),
                        len(mean),
                    )
                return _build_projection(axes, variances[:count], total)
            product_coeffs = np.roll(axis_coeffs, num_axes, axis=0)
            axes_and_products = matrix.times(np.hstack([axis_coeffs, product_coeffs]))
            directions = matrix.times(
                product_coeffs - axis_coeffs * variances, rounded=num_axes
            )
    raise NotConvergedError(
        f"The principal axes were still moving after {MAX_PASSES} passes."
    )


def _solve_subspace_eigenproblem(
    matrix: TallMatrix, count: int, noise_floor: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a subspace's top variances and the coefficients of their axes (Rayleigh-Ritz).

    The coefficients apply to the columns of ``matrix``, which come in groups of ``count``: axes and
    their covariance products, optionally followed by residuals and their covariance products.
    Residuals with a norm at or below ``noise_floor`` are ignored.
    """
    basis_cols = np.flatnonzero(np.arange(matrix.columns) // count % 2 == 0)
    gram, covariances = matrix.inner_products(
        basis_cols, basis_cols, basis_cols + count
    )
    norms = np.sqrt(np.diag(gram))
    scales = 1 / np.where((basis_cols < count) | (norms > noise_floor), norms, np.inf)
    eigenvalues, eigenvectors = np.linalg.eigh(gram * np.outer(scales, scales))
    is_independent = eigenvalues > LINEAR_DEPENDENCE_TOLERANCE
    to_orthonormal = (
        scales[:, None]
        * eigenvectors[:, is_independent]
        / np.sqrt(eigenvalues[is_independent])
    )
    variances, rotation = _top_eigenpairs(
        to_orthonormal.T @ covariances @ to_orthonormal, count
    )
    axis_coeffs = np.zeros((matrix.columns, count))
    axis_coeffs[basis_cols] = to_orthonormal @ rotation
    return variances, axis_coeffs
