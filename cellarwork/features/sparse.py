"""Sparse vector operations on Arrow batches and distributed matrix aggregation."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cellarwork.functions.vectors import vector_indices, vector_values

# Limit temporary arrays to roughly this many elements so they fit in the CPU cache.
CHUNK_CELLS = 1 << 17
SLICE_CELLS = 1 << 19
# Each slice stores a bitmap of its non-zero cells in ``filled`` and their contents in ``values``.
SLICE_SCHEMA = "start long, filled binary, values binary"


def to_sparse_columns(vector_col: Column | str) -> list[Column]:
    """Split a vector into the ``slots`` and ``values`` columns for ``SparseRows.from_arrow``."""
    return [
        vector_indices(vector_col).alias("slots"),
        vector_values(vector_col).alias("values"),
    ]


@dataclass(frozen=True)
class SparseRows:
    """A CSR-like batch of vectors: per-row entry counts plus concatenated indices and values."""

    sizes: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, slots: pa.ListArray, values: pa.ListArray) -> "SparseRows":
        sizes = slots.value_lengths().to_numpy()
        return cls(sizes, slots.flatten().to_numpy(), values.flatten().to_numpy())

    @classmethod
    def from_vectors(cls, vectors: pa.StructArray) -> "SparseRows":
        """Build a batch from MLlib vector structs. Dense vectors get an entry for every index."""
        vector_types, _, indices, values = vectors.flatten()
        sizes = values.value_lengths().to_numpy()
        is_dense = vector_types.to_numpy() == 1
        dense_mask = np.repeat(is_dense, sizes)
        widths = sizes[is_dense]
        slots = np.empty(len(dense_mask), np.int32)
        slots[dense_mask] = np.arange(widths.sum()) - np.repeat(
            np.cumsum(widths) - widths, widths
        )
        slots[~dense_mask] = indices.flatten().to_numpy()
        return cls(sizes, slots, values.flatten().to_numpy())

    def __len__(self) -> int:
        return len(self.sizes)

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners(), entry_values, len(self))

    def within(self, indices: np.ndarray) -> "SparseRows":
        """Select the columns at ``indices`` (sorted ascending) and reindex them from 0."""
        mask = np.isin(self.slots, indices)
        sizes = np.bincount(self.owners()[mask], minlength=len(self))
        return SparseRows(
            sizes, np.searchsorted(indices, self.slots[mask]), self.values[mask]
        )

    def below(self, width: int) -> "SparseRows":
        """Select the first ``width`` columns."""
        mask = self.slots < width
        dropped_entry_rows = np.searchsorted(
            np.cumsum(self.sizes), np.flatnonzero(~mask), side="right"
        )
        sizes = self.sizes - np.bincount(dropped_entry_rows, minlength=len(self))
        return SparseRows(sizes, self.slots[mask], self.values[mask])

    def preceded_by(
        self, slots: np.ndarray, values: np.ndarray, width: int
    ) -> "SparseRows":
        """Shift indices up by ``width`` and prepend each row's non-zero ``values`` at ``slots``."""
        is_nonzero = values != 0
        nonzero_counts = is_nonzero.sum(axis=1)
        insert_offsets = np.repeat(np.cumsum(self.sizes) - self.sizes, nonzero_counts)
        return SparseRows(
            self.sizes + nonzero_counts,
            np.insert(self.slots + width, insert_offsets, slots[is_nonzero]),
            np.insert(self.values, insert_offsets, values[is_nonzero]),
        )

    def as_vectors(self, width: int) -> pa.StructArray:
        offsets = np.append(0, np.cumsum(self.sizes)).astype(np.int32)
        arrays = (self.values, self.slots.astype(np.int32))
        return as_vectors(
            *[pa.ListArray.from_arrays(offsets, array) for array in arrays], width
        )

    def transposed(self, width: int) -> "SparseRows":
        order = np.argsort(self.slots, kind="stable")
        sizes = np.bincount(self.slots, minlength=width)
        return SparseRows(sizes, self.owners()[order], self.values[order])

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix. Each row's result is independent of the other rows."""
        product = np.zeros(
            (len(self), matrix.shape[1]), np.result_type(self.values, matrix)
        )
        for row_indices, chunk in self._products(matrix):
            product[row_indices] = chunk
        return product

    def product_lengths(self, matrix: np.ndarray) -> np.ndarray:
        """Compute the row-wise L2 norms of ``times`` without materializing the full product."""
        squared_norms = np.zeros(len(self))
        for row_indices, chunk in self._products(matrix):
            squared_norms[row_indices] = np.square(chunk, out=chunk).sum(axis=1)
        return np.sqrt(squared_norms)

    def dense_chunks(
        self, width: int, max_cells: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (row slice, dense matrix) chunks of roughly ``max_cells`` elements each."""
        chunk_size = 1 + max_cells // max(width, 1)
        offsets = np.cumsum(self.sizes) - self.sizes
        for start in range(0, len(self), chunk_size):
            sizes = self.sizes[start : start + chunk_size]
            dense_offsets = np.repeat(np.arange(len(sizes)) * width, sizes)
            entry_slice = slice(offsets[start], offsets[start] + len(dense_offsets))
            dense = np.zeros((len(sizes), width), self.values.dtype)
            dense.reshape(-1)[dense_offsets + self.slots[entry_slice]] = self.values[
                entry_slice
            ]
            yield slice(start, start + chunk_size), dense

    def add_outer_products(self, total: np.ndarray) -> None:
        """Add each row's outer product with itself to the square matrix ``total`` in place."""
        for _, slots, values in self._rectangles(lambda size: size * size):
            flat_indices = (
                slots[:, :, None].astype(np.int64) * total.shape[1] + slots[:, None, :]
            )
            products = values[:, :, None] * values[:, None, :]
            np.add.at(total.reshape(-1), flat_indices.reshape(-1), products.reshape(-1))

    def add_lower_products(self, total: np.ndarray) -> None:
        """Like ``add_outer_products``, but lower triangle only. Requires ascending indices."""
        tril_rows = tril_cols = np.zeros(0, int)
        for _, slots, values in self._rectangles(lambda size: size * size):
            if len(tril_rows) != slots.shape[1] * (slots.shape[1] + 1) // 2:
                tril_rows, tril_cols = np.tril_indices(slots.shape[1])
            slots = slots.T.astype(np.int64, order="C")
            values = np.ascontiguousarray(values.T)
            flat_indices = (slots * total.shape[1])[tril_rows] + slots[tril_cols]
            np.add.at(
                total.reshape(-1),
                flat_indices.ravel(),
                (values[tril_rows] * values[tril_cols]).ravel(),
            )

    def _products(self, matrix: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Multiply the non-empty rows by ``matrix``, yielding (row indices, product) chunks."""
        # ``take`` is faster than indexing, but would copy a non-contiguous matrix on every call.
        matrix = np.ascontiguousarray(matrix)
        for row_indices, slots, values in self._rectangles(
            lambda size: size * matrix.shape[1]
        ):
            yield row_indices, (values[:, None, :] @ matrix.take(slots, axis=0))[:, 0]

    def _rectangles(
        self, cells_per_row: Callable[[int], int]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Group rows by entry count and yield (row indices, slot matrix, value matrix) chunks."""
        offsets = np.cumsum(self.sizes) - self.sizes
        for size in np.unique(self.sizes[self.sizes > 0]).tolist():
            same_size_rows = np.flatnonzero(self.sizes == size)
            chunk_size = max(CHUNK_CELLS // max(cells_per_row(size), 1), 1)
            for start in range(0, len(same_size_rows), chunk_size):
                row_indices = same_size_rows[start : start + chunk_size]
                entry_indices = offsets[row_indices, None] + np.arange(size)
                yield row_indices, self.slots.take(entry_indices), self.values.take(
                    entry_indices
                )


@dataclass(frozen=True, eq=False)
class VectorSource:
    """A source of ``size`` vectors with a known ``mean``, read on executors from ``rows``.

    ``read`` converts a batch to vectors that must still be multiplied by the per-slot ``scales``.
    """

    rows: DataFrame
    read: Callable[[pa.RecordBatch], SparseRows]
    size: int
    mean: np.ndarray
    scales: np.ndarray

    def summed(
        self,
        shape: tuple[int, int],
        accumulate: Callable[[np.ndarray, SparseRows], None],
    ) -> np.ndarray:
        """Aggregate the scaled vectors into a matrix by calling ``accumulate`` on each batch."""
        read, scales = self.read, self.scales

        def add_vectors(total: np.ndarray, batch: pa.RecordBatch) -> None:
            vectors = read(batch)
            accumulate(
                total, replace(vectors, values=vectors.values * scales[vectors.slots])
            )

        return sum_over_batches(coalesce_splits(self.rows), shape, add_vectors)


def vectors_in(batch: pa.RecordBatch) -> SparseRows:
    """Read vectors from a batch containing the columns produced by ``to_sparse_columns``."""
    return SparseRows.from_arrow(batch["slots"], batch["values"])


def to_arrow_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.reshape(-1))


def as_vectors(
    values: pa.Array, slots: pa.Array | None = None, width: int = 0
) -> pa.StructArray:
    """Convert Arrow lists to MLlib vector structs: sparse if ``slots`` is given, else dense."""
    count, is_dense = len(values), slots is None
    return pa.StructArray.from_arrays(
        [
            pa.array(np.full(count, is_dense, np.int8)),
            (
                pa.nulls(count, pa.int32())
                if is_dense
                else pa.array(np.full(count, width, np.int32))
            ),
            pa.nulls(count, pa.list_(pa.int32())) if is_dense else slots,
            values,
        ],
        ["type", "size", "indices", "values"],
    )


def to_mllib_matrix(cells: np.ndarray) -> pa.StructArray:
    """Convert a dense matrix to a single MLlib matrix struct in row-major order."""
    null_list = pa.nulls(1, pa.list_(pa.int32()))
    fields = {
        "type": pa.array([1], pa.int8()),
        "numRows": pa.array([cells.shape[0]], pa.int32()),
        "numCols": pa.array([cells.shape[1]], pa.int32()),
        "colPtrs": null_list,
        "rowIndices": null_list,
        "values": to_arrow_lists(cells.reshape(1, -1)),
        "isTransposed": pa.array([True]),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def coalesce_splits(rows: DataFrame) -> DataFrame:
    """Coalesce input splits into fewer partitions to limit the number of per-task matrices."""
    return rows.coalesce(4 * rows.sparkSession.sparkContext.defaultParallelism)


def sum_over_rows(
    rows: DataFrame,
    vector_col: str,
    shape: tuple[int, int],
    accumulate: Callable[[np.ndarray, SparseRows], None],
) -> np.ndarray:
    """Aggregate a vector column into a matrix by calling ``accumulate`` on each batch."""

    def add_vectors(total: np.ndarray, batch: pa.RecordBatch) -> None:
        accumulate(total, vectors_in(batch))

    vectors_df = coalesce_splits(rows.select(*to_sparse_columns(vector_col)))
    return sum_over_batches(vectors_df, shape, add_vectors)


def sum_over_batches(
    rows: DataFrame,
    shape: tuple[int, int],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Aggregate a DataFrame into a matrix by calling ``accumulate`` on each Arrow batch.

    Each task builds a partial matrix. The non-zero cells are shuffled by slice and summed in
    parallel, so the driver receives a single matrix regardless of the number of tasks.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in batches:
            accumulate(partial_sum, batch)
        for start in range(0, partial_sum.size, SLICE_CELLS):
            yield _encode_slice(
                start, partial_sum.reshape(-1)[start : start + SLICE_CELLS]
            )

    def merge_slices(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(SLICE_CELLS)
        for _, bitmap, values in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            _add_slice(cells, bitmap, values)
        yield _encode_slice(key[0].as_py(), cells)

    partials_df = rows.mapInArrow(aggregate_partition, SLICE_SCHEMA)
    slices = (
        partials_df.groupBy("start").applyInArrow(merge_slices, SLICE_SCHEMA).toArrow()
    )
    total = np.zeros(shape)
    for start, bitmap, values in zip(*slices.columns):
        _add_slice(total.reshape(-1)[start.as_py() :], bitmap, values)
    return total


def symmetrize_upper(upper: np.ndarray) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle."""
    return upper + np.triu(upper, 1).T


def _encode_slice(start: int, cells: np.ndarray) -> pa.RecordBatch:
    is_nonzero = cells != 0
    bitmap = np.packbits(is_nonzero).tobytes().rstrip(b"\0")
    values = cells[is_nonzero].tobytes()
    return pa.record_batch({"start": [start], "filled": [bitmap], "values": [values]})


def _add_slice(cells: np.ndarray, filled: pa.Scalar, values: pa.Scalar) -> None:
    is_nonzero = np.unpackbits(np.frombuffer(filled.as_py(), np.uint8)).view(bool)
    cells[np.flatnonzero(is_nonzero)] += np.frombuffer(values.as_py())
