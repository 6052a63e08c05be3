"""The Gram matrix (sum of outer products) of wide sparse vectors, stored as a table of blocks.

For term weights this is the term co-occurrence matrix. Building it takes one pass over the data.
The cost of multiplying by it then depends only on its non-zero entries, not the input row count.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarwork.execution import ScratchDir
from cellarwork.features.sparse import (
    SparseRows,
    VectorSource,
    coalesce_splits,
    symmetrize_upper,
    to_sparse_columns,
    sum_over_batches,
    vectors_in,
)

# A sparse block is the intersection of a row block (``block``) and a column stripe (``strip``).
BLOCK_ROWS = 256
STRIPE_COLUMNS = 2048
SPARSE_BLOCK_CELLS = BLOCK_ROWS * STRIPE_COLUMNS
SPARSE_BLOCK_SCHEMA = "block long, strip long, places binary, sums binary"
# The dtype of a block's sums, keyed by bytes per entry.
SUM_DTYPES = {1: np.uint8, 2: np.uint16, 4: np.uint32, 8: np.float64}
# Approximate number of rare-feature products a task buffers before aggregating and flushing them.
MAX_BUFFERED_PAIRS = 1 << 19
# Columns with at least this many entries in a block are faster to multiply in dense form.
DENSE_COLUMN_CELLS = 8

CooEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


class SparseBlock(NamedTuple):
    """Non-zero entries in row-major order. ``rows`` and ``columns`` are block-local indices."""

    block: int
    strip: int
    rows: np.ndarray
    columns: np.ndarray
    sums: np.ndarray

    def cells(self) -> CooEntries:
        """Return the entries in COO format, with global row and column indices."""
        row_offset = self.block * BLOCK_ROWS
        column_offset = self.strip * STRIPE_COLUMNS
        return self.rows + row_offset, self.columns + column_offset, self.sums

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply this block by ``matrix``, which has one row per column of the block's stripe."""
        is_dense_column = np.bincount(self.columns) >= DENSE_COLUMN_CELLS
        dense = np.zeros((BLOCK_ROWS, is_dense_column.sum()))
        dense_mask = is_dense_column[self.columns]
        dense_indices = np.cumsum(is_dense_column) - 1
        dense[self.rows[dense_mask], dense_indices[self.columns[dense_mask]]] = (
            self.sums[dense_mask]
        )
        row_sizes = np.bincount(self.rows[~dense_mask], minlength=BLOCK_ROWS)
        sparse = SparseRows(
            row_sizes, self.columns[~dense_mask], self.sums[~dense_mask]
        )
        return dense @ matrix[np.flatnonzero(is_dense_column)] + sparse.times(matrix)


@dataclass(frozen=True)
class OuterProducts:
    """The Gram matrix of ``size`` vectors with the given ``mean``. Empty blocks are not stored."""

    pieces: DataFrame
    size: int
    mean: np.ndarray

    @classmethod
    def store(
        cls,
        df: DataFrame,
        vector_col: str,
        size: int,
        mean: np.ndarray,
        scratch: ScratchDir,
    ) -> "OuterProducts":
        """Compute and stage the Gram matrix of a vector column."""
        sparse_df = df.select(*to_sparse_columns(vector_col))
        source = VectorSource(sparse_df, vectors_in, size, mean, np.ones(len(mean)))
        return cls.of_source(source, scratch)

    @classmethod
    def of_source(cls, source: VectorSource, scratch: ScratchDir) -> "OuterProducts":
        """Sum the lower triangle and then mirror it, to avoid task skew from frequent features.

        Scaling is applied last, so products of counts go through both shuffles as small integers.
        """
        df = coalesce_splits(source.rows)
        read_vectors = source.read
        scales = source.scales

        def merge_and_scale(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows, columns, sums = _merge_partial_sums(batches)
            yield from _encode_sparse_blocks(
                (rows, columns, sums * (scales[rows] * scales[columns]))
            )

        partial_sums_df = df.mapInArrow(
            lambda batches: _sum_lower_triangle(map(read_vectors, batches)),
            SPARSE_BLOCK_SCHEMA,
        )
        triangles_df = partial_sums_df.groupBy("block", "strip").applyInArrow(
            _symmetrize_blocks, SPARSE_BLOCK_SCHEMA
        )
        grouped_blocks = triangles_df.repartition("block").groupBy("block", "strip")
        blocks_df = scratch.stage(
            grouped_blocks.applyInArrow(merge_and_scale, SPARSE_BLOCK_SCHEMA), "pairs"
        )
        return cls(blocks_df, source.size, source.mean)

    def shares(self) -> list[DataFrame]:
        """Return one DataFrame per staged file. A row block never spans multiple files."""
        reader = self.pieces.sparkSession.read.schema(SPARSE_BLOCK_SCHEMA)
        return [
            reader.parquet(unquote(path)) for path in sorted(self.pieces.inputFiles())
        ]

    def variances(self) -> np.ndarray:
        """Return the sample variance of each feature."""

        def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
            for rows, columns, sums in map(
                SparseBlock.cells, decode_sparse_blocks([batch])
            ):
                total[0, rows[rows == columns]] = sums[rows == columns]

        on_diagonal = F.col("strip") == F.floor(
            F.col("block") * BLOCK_ROWS / STRIPE_COLUMNS
        )
        sum_squares = sum_over_batches(
            self.pieces.filter(on_diagonal), (1, len(self.mean)), accumulate
        )
        return (sum_squares[0] - self.size * self.mean**2).clip(min=0) / max(
            self.size - 1, 1
        )

    def covariance(self, indices: np.ndarray) -> np.ndarray:
        """Return the sample covariance matrix for a small, ascending set of feature ``indices``."""
        positions = np.full(len(self.mean), -1)
        positions[indices] = np.arange(len(indices))

        def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
            for rows, columns, sums in map(
                SparseBlock.cells, decode_sparse_blocks([batch])
            ):
                rows = positions[rows]
                columns = positions[columns]
                upper_mask = (rows >= 0) & (columns >= rows)
                total[rows[upper_mask], columns[upper_mask]] = sums[upper_mask]

        gram_matrix = symmetrize_upper(
            sum_over_batches(self.pieces, (len(indices), len(indices)), accumulate)
        )
        mean = self.mean[indices]
        return (gram_matrix - self.size * np.outer(mean, mean)) / max(self.size - 1, 1)


def decode_sparse_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[SparseBlock]:
    for row_block, stripe, flat_indices, sums in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        rows, columns = np.divmod(
            np.frombuffer(flat_indices.as_buffer(), np.int32), STRIPE_COLUMNS
        )
        sums = np.frombuffer(
            sums.as_buffer(), SUM_DTYPES[sums.as_buffer().size // len(rows)]
        )
        yield SparseBlock(
            row_block.as_py(),
            stripe.as_py(),
            rows,
            columns,
            sums.astype(float, copy=False),
        )


def _sum_lower_triangle(batches: Iterator[SparseRows]) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sums of the lower triangle.

    The leading features, which hold the frequent terms, are accumulated in place in a dense array.
    """
    head_sums, buffer = np.zeros((STRIPE_COLUMNS, STRIPE_COLUMNS)), []
    for vectors in batches:
        vectors.below(STRIPE_COLUMNS).add_lower_products(head_sums)
        for pairs in _iter_tail_products(vectors):
            buffer.append(pairs)
            if sum(len(rows) for rows, _, _ in buffer) >= MAX_BUFFERED_PAIRS:
                yield from _encode_sparse_blocks(*buffer)
                buffer = []
    yield from _encode_sparse_blocks(*buffer)
    for row_offset in range(0, STRIPE_COLUMNS, BLOCK_ROWS):
        rows, columns = np.nonzero(
            np.tril(head_sums[row_offset : row_offset + BLOCK_ROWS] != 0, row_offset)
        )
        yield from _encode_sparse_blocks(
            (rows + row_offset, columns, head_sums[rows + row_offset, columns])
        )


def _iter_tail_products(vectors: SparseRows) -> Iterator[CooEntries]:
    """Yield the lower-triangle products of entries past the first stripe, in bounded chunks."""
    tail_entries = np.flatnonzero(vectors.slots >= STRIPE_COLUMNS)
    pair_counts = (
        tail_entries
        + 1
        - (np.cumsum(vectors.sizes) - vectors.sizes)[vectors.owners()[tail_entries]]
    )
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // MAX_BUFFERED_PAIRS)) + 1
    )
    for entries, counts in zip(
        np.split(tail_entries, split_points), np.split(pair_counts, split_points)
    ):
        left = np.repeat(entries, counts)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(counts), counts)
        yield vectors.slots[left], vectors.slots[right], vectors.values[
            left
        ] * vectors.values[right]


def _encode_sparse_blocks(*chunks: CooEntries) -> Iterator[pa.RecordBatch]:
    """Encode COO entries as one row per non-empty block, summing duplicate coordinates."""
    if not any(len(rows) for rows, _, _ in chunks):
        return
    rows, columns, values = map(np.concatenate, zip(*chunks))
    num_stripes = int(columns.max()) // STRIPE_COLUMNS + 1
    keys = (
        rows.astype(np.int64) // BLOCK_ROWS * num_stripes + columns // STRIPE_COLUMNS
    ) * SPARSE_BLOCK_CELLS
    keys += rows % BLOCK_ROWS * STRIPE_COLUMNS + columns % STRIPE_COLUMNS
    keys, inverse = np.unique(keys, return_inverse=True)
    starts = np.flatnonzero(np.diff(keys // SPARSE_BLOCK_CELLS, prepend=-1))
    row_blocks, stripes = np.divmod(keys[starts] // SPARSE_BLOCK_CELLS, num_stripes)
    flat_indices = [
        x.tobytes()
        for x in np.split((keys % SPARSE_BLOCK_CELLS).astype(np.int32), starts[1:])
    ]
    sums = [
        _downcast_sums(x).tobytes()
        for x in np.split(np.bincount(inverse, values), starts[1:])
    ]
    yield pa.record_batch(
        {"block": row_blocks, "strip": stripes, "places": flat_indices, "sums": sums}
    )


def _downcast_sums(sums: np.ndarray) -> np.ndarray:
    """Downcast the sums to the smallest dtype in ``SUM_DTYPES`` that represents them exactly."""
    if sums.min() >= 0 and sums.max() < 1 << 32 and np.array_equal(sums, np.rint(sums)):
        return sums.astype(np.min_scalar_type(int(sums.max())))
    return sums


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> CooEntries:
    """Merge the partial sums of a single sparse block."""
    total = np.zeros((BLOCK_ROWS, STRIPE_COLUMNS))
    for partial in decode_sparse_blocks(batches):
        np.add.at(
            total.reshape(-1),
            partial.rows * STRIPE_COLUMNS + partial.columns,
            partial.sums,
        )
    rows, columns = np.divmod(np.flatnonzero(total != 0), STRIPE_COLUMNS)
    return SparseBlock(
        partial.block, partial.strip, rows, columns, total[rows, columns]
    ).cells()


def _symmetrize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, columns, sums = _merge_partial_sums(batches)
    below_diagonal = rows > columns
    yield from _encode_sparse_blocks((rows, columns, sums))
    yield from _encode_sparse_blocks(
        (columns[below_diagonal], rows[below_diagonal], sums[below_diagonal])
    )
