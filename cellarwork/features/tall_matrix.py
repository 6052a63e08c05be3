"""A distributed dense matrix with one row per vocabulary term, stored as a table of row blocks.

Operations on full columns run block by block on the executors. The driver collects only small
square products or, on request, column panels of bounded size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellarwork.execution import ScratchDir
from cellarwork.features.outer_products import (
    BLOCK_ROWS,
    STRIPE_COLUMNS,
    OuterProducts,
    decode_sparse_blocks,
)
from cellarwork.features.sparse import symmetrize_upper, sum_over_batches
from cellarwork.operators.ranking import SCORE_SCALE, score_desc, top_n_per_group

# Each task shuffles a full inner product matrix, so amortize that cost over this many blocks.
BLOCKS_PER_SUM = 16
PANEL_BYTES = 64 << 20
COLUMN_BYTES = 8 * BLOCK_ROWS
BLOCKS_PER_STRIPE = STRIPE_COLUMNS // BLOCK_ROWS
# A tile holds adjacent columns of one block in column-major order. The last block is zero-padded.
TILE_SCHEMA = "block long, first_column long, cells binary"


@dataclass(frozen=True)
class TallMatrix:
    """A matrix split into row blocks, with one full-width tile per block in ``tiles``."""

    tiles: DataFrame
    blocks: int
    columns: int

    @classmethod
    def of_rows(
        cls, spark: SparkSession, height: int, numbers: np.ndarray, rows: np.ndarray
    ) -> "TallMatrix":
        """Build a matrix with a small set of ``rows`` at indices ``numbers``, zero elsewhere."""

        def build_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (
                block for batch in batches for block in batch["id"].to_pylist()
            ):
                cells = np.zeros((BLOCK_ROWS, rows.shape[1]))
                in_block = numbers // BLOCK_ROWS == block
                cells[numbers[in_block] % BLOCK_ROWS] = rows[in_block]
                yield _encode_tile(block, 0, cells)

        num_blocks = -(-height // BLOCK_ROWS)
        return cls(
            spark.range(num_blocks).mapInArrow(build_tiles, TILE_SCHEMA),
            num_blocks,
            rows.shape[1],
        )

    def stored(self, scratch: ScratchDir) -> "TallMatrix":
        return replace(self, tiles=scratch.stage(self.tiles, "tiles"))

    def times(self, matrix: np.ndarray, rounded: int = 0) -> "TallMatrix":
        """Multiply by a small matrix, rounding the last ``rounded`` result columns to float32."""

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, _, cells in (
                tile for batch in batches for tile in _decode_tiles(batch)
            ):
                full_precision, to_round = np.hsplit(
                    cells @ matrix, [matrix.shape[1] - rounded]
                )
                yield _encode_tile(
                    block, 0, np.hstack([full_precision, to_round.astype(np.float32)])
                )

        return TallMatrix(
            self.tiles.mapInArrow(multiply, TILE_SCHEMA), self.blocks, matrix.shape[1]
        )

    def inner_products(
        self, left: np.ndarray, *right_groups: np.ndarray
    ) -> list[np.ndarray]:
        """Compute inner products of the columns indexed by ``left`` with each of ``right_groups``.

        Each result must be symmetric, because only its upper triangle is collected.
        """

        def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
            for _, _, cells in _decode_tiles(batch):
                for upper, right in zip(
                    np.split(total, len(right_groups)), right_groups
                ):
                    upper += np.triu(cells[:, left].T @ cells[:, right])

        tiles_df = self.tiles.coalesce(1 + self.blocks // BLOCKS_PER_SUM)
        total = sum_over_batches(
            tiles_df, (len(right_groups) * len(left), len(left)), accumulate
        )
        return [symmetrize_upper(upper) for upper in np.split(total, len(right_groups))]

    def panels(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """Collect the columns from ``start`` to ``stop``, at most ``PANEL_BYTES`` at a time.

        All-zero blocks are not sent to the driver.
        """
        panel_width = max(PANEL_BYTES // (self.blocks * COLUMN_BYTES), 1)

        def select_columns(
            col_range: range, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for block, _, cells in (
                tile for batch in batches for tile in _decode_tiles(batch)
            ):
                if (submatrix := cells[:, col_range]).any():
                    yield _encode_tile(block, 0, submatrix)

        for first_column in range(start, stop, panel_width):
            col_range = range(first_column, min(first_column + panel_width, stop))
            tiles = self.tiles.mapInArrow(
                partial(select_columns, col_range), TILE_SCHEMA
            ).toArrow()
            panel = np.zeros((self.blocks, BLOCK_ROWS, len(col_range)))
            for block, _, cells in _decode_tiles(tiles):
                panel[block] = cells
            yield panel.reshape(-1, len(col_range))

    def as_one_row(
        self, build_row: Callable[[np.ndarray], pa.RecordBatch], schema: StructType
    ) -> DataFrame:
        """Apply ``build_row`` to the full matrix in one task, for single-row matrix formats."""
        shape = self.blocks, BLOCK_ROWS, self.columns

        def assemble_matrix(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matrix = np.zeros(shape)
            for block, _, cells in (
                tile for batch in batches for tile in _decode_tiles(batch)
            ):
                matrix[block] = cells
            yield build_row(matrix.reshape(-1, shape[-1]))

        return self.tiles.coalesce(1).mapInArrow(assemble_matrix, schema)

    def largest_cells(self, height: int, count: int) -> DataFrame:
        """Return ``row``, ``value`` and ``rank`` of the top cells by magnitude per ``column``.

        Ties go to the lowest row. ``sign`` is the sign of the cell with the top unrounded magnitude.
        """

        def select_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, _, cells in (
                tile for batch in batches for tile in _decode_tiles(batch)
            ):
                row_offset = block * BLOCK_ROWS
                cells, is_candidate = cells[: height - row_offset], np.zeros(
                    cells.shape, bool
                )
                top_rows = np.vstack(
                    [argmax_abs_rows(cells, count), np.abs(cells).argmax(axis=0)]
                )
                np.put_along_axis(is_candidate, top_rows, True, axis=0)
                rows, columns = np.nonzero(is_candidate)
                candidates = {
                    "column": columns,
                    "row": row_offset + rows,
                    "value": cells[rows, columns],
                }
                yield pa.record_batch(candidates)

        candidates_df = self.tiles.mapInArrow(
            select_candidates, "column long, row long, value double"
        )
        magnitude_window = Window.partitionBy("column").orderBy(
            F.abs("value").desc(), "row"
        )
        signed_df = candidates_df.withColumn(
            "sign", F.signum(F.first("value").over(magnitude_window))
        )
        return top_n_per_group(
            signed_df, ["column"], [score_desc(F.abs("value")), "row"], count
        )

    def with_covariance_image(
        self,
        count: int,
        outer_products: OuterProducts,
        scratch: ScratchDir,
        prefix: "TallMatrix | None" = None,
    ) -> "TallMatrix":
        """Append the product of the covariance and the last ``count`` columns, and stage it.

        The sums in ``outer_products`` are scanned once, and the original vectors are not read. Each
        task that processes a shard of the sums reads this matrix, so it should be materialized. The
        columns of ``prefix``, if given, are prepended; it is read once and need not be materialized.
        """
        mean = np.pad(
            outer_products.mean,
            (0, self.blocks * BLOCK_ROWS - len(outer_products.mean)),
        )
        num_vectors, input_width, partials_df = (
            outer_products.size,
            self.columns,
            self.tiles,
        )
        if prefix:
            partials_df = prefix.tiles.union(
                partials_df.withColumn("first_column", F.lit(prefix.columns))
            )
            input_width += prefix.columns
        for shard_df in outer_products.shares():
            partials_df = partials_df.union(
                _compute_partial_products(shard_df, self.tiles, count, input_width)
            )
        output_width = input_width + count
        projected_mean = self._weighted_sums(mean)[-count:]

        def merge_tiles(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            block = key[0].as_py()
            total = np.zeros((BLOCK_ROWS, output_width), order="F")
            for _, first_column, cells in (
                tile for batch in batches for tile in _decode_tiles(batch)
            ):
                total[:, first_column : first_column + cells.shape[1]] += cells
            total[:, input_width:] -= num_vectors * np.outer(
                mean[block * BLOCK_ROWS :][:BLOCK_ROWS], projected_mean
            )
            total[:, input_width:] /= max(num_vectors - 1, 1)
            yield _encode_tile(block, 0, total)

        tiles_df = partials_df.groupBy("block").applyInArrow(merge_tiles, TILE_SCHEMA)
        return TallMatrix(tiles_df, self.blocks, output_width).stored(scratch)

    def _weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute the dot product of each column with the per-row ``weights``."""

        def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
            for block, _, cells in _decode_tiles(batch):
                total += weights[block * BLOCK_ROWS :][:BLOCK_ROWS] @ cells

        return sum_over_batches(self.tiles, (1, self.columns), accumulate)[0]


def argmax_abs_rows(cells: np.ndarray, count: int) -> np.ndarray:
    """Return each column's top ``count`` row indices by magnitude. Ties go to the lowest index."""
    return np.argsort(
        -np.floor(np.abs(cells) * SCORE_SCALE + 0.5), axis=0, kind="stable"
    )[:count]


def _compute_partial_products(
    shard_df: DataFrame, tiles: DataFrame, count: int, first_column: int
) -> DataFrame:
    """Multiply a shard by the last ``count`` columns of ``tiles``, producing one tile per block.

    Each stripe's tiles sort just before its sparse blocks, so the task holds one stripe at a time.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
        totals = {}
        for _, stripe_rows in groupby(rows, lambda row: row["strip"][0].as_py()):
            stripe = np.zeros((BLOCKS_PER_STRIPE, BLOCK_ROWS, count))
            for row in stripe_rows:
                if row["cells"][0].is_valid:
                    ((block, _, cells),) = _decode_tiles(row.select(tile_columns))
                    stripe[block % BLOCKS_PER_STRIPE] = cells[:, -count:]
                else:
                    (sparse_block,) = decode_sparse_blocks([row.select(shard_columns)])
                    product = sparse_block.times(stripe.reshape(-1, count))
                    totals[sparse_block.block] = (
                        totals.get(sparse_block.block, 0) + product
                    )
        for block, total in totals.items():
            yield _encode_tile(block, first_column, total)

    tile_columns = tiles.columns
    shard_columns = shard_df.columns
    striped_df = tiles.withColumn("strip", F.floor(F.col("block") / BLOCKS_PER_STRIPE))
    combined_df = striped_df.unionByName(shard_df, allowMissingColumns=True).coalesce(1)
    return combined_df.sortWithinPartitions("strip", F.isnull("cells")).mapInArrow(
        multiply, TILE_SCHEMA
    )


def _encode_tile(block: int, first_column: int, cells: np.ndarray) -> pa.RecordBatch:
    columns = {
        "block": [block],
        "first_column": [first_column],
        "cells": [cells.tobytes("F")],
    }
    return pa.record_batch(columns)


def _decode_tiles(
    table: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, int, np.ndarray]]:
    for block, first_column, cells in zip(*table.columns):
        transposed = np.frombuffer(cells.as_buffer()).reshape(-1, BLOCK_ROWS)
        yield block.as_py(), first_column.as_py(), transposed.T
