"""Encoded training rows, and their cached blocks for fits that pass over them many times."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarwork.execution import coalesce_small_partitions
from cellarwork.features.sparse import (
    SparseRows,
    to_arrow_lists,
    as_vectors,
    to_sparse_columns,
)
from cellarwork.functions.vectors import alias_with_width
from cellarwork.models.conditions import Conditions

INPUTS = "_inputs"
BLOCK_ENTRIES = 1 << 21

Arrays = tuple[np.ndarray, ...]


@dataclass(frozen=True)
class Examples:
    """``size`` rows of a ``label``, a hashed ``key`` and the ``INPUTS``, a vector of ``width``.

    A numeric label has no ``classes``. ``conditions`` fits what trees may ask about the inputs.
    """

    rows: DataFrame
    size: int
    classes: int
    width: int
    conditions: Callable[[], Conditions]

    def cache(self) -> None:
        """Encode the rows once for all later passes. Whoever made the examples frees them."""
        if not self.rows.is_cached:
            self.rows.persist(StorageLevel.MEMORY_AND_DISK)

    def within(
        self, kept: np.ndarray, conditions: Callable[[], Conditions]
    ) -> "Examples":
        """The same rows with only the ascending ``kept`` slots, which are numbered anew."""

        @F.arrow_udf(VectorUDT())
        def narrowed(slots: pa.Array, values: pa.Array) -> pa.Array:
            return (
                SparseRows.from_arrow(slots, values).within(kept).as_vectors(len(kept))
            )

        inputs = alias_with_width(
            narrowed(*to_sparse_columns(INPUTS)), INPUTS, len(kept)
        )
        rows = self.rows.select("label", "key", inputs)
        return Examples(rows, self.size, self.classes, len(kept), conditions)

    def in_tasks(self) -> DataFrame:
        return coalesce_small_partitions(
            self.rows, self.size * max(self.classes - 1, 1)
        )

    def blocks(
        self,
        prepare: Callable[[np.ndarray, np.ndarray, SparseRows], Arrays],
        max_rows: int,
    ) -> AbstractContextManager[DataFrame]:
        """``cached_blocks`` of what ``prepare`` makes of labels, keys and inputs."""
        rows = coalesce_small_partitions(self.rows, self.size).select(
            "label", "key", *to_sparse_columns(INPUTS)
        )
        return cached_blocks(rows, prepare, max_rows)


@contextmanager
def cached_blocks(
    rows: DataFrame, prepare: Callable[..., Arrays], max_rows: int
) -> Iterator[DataFrame]:
    """A cached table of the arrays that ``prepare`` makes of the columns of each block of rows.

    The last two columns are ``sparse_columns``, and reach it as one ``SparseRows``.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batches, max_rows):
            *plain, slots, values = batch.columns
            arrays = prepare(
                *[x.to_numpy() for x in plain], SparseRows.from_arrow(slots, values)
            )
            yield pa.record_batch({"arrays": [pickle.dumps(arrays)]})

    blocks = rows.mapInArrow(build, "arrays binary").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        yield blocks
    finally:
        blocks.unpersist()


def iter_block_arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[Arrays]:
    """In a task over ``cached_blocks``: the arrays of one block after the other."""
    return (
        pickle.loads(block.as_buffer())
        for batch in batches
        for block in batch["arrays"]
    )


def factorize(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``numbers``, and each one's place among them in as few bytes as will do."""
    is_present = np.bincount(numbers) > 0
    distinct = np.flatnonzero(is_present)
    return (
        distinct,
        (np.cumsum(is_present) - 1).astype(np.min_scalar_type(len(distinct)))[numbers],
    )


def compute_vector_column(compute: Callable[[SparseRows], np.ndarray]) -> Column:
    """The dense vector that ``compute`` gives for each row's ``INPUTS``.

    Those are the function's only argument, so one worker can both encode and score a row.
    """

    @F.arrow_udf(VectorUDT())
    def computed(vectors: pa.Array) -> pa.Array:
        return as_vectors(to_arrow_lists(compute(SparseRows.from_vectors(vectors))))

    return computed(INPUTS)


def compute_top_class(
    compute: Callable[[SparseRows], np.ndarray],
    to_chances: Callable[[np.ndarray], np.ndarray],
    tolerance: float,
) -> Column:
    """The top ``score``, and ``place`` and ``probability`` of the first class that close to it.

    It is found in the batch, so a row's scores for all classes never have to be handed over.
    """

    @F.arrow_udf("struct<score: double, place: int, probability: double>")
    def winner(vectors: pa.Array) -> pa.Array:
        scores = compute(SparseRows.from_vectors(vectors))
        top = scores.max(axis=1)
        places = (scores >= top[:, None] - tolerance).argmax(axis=1).astype(np.int32)
        fields = [top, places, to_chances(scores)[np.arange(len(top)), places]]
        return pa.StructArray.from_arrays(fields, ["score", "place", "probability"])

    return winner(INPUTS)


def _rebatch(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that end once they reach ``max_rows`` or ``BLOCK_ENTRIES``."""
    held, rows, entries = [], 0, 0
    for batch in batches:
        for first in range(0, len(batch), max_rows):
            held.append(batch.slice(first, max_rows))
            rows = rows + len(held[-1])
            entries = entries + len(held[-1]["slots"].flatten())
            if rows >= max_rows or entries >= BLOCK_ENTRIES:
                yield pa.concat_batches(held)
                held, rows, entries = [], 0, 0
    if held:
        yield pa.concat_batches(held)
