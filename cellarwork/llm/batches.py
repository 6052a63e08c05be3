"""Apply NumPy and Arrow kernels to text columns in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellarwork.llm.expressions import text_or_empty

SLICE_BYTES = 2 << 20


def slice_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ranges of whole items whose sizes sum to about ``target_size``."""
    if len(sizes):
        split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
        yield from pairwise([0, *split_points.tolist(), len(sizes)])


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices with about ``max_bytes`` of text in the last column."""
    for batch in batches:
        for start, stop in slice_bounds(
            pc.binary_length(batch.columns[-1]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start)


def map_texts(
    df: DataFrame,
    id_column: str,
    text_column: str,
    kernel: Callable[[pa.Array], Iterable[Sequence]],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to the texts and return each row's id and the ``output_ddl`` columns.

    The kernel never receives null values or an empty slice.
    """
    schema = StructType([df.schema[id_column], *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, slice_bytes):
            ids, texts = batch.columns
            yield pa.record_batch([ids, *kernel(texts)], schema=arrow_schema)

    texts_df = df.select(id_column, text_or_empty(text_column)).toDF("id", "text")
    return texts_df.mapInArrow(apply_kernel, schema)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their ``len(texts) + 1`` offsets."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[binary.offset :][: len(binary) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment ``values[offsets[i]:offsets[i + 1]]``. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums
