"""Packing of tokenized documents into training sequences with minimal padding.

The plan is computed on the driver from only the histogram of chunk lengths. Each chunk is assigned
a slot by its rank among chunks of the same length, so packing is global without a global sort.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cellarwork.errors import SettingError
from cellarwork.execution import collect_bounded, stage
from cellarwork.llm.batches import expand_segments, lengths_to_offsets, iter_text_slices
from cellarwork.llm.expressions import text_or_empty
from cellarwork.llm.packing_plan import PackingPattern, plan_sequences
from cellarwork.llm.word_cache import TEXT_SLICE_BYTES, WordCache

MAX_SEQUENCE_LENGTH = 2048
TOKEN_ID_DTYPE = np.dtype("<u4")
MIN_SALTS = 256
CHUNKS_PER_SALT = 20_000


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize with a byte-level BPE file, splitting only documents that exceed ``max_length``.

    Each output row has the id, ``piece`` (0-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Every chunk after a document's first
    is full. Documents end with ``eos_token_id``, so a null or empty text yields one chunk of length
    1. Special tokens in a text are treated as plain text. Duplicate rows yield duplicate chunks.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pre_tokenizer = tokenizer.pre_tokenizer
    if tokenizer.normalizer or not (
        isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
    ):
        raise SettingError(f"{tokenizer_path} is not a plain byte-level tokenizer.")
    without_special_tokens = Tokenizer(tokenizer.model)
    without_special_tokens.pre_tokenizer = pre_tokenizer
    cache = WordCache(docs.sparkSession, without_special_tokens)
    chunk_fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    schema = StructType([docs.schema[id_column], *chunk_fields])
    arrow_schema = to_arrow_schema(schema)

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, TEXT_SLICE_BYTES):
            doc_indices, *columns = _split_into_chunks(
                cache.encode(batch["text"]), max_length, eos_token_id
            )
            yield pa.record_batch(
                [batch["id"].take(doc_indices), *columns], schema=arrow_schema
            )

    texts = docs.select(id_column, text_or_empty(text_column)).toDF("id", "text")
    return texts.mapInArrow(chunk_batches, schema)


def pack_chunks(chunks: DataFrame, max_length: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign a ``sequence_id`` and contiguous ``offset`` to rows of ``length`` 1 to ``max_length``.

    Existing columns with these two names are replaced; all others pass through one shuffle. Chunks
    of equal length are ordered by row hash, so the result does not depend on partitioning.
    Duplicate rows get separate slots, and empty input produces no sequences.
    """
    payload = chunks.drop("sequence_id", "offset")
    wrapped = payload.select(
        "length", F.xxhash64("*").alias("order"), F.struct("*").alias("row")
    )
    rows = stage(wrapped, "pieces")
    histogram = collect_bounded(
        rows.groupBy("length").count(), max_length, "piece lengths"
    )
    counts = dict(zip(*histogram.to_pydict().values()))
    if not counts.keys() <= set(range(1, max_length + 1)):
        raise SettingError(f"Every piece must have a length of 1 to {max_length}.")

    rank_ranges = _build_rank_ranges(
        rows.sparkSession, plan_sequences(counts, max_length)
    )
    ranked = _rank_within_length(
        rows, max(MIN_SALTS, sum(counts.values()) // CHUNKS_PER_SALT)
    )
    joined = ranked.join(F.broadcast(rank_ranges), "length")
    return joined.where("rank BETWEEN first_rank AND last_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return each sequence's concatenated ``ids``, ``documents`` and their start ``offsets``."""
    chunk = F.struct("offset", F.col(id_column).alias("document"), "ids")
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(chunk)).alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.document").alias("documents"),
        F.col("pieces.offset").alias("offsets"),
    )


def _split_into_chunks(
    encoded: pa.ListArray, max_length: int, eos_token_id: int
) -> tuple:
    """Return arrays of each chunk's document index, chunk index, start, length and token ids."""
    doc_offsets = encoded.offsets.to_numpy()
    ids = np.insert(
        encoded.values.to_numpy().astype(TOKEN_ID_DTYPE), doc_offsets[1:], eos_token_id
    )
    doc_lengths = np.diff(doc_offsets).astype(np.int64) + 1
    doc_indices, chunk_indices = expand_segments(-(-doc_lengths // max_length))
    ends = ((doc_lengths - 1) % max_length + 1)[
        doc_indices
    ] + chunk_indices * max_length
    lengths = np.minimum(ends, max_length)
    byte_offsets = (lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    chunk_token_ids = pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers)
    return doc_indices, chunk_indices, ends - lengths, lengths, chunk_token_ids


def _rank_within_length(rows: DataFrame, num_salts: int) -> DataFrame:
    """Rank the chunks of each length from 0. Salting prevents skew from common lengths."""
    salted = rows.withColumn("salt", F.pmod("order", F.lit(num_salts)))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("order")
    )
    return salted.join(salt_offsets, ["length", "salt"]).withColumn(
        "rank", F.col("before") + local_rank - 1
    )


def _build_rank_ranges(
    spark: SparkSession, patterns: list[PackingPattern]
) -> DataFrame:
    """Return the rank range, first sequence and first offset for each pattern and chunk length.

    Like the plan, this has a few rows per distinct length, so it is small enough to broadcast.
    """
    ranges, next_rank, sequence_id = [], Counter(), 0
    for lengths, repeats in patterns:
        offset = 0
        for length, count in Counter(lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += count * repeats
            ranges.append(
                (length, first_rank, next_rank[length] - 1, count, sequence_id, offset)
            )
            offset += count * length
        sequence_id += repeats
    names = [
        "length",
        "first_rank",
        "last_rank",
        "each",
        "first_sequence",
        "first_offset",
    ]
    columns = np.array(ranges, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(list(columns), names))
