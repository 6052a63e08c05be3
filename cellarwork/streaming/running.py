"""Streaming sources and helpers for starting checkpointed, resumable queries."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cellarwork.sources.csv_files import as_files
from cellarwork.sources.tables import get_parquet_options, read_table, require_input

# Per-core input limit for each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 << 20
MAX_WATCHED_FILE_BYTES = 256 << 20

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _get_max_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def read_parquet_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream rows from a single Parquet file or a directory of incoming Parquet files."""
    reader = spark.readStream.schema(read_table(spark, path).schema)
    # The file source rejects a literal path to a single file but accepts a glob that matches it.
    parent, separator, name = path.rstrip("/").rpartition("/")
    pattern = f"{parent}{separator}{{{name}}}"
    return reader.option("maxBytesPerTrigger", _get_max_batch_bytes(spark)).parquet(
        pattern
    )


def read_csv_file_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream incoming files from a directory, with the same schema as ``read_files``.

    Each file is read in full by one task. A file over ``MAX_WATCHED_FILE_BYTES`` fails the query
    before it is read, with an error naming the file. Use the batch reader for such files.
    """
    require_input(spark, path)
    reader = spark.readStream.option("maxBytesPerTrigger", _get_max_batch_bytes(spark))
    is_within_limit = F.col("_metadata.file_size") <= MAX_WATCHED_FILE_BYTES
    error_message = F.concat(
        "_metadata.file_path", F.lit(" is too large for a stream.")
    )
    return as_files(
        reader.text(path, wholetext=True).filter(
            F.assert_true(is_within_limit, error_message).isNull()
        )
    )


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval``, such as ``"1 minute"``, the query processes available data and stops.
    """

    checkpoint_path: str
    interval: str | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _use_rocksdb_state_store(spark):
            return writer.trigger(**trigger).start(
                checkpointLocation=self.checkpoint_path
            )

    def append(self, rows: DataFrame, table_path: str) -> StreamingQuery:
        """Append to a Parquet table. The sink's commit log provides exactly-once semantics."""
        writer = rows.writeStream.format("parquet").options(**get_parquet_options(rows))
        return self.start(rows.sparkSession, writer.option("path", table_path))


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily select the RocksDB state store, unless a provider is already configured.

    These queries have no watermark, so state is never evicted and must be kept off-heap.
    """
    if spark.conf.get(STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STORE)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)
