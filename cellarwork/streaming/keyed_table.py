"""A Parquet table that supports streaming upserts by key."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellarwork.sources import files
from cellarwork.sources.tables import write_table

SNAPSHOT_EVERY = 32
COMPLETION_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: micro-batches write changed rows, and reads keep the latest per key.

    A replayed batch overwrites its own directory, so restarts neither lose nor duplicate rows.
    Periodic full snapshots limit how much a reader has to merge. Directories older than the latest
    snapshot are no longer read and can be removed by a retention policy.
    """

    path: str
    keys: Sequence[str]
    schema: StructType

    def update(self, updates_df: DataFrame, batch_id: int) -> None:
        spark = updates_df.sparkSession
        self._write(updates_df, "changes", batch_id)
        is_snapshot_due = (batch_id + 1) % SNAPSHOT_EVERY == 0
        if is_snapshot_due and not self._is_complete(spark, "snapshots", batch_id):
            self._write(self.read(spark), "snapshots", batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key, ignoring batches that are still being written."""
        snapshot_id = next(self._complete(spark, "snapshots"), -1)
        paths = [
            self._folder("changes", batch_id)
            for batch_id in self._complete(spark, "changes", after=snapshot_id)
        ]
        paths += [self._folder("snapshots", snapshot_id)] if snapshot_id >= 0 else []
        if not paths:
            return spark.createDataFrame([], self.schema)
        storage_schema = StructType(list(self.schema)).add("batch_id", "long")
        versions = spark.read.schema(storage_schema).parquet(*paths)
        if len(paths) == 1:
            return versions.drop("batch_id")
        latest = F.max_by(F.struct(*self.schema.names), "batch_id").alias("latest")
        return versions.groupBy(*self.keys).agg(latest).select("latest.*")

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        batch_dir = self._folder(kind, batch_id)
        version = F.lit(batch_id).cast("long")
        write_table(
            rows.select(*self.schema.names, version.alias("batch_id")), batch_dir
        )
        files.write_text(rows.sparkSession, f"{batch_dir}/{COMPLETION_MARKER}", "")

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}/{batch_id}"

    def _is_complete(self, spark: SparkSession, kind: str, batch_id: int) -> bool:
        return files.exists(
            spark, f"{self._folder(kind, batch_id)}/{COMPLETION_MARKER}"
        )

    def _complete(
        self, spark: SparkSession, kind: str, after: int = -1
    ) -> Iterator[int]:
        """Return completed batch ids, newest first. One listing avoids probing old directories."""
        dir_names = (
            path.rpartition("/")[2]
            for path in files.glob_paths(spark, f"{self.path}/{kind}/*")
        )
        batch_ids = sorted(
            (int(name) for name in dir_names if name.isdigit()), reverse=True
        )
        return (
            batch_id
            for batch_id in batch_ids
            if batch_id > after and self._is_complete(spark, kind, batch_id)
        )
