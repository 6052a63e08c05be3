"""Utilities for multi-pass jobs: staging tables, parallelism and bounded collection."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cache, reduce
from itertools import cycle
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cellarwork.errors import SettingError, TooLargeError
from cellarwork.sources import files

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
SCOPE_PROPERTY = "cellarwork.scratch"
MIN_TASK_ROWS = 10_000
MAX_SIDE_BY_SIDE_ROWS = 1_000_000


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise SettingError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach."
        )
    return f"file://{tempfile.gettempdir()}"


@dataclass(frozen=True)
class ScratchDir:
    """An application-owned directory for private intermediate tables."""

    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}-{uuid.uuid4().hex[:12]}"

    def stage(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(path := self.path(name))
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


@cache
def _get_session_scratch_dir(spark: SparkSession, parent: str) -> ScratchDir:
    return ScratchDir(files.make_temporary_folder(spark, parent))


def _get_current_scratch_dir(spark: SparkSession) -> ScratchDir:
    scoped_dir = spark.sparkContext.getLocalProperty(SCOPE_PROPERTY)
    return (
        ScratchDir(scoped_dir)
        if scoped_dir
        else _get_session_scratch_dir(spark, get_shared_dir(spark))
    )


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, with the same lifetime as a staged table."""
    return _get_current_scratch_dir(spark).path(name)


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, truncating the lineage.

    Later passes benefit from column pruning, and losing an executor only means rereading a file
    split. The table is deleted when its ``scratch_scope`` or the application ends.
    """
    return _get_current_scratch_dir(rows.sparkSession).stage(rows, name)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that this thread and its worker threads staged in the context.

    Write out any results before the context exits.
    """
    sc = spark.sparkContext
    previous_scope = sc.getLocalProperty(SCOPE_PROPERTY)
    with temporary_scratch(spark) as scratch:
        sc.setLocalProperty(SCOPE_PROPERTY, scratch.folder)
        try:
            yield
        finally:
            sc.setLocalProperty(SCOPE_PROPERTY, previous_scope)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[ScratchDir]:
    """Yield a scratch directory for staging tables and delete it on exit."""
    parent = _get_session_scratch_dir(spark, get_shared_dir(spark)).folder
    with files.temporary_folder(spark, parent) as temp_dir:
        yield ScratchDir(temp_dir)


@contextmanager
def staged(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Stage ``rows`` like ``stage`` and delete the staged table on exit."""
    with temporary_scratch(rows.sparkSession) as scratch:
        yield scratch.stage(rows, name)


@contextmanager
def scratch_per_pass(spark: SparkSession) -> Iterator[Callable[[], ScratchDir]]:
    """Yield a scratch directory factory for loops that read only the previous iteration's output.

    Each call creates a new directory, keeps the previous one and deletes anything older.
    """
    with ExitStack() as even_stack, ExitStack() as odd_stack:
        stacks = cycle((even_stack, odd_stack))

        def next_scratch() -> ScratchDir:
            stack = next(stacks)
            stack.close()
            return stack.enter_context(temporary_scratch(spark))

        yield next_scratch


def repartition_small_scan(
    rows: DataFrame, key: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key`` across all cores if the scan has too few partitions.

    Large scans are not shuffled. If ``rows`` derives from ``scan``, the partition count of
    ``scan`` is checked instead.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if 2 * (rows if scan is None else scan).rdd.getNumPartitions() > parallelism:
        return rows
    return rows.repartition(parallelism, key)


def coalesce_small_partitions(rows: DataFrame, workload: int) -> DataFrame:
    """Coalesce small partitions to cut per-iteration task overhead. Large tables are unaffected.

    ``workload`` is the row count, multiplied by the class count if each class needs its own pass.
    """
    return rows.coalesce(min(1 + workload // MIN_TASK_ROWS, 1 << 30))


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small table to the driver, failing early if it has more than ``max_rows`` rows."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooLargeError(f"There are more than {max_rows:,} {description}.")
    return table


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> tuple:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return tuple(future.result() for future in futures)


def run_fits(spark: SparkSession, rows: int, *fits: Callable[[], Any]) -> tuple:
    """Run model fits concurrently, or sequentially if the row count ``rows`` is large.

    Each fit caches its own copy of the data. On large inputs one fit already saturates all cores,
    and concurrent fits would evict each other's cached data to disk.
    """
    if rows > MAX_SIDE_BY_SIDE_ROWS:
        return tuple(fit() for fit in fits)
    return run_concurrently(spark, *fits)


def run_and_union(
    spark: SparkSession, steps: Iterable[Callable[[], DataFrame]]
) -> DataFrame:
    """Run the steps with ``run_concurrently`` and union their results by column name."""
    return reduce(DataFrame.unionByName, run_concurrently(spark, *steps))
