"""Write a few large text files to a mounted file system, using many tasks per file.

Spark normally writes each file from a single task, which must receive all of its lines. Here each
task writes its own part files instead. The part sizes determine their byte offsets in the target
file, and tasks copy them in parallel. Copies are idempotent, so task retries are safe.
"""

import shutil
import uuid
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame

from cellarwork.sources import files

PIECE_LINES = 200_000


class CopyTask(NamedTuple):
    """A task that copies the part file ``piece`` into ``target`` at byte offset ``start``."""

    piece: Path
    target: Path
    start: int

    def run(self) -> None:
        with self.piece.open("rb") as source, self.target.open("r+b") as target:
            target.seek(self.start)
            shutil.copyfileobj(source, target)


def write_merged(
    lines: DataFrame, output_dir: Path, num_files: int, header: str, suffix: str
) -> None:
    """Overwrite ``output_dir``, writing each ``line`` to its assigned ``file`` after ``header``.

    Files are numbered from 0. They are staged in a sibling directory, so the existing output is
    preserved until all of them are complete.
    """
    spark, run_id = lines.sparkSession, uuid.uuid4()
    with files.temporary_folder(spark, f"file://{output_dir.parent}") as staging_uri:
        _write_part_files(lines, num_files, f"{staging_uri}/pieces")
        staging_dir = files.resolve_local_path(spark, staging_uri)
        targets = [
            staging_dir / f"part-{index:05d}-{run_id}{suffix}"
            for index in range(num_files)
        ]
        copy_tasks = []
        for index, target in enumerate(targets):
            copy_tasks += _preallocate_target(
                target, header, sorted(staging_dir.glob(f"pieces/file={index}/part-*"))
            )
        spark.sparkContext.parallelize(copy_tasks, max(len(copy_tasks), 1)).foreach(
            CopyTask.run
        )
        # An empty partitioned write resets the directory without creating any data files.
        lines.limit(0).write.mode("overwrite").partitionBy("file").text(
            f"file://{output_dir}"
        )
        for target in targets:
            shutil.move(target, output_dir / target.name)


def _write_part_files(lines: DataFrame, num_files: int, path: str) -> None:
    options = {"maxRecordsPerFile": PIECE_LINES, "compression": "none"}
    if num_files == 1:
        # Skip partitionBy, which would first sort each task's lines by file.
        lines.select("line").write.options(**options).text(f"{path}/file=0")
    else:
        lines.write.options(**options).partitionBy("file").text(path)


def _preallocate_target(
    target: Path, header: str, part_files: list[Path]
) -> list[CopyTask]:
    """Create ``target`` with its header and space for ``part_files``, and return the copy tasks."""
    header_bytes = f"{header}\n".encode()
    *offsets, total_size = accumulate(
        (part.stat().st_size for part in part_files), initial=len(header_bytes)
    )
    with target.open("xb") as file:
        file.write(header_bytes)
        file.truncate(total_size)
    return [CopyTask(part, target, offset) for part, offset in zip(part_files, offsets)]
