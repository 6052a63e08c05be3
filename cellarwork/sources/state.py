"""Persist fitted state as one Parquet table per learned list and a JSON manifest of parameters."""

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellarwork import __version__
from cellarwork.errors import MissingStateError
from cellarwork.execution import run_concurrently
from cellarwork.sources import files

MANIFEST = "manifest.json"
FILE_BYTES = 32 << 20


@dataclass(frozen=True)
class State:
    """Parameters and tables needed to restore a fitted object. Merge component states with ``|``."""

    parameters: dict[str, Any] = field(default_factory=dict)
    tables: dict[str, DataFrame | pa.Table] = field(default_factory=dict)

    def __or__(self, other: "State") -> "State":
        return State(self.parameters | other.parameters, self.tables | other.tables)


def save_state(
    spark: SparkSession,
    path: str,
    kind: str,
    state: State,
    *extra_writes: Callable[[], None],
) -> None:
    """Overwrite the state at ``path``.

    The manifest is invalidated first and written last, so an interrupted save cannot be loaded as
    a mix of old and new data. ``extra_writes`` save additional artifacts with the same guarantee.
    """
    manifest_path = f"{path}/{MANIFEST}"
    files.write_text(spark, manifest_path, "{}")
    tables = {name: _to_dataframe(spark, table) for name, table in state.tables.items()}
    table_writes = [
        partial(table.write.parquet, f"{path}/{name}", "overwrite")
        for name, table in tables.items()
    ]
    run_concurrently(spark, *table_writes, *extra_writes)
    manifest = {
        "kind": kind,
        "versions": {"cellarwork": __version__, "spark": spark.version},
        "parameters": state.parameters,
        "tables": {name: table.schema.jsonValue() for name, table in tables.items()},
    }
    files.write_text(spark, manifest_path, json.dumps(manifest, indent=1))


def load_state(spark: SparkSession, path: str, kind: str) -> State:
    """Load the state of the given ``kind`` from ``path``, with its tables as DataFrames."""
    manifest = _read_manifest(spark, f"{path}/{MANIFEST}")
    if manifest.get("kind") != kind:
        raise MissingStateError(
            f"There is no complete {kind} state at {path}. Run the job that fits it first."
        )
    tables = {
        name: spark.read.schema(StructType.fromJson(schema)).parquet(f"{path}/{name}")
        for name, schema in manifest["tables"].items()
    }
    return State(manifest["parameters"], tables)


def _read_manifest(spark: SparkSession, path: str) -> dict:
    if not files.exists(spark, path):
        return {}
    try:
        return json.loads(files.read_text(spark, path))
    except ValueError:
        return {}


def _to_dataframe(spark: SparkSession, table: DataFrame | pa.Table) -> DataFrame:
    if isinstance(table, DataFrame):
        return table
    return spark.createDataFrame(table).coalesce(1 + table.nbytes // FILE_BYTES)
