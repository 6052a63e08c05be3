"""SparkSession builders for the CLI and local mode. Library callers supply their own session."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share most of their generated code, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_LOCAL_GIGABYTES = 16


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def build_local_session(app_name: str, cores: int) -> SparkSession:
    """Build a local session with driver memory and shuffle partitions scaled to ``cores``."""
    return build_session(
        app_name,
        {
            "spark.master": f"local[{cores}]",
            # Reading or writing the model-ready table takes a few hundred MB per task.
            "spark.driver.memory": f"{min(cores + 2, MAX_LOCAL_GIGABYTES)}g",
            "spark.sql.shuffle.partitions": str(cores),
        },
    )


def build_cli_session(app_name: str) -> SparkSession:
    """Build a session from the ``spark-submit`` config, falling back to local mode on all cores."""
    is_spark_submit = {
        "PYSPARK_GATEWAY_PORT",
        "PYSPARK_SUBMIT_ARGS",
    } & os.environ.keys()
    return (
        build_session(app_name)
        if is_spark_submit
        else build_local_session(app_name, os.cpu_count() or 1)
    )
