"""Read, write and validate Parquet tables."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession

from cellarwork.errors import MissingColumnsError, MissingInputError
from cellarwork.sources import files

ROW_GROUP_BYTES = 64 << 20


def get_parquet_options(df: DataFrame) -> dict[str, str]:
    """Return write options for Snappy compression and 64 MiB row groups.

    Dictionary encoding is disabled for vector values because they rarely repeat.
    """
    encoding_options = {
        f"parquet.enable.dictionary#{field.name}.values.list.element": "false"
        for field in df.schema
        if isinstance(field.dataType, VectorUDT)
    }
    return {
        "compression": "snappy",
        "parquet.block.size": str(ROW_GROUP_BYTES),
        **encoding_options,
    }


def require_input(spark: SparkSession, path: str) -> None:
    """Raise a concise error if ``path`` is missing, rather than let Spark log a stack trace."""
    if not files.exists(spark, path):
        raise MissingInputError(f"There is no input at {path}.")


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"The input lacks required columns: {', '.join(missing)}."
        )


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping missing and duplicate names."""
    existing = set(df.columns)
    return df.select(*[name for name in dict.fromkeys(columns) if name in existing])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    require_input(spark, path)
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise MissingInputError(f"There are no Parquet files at {path}.") from error
        raise


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with Snappy Parquet in 64 MiB row groups, and return the stored table."""
    df.write.mode("overwrite").options(**get_parquet_options(df)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_to_table(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the table at ``path``, and return the full table.

    Uses the v2 output committer so each task commits its own file. With the default committer,
    uncommitted files from a killed write would stay hidden and then be committed by the next write.
    """
    committer_options = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
    df.write.mode("append").options(
        **get_parquet_options(df), **committer_options
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
