"""Read and validate review exports: CSV files whose schema varies between deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellarwork.columns import (
    CORE_COLUMNS,
    INDEX_COLUMNS,
    REQUIRED_COLUMNS,
    REVIEW_COLUMNS,
)
from cellarwork.errors import MissingColumnsError
from cellarwork.sources import csv_files


def unpack_exports(archive: DataFrame, output_dir: str) -> None:
    """Write a table of ``file_id`` and ``content`` as files under ``output_dir/file_id=<n>/``."""
    archive.select("file_id", "content").write.partitionBy("file_id").text(output_dir)


def read_exports(
    spark: SparkSession, path: str, allow_empty: bool = False
) -> DataFrame:
    """Read raw reviews and their source positions from a CSV file, directory or glob.

    Index columns and other unknown columns are dropped.
    """
    return csv_files.parse_files(
        csv_files.read_files(spark, path, allow_empty), REVIEW_COLUMNS
    )


def require_review_headers(spark: SparkSession, path: str) -> None:
    """Raise if a column required for cleaning is missing from every file's header.

    ``read_exports`` would fill it with nulls, which could make all reviews look like duplicates.
    """
    header_names = csv_files.header_names(csv_files.read_files(spark, path))
    present_df = header_names.filter(F.col("name").isin(*REQUIRED_COLUMNS)).agg(
        F.collect_set("name")
    )
    if missing := sorted(set(REQUIRED_COLUMNS) - set(present_df.first()[0])):
        raise MissingColumnsError(
            f"The input lacks required columns: {', '.join(missing)}."
        )


def get_source_order_columns(records: DataFrame) -> list[str]:
    """Return the sort keys that order ``read_exports`` rows by file, then by position in it."""
    file_id_columns = ["file_id"] if "file_id" in records.columns else []
    return [*file_id_columns, "file_path", "part", "place"]


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files that are known to conform to ``schema``, such as an exported table."""
    records = csv_files.parse_files(csv_files.read_files(spark, path), schema.names)
    return records.select(*[F.col(field.name).cast(field.dataType) for field in schema])


def validate_exports(files_df: DataFrame) -> DataFrame:
    """Report total and malformed record counts and header schema mismatches for each file.

    ``files_df`` has a ``content`` column plus the columns that identify the file.
    """
    file_keys = [name for name in files_df.columns if name not in ("content", "part")]
    header = F.col("header")
    expected_columns = F.lit(list(REVIEW_COLUMNS))
    field_count_diffs = F.transform(
        "records",
        lambda record: F.size(csv_files.split_raw_fields(record)) - F.size(header),
    )

    def count_records(records: Column | str) -> Column:
        return F.sum(F.size(records))

    record_counts = (
        csv_files.split_header(files_df)
        .withColumn("surplus", field_count_diffs)
        .groupBy(*file_keys, "header")
        .agg(
            count_records("surplus").alias("records"),
            count_records(F.filter("surplus", lambda diff: diff < 0)).alias(
                "short_records"
            ),
            count_records(F.filter("surplus", lambda diff: diff > 0)).alias(
                "long_records"
            ),
        )
    )
    unknown_columns = F.filter(
        header, lambda name: ~name.isin(*INDEX_COLUMNS, *REVIEW_COLUMNS)
    )
    return record_counts.withColumns(
        {
            "index_columns": F.size(
                F.filter(header, lambda name: name.isin(*INDEX_COLUMNS))
            ),
            "missing_columns": F.concat_ws(
                ",", F.array_except(expected_columns, header)
            ),
            "unknown_columns": F.concat_ws(",", unknown_columns),
            "has_core_columns": F.size(
                F.array_except(F.lit(list(CORE_COLUMNS)), header)
            )
            == 0,
        }
    ).drop("header")
