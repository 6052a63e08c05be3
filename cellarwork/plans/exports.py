"""Queries that ingest CSV exports and export the clean table to CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarwork.columns import CLEAN_COLUMNS, REVIEW_COLUMNS
from cellarwork.execution import new_scratch_path
from cellarwork.features.space import FeatureSettings
from cellarwork.jobs.manifest import build_manifest
from cellarwork.jobs.preprocessing import preprocess
from cellarwork.plans.dataset import Dataset, resolve_output_layout
from cellarwork.sources import exports
from cellarwork.sources.csv_files import parse_files, read_files, write_csv
from cellarwork.sources.own_columns import infer_column_types
from cellarwork.sources.tables import write_table


def _unpack_exports(data: Dataset) -> str:
    """Unpack archived exports into files, as the batch job expects, and return their directory."""
    export_dir = new_scratch_path(data.spark, "exports")
    exports.unpack_exports(data.exports(), export_dir)
    return export_dir


def _read_export_files(data: Dataset) -> DataFrame:
    """Unpack the exports and read the files as ``file_id``, ``part`` and ``content``."""
    files_df = read_files(data.spark, _unpack_exports(data), allow_empty=True)
    file_id = F.col("file_id") if "file_id" in files_df.columns else F.lit(None)
    return files_df.select(file_id.cast("long").alias("file_id"), "part", "content")


def read_review_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV exports into raw reviews, using each file's own header."""
    records_df = parse_files(
        _read_export_files(Dataset(spark, data_dir)), REVIEW_COLUMNS
    )
    return records_df.select("file_id", *REVIEW_COLUMNS)


def read_csv_own_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each export file and infer its type."""
    return infer_column_types(_read_export_files(Dataset(spark, data_dir)))


def export_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each export file's checksum and counts of new, duplicate and already seen records."""
    archive_df = Dataset(spark, data_dir).table("review_exports")
    manifest_df = build_manifest(archive_df, read_review_csv(spark, data_dir))
    return write_table(
        manifest_df, resolve_output_layout(spark, output_dir).table("export_manifest")
    )


def validate_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's total, short and long record counts, and missing or unknown columns."""
    return exports.validate_exports(Dataset(spark, data_dir).exports())


def export_clean_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_files: int | None = 1,
) -> DataFrame:
    """Write the clean table as merged CSV for sharing, then read it back and return it."""
    clean_df = Dataset(spark, data_dir).clean(*CLEAN_COLUMNS)
    path = resolve_output_layout(spark, output_dir).table("clean_csv")
    write_csv(clean_df, path, num_files)
    return exports.read_typed_csv(spark, path, clean_df.schema)


def preprocess_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full batch job on the CSV exports and return its one-row summary."""
    data = Dataset(spark, data_dir)
    layout = resolve_output_layout(spark, output_dir)
    return preprocess(
        spark,
        _unpack_exports(data),
        layout.clean_table,
        layout.feature_table,
        layout.models,
        data.synonyms,
        FeatureSettings(data.text_settings),
        allow_empty=True,
    )
