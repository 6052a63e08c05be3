"""End-to-end batch job: turn CSV exports into a clean table, model-ready table and fitted state."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarwork.execution import run_concurrently
from cellarwork.features.space import FeatureSettings
from cellarwork.jobs.cleaning import run_cleaning
from cellarwork.jobs.featurizing import FILES_BY_SIZE, run_featurizing
from cellarwork.jobs.layout import cleaning_state, feature_state
from cellarwork.operators.missing import missing_report
from cellarwork.sources.exports import get_source_order_columns, read_exports

log = logging.getLogger(__name__)

MAX_REPORTED_COLUMNS = 5


def preprocess(
    spark: SparkSession,
    input_path: str,
    clean_path: str,
    model_ready_path: str,
    models_path: str,
    synonyms: DataFrame,
    settings: FeatureSettings,
    num_files: int | None = FILES_BY_SIZE,
    sample_fraction: float = 1.0,
    allow_empty: bool = False,
) -> DataFrame:
    """Clean and featurize the CSV exports at ``input_path``, and return a one-row summary.

    Deduplication keeps the first record in source order. All outputs are overwritten, so a failed
    run is safe to retry. An empty input directory raises an error unless ``allow_empty`` is set,
    to prevent a wrong path from wiping out existing tables.
    """
    raw_df = read_exports(spark, input_path, allow_empty)
    cleaning_result = run_cleaning(
        raw_df,
        synonyms,
        clean_path,
        cleaning_state(models_path),
        order_by=get_source_order_columns(raw_df),
    )
    clean_df = cleaning_result.table
    state_path = feature_state(models_path)
    feature_result, _ = run_concurrently(
        spark,
        lambda: run_featurizing(
            clean_df, settings, model_ready_path, state_path, num_files, sample_fraction
        ),
        lambda: _log_most_missing(clean_df),
    )
    feature_space = feature_result.space
    return feature_result.table.agg(
        F.lit(cleaning_result.raw_rows).cast("long").alias("raw_rows"),
        F.lit(cleaning_result.distinct_rows).cast("long").alias("dedup_rows"),
        F.count("*").alias("final_rows"),
        F.lit(len(feature_space.vocabulary)).alias("vocabulary_size"),
        F.lit(feature_space.projection.components).alias("text_width"),
        F.lit(feature_space.width).alias("feature_width"),
        F.sum("points").alias("points_sum"),
        F.sum("price_winsor").alias("price_winsor_sum"),
    )


def _log_most_missing(clean_df: DataFrame) -> None:
    report_df = missing_report(clean_df, clean_df.columns, MAX_REPORTED_COLUMNS)
    for row in report_df.take(MAX_REPORTED_COLUMNS):
        missing_pct = 100 * (row.missing_ratio or 0)
        log.info(
            "Missing in %s: %d (%.2f%%).", row.column_name, row.missing, missing_pct
        )
