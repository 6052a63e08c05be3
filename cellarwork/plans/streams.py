"""Streaming jobs that process all available input, then stop. Reruns resume from the checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from cellarwork.errors import MissingStateError
from cellarwork.features.space import FeatureSpace
from cellarwork.jobs.cleaning import CleaningRules
from cellarwork.jobs.featurizing import inspect_text, inspect_vectors
from cellarwork.plans.dataset import Dataset, resolve_output_layout
from cellarwork.plans.features import saved_state, structured_slots
from cellarwork.sources.tables import read_table
from cellarwork.streaming import reviews
from cellarwork.streaming.running import Schedule, read_parquet_stream


def stream_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each incoming export file once into a typed, normalized staging table."""
    dataset = Dataset(spark, data_dir)
    layout = resolve_output_layout(spark, output_dir)
    path = layout.table("staging")
    config = Schedule(layout.checkpoint("staging"))
    files_df = read_parquet_stream(spark, dataset.path("review_exports"))
    reviews.stage_exports(files_df, path, config).awaitTermination()
    return read_table(spark, path).select(
        "file_id", "fingerprint", "country_norm", "variety_norm", "points", "price"
    )


def stream_featurize_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and featurize incoming reviews using the saved state.

    If no saved state exists, it is fitted on the main export. Subsequent runs reuse it.
    """
    dataset = Dataset(spark, data_dir)
    layout = resolve_output_layout(spark, output_dir)
    path = layout.table("feed_model_ready")
    config = Schedule(layout.checkpoint("feed_model_ready"))
    try:
        rules = CleaningRules.load(spark, layout.cleaning_state)
        feature_space = FeatureSpace.load(spark, layout.feature_state)
    except MissingStateError:
        rules, feature_space = saved_state(dataset, layout)
    stream_df = read_parquet_stream(spark, dataset.path("new_reviews"))
    reviews.featurize_stream(
        stream_df, rules, feature_space, path, config
    ).awaitTermination()
    features_df = inspect_text(
        inspect_vectors(read_table(spark, path), feature_space),
        feature_space.vocabulary,
    )
    return features_df.select(
        "review_id", *structured_slots(), "feature_width", "known_terms", "tfidf_length"
    )


def stream_deduplicate_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming reviews against stored and earlier ones, and return the registry."""
    dataset = Dataset(spark, data_dir)
    layout = resolve_output_layout(spark, output_dir)
    path = layout.table("register")
    config = Schedule(layout.checkpoint("register"))
    stream_df = read_parquet_stream(spark, dataset.path("new_reviews"))
    with reviews.fingerprint_index(dataset.reviews()) as known_fingerprints:
        reviews.register_new_reviews(
            stream_df, known_fingerprints, path, config
        ).awaitTermination()
    return reviews.get_registry_table(path).read(spark)


def stream_missing_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing values per posting day and column, including late-arriving reviews."""
    dataset = Dataset(spark, data_dir)
    layout = resolve_output_layout(spark, output_dir)
    path = layout.table("missing_by_day")
    config = Schedule(layout.checkpoint("missing_by_day"))
    stream_df = read_parquet_stream(spark, dataset.path("new_reviews"))
    reviews.report_missing_by_day(stream_df, path, config).awaitTermination()
    return reviews.get_missing_values_table(path).read(spark)
