"""Streaming review jobs. Results are independent of arrival order, batching and restarts."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cellarwork.columns import REVIEW_COLUMNS
from cellarwork.features.space import FeatureSpace
from cellarwork.jobs.cleaning import (
    STORED_COLUMNS,
    CleaningRules,
    parse_numeric_columns,
    standardize,
    with_fingerprint,
)
from cellarwork.operators.missing import count_flags, flag_missing
from cellarwork.sources.csv_files import parse_files
from cellarwork.sources.tables import select_existing_columns
from cellarwork.streaming.keyed_table import KeyedTable
from cellarwork.streaming.running import Schedule

SECONDS_PER_DAY = 86_400


def stage_exports(
    files_df: DataFrame, table_path: str, config: Schedule
) -> StreamingQuery:
    """Parse, fingerprint and standardize incoming CSV records, and append them to a table."""
    records = with_fingerprint(parse_files(files_df, REVIEW_COLUMNS))
    return config.append(standardize(records), table_path)


def featurize_stream(
    stream_df: DataFrame,
    rules: CleaningRules,
    feature_space: FeatureSpace,
    table_path: str,
    config: Schedule,
) -> StreamingQuery:
    """Deduplicate, clean, featurize and append reviews. The state store holds only review ids."""
    cleaned_df = rules.apply(stream_df.dropDuplicates(["review_id"]))
    features_df = feature_space.transform(
        select_existing_columns(cleaned_df, STORED_COLUMNS)
    ).drop("tfidf")
    return config.append(features_df, table_path)


def get_registry_table(path: str) -> KeyedTable:
    schema_ddl = (
        "fingerprint string, review_id long, "
        "first_received_at timestamp, last_received_at timestamp, deliveries long"
    )
    return KeyedTable(path, ["fingerprint"], StructType.fromDDL(schema_ddl))


@contextmanager
def fingerprint_index(stored: DataFrame) -> Iterator[DataFrame]:
    """Yield the stored reviews' fingerprints, partitioned, sorted and cached until context exit.

    Joins against the index then shuffle only the micro-batch side.
    """
    fingerprints = with_fingerprint(stored).select("fingerprint").distinct()
    index = fingerprints.sortWithinPartitions("fingerprint").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        # Spark only knows a cached table's partitioning once it has been materialized.
        index.count()
        yield index
    finally:
        index.unpersist()


def register_new_reviews(
    stream_df: DataFrame,
    known_fingerprints: DataFrame,
    table_path: str,
    config: Schedule,
) -> StreamingQuery:
    """Upsert one row per new review fingerprint into the table from ``get_registry_table``.

    Reviews in ``known_fingerprints``, which comes from ``fingerprint_index``, are excluded.
    """
    registry = get_registry_table(table_path)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        registry.update(
            updates_df.join(known_fingerprints, "fingerprint", "left_anti"), batch_id
        )

    reviews = (
        with_fingerprint(stream_df)
        .groupBy("fingerprint")
        .agg(
            F.min("review_id").alias("review_id"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.count("*").alias("deliveries"),
        )
    )
    writer = reviews.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return config.start(stream_df.sparkSession, writer)


def get_missing_values_table(path: str) -> KeyedTable:
    schema_ddl = "posted_day date, column_name string, reviews long, missing long, missing_ratio double"
    return KeyedTable(
        path, ["posted_day", "column_name"], StructType.fromDDL(schema_ddl)
    )


def report_missing_by_day(
    stream_df: DataFrame, table_path: str, config: Schedule
) -> StreamingQuery:
    """Count missing values by posting date across deduplicated reviews.

    Results are upserted into the table from ``get_missing_values_table``.
    """
    # Project to the id, date and one flag per column to keep the deduplication shuffle small.
    flags = flag_missing(parse_numeric_columns(stream_df), REVIEW_COLUMNS).select(
        "review_id", _to_utc_date("posted_at").alias("posted_day"), *REVIEW_COLUMNS
    )
    counts = count_flags(
        flags.dropDuplicates(["review_id"]), REVIEW_COLUMNS, ["posted_day"]
    )
    report = counts.withColumnRenamed("rows", "reviews")
    writer = report.writeStream.outputMode("update").foreachBatch(
        get_missing_values_table(table_path).update
    )
    return config.start(stream_df.sparkSession, writer)


def _to_utc_date(timestamp_col: str) -> Column:
    """Convert a timestamp column to a UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )
