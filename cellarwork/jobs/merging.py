"""Merge reviews from multiple sources into one clean table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarwork.execution import staged
from cellarwork.jobs.cleaning import (
    STORED_COLUMNS,
    PriceRules,
    first_copies,
    review_fingerprint,
    standardize,
    with_fingerprint,
)
from cellarwork.operators.deduplication import filter_new_rows
from cellarwork.sources.tables import (
    append_to_table,
    read_table,
    select_existing_columns,
    write_table,
)

STORE_COLUMNS = ("fingerprint", "origin", *STORED_COLUMNS)


def _to_store_rows(clean_df: DataFrame, origin: str) -> DataFrame:
    tagged_df = with_fingerprint(clean_df).withColumn("origin", F.lit(origin))
    return select_existing_columns(tagged_df, STORE_COLUMNS)


def initialize_store(clean_df: DataFrame, origin: str, path: str) -> DataFrame:
    """Overwrite ``path`` with a clean table that includes ``fingerprint`` and ``origin``."""
    return write_table(_to_store_rows(clean_df, origin), path)


def merge_batch(clean_df: DataFrame, origin: str, path: str) -> DataFrame:
    """Append new reviews from a cleaned, deduplicated batch to ``path`` and return the table.

    Existing files are never rewritten. The merge is idempotent: rerunning after a partial failure
    skips rows that were already committed. The target schema is preserved, so a plain clean table
    also works, at the cost of recomputing its fingerprints.
    """
    target_df = read_table(clean_df.sparkSession, path)
    with staged(_to_store_rows(clean_df, origin), "batch") as batch_df:
        new_df = filter_new_rows(batch_df, with_fingerprint(target_df), "fingerprint")
        return append_to_table(new_df.to(target_df.schema), path)


def merge_current_and_legacy(
    current: DataFrame, legacy: DataFrame, synonyms: DataFrame, path: str
) -> DataFrame:
    """Merge the current and legacy raw exports into one clean table, overwriting ``path``.

    The legacy schema has no title, so its reviews are matched on winery and description only, and
    current reviews take precedence. Prices are imputed and clipped over the combined data.
    """
    current_df = standardize(first_copies(current), synonyms).withColumn(
        "origin", F.lit("raw")
    )
    legacy_df = standardize(first_copies(legacy), synonyms).withColumn(
        "origin", F.lit("legacy")
    )
    union_df = current_df.unionByName(legacy_df, allowMissingColumns=True)
    rekeyed_df = union_df.withColumn(
        "fingerprint", review_fingerprint(with_title=False)
    )
    with staged(rekeyed_df, "survivors") as df:
        is_current = F.col("origin") == "raw"
        legacy_only_df = filter_new_rows(
            df.filter(~is_current), df.filter(is_current), "fingerprint"
        )
        with staged(legacy_only_df, "additions") as new_df:
            combined_df = df.filter(is_current).unionByName(new_df)
            clean_df = PriceRules.fit(combined_df).apply(combined_df)
            return write_table(
                select_existing_columns(clean_df, ["origin", *STORED_COLUMNS]), path
            )
