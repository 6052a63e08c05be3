"""Input table access and output directory resolution for the queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cellarwork.columns import NAME_COLUMNS, PRICE_GROUP_COLUMNS
from cellarwork.execution import new_scratch_path, repartition_small_scan, stage
from cellarwork.features.vocabulary import TextSettings, Vocabulary
from cellarwork.jobs.cleaning import (
    CleaningRules,
    PriceRules,
    first_copies,
    standardize,
)
from cellarwork.jobs.layout import OutputLayout
from cellarwork.jobs.training import PredictionTask, mark_test_rows
from cellarwork.sources.dictionaries import collect_stop_words
from cellarwork.sources.tables import read_table, select_existing_columns

FITTED_PRICES = ("price_imputed", "price_winsor")
PRICE_INPUTS = (*PRICE_GROUP_COLUMNS, "price")
RAW_SOURCE = {f"{name}_norm": name for name in NAME_COLUMNS} | {
    "variety_canonical": "variety"
}


def resolve_output_layout(spark: SparkSession, output_dir: str | None) -> OutputLayout:
    """Return the layout for ``output_dir``, defaulting to a new application-scoped scratch path."""
    return OutputLayout(output_dir or new_scratch_path(spark, "output"))


@dataclass(frozen=True)
class Dataset:
    """A directory with one ``<name>.parquet`` per table.

    Methods that return cleaned reviews take the columns to select in addition to ``review_id``:
    any clean table column, ``fingerprint``, ``copies`` or ``is_test``. Only the data needed for
    those columns is read, shuffled and staged.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name))

    def reviews(self, name: str = "raw_reviews") -> DataFrame:
        return repartition_small_scan(self.table(name), "review_id")

    def exports(self) -> DataFrame:
        return repartition_small_scan(self.table("review_exports"), "file_id")

    @cached_property
    def synonyms(self) -> DataFrame:
        return self.table("variety_synonyms")

    @cached_property
    def text_settings(self) -> TextSettings:
        return TextSettings(collect_stop_words(self.table("stop_words")))

    def distinct(self, *columns: str, table: str = "raw_reviews") -> DataFrame:
        """Lazily deduplicate and standardize reviews, without imputing or winsorizing prices."""
        output_cols = ["review_id", *columns]
        deduped_df = first_copies(
            self.reviews(table), [RAW_SOURCE.get(c, c) for c in output_cols]
        )
        synonyms = self.synonyms if "variety_canonical" in output_cols else None
        df = standardize(deduped_df, synonyms)
        return select_existing_columns(
            mark_test_rows(df) if "is_test" in output_cols else df, output_cols
        )

    def clean_with_prices(
        self, *columns: str, table: str = "raw_reviews"
    ) -> tuple[DataFrame, PriceRules]:
        """Return the clean reviews, staged for reuse, and the price rules fitted on them."""
        deduped_df = stage(
            self.distinct(*columns, *PRICE_INPUTS, table=table), "survivors"
        )
        price_rules = PriceRules.fit(deduped_df)
        return (
            select_existing_columns(
                price_rules.apply(deduped_df), ["review_id", *columns]
            ),
            price_rules,
        )

    def clean(self, *columns: str, table: str = "raw_reviews") -> DataFrame:
        """Return the clean reviews, staged for reuse."""
        if any(name in FITTED_PRICES for name in columns):
            return self.clean_with_prices(*columns, table=table)[0]
        return stage(self.distinct(*columns, table=table), "survivors")

    def notes_and_vocabulary(self, *columns: str) -> tuple[DataFrame, Vocabulary]:
        """Return clean review descriptions with ``columns``, and the vocabulary fitted on them."""
        df = self.clean("description", *columns)
        return df, Vocabulary.fit(df, self.text_settings)

    def labeled(self, task: PredictionTask) -> DataFrame:
        """Return clean reviews with a label for ``task``, with its inputs and train/test split."""
        return task.labeled(self.clean(*task.columns))

    def saved_rules(self, deduped_df: DataFrame, path: str) -> CleaningRules:
        """Fit and save the cleaning rules, then reload and return them."""
        CleaningRules(self.synonyms, PriceRules.fit(deduped_df)).save(self.spark, path)
        return CleaningRules.load(self.spark, path)
