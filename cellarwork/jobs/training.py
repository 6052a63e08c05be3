"""Prediction tasks for reviews, and training helpers that use a deterministic train/test split."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarwork.columns import CATEGORICAL_FEATURES
from cellarwork.features.vocabulary import TextSettings
from cellarwork.jobs.cleaning import with_fingerprint
from cellarwork.models.encoding import Task
from cellarwork.models.metrics import regression_errors
from cellarwork.models.predictor import Predictor, TrainingSet
from cellarwork.sources.tables import select_existing_columns, write_table

# Hold out 3/16 of the reviews for testing. Duplicates always land in the same split.
TEST_FINGERPRINT_SUFFIXES = ("0", "1", "2")


@dataclass(frozen=True)
class PredictionTask:
    """A label and the features allowed for predicting it.

    Only rows with a non-null ``known_from`` are labeled. If ``threshold`` is set, the label is
    binary: whether that value is at least the threshold.
    """

    label: str
    known_from: str
    numbers: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    threshold: float | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns required for training."""
        feature_columns = (*self.numbers, *self.categories, "description")
        return ("is_test", self.label, self.known_from, *feature_columns)

    def task(self, text_settings: TextSettings | None) -> Task:
        return Task(self.label, self.numbers, self.categories, text_settings)

    def labeled(self, clean_df: DataFrame) -> DataFrame:
        labeled_df = clean_df.filter(F.isnotnull(self.known_from))
        if self.threshold is None:
            return labeled_df
        return labeled_df.withColumn(
            self.label, F.col(self.known_from) >= self.threshold
        )


POINTS = PredictionTask("points", "points", ("price_winsor",), CATEGORICAL_FEATURES)
# Imputed prices must not be used as labels.
PRICE = PredictionTask("price_winsor", "price", ("points",), CATEGORICAL_FEATURES)
IS_HIGH = PredictionTask(
    "is_high", "points", ("price_winsor",), CATEGORICAL_FEATURES, threshold=90
)
VARIETY = PredictionTask(
    "variety_canonical", "variety_canonical", (), ("country_norm", "province_norm")
)
VARIETY_FROM_DESCRIPTION = PredictionTask("variety_canonical", "variety_canonical")
COUNTRY = PredictionTask("country_norm", "country_norm")
PROVINCE = PredictionTask("province_norm", "province_norm")
COLOR = PredictionTask("color", "color")


def mark_test_rows(reviews: DataFrame) -> DataFrame:
    """Add an ``is_test`` flag based on the last hex digit of the fingerprint."""
    is_test = F.substring("fingerprint", -1, 1).isin(*TEST_FINGERPRINT_SUFFIXES)
    return with_fingerprint(reviews).withColumn("is_test", is_test)


def get_training_rows(labeled_df: DataFrame) -> DataFrame:
    return labeled_df.filter(~F.col("is_test"))


def get_test_rows(labeled_df: DataFrame) -> DataFrame:
    return labeled_df.filter("is_test")


def build_training_set(labeled_df: DataFrame, task: Task) -> TrainingSet:
    """Build the training set, fitting the feature encoding on the training split only."""
    return TrainingSet.prepare(get_training_rows(labeled_df), task)


def write_predictions(
    predictions: DataFrame, columns: Sequence[str], path: str
) -> DataFrame:
    return write_table(
        select_existing_columns(predictions, ["review_id", *columns]), path
    )


def evaluate_regression(
    predictor: Predictor, labeled_df: DataFrame, path: str
) -> DataFrame:
    """Write the test set predictions to ``path`` and return one row of error metrics."""
    labels = predictor.labels
    predictions = predictor.predict(get_test_rows(labeled_df))
    saved_predictions = write_predictions(
        predictions, [labels.column, "prediction"], path
    )
    metrics = regression_errors(saved_predictions, labels.column, labels.mean)
    return metrics.select(F.lit(labels.rows).cast("long").alias("train_rows"), "*")
