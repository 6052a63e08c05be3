"""Trained models bundled with the encoder state that converts reviews to feature vectors."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cellarwork.errors import TooLargeError
from cellarwork.execution import collect_bounded, run_concurrently, run_fits
from cellarwork.functions.vectors import array_constant
from cellarwork.models.conditions import Conditions
from cellarwork.models.encoding import InputEncoder, Task
from cellarwork.models.examples import INPUTS, Examples
from cellarwork.models.learners import LEARNERS, FittedModel, Learner
from cellarwork.models.softmax import SoftmaxModel
from cellarwork.models.trees import TreeModel
from cellarwork.sources.state import State, load_state, save_state

MAX_CLASSES = 100_000
# A linear model's solver keeps about 20 copies of the weights in one process.
MAX_WEIGHTS = 1 << 26
# Scores within this tolerance of the maximum are tied. Ties go to the class name that sorts first.
SCORE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelSummary:
    """Label statistics: sorted classes for strings and booleans, mean and stddev for numerics."""

    column: str
    rows: int
    classes: list[str]
    mean: float | None = None
    deviation: float | None = None

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "LabelSummary":
        if isinstance(df.schema[column].dataType, NumericType):
            num_rows, *moments = df.agg(
                F.count("*"), F.avg(column), F.stddev_pop(column)
            ).first()
            return cls(column, num_rows, [], *moments)
        counts = df.groupBy(F.col(column).cast("string").alias("name")).count()
        counts = collect_bounded(
            counts, MAX_CLASSES, f"classes of {column}"
        ).to_pydict()
        return cls(column, sum(counts["count"]), sorted(counts["name"]))

    def encoded(self) -> Column:
        """Return the label as the numeric column that MLlib expects."""
        if not self.classes:
            return F.col(self.column).cast("double").alias("label")
        class_name = F.col(self.column).cast("string")
        position = F.array_position(array_constant(self.classes, "string"), class_name)
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(self.classes)}}
        return (position - 1.0).alias("label", metadata=metadata)


@dataclass(frozen=True, eq=False)
class Predictor:
    """A model and its encoder. ``model`` is None if training had no rows or only one class."""

    learner: Learner
    encoder: InputEncoder
    labels: LabelSummary
    model: FittedModel | None

    @property
    def name(self) -> str:
        return f"{self.labels.column}_{self.learner.name}"

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the predicted value or class name. It is null only if there were no training rows.

        A classifier also adds that class's ``probability`` and raw ``score``, and a ``chances``
        array with the probabilities of all classes.
        """
        if self.learner.classifies:
            return self._classify(df, output_col)
        if self.model is None:
            return df.withColumn(output_col, F.lit(None).cast("double"))
        return self._apply(df).select(
            *df.columns, F.col("_prediction").alias(output_col)
        )

    def chance_of(self, class_name: str) -> Column:
        """Return the probability of ``class_name`` from the output of ``predict``."""
        if class_name not in self.labels.classes:
            return F.lit(0.0)
        return F.col("chances")[self.labels.classes.index(class_name)]

    def save(self, spark: SparkSession, path: str) -> None:
        parameters = {
            "learner": self.learner.name,
            "settings": self.learner.settings,
            "labels": asdict(self.labels),
            "trained": self.model is not None,
        }
        state = State(parameters) | self.encoder.state()
        if not isinstance(self.model, Model | None):
            state |= self.model.state()

        def save_model() -> None:
            if isinstance(self.model, Model):
                self.model.write().overwrite().save(f"{path}/mllib")

        save_state(spark, path, "model", state, save_model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Predictor":
        state = load_state(spark, path, "model")
        parameters = state.parameters
        learner = replace(
            LEARNERS[parameters["learner"]], settings=parameters["settings"]
        )

        def load_model() -> FittedModel | None:
            if "trees" in parameters:
                return TreeModel.from_state(state)
            if "weights" in state.tables:
                return SoftmaxModel.from_state(state)
            return (
                learner.model.load(f"{path}/mllib") if parameters["trained"] else None
            )

        encoder, model = run_concurrently(
            spark, lambda: InputEncoder.from_state(state), load_model
        )
        return cls(learner, encoder, LabelSummary(**parameters["labels"]), model)

    def _apply(self, df: DataFrame) -> DataFrame:
        return self.model.transform(self.encoder.encode(df, INPUTS))

    def _classify(self, df: DataFrame, output_col: str) -> DataFrame:
        if self.model is None:
            scored_df = df
            scores = F.lit([0.0])
            probabilities = F.lit([1.0])
        else:
            scored_df = self._apply(df)
            scores = vector_to_array("rawPrediction")
            probabilities = vector_to_array("probability")
        scored_df = scored_df.withColumns({"_scores": scores, "chances": probabilities})
        is_custom = isinstance(self.model, SoftmaxModel | TreeModel)
        top_class = (
            self.model.winner(SCORE_TOLERANCE)
            if is_custom
            else _select_top_class("_scores", "chances")
        )
        class_names = array_constant(self.labels.classes, "string")
        return (
            scored_df.select(*df.columns, "chances", top_class.alias("_winner"))
            .withColumn("score", F.col("_winner.score"))
            .withColumn(output_col, F.get(class_names, "_winner.place"))
            .withColumn("probability", F.col("_winner.probability"))
            .drop("_winner")
        )


def _select_top_class(scores_col: str, probabilities_col: str) -> Column:
    """Return the maximum ``score`` with the top class's index (``place``) and ``probability``.

    Ties go to the first class.
    """
    max_score = F.array_max(scores_col)
    # Pass the threshold as an argument: inside the lambda, Catalyst would recompute it per class.
    thresholds = F.array_repeat(max_score - SCORE_TOLERANCE, F.size(scores_col))
    is_best = F.zip_with(
        scores_col, thresholds, lambda score, threshold: score >= threshold
    )
    index = F.array_position(is_best, True).cast("int") - 1
    probability = F.get(probabilities_col, index)
    return F.struct(
        max_score.alias("score"), index.alias("place"), probability.alias("probability")
    )


def predict_all(regressors: Mapping[str, Predictor], df: DataFrame) -> DataFrame:
    """Add a prediction column per named regressor. All must share one encoder, which runs once."""
    (encoder,) = {predictor.encoder for predictor in regressors.values()}
    scored_df = encoder.encode(df, INPUTS)
    for name, predictor in regressors.items():
        if predictor.model is None:
            scored_df = predictor.predict(scored_df, name)
        else:
            scored_df = predictor.model.transform(scored_df).withColumnRenamed(
                "_prediction", name
            )
    return scored_df.drop(INPUTS)


@dataclass(frozen=True)
class TrainingSet:
    """Labeled rows and a fitted encoder, reusable for training multiple models."""

    rows: DataFrame
    encoder: InputEncoder
    labels: LabelSummary

    @classmethod
    def prepare(cls, df: DataFrame, task: Task) -> "TrainingSet":
        """Fit the encoder on the materialized table ``df`` and keep labeled rows for training."""
        labeled_df = df.filter(F.isnotnull(task.label))
        encoder, labels = run_concurrently(
            df.sparkSession,
            lambda: InputEncoder.fit(df, task),
            lambda: LabelSummary.fit(labeled_df, task.label),
        )
        return cls(labeled_df, encoder, labels)

    def penalized(self, learner: Learner) -> Learner:
        """Return the learner with its L2 strength scaled to this dataset and fixed from then on."""
        feature_to_row_ratio = self.encoder.layout.width / max(self.labels.rows, 1)
        return learner.penalized(feature_to_row_ratio, self.labels.deviation or 1.0)

    def train(self, learner: Learner) -> Predictor:
        return self.train_all([learner])[0]

    def train_all(self, learners: Sequence[Learner]) -> Sequence[Predictor]:
        """Fit one model per learner on the same feature vectors.

        Every category and term is a separate feature, however rare. Forests sample by row hash, so
        exact duplicate rows are always sampled together.
        """
        labels, encoder = self.labels, self.encoder
        if self._teaches_nothing:
            return [Predictor(learner, encoder, labels, None) for learner in learners]
        if len(labels.classes) * encoder.layout.width > MAX_WEIGHTS:
            raise TooLargeError(
                f"A model of {labels.column} needs over {MAX_WEIGHTS:,} weights."
            )

        def fit(learner: Learner) -> Predictor:
            learner = self.penalized(learner)
            return Predictor(
                learner, encoder, labels, learner.fit(examples, learner.settings)
            )

        with self._examples(is_shared=len(learners) > 1) as examples:
            fit_fns = [partial(fit, learner) for learner in learners]
            return run_fits(self.rows.sparkSession, labels.rows, *fit_fns)

    def train_on_shares(self, learner: Learner, max_terms: int) -> Sequence[Predictor]:
        """Fit one model per vocabulary shard plus all non-text features, encoding the rows once."""
        vocabulary = self.encoder.vocabulary
        width = self.encoder.layout.width
        if not vocabulary or len(vocabulary) <= max_terms or self._teaches_nothing:
            return [self.train(learner)]
        shards = vocabulary.shares(max_terms)
        term_offset = width - len(vocabulary)
        predictors = []
        with self._examples(is_shared=True) as examples:
            for first_slot, shard in enumerate(shards, term_offset):
                shard_set = replace(
                    self, encoder=replace(self.encoder, vocabulary=shard)
                )
                slots = np.append(
                    np.arange(term_offset), np.arange(first_slot, width, len(shards))
                )
                regularized = shard_set.penalized(learner)
                model = regularized.fit(
                    examples.within(slots, shard_set._conditions), regularized.settings
                )
                predictors.append(
                    Predictor(regularized, shard_set.encoder, self.labels, model)
                )
        return predictors

    @property
    def _teaches_nothing(self) -> bool:
        return self.labels.rows == 0 or len(self.labels.classes) == 1

    def _conditions(self) -> Conditions:
        return Conditions.fit(self.rows, self.encoder)

    @contextmanager
    def _examples(self, is_shared: bool) -> Iterator[Examples]:
        labels = self.labels
        width = self.encoder.layout.width or 1
        row_hash = F.xxhash64(F.struct(*self.rows.columns).cast("string")).alias("key")
        df = self.encoder.encode(self.rows, INPUTS).select(
            labels.encoded(), row_hash, INPUTS
        )
        examples = Examples(
            df, labels.rows, len(labels.classes), width, self._conditions
        )
        try:
            if is_shared:
                examples.cache()
            yield examples
        finally:
            df.unpersist()
