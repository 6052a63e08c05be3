"""Baseline algorithms and their hyperparameters."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.ml import Estimator, Model, classification, regression

from cellarwork.errors import NotConvergedError
from cellarwork.models.examples import INPUTS, Examples
from cellarwork.models.softmax import SoftmaxModel, fit_softmax, can_use_softmax
from cellarwork.models.trees import TreeModel, fit_boosted, fit_forest

FittedModel = Model | SoftmaxModel | TreeModel

SEED = 42

TREE_DEFAULTS = {"minInstancesPerNode": 3, "seed": SEED}
# Linear models converge once the gradient norm relative to the loss is within tol.
# Reaching maxIter is an error.
CONVERGENCE_DEFAULTS = {"maxIter": 1000, "tol": 1e-2}


@dataclass(frozen=True)
class Learner:
    """An algorithm and its hyperparameters. ``penalty`` is the L2 strength for linear models.

    ``settings`` uses MLlib parameter names, and ``model`` loads models saved in MLlib format.
    """

    name: str
    fit: Callable[[Examples, dict[str, Any]], FittedModel]
    model: type[Model]
    settings: dict[str, Any] = field(default_factory=dict)
    penalty: float = 0.0

    def penalized(self, feature_to_row_ratio: float, label_stddev: float) -> "Learner":
        """Return the learner with L2 regularization that weakens as the training set grows.

        MLlib divides a regression's ``regParam`` by the label's standard deviation, which is
        compensated for here. An existing ``regParam`` is left unchanged.
        """
        if not self.penalty or "regParam" in self.settings:
            return self
        regularization = {
            "regParam": self.penalty * feature_to_row_ratio * label_stddev
        }
        return replace(self, settings=self.settings | regularization)

    @property
    def classifies(self) -> bool:
        return issubclass(self.model, classification.ClassificationModel)


def fit_mllib(
    kind: type[Estimator], examples: Examples, settings: dict[str, Any]
) -> Model:
    examples.cache()
    estimator = kind(**settings).setFeaturesCol(INPUTS).setPredictionCol("_prediction")
    model = estimator.fit(examples.in_tasks())
    if "tol" in settings and model.summary.totalIterations >= model.getMaxIter():
        raise NotConvergedError(
            f"The model did not settle in {model.getMaxIter()} iterations."
        )
    return model


def fit_logistic(examples: Examples, settings: dict[str, Any]) -> FittedModel:
    if can_use_softmax(examples, settings):
        return fit_softmax(examples, settings)
    return fit_mllib(classification.LogisticRegression, examples, settings)


LINEAR = Learner(
    "linear",
    partial(fit_mllib, regression.LinearRegression),
    regression.LinearRegressionModel,
    # The normal equations would be quadratic in the vocabulary size.
    CONVERGENCE_DEFAULTS | {"solver": "l-bfgs"},
    penalty=0.5,
)
FOREST = Learner(
    "forest",
    fit_forest,
    regression.RandomForestRegressionModel,
    TREE_DEFAULTS | {"numTrees": 16, "maxDepth": 7},
)
BOOSTED = Learner(
    "boosted",
    fit_boosted,
    regression.GBTRegressionModel,
    TREE_DEFAULTS | {"maxIter": 8, "maxDepth": 5, "stepSize": 0.5},
)
LOGISTIC = Learner(
    "logistic",
    fit_logistic,
    classification.LogisticRegressionModel,
    CONVERGENCE_DEFAULTS,
    penalty=0.25,
)
NAIVE_BAYES = Learner(
    "naive_bayes",
    partial(fit_mllib, classification.NaiveBayes),
    classification.NaiveBayesModel,
    {"smoothing": 1.0},
)
FOREST_CLASSIFIER = Learner(
    "forest_classifier",
    fit_forest,
    classification.RandomForestClassificationModel,
    TREE_DEFAULTS | {"numTrees": 12, "maxDepth": 20, "featureSubsetStrategy": "0.2"},
)
BOOSTED_CLASSIFIER = Learner(
    "boosted_classifier",
    fit_boosted,
    classification.GBTClassificationModel,
    TREE_DEFAULTS | {"maxIter": 8, "maxDepth": 5, "stepSize": 0.3},
)

LEARNERS = {
    learner.name: learner
    for learner in (
        LINEAR,
        FOREST,
        BOOSTED,
        LOGISTIC,
        NAIVE_BAYES,
        FOREST_CLASSIFIER,
        BOOSTED_CLASSIFIER,
    )
}
