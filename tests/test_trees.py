"""Compare tree models on sparse inputs with MLlib's on dense inputs, using synthetic data."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import classification, regression
from pyspark.ml.linalg import Vectors

from cellarwork.features.vocabulary import TextSettings
from cellarwork.models import learners, trees
from cellarwork.models.conditions import Conditions
from cellarwork.models.encoding import Task
from cellarwork.models.examples import INPUTS, Examples
from cellarwork.models.predictor import Predictor, TrainingSet
from tests.comparison import to_pandas

WORDS = ["oak", "plum", "lime", "smoke", "honey", "slate"]
DETERMINISTIC_TREE_PARAMS = {
    "bootstrap": False,
    "featureSubsetStrategy": "all",
    "numTrees": 2,
    "maxDepth": 3,
}


@pytest.fixture(scope="module")
def notes(spark):
    rng, num_rows = np.random.default_rng(1), 1500
    word_counts = rng.poisson(0.7, (num_rows, len(WORDS)))
    price = rng.integers(0, 20, num_rows)
    points = (
        word_counts @ rng.normal(0, 2, len(WORDS))
        + price / 3
        + rng.normal(85, 2, num_rows)
    )
    data = {
        "id": np.arange(num_rows),
        "description": [" ".join(np.repeat(WORDS, row)) for row in word_counts],
        "price": price,
        "points": points,
        "is_high": points > np.median(points),
        "grade": pd.qcut(points, 4, labels=list("abcd")).astype(str),
    }
    return spark.createDataFrame(pd.DataFrame(data))


def assert_predictions_match_mllib(
    notes_df, monkeypatch, model_dir, label_col, learner, estimator_cls, settings
):
    """Compare both models after saving and reloading. Small blocks force shuffle aggregation."""
    monkeypatch.setattr(trees, "BLOCK_ROWS", 300)
    custom_learner = replace(learner, settings=learner.settings | settings)
    mllib_learner = replace(
        custom_learner,
        fit=lambda examples, settings: learners.fit_mllib(
            estimator_cls, examples, settings
        ),
    )
    training_set = TrainingSet.prepare(
        notes_df, Task(label_col, ("price",), (), TextSettings())
    )
    predictions = []
    output_col = "chances" if learner.classifies else "prediction"
    for predictor in training_set.train_all([mllib_learner, custom_learner]):
        predictor.save(notes_df.sparkSession, str(model_dir))
        loaded = Predictor.load(notes_df.sparkSession, str(model_dir))
        predictions.append(
            np.stack(to_pandas(loaded.predict(notes_df), "id")[output_col].to_numpy())
        )
    assert np.allclose(*predictions, rtol=1e-9)


def test_random_forest_classifier_matches_mllib(notes, monkeypatch, tmp_path):
    learner = learners.FOREST_CLASSIFIER
    estimator_cls = classification.RandomForestClassifier
    assert_predictions_match_mllib(
        notes,
        monkeypatch,
        tmp_path,
        "grade",
        learner,
        estimator_cls,
        DETERMINISTIC_TREE_PARAMS,
    )


def test_random_forest_finds_single_informative_feature_among_a_million(spark):
    num_rows, num_features = 4000, 1 << 20
    feature_indices = (
        [i, num_features - 1] if i % 100 == 0 else [i] for i in range(num_rows)
    )
    rows = [
        (len(x) - 1.0, x[0], Vectors.sparse(num_features, x, [1] * len(x)))
        for x in feature_indices
    ]
    df = spark.createDataFrame(rows, ["label", "key", INPUTS])
    examples = Examples(
        df, num_rows, 2, num_features, lambda: Conditions([], np.ones(num_features))
    )
    learner = learners.FOREST_CLASSIFIER
    model = learner.fit(examples, learner.settings | DETERMINISTIC_TREE_PARAMS)
    assert np.flatnonzero(model.gains_by_slot()).tolist() == [num_features - 1]
    assert all(row.probability[1] == row.label for row in model.transform(df).collect())


def test_tree_models_sharing_inputs_are_independent_of_partitioning(notes):
    task = Task("points", ("price",), (), TextSettings())
    predictions = []
    small_gbt = replace(
        learners.BOOSTED, settings=learners.BOOSTED.settings | {"maxIter": 2}
    )
    for df in (notes, notes.repartition(3, "id")):
        models = TrainingSet.prepare(df, task).train_all([learners.FOREST, small_gbt])
        predictions.append(
            [to_pandas(model.predict(notes), "id")["prediction"] for model in models]
        )
    assert np.allclose(*predictions)


def test_gbt_classifier_matches_mllib(notes, monkeypatch, tmp_path):
    learner = learners.BOOSTED_CLASSIFIER
    estimator_cls = classification.GBTClassifier
    settings = {"maxIter": 3, "maxDepth": 2}
    assert_predictions_match_mllib(
        notes, monkeypatch, tmp_path, "is_high", learner, estimator_cls, settings
    )


def test_gbt_regressor_matches_mllib(notes, monkeypatch, tmp_path):
    learner = learners.BOOSTED
    estimator_cls = regression.GBTRegressor
    settings = {"maxIter": 3, "maxDepth": 2}
    assert_predictions_match_mllib(
        notes, monkeypatch, tmp_path, "points", learner, estimator_cls, settings
    )


def test_random_forest_regressor_matches_mllib(notes, monkeypatch, tmp_path):
    learner = learners.FOREST
    estimator_cls = regression.RandomForestRegressor
    assert_predictions_match_mllib(
        notes,
        monkeypatch,
        tmp_path,
        "points",
        learner,
        estimator_cls,
        DETERMINISTIC_TREE_PARAMS,
    )
