"""Logistic regression of many classes against MLlib's. All rows are made up for the tests."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from cellarwork.errors import NotConvergedError
from cellarwork.features.sparse import SparseRows
from cellarwork.jobs import training
from cellarwork.models import learners, softmax
from cellarwork.models.examples import INPUTS, Examples
from cellarwork.models.predictor import SCORE_TOLERANCE, Predictor
from cellarwork.models.softmax import SoftmaxModel
from cellarwork.plans.dataset import Dataset

L2_PENALTY = 0.005
SETTINGS = learners.LOGISTIC.settings | {"regParam": L2_PENALTY}


@pytest.fixture(scope="module")
def skewed(spark):
    """Twenty classes of very different sizes, and 60 slots of which one is constant."""
    dice = np.random.default_rng(2)
    shares = 1 / np.arange(1, 21) ** 1.5
    labels = dice.choice(20, 3000, p=shares / shares.sum())
    matrix = dice.poisson(dice.gamma(1, 0.1, (20, 60))[labels]).astype(float)
    matrix[:, 0] = 1
    rows = [(float(label), 0, Vectors.dense(row)) for label, row in zip(labels, matrix)]
    table = spark.createDataFrame(rows, ["label", "key", INPUTS])
    yield labels, matrix, Examples(table, len(rows), 20, 60, None)
    table.unpersist()


def test_rare_classes_reach_the_lowest_loss_in_few_passes(skewed):
    labels, matrix, examples = skewed

    def loss(weights):
        scores = matrix @ weights[:-1] + weights[-1]
        surprise = (
            np.log(np.exp(scores).sum(axis=1)) - scores[np.arange(len(labels)), labels]
        )
        return (
            surprise.mean()
            + L2_PENALTY / 2 * (matrix.var(axis=0, ddof=1) @ weights[:-1] ** 2).sum()
        )

    exact = learners.fit_mllib(LogisticRegression, examples, SETTINGS | {"tol": 1e-4})
    lowest = loss(
        np.vstack(
            [exact.coefficientMatrix.toArray().T, exact.interceptVector.toArray()]
        )
    )
    found = learners.LOGISTIC.fit(examples, SETTINGS | {"maxIter": 20})
    assert loss(found.weights) == pytest.approx(lowest, rel=0.002)
    assert not found.weights[0].any()
    with pytest.raises(NotConvergedError):
        learners.LOGISTIC.fit(examples, SETTINGS | {"maxIter": 1})


def test_a_fit_with_dense_slots_reaches_the_lowest_loss_too(skewed, monkeypatch):
    monkeypatch.setattr(softmax, "MIN_DENSE_ENTRIES", 0)
    test_rare_classes_reach_the_lowest_loss_in_few_passes(skewed)


def test_a_loaded_model_of_many_classes_gives_the_same_chances(
    spark, data_dir, tmp_path
):
    data = Dataset(spark, data_dir)
    problem = training.VARIETY
    rows = data.labeled(problem)
    trained = training.build_training_set(rows, problem.task(data.text_settings)).train(
        learners.LOGISTIC
    )
    trained.save(spark, str(tmp_path))
    loaded = Predictor.load(spark, str(tmp_path))
    held_out = training.get_test_rows(rows)
    assert np.array_equal(loaded.model.weights, trained.model.weights)
    found = sorted(loaded.predict(held_out).collect())
    assert found == sorted(trained.predict(held_out).collect())
    assert np.allclose([sum(row.chances) for row in found], 1)


def test_the_winner_is_the_first_class_that_ties_with_the_best(spark):
    model = SoftmaxModel(np.array([[0, 1, 1 + 1e-12], [0, 0, 2], [0.5, 0, 0]]))
    rows = [(Vectors.dense(row),) for row in ([0, 0], [1, 0], [0, 1])]
    scored = model.transform(spark.createDataFrame(rows, [INPUTS]))
    for place, row in enumerate(
        scored.withColumn("won", model.winner(SCORE_TOLERANCE)).collect()
    ):
        assert row.won == (max(row.rawPrediction), place, row.probability[place])


@pytest.mark.parametrize("frequent, rare", [(10, 40), (10, 0), (0, 40)])
def test_only_rare_slots_are_gathered_and_the_gradient_is_whole(
    monkeypatch, frequent, rare
):
    monkeypatch.setattr(softmax, "DENSE_CELLS", 3000)
    monkeypatch.setattr(softmax, "MIN_DENSE_ENTRIES", 0)
    dice = np.random.default_rng(3)
    matrix = dice.poisson([0.5] * frequent + [0.003] * rare, (2000, frequent + rare))
    labels = dice.integers(5, size=2000)
    weights = dice.random((frequent + rare + 1, 5), np.float32)
    inputs = SparseRows(
        (matrix > 0).sum(axis=1), np.nonzero(matrix)[1], matrix[matrix > 0]
    )
    block = softmax._as_block(labels, labels, inputs)
    gradient = np.zeros_like(weights)
    loss = softmax._add_gradient(gradient, block, weights)

    extended = np.column_stack([matrix, np.ones(len(matrix))])
    odds = np.exp(extended @ weights)
    truth = np.eye(5)[labels]
    chances = odds / odds.sum(axis=1, keepdims=True)
    assert loss == pytest.approx(-(truth * np.log(chances)).sum())
    assert gradient == pytest.approx(extended.T @ (chances - truth), abs=1e-3)
    _, (_, gathered) = softmax._parts(block)
    assert len(gathered.values) == np.count_nonzero(matrix[:, frequent:])
