"""Tests for the supervised models, including held-out accuracy and data leakage."""

from dataclasses import replace
from itertools import product
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellarwork.errors import MissingStateError, NotConvergedError
from cellarwork.features.vocabulary import TextSettings
from cellarwork.jobs import training
from cellarwork.jobs.layout import OutputLayout
from cellarwork.jobs.training import build_training_set
from cellarwork.models import learners
from cellarwork.models.encoding import InputEncoder, Task
from cellarwork.models.explaining import (
    TERMS_PER_SHARD,
    rank_feature_importances,
    sum_split_gains,
)
from cellarwork.models.predictor import Predictor, TrainingSet
from cellarwork.plans.cleaning_sql import (
    CLEAN_NEW_REVIEWS,
    CLEAN_TABLE,
    IS_TEST,
    WITH_CLEAN,
)
from cellarwork.plans.dataset import Dataset
from cellarwork.sources.state import State, load_state
from tests.comparison import run_sql, to_pandas


def split(predictions):
    return predictions[~predictions["is_test"]], predictions[predictions["is_test"]]


def assert_rows_and_split(predictions, folder, label):
    varieties_sql = "SELECT variety FROM variety_colors WHERE color IN ('red', 'white')"
    source_column = {"price_winsor": "price", "is_high": "points"}.get(label, label)
    label_filter = (
        f"variety_canonical IN ({varieties_sql})"
        if label == "color"
        else f"{source_column} NOTNULL"
    )
    sql = f"{WITH_CLEAN} SELECT review_id, {IS_TEST} FROM clean WHERE {label_filter}"
    actual = zip(predictions["review_id"], predictions["is_test"])
    assert sorted(actual) == sorted(zip(*run_sql(folder, sql).to_pydict().values()))


def assert_same_settings(spark, paths):
    first, *others = (
        load_state(spark, path, "model").parameters["settings"] for path in paths
    )
    assert first["regParam"] > 0 and others == [first] * len(others)


def mean_absolute_error(actual, predicted):
    return (actual - predicted).abs().mean()


def area_under_curve(predictions):
    positive_scores = predictions.loc[predictions["is_high"], "probability"].to_numpy()[
        :, None
    ]
    negative_scores = predictions.loc[~predictions["is_high"], "probability"].to_numpy()
    return (
        (positive_scores > negative_scores) + 0.5 * (positive_scores == negative_scores)
    ).mean()


@pytest.fixture
def out(tmp_path):
    return OutputLayout(str(tmp_path))


@pytest.fixture(scope="module")
def rare_effects(spark, tmp_path_factory):
    """Generate reviews with ~2,200 terms and a predictive place and word, each in 0.3% of rows."""
    rng, num_rows = np.random.default_rng(5), 4000
    words = ["".join(letters) for letters in product(ascii_lowercase[:13], repeat=3)]
    row_ids = np.arange(num_rows)
    in_rare_place = row_ids < 12
    has_rare_word = row_ids >= num_rows - 12
    descriptions = [
        " ".join(rng.choice(words, 20)) + " quince" * int(is_rare)
        for is_rare in has_rare_word
    ]
    columns = {
        "place": np.where(
            in_rare_place, "rare", rng.choice(["east", "west"], num_rows)
        ),
        "country": np.where(has_rare_word, "rare", "usual"),
        "description": descriptions,
        "points": rng.normal(85, 1, num_rows) + 15 * (in_rare_place | has_rare_word),
    }
    path = tmp_path_factory.mktemp("rare") / "rows.parquet"
    pd.DataFrame(columns).to_parquet(path)
    return spark.read.parquet(str(path))


def test_train_all_shares_full_encoding_and_learns_rare_features(
    spark, rare_effects, tmp_path
):
    training_set = TrainingSet.prepare(
        rare_effects, Task("points", (), ("place",), TextSettings())
    )
    predictors = training_set.train_all(
        [learners.LINEAR, learners.FOREST, learners.BOOSTED]
    )
    (encoder,) = {predictor.encoder for predictor in predictors}
    assert encoder.vocabulary.terms.index("quince") >= TERMS_PER_SHARD
    assert encoder.layout.width == 3 + len(encoder.vocabulary)
    predictors[2].save(spark, str(tmp_path))
    for predictor in (*predictors[:2], Predictor.load(spark, str(tmp_path))):
        predictions = to_pandas(predictor.predict(rare_effects.where("points > 95")))
        assert predictions.groupby("country")["prediction"].mean().min() > 88

    importances = rank_feature_importances(training_set, learners.FOREST).to_pydict()
    assert importances["name"][:2] == ["rare", "quince"]
    assert len(importances["name"]) == 3 + len(encoder.vocabulary)


def test_predictive_term_does_not_collide_with_other_terms(spark, rare_effects):
    training_set = TrainingSet.prepare(
        rare_effects, Task("points", (), ("place",), TextSettings())
    )
    rows = [("east", term) for term in training_set.encoder.vocabulary.terms]
    df = spark.createDataFrame(rows, ["place", "description"])
    predictors = training_set.train_all([learners.LINEAR, learners.BOOSTED])
    standalone_preds, linear_preds, boosted_preds = (
        to_pandas(predictor.predict(df), "description")["prediction"]
        for predictor in (training_set.train(learners.LINEAR), *predictors)
    )
    assert boosted_preds[boosted_preds > 92].index.tolist() == ["quince"]
    assert np.allclose(linear_preds, standalone_preds)


def test_encoder_rejects_state_with_shared_text_slots(spark, rare_effects):
    state = InputEncoder.fit(rare_effects, Task("points", text=TextSettings())).state()
    tables = {
        name: spark.createDataFrame(table) for name, table in state.tables.items()
    }
    with pytest.raises(MissingStateError, match="sharing slots"):
        InputEncoder.from_state(state | State({"text_slots": 2048}, tables))


def test_forest_predicts_rare_country_from_rare_term(rare_effects):
    training_set = TrainingSet.prepare(
        rare_effects, Task("country", text=TextSettings())
    )
    predictions = to_pandas(
        training_set.train(learners.FOREST_CLASSIFIER).predict(rare_effects)
    )
    assert (predictions["prediction"] == predictions["country"]).groupby(
        predictions["country"]
    ).mean().min() > 0.8


def test_split_gains_sum_to_explained_sum_of_squares(spark, rare_effects):
    deterministic_settings = {
        "bootstrap": False,
        "featureSubsetStrategy": "all",
        "numTrees": 2,
    }
    learner = replace(
        learners.FOREST, settings=learners.FOREST.settings | deterministic_settings
    )
    task = Task("points", categories=("place", "country"))
    predictor = TrainingSet.prepare(rare_effects, task).train(learner)
    predictions = to_pandas(predictor.predict(rare_effects))
    explained_sum_of_squares = len(predictions) * predictions["prediction"].var(ddof=0)
    split_gains = sum_split_gains(spark, predictor)["removed"].to_numpy()
    assert split_gains.sum() == pytest.approx(2 * explained_sum_of_squares)


def test_feature_ranking_encodes_once_for_all_vocabulary_shards(
    rare_effects, monkeypatch
):
    training_set = TrainingSet.prepare(
        rare_effects, Task("points", text=TextSettings())
    )
    original_encode, calls = InputEncoder.encode, []
    monkeypatch.setattr(
        InputEncoder, "encode", lambda *args: calls.append(1) or original_encode(*args)
    )
    importances = rank_feature_importances(training_set, learners.FOREST)
    assert len(importances) > TERMS_PER_SHARD and len(calls) == 1
    assert importances["name"][0].as_py() == "quince"


def test_linear_fit_raises_if_not_converged(rare_effects):
    learner = replace(
        learners.LINEAR, settings=learners.LINEAR.settings | {"maxIter": 1}
    )
    with pytest.raises(NotConvergedError):
        TrainingSet.prepare(rare_effects, Task("points", categories=("place",))).train(
            learner
        )


def ridge_errors(train, test, stop_words, penalty):
    """Fit closed-form ridge regression on ``train`` and return the absolute errors on ``test``."""

    def build_features(pdf):
        tokens = (
            pdf["description"].fillna("").str.findall("[A-Za-z]+").explode().str.lower()
        )
        term_counts = pd.get_dummies(tokens).groupby(level=0).sum()
        one_hot = pd.get_dummies(pdf[list(training.PRICE.categories)])
        points = pdf["points"].fillna(train["points"].mean()).rename("_points")
        return pd.concat([points, one_hot], axis=1), term_counts.drop(
            columns=stop_words, errors="ignore"
        )

    structured, term_counts = build_features(train)
    x_train = pd.concat(
        [structured, term_counts.loc[:, (term_counts > 0).sum() >= 10]], axis=1
    ).astype(float)
    x_train = x_train.loc[:, x_train.nunique() > 1]
    x_test = (
        pd.concat(build_features(test), axis=1)
        .astype(float)
        .reindex(columns=x_train.columns)
        .fillna(0)
    )
    train_scaled, test_scaled = (
        ((x - x_train.mean()) / x_train.std(ddof=0)).to_numpy()
        for x in (x_train, x_test)
    )
    y_train = train["price_winsor"]
    regularized_gram = train_scaled.T @ train_scaled + len(
        train_scaled
    ) * penalty * np.eye(train_scaled.shape[1])
    weights = np.linalg.solve(
        regularized_gram, train_scaled.T @ (y_train - y_train.mean())
    )
    return (test_scaled @ weights + y_train.mean() - test["price_winsor"]).abs()


def test_held_out_rows_do_not_leak_into_training(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    df = dataset.labeled(training.POINTS)
    task = training.POINTS.task(dataset.text_settings)
    overrides = {
        "points": 0,
        "price_winsor": 1e6,
        "description": "leak",
        "country_norm": "leak",
    }
    modified_df = df.withColumns(
        {
            name: F.when(df.is_test, value).otherwise(df[name])
            for name, value in overrides.items()
        }
    )
    baseline_preds, modified_preds = (
        to_pandas(
            build_training_set(input_df, task).train(learners.LINEAR).predict(df),
            "review_id",
        )
        for input_df in (df, modified_df)
    )
    assert np.allclose(
        baseline_preds["prediction"], modified_preds["prediction"], rtol=1e-9
    )


@pytest.mark.parametrize(
    "learner", [learners.FOREST, learners.LOGISTIC], ids=lambda learner: learner.name
)
def test_save_load_round_trip_preserves_predictions(spark, odd_dir, tmp_path, learner):
    dataset = Dataset(spark, odd_dir)
    problem = training.VARIETY if learner.classifies else training.PRICE
    df = dataset.labeled(problem)
    trained = build_training_set(df, problem.task(dataset.text_settings)).train(learner)
    trained.save(spark, str(tmp_path))
    loaded = Predictor.load(spark, str(tmp_path))
    assert loaded.learner == trained.learner
    assert sorted(loaded.predict(df).collect()) == sorted(trained.predict(df).collect())


def test_classifier_handles_single_class_or_empty_features(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    df = dataset.labeled(training.COUNTRY)
    task = training.COUNTRY.task(dataset.text_settings)
    single_class_df = df.where("country_norm = 'sao paulo'")
    for input_df in (single_class_df, df.withColumn("description", F.lit(""))):
        predictor = build_training_set(input_df, task).train(learners.LOGISTIC)
        assert {row.prediction for row in predictor.predict(df).collect()} == {
            "sao paulo"
        }
