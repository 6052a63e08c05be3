"""Tests for batched feature vector encoding. All rows are synthetic test data."""

from dataclasses import replace

import numpy as np
import pytest

from cellarwork.features.assembly import assemble_features
from cellarwork.features.vocabulary import TextSettings
from cellarwork.models import learners
from cellarwork.models.encoding import InputEncoder, Task
from cellarwork.models.predictor import TrainingSet

TEXT_SETTINGS = TextSettings(min_documents=1)
TASK = Task("points", ("price",), ("country", "province", "variety"), TEXT_SETTINGS)


@pytest.fixture(scope="module")
def reviews(spark):
    rows = [
        (1, 85, 10.0, "Alba", None, "red", "Oak, oak and plum."),
        (2, 91, 30.0, "Brea", None, None, "Lime and slate"),
        (3, 88, 20.0, None, None, None, None),
        (4, 90, None, "Alba", None, "white", ""),
        (5, 93, 20.0, "Brea", None, "red", "Plum"),
        (6, 87, 99.0, "Cora", "North", "pink", "Unheard-of oak"),
    ]
    string_fields = (
        "country string, province string, variety string, description string"
    )
    return spark.createDataFrame(
        rows, f"id long, points int, price double, {string_fields}"
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def collect_dense_matrix(df, vector_col):
    return np.array(
        [
            row[vector_col].toArray()
            for row in sorted(df.select("id", vector_col).collect())
        ]
    )


def test_encoding_matches_mllib_without_per_row_udfs(reviews, capsys):
    encoder = InputEncoder.fit(reviews.filter("id < 6"), TASK)
    feature_cols = [*encoder.numbers, *encoder.categories.vector_columns, "tfidf"]
    one_hot_df = encoder.categories.encode(reviews.withColumns(encoder.numbers))
    mllib_df = assemble_features(
        encoder.vocabulary.weigh(one_hot_df), feature_cols, "inputs"
    )
    encoded_df = encoder.encode(reviews, "inputs")
    assert np.array_equal(
        collect_dense_matrix(encoded_df, "inputs"),
        collect_dense_matrix(mllib_df, "inputs"),
    )
    assert "UDF(" in get_query_plan(mllib_df, capsys)
    assert "UDF(" not in get_query_plan(encoded_df, capsys)


def test_encoding_and_tree_inference_share_one_arrow_eval(reviews, capsys):
    exact_fit_settings = learners.BOOSTED.settings | {
        "maxIter": 1,
        "minInstancesPerNode": 1,
    }
    predictor = TrainingSet.prepare(reviews, TASK).train(
        replace(learners.BOOSTED, settings=exact_fit_settings)
    )
    predictions_df = predictor.predict(reviews)
    assert get_query_plan(predictions_df, capsys).count("ArrowEvalPython") == 1
    assert [row.prediction for row in sorted(predictions_df.collect())] == [
        85,
        91,
        88,
        90,
        93,
        87,
    ]
