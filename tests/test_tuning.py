"""Test the computational cost of cross-validation on synthetic data."""

import pytest

from cellarwork import execution
from cellarwork.jobs.tuning import cross_validate
from cellarwork.models.encoding import InputEncoder, Task


def test_sequential_cross_validation_matches_parallel_and_reuses_encoded_folds(
    spark, monkeypatch
):
    df = spark.range(0, 60, 1, 1).selectExpr(
        "id % 2 AS fold", "id AS x", "id + id % 7 AS y"
    )
    task = Task("y", ("x",))
    encode = InputEncoder.encode
    calls = []
    parallel_scores = cross_validate(df, task)
    monkeypatch.setattr(
        InputEncoder, "encode", lambda *args: calls.append(1) or encode(*args)
    )
    monkeypatch.setattr(execution, "MAX_SIDE_BY_SIDE_ROWS", 10)
    assert cross_validate(df, task) == pytest.approx(parallel_scores)
    assert len(calls) == 4
