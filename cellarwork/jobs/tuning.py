"""Tune a linear regression's ridge penalty with k-fold cross-validation."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarwork.execution import run_fits
from cellarwork.models.encoding import Task
from cellarwork.models.learners import LINEAR
from cellarwork.models.predictor import Predictor, TrainingSet, predict_all

NUM_FOLDS = 4
PENALTIES = (0.01, 0.1, 1.0, 10.0)
# Comparing similar penalties requires a tighter convergence tolerance than the usual fits.
TOLERANCE = 1e-4


def assign_fold() -> Column:
    """Assign a fold from the fingerprint's first hex digit; the train/test split uses the last."""
    return F.conv(F.substring("fingerprint", 1, 1), 16, 10).cast("int") % NUM_FOLDS


def fit_ridge_models(
    training_set: TrainingSet, penalties: Sequence[float]
) -> Sequence[Predictor]:
    """Fit one model per penalty, minimizing MSE + penalty * squared weights on scaled features."""
    label_std = training_set.labels.deviation or 0.0
    param_grid = (
        LINEAR.settings | {"regParam": x * label_std, "tol": TOLERANCE}
        for x in penalties
    )
    return training_set.train_all(
        [replace(LINEAR, settings=params) for params in param_grid]
    )


def cross_validate(
    train_df: DataFrame, task: Task, penalties: Sequence[float] = PENALTIES
) -> dict[float, float]:
    """Return each penalty's out-of-fold mean absolute error, using the ``fold`` column.

    The vocabulary, category encoding and scaling are refitted for each fold. The result is empty
    if there are fewer than two non-empty folds.
    """
    fold_sizes = dict(train_df.groupBy("fold").count().collect())
    if len(fold_sizes) < 2:
        return {}
    output_columns = [f"_prediction_{i}" for i in range(len(penalties))]

    def sum_absolute_errors(fold: int) -> Sequence[float]:
        training_set = TrainingSet.prepare(train_df.filter(F.col("fold") != fold), task)
        models = dict(zip(output_columns, fit_ridge_models(training_set, penalties)))
        predictions = predict_all(models, train_df.filter(F.col("fold") == fold))
        return predictions.agg(
            *[F.sum(F.abs(F.col(x) - F.col(task.label))) for x in output_columns]
        ).first()

    fold_jobs = [partial(sum_absolute_errors, fold) for fold in fold_sizes]
    fold_errors = run_fits(train_df.sparkSession, sum(fold_sizes.values()), *fold_jobs)
    return {
        x: sum(errors) / sum(fold_sizes.values())
        for x, errors in zip(penalties, zip(*fold_errors))
    }


def select_best_penalty(errors: dict[float, float]) -> float | None:
    """Return the penalty with the lowest error, breaking ties in favor of the largest penalty."""
    return min(
        errors, key=lambda penalty: (round(errors[penalty], 9), -penalty), default=None
    )
