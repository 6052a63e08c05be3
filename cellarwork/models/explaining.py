"""Feature importances and coefficients of trained models, with one row per named feature."""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cellarwork.execution import new_scratch_path
from cellarwork.models.learners import Learner
from cellarwork.models.predictor import Predictor, TrainingSet
from cellarwork.models.trees import TreeModel

NAME = ["block", "name"]
TERMS_PER_SHARD = 2048


def rank_feature_importances(training_set: TrainingSet, learner: Learner) -> pa.Table:
    """Rank features by their fraction of a regression forest's total squared error reduction.

    A large vocabulary is split into shards. One forest is trained per shard, together with all
    non-text features, and the gains are summed across forests.
    """
    spark = training_set.rows.sparkSession
    forests = training_set.train_on_shares(learner, TERMS_PER_SHARD)
    shard_gains = pa.concat_tables(sum_split_gains(spark, forest) for forest in forests)
    totals = shard_gains.group_by(NAME).aggregate([("removed", "sum")])
    gains = totals["removed_sum"].to_numpy()
    importances = totals.select(NAME).append_column(
        "importance", [gains / (gains.sum() or 1)]
    )
    ranked = importances.sort_by(
        [("importance", "descending"), *[(key, "ascending") for key in NAME]]
    )
    return ranked.append_column("rank", [np.arange(1, len(ranked) + 1, dtype=np.int32)])


def sum_split_gains(spark: SparkSession, predictor: Predictor) -> pa.Table:
    """Sum each feature's squared error reduction over all trees into the ``removed`` column.

    Models loaded in MLlib format expose per-split gains only through their saved files.
    """
    features = predictor.encoder.layout.table().select(NAME)
    gains = np.zeros(len(features))
    if isinstance(predictor.model, TreeModel):
        gains += predictor.model.gains_by_slot()[: len(features)]
    elif predictor.model:
        path = new_scratch_path(spark, "trees")
        predictor.model.save(path)
        splits_df = (
            spark.read.parquet(f"{path}/data")
            .select("nodeData.*")
            .filter("leftChild >= 0")
        )
        gains_df = splits_df.groupBy("split.featureIndex").agg(
            F.expr("sum(gain * impurityStats[0])")
        )
        for slot, gain in gains_df.collect():
            gains[slot] = gain
    return features.append_column("removed", [gains])


def linear_weights(predictor: Predictor) -> pa.Table:
    """Return linear regression coefficients per raw numeric unit, category or term occurrence."""
    encoder = predictor.encoder
    model = predictor.model
    features = encoder.layout.table().select(NAME)
    scale_factors = np.concatenate(
        [
            [
                1 / scale.deviation if scale.deviation else 0.0
                for scale in encoder.scales.values()
            ],
            np.ones(encoder.categories.table.num_rows),
            encoder.vocabulary.table["idf"].to_numpy() if encoder.vocabulary else [],
        ]
    )
    coefficients = (
        model.coefficients.toArray()[: len(features)]
        if model
        else np.zeros(len(features))
    )
    return features.append_column("weight", [coefficients * scale_factors])
