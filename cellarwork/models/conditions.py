"""Candidate split conditions for decision trees over binned feature vectors."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarwork.features.sparse import SparseRows
from cellarwork.models.encoding import InputEncoder
from cellarwork.sources.state import State

BINS = 32
# Histogram resolution for standardized features. Unit variance keeps the bucket count small.
STEPS_PER_STDDEV = 1024


@dataclass(frozen=True, eq=False)
class Conditions:
    """Split conditions, where ID ``slot * BINS + k`` means the feature exceeds threshold ``k``.

    Numeric features come first, with ``thresholds`` at their quantiles. The remaining features are
    category or term counts scaled by ``units``, and are tested for a count greater than ``k``.
    Each row therefore satisfies few conditions, regardless of the number of features.
    """

    thresholds: list[list[float]]
    units: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, encoder: InputEncoder) -> "Conditions":
        thresholds = [
            _compute_thresholds(df, feature) for feature in encoder.numbers.values()
        ]
        idf = encoder.vocabulary.table["idf"].to_numpy() if encoder.vocabulary else []
        category_units = np.ones(encoder.categories.table.num_rows)
        units = np.concatenate([np.zeros(len(thresholds)), category_units, idf])
        return cls(thresholds, units if len(units) else np.zeros(1))

    def met_by(self, inputs: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the satisfied conditions as per-row counts and a flat array of condition IDs.

        Only the highest satisfied condition per feature is included, as it implies the lower ones.
        """
        units = np.where(self.units > 0, self.units, np.inf)
        bins = (
            np.rint(inputs.values / units[inputs.slots])
            .clip(0, BINS - 1)
            .astype(np.int64)
        )
        num_numeric = len(self.thresholds)
        row_indices = inputs.owners()
        numeric_bins = np.zeros((len(inputs), num_numeric), np.int64)
        for slot, thresholds in enumerate(self.thresholds):
            mask = inputs.slots == slot
            values = np.bincount(row_indices[mask], inputs.values[mask], len(inputs))
            numeric_bins[:, slot] = np.searchsorted(thresholds, values)
        numeric_slots = np.indices(numeric_bins.shape)[1]
        binned = replace(inputs, values=bins).preceded_by(
            numeric_slots, numeric_bins, 0
        )
        is_met = binned.values > 0
        sizes = np.bincount(binned.owners()[is_met], minlength=len(inputs))
        return sizes, (binned.slots * BINS + binned.values - 1)[is_met]

    def state(self) -> State:
        units = pa.table({"slot": np.arange(len(self.units)), "unit": self.units})
        return State({"thresholds": self.thresholds}, {"units": units})

    @classmethod
    def from_state(cls, state: State) -> "Conditions":
        units = state.tables["units"].toArrow().sort_by("slot")["unit"].to_numpy()
        return cls(state.parameters["thresholds"], units)


def _compute_thresholds(df: DataFrame, feature: Column) -> list[float]:
    """Return midpoints between histogram buckets, sampled at quantiles if there are too many."""
    buckets = df.groupBy(F.floor(feature * STEPS_PER_STDDEV).alias("step"))
    histogram = (
        buckets.agg(F.count("*"), F.min(feature), F.max(feature))
        .toArrow()
        .sort_by("step")
    )
    _, counts, bucket_min, bucket_max = (
        column.to_numpy() for column in histogram.columns
    )
    midpoints = (bucket_max[:-1] + bucket_min[1:]) / 2
    if len(midpoints) < BINS:
        return midpoints.tolist()
    indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, BINS) * counts.sum() / BINS
    )
    return midpoints[np.unique(indices.clip(max=len(midpoints) - 1))].tolist()
