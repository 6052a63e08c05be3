"""Numeric feature scaling. Unlike MLlib's scalers, these preserve nulls."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScalingStats:
    """Summary statistics of a column's non-null values. All fields are None if there are none."""

    mean: float | None
    deviation: float | None
    minimum: float | None
    maximum: float | None

    def standardized(self, value: Column) -> Column:
        """Return the z-score using the sample standard deviation, or 0 for a constant column."""
        if self.minimum == self.maximum or not self.deviation:
            return F.when(value.isNotNull(), 0.0)
        return (value - self.mean) / self.deviation

    def unit(self, value: Column) -> Column:
        """Min-max scale the fitted range to [0, 1], or return 0.5 for a constant column."""
        if self.minimum == self.maximum:
            return F.when(value.isNotNull(), 0.5)
        return (value - self.minimum) / (self.maximum - self.minimum)


def fit_scaling_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalingStats]:
    """Compute scaling statistics for each column in a single pass."""
    if not columns:
        return {}
    numeric_cols = [F.col(name).cast("double") for name in columns]
    stats_row = df.agg(
        *[F.array(F.avg(c), F.stddev_samp(c), F.min(c), F.max(c)) for c in numeric_cols]
    ).first()
    return {name: ScalingStats(*stats) for name, stats in zip(columns, stats_row)}
