"""Winsorization: clip outliers to lower and upper quantiles."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarwork.operators.quantiles import exact_quantiles

CLIP_PERCENTS = (1, 99)


@dataclass(frozen=True)
class ClipBounds:
    """Exact lower and upper quantiles. Both are None if the input had no numeric values."""

    lower: float | None
    upper: float | None

    @classmethod
    def fit(
        cls, df: DataFrame, value_col: str, percents: tuple[int, int] = CLIP_PERCENTS
    ) -> "ClipBounds":
        quantiles = dict(
            exact_quantiles(df, value_col, sorted(set(percents))).table.take(2)
        )
        return cls(*map(quantiles.get, percents))

    def clip(self, value: Column) -> Column:
        """Clip the value to the bounds, preserving nulls."""
        if self.lower is None:
            return value
        return (
            F.when(value < self.lower, self.lower)
            .when(value > self.upper, self.upper)
            .otherwise(value)
        )
