"""Top-N selection with a ``rank`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Compare scores to nine decimal places so that summation order cannot break a tie.
SCORE_SCALE = 1e9


def quantize_score(score: Column) -> Column:
    """Quantize the score to an integer. ``round`` converts to decimal and is much slower."""
    return F.floor(score * SCORE_SCALE + 0.5)


def score_desc(score: Column) -> Column:
    """Return a descending sort expression for the quantized score."""
    return quantize_score(score).desc()


def top_n(df: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the top ``count`` rows. Only those reach the single-partition ranking window."""
    top_df = df.orderBy(*order).limit(count)
    return top_df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group.

    Spark also applies the limit in each map task, so large groups are not shuffled in full.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= count)
