"""Profile categorical columns and linear relationships between numeric columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarwork.operators.ranking import top_n

# A HyperLogLog sketch with 2 ** 14 registers has a standard error below 1%.
SKETCH_BITS = 14


def value_counts(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Count the rows for each distinct value, including null."""
    return df.groupBy(column).agg(F.count("*").alias(output_col))


def top_values(df: DataFrame, column: str, output_col: str, count: int) -> DataFrame:
    """Return the ``count`` most frequent values, breaking ties by value with nulls last."""
    counts = value_counts(df, column, output_col)
    ranked = top_n(counts, [F.desc(output_col), F.asc_nulls_last(column)], count)
    return ranked.select("rank", column, output_col)


def spelling_counts(
    df: DataFrame, raw_columns: Mapping[str, str], output_col: str
) -> DataFrame:
    """Count the rows and distinct raw ``spellings`` for each cleaned column and label.

    ``raw_columns`` maps each cleaned column to its raw source column.
    """
    pairs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("label"),
            F.col(raw).alias("raw"),
        )
        for name, raw in raw_columns.items()
    ]
    return (
        df.select(F.inline(F.array(*pairs)))
        .groupBy("column_name", "label", "raw")
        .count()
        .groupBy("column_name", "label")
        .agg(F.sum("count").alias(output_col), F.count("raw").alias("spellings"))
    )


def approx_distinct(column: Column | str) -> Column:
    """Return an aggregate expression that estimates the number of distinct non-null values."""
    # Hash the values first because the sketch ignores empty strings.
    hashed = F.when(F.isnotnull(column), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS))


def share_within(count: str, key: str) -> Column:
    """Return each count in a contingency table as a fraction of the total for its ``key``."""
    return F.col(count) / F.sum(count).over(Window.partitionBy(key))


def linear_relationship(
    df: DataFrame, x: str, y: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows``, Pearson ``correlation``, ``slope`` and ``intercept`` for each group.

    Expects non-null ``x`` and ``y``. All three statistics are null if ``x`` is constant. If only
    ``y`` is constant, the slope is zero and the correlation is null.
    """
    moments = df.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.covar_pop(x, y).alias("covariance"),
        F.when(F.min(x) < F.max(x), F.var_pop(x)).alias("variance_x"),
        F.when(F.min(y) < F.max(y), F.var_pop(y)).alias("variance_y"),
    )
    slope = F.try_divide("covariance", "variance_x")
    stddev_product = F.sqrt("variance_x") * F.sqrt("variance_y")
    return moments.select(
        *keys,
        "rows",
        F.try_divide("covariance", stddev_product).alias("correlation"),
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
    )
