"""Exact and approximate quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarwork.operators.lookups import Lookup

HISTOGRAM_BINS = 16_384
SKETCH_ACCURACY = 20_000


def approx_quantiles(column: Column | str, percents: Sequence[int]) -> Column:
    """Aggregate to one quantile per percent, with relative rank error <= 1 / ``SKETCH_ACCURACY``."""
    return F.percentile_approx(
        column, [percent / 100 for percent in percents], SKETCH_ACCURACY
    )


def exact_quantiles(
    df: DataFrame, value_col: str, percents: Sequence[int], keys: Sequence[str] = ()
) -> Lookup:
    """Find the value at rank ``ceil(n * percent / 100)`` in each group of n numeric values.

    Returns the keys, ``percent`` and ``quantile``. Null is a valid grouping key, and groups with
    no numeric values are omitted.

    No task sorts or buffers a group's values. Instead, a logarithmic histogram identifies the bin
    that contains each target rank. If that bin contains multiple distinct values, another pass
    subdivides it. Prices and scores almost always need only one pass.
    """
    value = F.col(value_col).cast("double")
    values = df.filter(value.isNotNull() & ~F.isnan(value)).select(
        F.struct(*keys or [F.lit(0)]).alias("group"), value.alias("value")
    )
    pending = F.col("low") < F.col("high")
    ranges = Lookup.of(_initial_ranges(values, percents))
    while not ranges.table.filter(pending).isEmpty():
        refined = _subdivide(
            values, ranges.narrowed(lambda table: table.filter(pending)), percents
        )
        ranges = Lookup.of(ranges.table.filter(~pending).unionByName(refined))
    key_columns = [F.col("group")[key].alias(key) for key in keys]
    return ranges.narrowed(
        lambda table: table.select(
            *key_columns, "percent", F.col("low").alias("quantile")
        )
    )


def _initial_ranges(values: DataFrame, percents: Sequence[int]) -> DataFrame:
    bin_id = F.floor(F.signum("value") * F.log1p(F.abs("value")) * HISTOGRAM_BINS)
    bins = _histogram(values, ["group"], bin_id)
    per_percent = bins.withColumn("percent", F.explode(F.lit(list(percents))))
    rank = F.expr("greatest((total * percent + 99) div 100, 1)")
    return _bin_at_rank(per_percent.withColumn("rank", rank))


def _subdivide(values: DataFrame, ranges: Lookup, percents: Sequence[int]) -> DataFrame:
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    per_percent = values.withColumn("percent", F.explode(F.lit(list(percents))))
    in_range = ranges.join_to(per_percent, ["group", "percent"], "inner")
    in_range = in_range.filter(value.between(low, high))
    bin_id = F.floor((value - low) / (high - low) * HISTOGRAM_BINS)
    return _bin_at_rank(_histogram(in_range, ["group", "percent", "rank"], bin_id))


def _histogram(values: DataFrame, keys: Sequence[str], bin_id: Column) -> DataFrame:
    """Compute count, min, max, cumulative count (``through``) and group total per key and bin."""
    running = Window.partitionBy(*keys).orderBy("cell")
    unbounded = running.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bins = values.groupBy(*keys, bin_id.alias("cell")).agg(
        F.count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    num_rows = F.sum("count")
    return bins.withColumns(
        {"through": num_rows.over(running), "total": num_rows.over(unbounded)}
    )


def _bin_at_rank(bins: DataFrame) -> DataFrame:
    """Select the bin that contains each target ``rank`` and make the rank relative to that bin."""
    rank = F.col("rank") - (F.col("through") - F.col("count"))
    return bins.filter(rank.between(1, F.col("count"))).select(
        "group", "percent", rank.alias("rank"), "low", "high"
    )
