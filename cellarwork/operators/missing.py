"""Count, fill and drop missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarwork.functions.numbers import safe_ratio
from cellarwork.operators.ranking import top_n


def _is_missing(name: str, data_type: str) -> Column:
    """Check whether the value is null, an empty string or only spaces."""
    if data_type == "string":
        return F.coalesce(F.trim(name) == "", F.lit(True))
    return F.isnull(name)


def flag_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each of the given columns with a boolean missing-value flag."""
    dtypes = dict(df.dtypes)
    return df.withColumns({name: _is_missing(name, dtypes[name]) for name in columns})


def count_flags(
    flags: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count the flags from ``flag_missing`` per group and column in a single aggregation.

    Returns the keys, ``position``, ``column_name``, ``rows``, ``missing`` and ``missing_ratio``.
    """
    count_cols = [
        F.struct(F.lit(name).alias("column_name"), F.count_if(name).alias("missing"))
        for name in columns
    ]
    totals = flags.groupBy(*keys).agg(
        F.count("*").alias("rows"), F.array(*count_cols).alias("all")
    )
    return (
        totals.select(*keys, "rows", F.posexplode("all").alias("position", "one"))
        .select(*keys, "position", "one.column_name", "rows", "one.missing")
        .withColumn("missing_ratio", safe_ratio(F.col("missing"), F.col("rows")))
    )


def rank_flags(flags: DataFrame, columns: Sequence[str], count: int) -> DataFrame:
    """Return the ``count`` columns most flagged by ``flag_missing``. Ties keep the given order."""
    ranked = top_n(count_flags(flags, columns), [F.desc("missing"), "position"], count)
    return ranked.select("column_name", "missing", "missing_ratio", "rank")


def missing_report(
    df: DataFrame, columns: Sequence[str], count: int | None = None
) -> DataFrame:
    """Rank columns by number of missing values, keeping only the top ``count`` if given."""
    return rank_flags(flag_missing(df, columns), columns, count or len(columns))


def fill_or_drop(
    df: DataFrame, required_cols: Sequence[str], fill_values: Mapping[str, object]
) -> DataFrame:
    """Drop rows missing any of ``required_cols``, then fill other nulls from ``fill_values``."""
    valid_df = df.dropna(subset=list(required_cols)) if required_cols else df
    return valid_df.fillna(dict(fill_values)) if fill_values else valid_df
