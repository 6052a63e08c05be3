"""Deduplicate rows by key, within a table and across tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarwork.operators import lookups


def keep_first(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order_by``, with the key's row count in ``copies``.

    Map-side aggregation reduces even a heavily duplicated key to one row per task.
    """
    values = F.struct(*[name for name in df.columns if name != key])
    sort_key = F.struct(*order_by) if len(order_by) > 1 else order_by[0]
    return (
        df.groupBy(key)
        .agg(F.min_by(values, sort_key).alias("first"), F.count("*").alias("copies"))
        .select("first.*", key, "copies")
    )


def filter_new_rows(batch_df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``batch_df`` whose fingerprint ``key`` is not in ``existing_df``.

    When the batch is small, its keys are broadcast and the existing table is scanned but not
    shuffled. ``batch_df`` is evaluated more than once, so it should be cheap to read.
    """
    existing_keys = existing_df.select(key)
    if batch_df.count() > lookups.BROADCAST_ROWS:
        return batch_df.join(existing_keys.distinct(), key, "left_anti")
    duplicates = existing_keys.join(
        F.broadcast(batch_df.select(key)), key, "left_semi"
    ).distinct()
    return batch_df.join(F.broadcast(duplicates), key, "left_anti")
