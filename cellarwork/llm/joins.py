"""Join helpers for skewed data, where one key accounts for a large share of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_IDS = 1_000_000


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` of any size that has one row per ``key``.

    Rows are salted with a hash of their ``salt_by`` column to spread each key across the shuffle
    partitions. A lookup row is replicated only for the salts that occur with its key, so rare keys
    add no overhead.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"], how).drop("salt")


def filter_by_ids(
    rows: DataFrame, row_id: Column, ids: DataFrame, keep: bool
) -> DataFrame:
    """Keep or drop rows whose ``row_id`` is in the single-column ``ids``, using a null-safe join.

    ``ids`` is counted first, so it should be cheap to read twice. It is broadcast if it has at most
    ``MAX_BROADCAST_IDS`` rows, which avoids shuffling ``rows``.
    """
    id_lookup = ids.toDF("listed_id")
    if id_lookup.count() <= MAX_BROADCAST_IDS:
        id_lookup = F.broadcast(id_lookup)
    join_condition = row_id.eqNullSafe(id_lookup["listed_id"])
    return rows.join(id_lookup, join_condition, "left_semi" if keep else "left_anti")
