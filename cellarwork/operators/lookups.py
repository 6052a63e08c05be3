"""Join a large table to a much smaller lookup table whose size is not known in advance."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarwork.execution import stage

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 << 20
# Rows wider than this are not collected until the total table size is known.
ESTIMATED_ROW_BYTES = 256
NUM_SALTS = 16


def _row_bytes() -> Column:
    """Estimate a row's size in bytes by casting it to a string, which works for any column type."""
    return F.octet_length(F.struct("*").cast("string"))


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with known broadcast eligibility, reusable across joins."""

    table: DataFrame
    fits_broadcast: bool

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Materialize the table in memory if it is small and narrow, otherwise in shared storage.

        The initial collect is bounded in both rows and bytes, as wide rows are replaced with nulls.
        """
        row = F.struct("*").cast(table.schema.toNullable())
        narrow_row = F.when(_row_bytes() <= ESTIMATED_ROW_BYTES, row).alias("row")
        head = table.select(narrow_row).limit(BROADCAST_ROWS + 1).toArrow()
        if head.num_rows > BROADCAST_ROWS or head.nbytes > BROADCAST_BYTES:
            return cls.stored(table)
        if head["row"].null_count:
            staged = stage(table, "lookup")
            return cls(
                staged, staged.select(F.sum(_row_bytes())).first()[0] <= BROADCAST_BYTES
            )
        arrow_table = head.flatten().rename_columns(table.columns)
        return cls(table.sparkSession.createDataFrame(arrow_table, table.schema), True)

    @classmethod
    def stored(cls, table: DataFrame) -> "Lookup":
        """Materialize the table in shared storage and mark it as ineligible for broadcast."""
        return cls(stage(table, "lookup"), False)

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Apply ``transform``, which must only filter or project so the size limits still hold."""
        return Lookup(transform(self.table), self.fits_broadcast)

    def join_to(
        self, rows: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join ``rows``, which may be a streaming DataFrame, to this table.

        If the table cannot be broadcast, each join key is salted across ``NUM_SALTS`` partitions.
        Adaptive query execution splits those further if they are still too large.
        """
        if self.fits_broadcast:
            joined = rows.join(F.broadcast(self.table), list(keys), how)
        else:
            salted = rows.withColumn(
                "_salt", F.pmod(F.spark_partition_id(), F.lit(NUM_SALTS))
            )
            salts = F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
            joined = salted.join(
                self.table.withColumn("_salt", salts), [*keys, "_salt"], how
            )
        return joined.drop("_salt")
