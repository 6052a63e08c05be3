"""Median imputation for missing numeric values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarwork.execution import run_concurrently
from cellarwork.operators.lookups import Lookup
from cellarwork.operators.quantiles import exact_quantiles


@dataclass(frozen=True)
class GroupMedians:
    """The lower median of each group with no null keys and at least one numeric value."""

    keys: tuple[str, ...]
    medians: Lookup

    @classmethod
    def fit(cls, df: DataFrame, value_col: str, keys: Sequence[str]) -> "GroupMedians":
        medians = exact_quantiles(df, value_col, [50], keys)
        has_keys = F.forall(F.array(*[F.isnotnull(key) for key in keys]), lambda x: x)
        median = F.col("quantile").alias("median")
        return cls(
            tuple(keys),
            medians.narrowed(
                lambda table: table.filter(has_keys).select(*keys, median)
            ),
        )

    def fill(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Copy ``value_col`` to ``output_col``, filling nulls with the group median, if any."""
        imputed = F.coalesce(value_col, "median").alias(output_col)
        other_cols = [name for name in df.columns if name != output_col]
        return self.medians.join_to(df, self.keys).select(*other_cols, imputed)


def overall_median(df: DataFrame, value_col: str) -> float | None:
    median_row = exact_quantiles(df, value_col, [50]).table.first()
    return median_row["quantile"] if median_row else None


def imputation_errors(
    train: DataFrame, holdout: DataFrame, column: str, keys: Sequence[str]
) -> DataFrame:
    """Evaluate median imputation on ``holdout`` using medians fit on ``train``.

    Returns one row with the holdout size (``hidden_rows``), the number of imputed rows (``filled``)
    and their mean absolute error (``mae``). Without keys, the overall median is used.
    """
    masked = holdout.withColumn("gap", F.lit(None).cast("double"))
    if keys:
        imputed = GroupMedians.fit(train, column, keys).fill(masked, "gap", "guess")
    else:
        imputed = masked.withColumn(
            "guess", F.lit(overall_median(train, column)).cast("double")
        )
    return imputed.agg(
        F.count("*").alias("hidden_rows"),
        F.count("guess").alias("filled"),
        F.avg(F.abs(F.col("guess") - F.col(column))).alias("mae"),
    )


def impute_with_fallback(
    df: DataFrame, value_col: str, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Impute with the group median, then the overall median. ``filled_from`` records the source."""
    group_medians, global_median = run_concurrently(
        df.sparkSession,
        lambda: GroupMedians.fit(df, value_col, keys),
        lambda: overall_median(df, value_col),
    )
    fallback = F.lit(global_median).cast("double")
    source = (
        F.when(F.isnotnull(value_col), "given")
        .when(F.isnotnull(output_col), "group")
        .when(fallback.isNotNull(), "overall")
    )
    return group_medians.fill(df, value_col, output_col).withColumns(
        {output_col: F.coalesce(output_col, fallback), "filled_from": source}
    )
