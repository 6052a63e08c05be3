"""Map synonyms to canonical names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def canonicalize(
    df: DataFrame, input_col: str, output_col: str, synonyms: DataFrame, suffix: str
) -> DataFrame:
    """Add ``output_col`` with the canonical name for each value of ``input_col``.

    Each row of ``synonyms`` holds a ``canonical`` name and its ``aliases``. An alias listed under
    several names resolves to the one that sorts first. An unmatched value ending in ``suffix`` has
    every occurrence of it removed and is not looked up again; other unmatched values are kept
    as is. Spark broadcasts the lookup table when its file size allows.
    """
    lookup_df = (
        synonyms.select(
            F.explode(F.array_append("aliases", F.col("canonical"))).alias("_alias"),
            "canonical",
        )
        .groupBy("_alias")
        .agg(F.min("canonical").alias("_listed"))
    )
    value = F.col(input_col)
    fallback = F.when(
        value.endswith(suffix), F.replace(value, F.lit(suffix))
    ).otherwise(value)
    return (
        df.join(lookup_df, value == F.col("_alias"), "left")
        .withColumn(output_col, F.coalesce("_listed", fallback))
        .drop("_alias", "_listed")
    )
