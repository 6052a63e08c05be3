"""Per-file schema inference for CSV files with unknown columns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarwork.errors import SettingError
from cellarwork.execution import collect_bounded
from cellarwork.functions.numbers import parse_decimal
from cellarwork.sources import csv_files

# Ordered from narrowest to widest.
TYPES = ("int", "bigint", "double", "string")
NON_FINITE = ("NaN", "Inf", "-Inf", "Infinity", "-Infinity")
MAX_COLUMNS = 10_000


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Infer column types for ``read_files`` output, with one row per file and header ``position``.

    Each row contains the ``column_name``, ``data_type`` (the narrowest of ``TYPES`` that fits all
    values), ``records`` (the file's record count), ``filled`` (the non-empty value count),
    ``characters`` (their combined length) and ``total`` (the sum of a numeric column's finite
    values). Empty names become ``_c<position>``, and case-insensitive duplicate names get their
    position appended. Columns with no values default to string.
    """
    file_keys = [name for name in files_df.columns if name not in ("content", "part")]
    # Prepend a placeholder record for the header so names and values are read in a single pass.
    records = csv_files.split_header(files_df).select(
        *file_keys,
        "header",
        F.explode(F.array_prepend("records", None)).alias("record"),
    )
    is_data = F.isnotnull("record")
    num_columns = F.size("header")
    padded_fields = F.concat(
        csv_files.parse_fields(F.col("record")), F.array_repeat(F.lit(""), num_columns)
    )
    fields = F.when(is_data, F.slice(padded_fields, 1, num_columns)).otherwise(
        F.col("header")
    )
    cells = records.select(
        *file_keys,
        is_data.alias("is_data"),
        F.posexplode(fields).alias("position", "text"),
    )
    value = F.when(F.col("is_data"), F.nullif("text", F.lit("")))
    cells = cells.withColumn("value", value).withColumn(
        "number", parse_decimal(F.col("value"))
    )
    column_stats = cells.groupBy(*file_keys, "position").agg(
        F.first(F.when(~F.col("is_data"), F.col("text")), ignorenulls=True).alias(
            "name"
        ),
        F.coalesce(
            F.get(F.lit(list(TYPES)), F.max(_type_rank())), F.lit("string")
        ).alias("type"),
        F.count_if("is_data").alias("records"),
        F.count("value").alias("filled"),
        F.zeroifnull(F.sum(F.length("value"))).alias("characters"),
        F.sum("number").alias("sum"),
    )
    name, position = F.col("name"), F.col("position")
    is_duplicate = F.count("*").over(Window.partitionBy(*file_keys, F.lower(name))) > 1
    unique_name = F.when(name == "", F.concat(F.lit("_c"), position))
    return column_stats.select(
        *file_keys,
        position,
        unique_name.when(is_duplicate, F.concat(name, position))
        .otherwise(name)
        .alias("column_name"),
        F.col("type").alias("data_type"),
        "records",
        "filled",
        "characters",
        F.when(F.col("type") != "string", F.col("sum")).alias("total"),
    )


def read_csv_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a single CSV file using the schema from ``infer_column_types``, in header order."""
    files_df = csv_files.read_files(spark, path, allow_empty=True)
    column_stats = collect_bounded(
        infer_column_types(files_df), MAX_COLUMNS, f"columns in {path}"
    )
    if len(column_stats["file_path"].unique()) > 1:
        raise SettingError(f"There is more than one file at {path}.")
    records = csv_files.split_header(files_df).select(
        F.explode("records").alias("record")
    )
    typed_columns = [
        F.nullif(F.get("fields", column["position"]), F.lit(""))
        .cast(column["data_type"])
        .alias(column["column_name"])
        for column in column_stats.sort_by("position").to_pylist()
    ]
    return records.select(
        csv_files.parse_fields(F.col("record")).alias("fields")
    ).select(typed_columns)


def _type_rank() -> Column:
    """Return the ``TYPES`` index of the narrowest type that fits ``value``, or null for nulls."""
    value = F.col("value")
    integer_value = F.when(value.rlike(r"\A[+-]?[0-9]++\z"), value.try_cast("bigint"))
    return (
        F.when(integer_value.between(-(1 << 31), (1 << 31) - 1), 0)
        .when(integer_value.isNotNull(), 1)
        .when(F.isnotnull("number") | value.isin(*NON_FINITE), 2)
        .when(value.isNotNull(), 3)
    )
