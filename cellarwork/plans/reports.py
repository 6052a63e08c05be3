"""Data quality reports and aggregate tables for the price and variety charts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarwork.columns import (
    CLEAN_COLUMNS,
    NAME_COLUMNS,
    PRICE_GROUP_COLUMNS,
    REVIEW_COLUMNS,
)
from cellarwork.execution import run_and_union, stage
from cellarwork.jobs import cleaning
from cellarwork.jobs.training import get_test_rows, get_training_rows
from cellarwork.operators import profiling
from cellarwork.operators.imputation import GroupMedians, imputation_errors
from cellarwork.operators.missing import flag_missing, missing_report, rank_flags
from cellarwork.operators.quantiles import approx_quantiles, exact_quantiles
from cellarwork.plans.dataset import FITTED_PRICES, PRICE_INPUTS, RAW_SOURCE, Dataset

COUNTED_CATEGORIES = (
    "country_norm",
    "province_norm",
    "region_1_norm",
    "region_2_norm",
    "winery_norm",
    "designation_norm",
    "taster_name_norm",
    "variety_canonical",
)
PRICE_GROUPINGS = {
    "all": (),
    "country": ("country_norm",),
    "variety": ("variety_norm",),
    "country and variety": ("country_norm", "variety_norm"),
    "province and variety": ("province_norm", "variety_norm"),
}
PRICE_PERCENTS = (1, 25, 50, 75, 99)
QUARTILES = {25: "price_q1", 50: "price_median", 75: "price_q3"}


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of row counts and changed value counts at each cleaning stage."""
    columns = ("copies", "price", *FITTED_PRICES, "variety_norm", "variety_canonical")
    return cleaning.compute_cleaning_metrics(Dataset(spark, data_dir).clean(*columns))


def raw_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per raw export column. Unparseable numbers count as missing."""
    raw_df = Dataset(spark, data_dir).table("raw_reviews")
    return missing_report(cleaning.parse_numeric_columns(raw_df), REVIEW_COLUMNS)


def most_missing_columns(
    spark: SparkSession, data_dir: str, count: int = 12
) -> DataFrame:
    """Return the clean table columns with the most missing values."""
    data = Dataset(spark, data_dir)
    price_cols = (*PRICE_INPUTS, *FITTED_PRICES)
    df = cleaning.standardize(cleaning.with_fingerprint(data.reviews()), data.synonyms)
    # Reduce shuffle size by replacing columns the price rules don't need with missing-value flags.
    flags_df = flag_missing(
        df, [name for name in CLEAN_COLUMNS if name not in price_cols]
    )
    deduped_df = stage(cleaning.first_copies(flags_df).drop("fingerprint"), "survivors")
    clean_df = cleaning.PriceRules.fit(deduped_df).apply(deduped_df)
    return rank_flags(flag_missing(clean_df, price_cols), CLEAN_COLUMNS, count)


def top_countries(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the countries with the most distinct reviews."""
    df = Dataset(spark, data_dir).distinct("country_norm")
    return profiling.top_values(df, "country_norm", "reviews", count)


def top_varieties(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the canonical varieties with the most distinct reviews."""
    df = Dataset(spark, data_dir).distinct("variety_canonical")
    return profiling.top_values(df, "variety_canonical", "reviews", count)


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews and distinct raw spellings for each value of each categorical column."""
    raw_columns = {name: RAW_SOURCE[name] for name in COUNTED_CATEGORIES}
    df = Dataset(spark, data_dir).distinct(*raw_columns, *raw_columns.values())
    return profiling.spelling_counts(df, raw_columns, "reviews")


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the groups that deduplication collapses, and whether their values conflict."""
    return cleaning.find_duplicate_conflicts(Dataset(spark, data_dir).reviews())


def price_imputation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate groupings by their imputation error on held-out prices."""
    df = Dataset(spark, data_dir).clean("is_test", "province_norm", *PRICE_INPUTS)
    train_df = get_training_rows(df)
    test_df = get_test_rows(df).filter(F.isnotnull("price"))

    def evaluate_grouping(name: str, keys: Sequence[str]) -> DataFrame:
        errors_df = imputation_errors(train_df, test_df, "price", keys)
        return errors_df.select(F.lit(name).alias("median_of"), "*")

    return run_and_union(
        spark, [partial(evaluate_grouping, *item) for item in PRICE_GROUPINGS.items()]
    )


def approx_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median price by country and variety, using one mergeable sketch per group."""
    df = Dataset(spark, data_dir).distinct(*PRICE_GROUP_COLUMNS, "price")
    return df.groupBy(*PRICE_GROUP_COLUMNS).agg(
        F.count("*").alias("reviews"),
        F.count("price").alias("priced"),
        F.get(approx_quantiles("price", [50]), 0).alias("median_price"),
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price winsorization bounds and quartiles, before and after imputation."""
    df = Dataset(spark, data_dir).clean(*PRICE_GROUP_COLUMNS, "price")
    imputed_df = GroupMedians.fit(df, "price", PRICE_GROUP_COLUMNS).fill(
        df, "price", "price_imputed"
    )
    prices_df = imputed_df.unpivot(
        [], ["price", "price_imputed"], "column_name", "value"
    ).dropna()
    quantiles_df = prices_df.groupBy("column_name").agg(
        F.count("*").alias("priced"),
        approx_quantiles("value", PRICE_PERCENTS).alias("estimate"),
    )
    estimates = F.arrays_zip(F.lit(list(PRICE_PERCENTS)).alias("percent"), "estimate")
    return quantiles_df.select("column_name", "priced", F.inline(estimates)).select(
        "column_name", "percent", "priced", "estimate"
    )


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each name column's raw and normalized cardinality, to see which can be encoded."""
    df = cleaning.normalize_names(Dataset(spark, data_dir).reviews())
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(f"{name}_norm").alias("present"),
            profiling.approx_distinct(name).alias("raw_distinct"),
            profiling.approx_distinct(f"{name}_norm").alias("norm_distinct"),
        )
        for name in NAME_COLUMNS
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def price_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate winsorized price with score: overall, per country and per variety.

    Only reviews with both a score and a non-imputed price are included.
    """
    df = Dataset(spark, data_dir).clean(
        "points", "price", "price_winsor", "country_norm", "variety_canonical"
    )
    observed_df = df.dropna(subset=["points", "price"])
    unpivoted_df = (
        observed_df.withColumnsRenamed(
            {"country_norm": "country", "variety_canonical": "variety"}
        )
        .unpivot(["points", "price_winsor"], ["country", "variety"], "scope", "label")
        .filter(F.isnotnull("label"))
    )
    overall_df = profiling.linear_relationship(observed_df, "points", "price_winsor")
    return (
        profiling.linear_relationship(
            unpivoted_df, "points", "price_winsor", ["scope", "label"]
        )
        .unionByName(
            overall_df.withColumns({"scope": F.lit("all"), "label": F.lit("")})
        )
        .withColumnRenamed("rows", "reviews")
    )


def price_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles and mean winsorized price by score, ignoring imputed prices."""
    df = Dataset(spark, data_dir).clean("points", "price", "price_winsor")
    quartiles_df = (
        exact_quantiles(df, "price", list(QUARTILES), ["points"])
        .table.groupBy(F.col("points").alias("score"))
        .agg(
            *[
                F.max(F.when(F.col("percent") == percent, F.col("quantile"))).alias(
                    name
                )
                for percent, name in QUARTILES.items()
            ]
        )
    )
    stats_df = df.groupBy("points").agg(
        F.count("*").alias("reviews"),
        F.count("price").alias("priced"),
        F.avg(F.when(F.isnotnull("price"), F.col("price_winsor"))).alias(
            "mean_price_winsor"
        ),
    )
    return stats_df.join(quartiles_df, F.equal_null("points", "score"), "left").select(
        "points", "reviews", "priced", *QUARTILES.values(), "mean_price_winsor"
    )


def country_variety_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review counts, shares, and mean score and price by country and variety."""
    keys = ("country_norm", "variety_canonical")
    df = Dataset(spark, data_dir).clean(*keys, "points", "price_winsor")
    stats_df = df.groupBy(*keys).agg(
        F.count("*").alias("reviews"),
        F.avg("points").alias("mean_points"),
        F.avg("price_winsor").alias("mean_price_winsor"),
    )
    return stats_df.select(
        *keys,
        "reviews",
        profiling.share_within("reviews", "country_norm").alias("share_of_country"),
        profiling.share_within("reviews", "variety_canonical").alias(
            "share_of_variety"
        ),
        "mean_points",
        "mean_price_winsor",
    )
