"""Queries for the cleaning job, its individual steps, and merges into the clean table."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarwork.columns import (
    CLEAN_COLUMNS,
    NAME_COLUMNS,
    PRICE_GROUP_COLUMNS,
    REVIEW_COLUMNS,
)
from cellarwork.jobs import cleaning, merging
from cellarwork.operators.imputation import GroupMedians, impute_with_fallback
from cellarwork.operators.missing import fill_or_drop
from cellarwork.operators.sampling import SEED, sample_rows
from cellarwork.operators.transliteration import transliterate
from cellarwork.plans.dataset import PRICE_INPUTS, Dataset, resolve_output_layout

REQUIRED_VALUES = ("points", "price_winsor")
FILL_VALUES = MappingProxyType(
    {
        "designation_norm": "unknown",
        "region_1_norm": "unknown",
        "region_2_norm": "unknown",
    }
)


def fix_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw points and prices as numbers, flagging invalid values that became null."""
    raw_df = Dataset(spark, data_dir).table("raw_reviews")
    flagged_df = raw_df.withColumns(
        {f"had_{name}": F.isnotnull(name) for name in ("points", "price")}
    )
    return cleaning.clean_numeric_columns(flagged_df).select(
        "review_id",
        "points",
        "price",
        (F.col("had_points") & F.isnull("points")).alias("points_lost"),
        (F.col("had_price") & F.isnull("price")).alias("price_lost"),
    )


def normalize_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize case, accents and whitespace in the nine name columns of the raw reviews."""
    df = cleaning.normalize_names(Dataset(spark, data_dir).reviews())
    return df.select("review_id", *[f"{name}_norm" for name in NAME_COLUMNS])


def transliterate_all_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate the nine raw name columns from any script to ASCII, as ``<name>_ascii``."""
    ascii_columns = {name: f"{name}_ascii" for name in NAME_COLUMNS}
    df = transliterate(Dataset(spark, data_dir).reviews(), ascii_columns)
    return df.select("review_id", *ascii_columns.values())


def deduplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmodified row with the lowest ID per fingerprint, with its number of copies."""
    deduped_df = cleaning.first_copies(Dataset(spark, data_dir).reviews())
    return deduped_df.select("review_id", "fingerprint", "copies", *REVIEW_COLUMNS)


def canonical_varieties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw review's variety to a canonical name, resolving synonyms and blend labels."""
    data = Dataset(spark, data_dir)
    varieties_df = data.table("raw_reviews").select("review_id", "variety")
    return cleaning.standardize(varieties_df, data.synonyms).drop("variety")


def impute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices in deduplicated reviews with the median by country and variety."""
    df = Dataset(spark, data_dir).clean(*PRICE_GROUP_COLUMNS, "price")
    return GroupMedians.fit(df, "price", PRICE_GROUP_COLUMNS).fill(
        df, "price", "price_imputed"
    )


def impute_prices_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute prices with the median by province and variety, falling back to the overall median."""
    keys = ("province_norm", "variety_norm")
    df = Dataset(spark, data_dir).clean(*keys, "price")
    return impute_with_fallback(df, "price", keys, "price_imputed")


def winsorize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip imputed prices to their exact 1st and 99th percentiles, and include those bounds."""
    df, rules = Dataset(spark, data_dir).clean_with_prices(
        "price_imputed", "price_winsor"
    )
    return df.withColumns(
        {
            "lower_bound": F.lit(rules.bounds.lower).cast("double"),
            "upper_bound": F.lit(rules.bounds.upper).cast("double"),
        }
    )


def apply_missing_rules(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str] = REQUIRED_VALUES,
    fills: Mapping[str, object] = FILL_VALUES,
) -> DataFrame:
    """Drop clean reviews missing a ``required`` value, and fill other nulls from ``fills``."""
    return fill_or_drop(
        Dataset(spark, data_dir).clean(*required, *fills), required, fills
    )


def sample_reviews(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of the clean reviews for trial runs."""
    df = Dataset(spark, data_dir).distinct("country_norm", "title", "points", "price")
    return sample_rows(df, ["review_id"], fraction, seed)


def clean_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the cleaning job on the main export and return the stored clean table."""
    data = Dataset(spark, data_dir)
    layout = resolve_output_layout(spark, output_dir)
    raw_df = data.reviews()
    return cleaning.run_cleaning(
        raw_df, data.synonyms, layout.clean_table, layout.cleaning_state
    ).table


def clean_legacy_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the cleaning job on the legacy export, which has numeric types and fewer columns."""
    data = Dataset(spark, data_dir)
    layout = resolve_output_layout(spark, output_dir)
    paths = layout.table("legacy_clean"), layout.model("legacy_cleaning")
    return cleaning.run_cleaning(
        data.reviews("legacy_reviews"), data.synonyms, *paths
    ).table


def clean_new_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save price rules on the main export, then reload them to clean the new reviews."""
    data = Dataset(spark, data_dir)
    layout = resolve_output_layout(spark, output_dir)
    rules = data.saved_rules(data.clean(*PRICE_INPUTS), layout.cleaning_state)
    return rules.clean_batch(data.reviews("new_reviews")).select(
        "review_id",
        "country_norm",
        "province_norm",
        "variety_norm",
        "variety_canonical",
        "winery_norm",
        "description",
        "points",
        "price",
        "price_imputed",
        "price_winsor",
    )


def merge_new_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean table, then insert the new reviews that are not already in it."""
    data = Dataset(spark, data_dir)
    path = resolve_output_layout(spark, output_dir).table("merged")
    clean_df, price_rules = data.clean_with_prices("fingerprint", *CLEAN_COLUMNS)
    merging.initialize_store(clean_df, "raw", path)
    batch_df = cleaning.CleaningRules(data.synonyms, price_rules).clean_batch(
        data.reviews("new_reviews")
    )
    return merging.merge_batch(batch_df, "new", path).select(
        "fingerprint",
        "origin",
        "review_id",
        "title",
        "country_norm",
        "variety_canonical",
        "points",
        "price_imputed",
        "price_winsor",
    )


def merge_legacy_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the main and legacy exports into one clean table, deduplicating across both."""
    data = Dataset(spark, data_dir)
    path = resolve_output_layout(spark, output_dir).table("combined")
    legacy_df = data.reviews("legacy_reviews")
    return merging.merge_current_and_legacy(
        data.reviews(), legacy_df, data.synonyms, path
    ).select(
        "origin",
        "review_id",
        "title",
        "country_norm",
        "variety_canonical",
        "points",
        "price",
        "price_imputed",
        "price_winsor",
    )
