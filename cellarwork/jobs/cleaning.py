"""Cleaning job: deduplicate raw reviews, cast types, normalize names, impute and clip prices."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarwork.columns import (
    CLEAN_COLUMNS,
    NAME_COLUMNS,
    PRICE_GROUP_COLUMNS,
    REQUIRED_COLUMNS,
)
from cellarwork.errors import SettingError
from cellarwork.execution import run_concurrently, stage, staged
from cellarwork.functions import numbers
from cellarwork.functions.names import normalize_name
from cellarwork.functions.text import fingerprint, ignoring_punctuation
from cellarwork.operators.clipping import CLIP_PERCENTS, ClipBounds
from cellarwork.operators.deduplication import keep_first
from cellarwork.operators.imputation import GroupMedians
from cellarwork.operators.lookups import Lookup
from cellarwork.operators.synonyms import canonicalize
from cellarwork.operators.transliteration import transliterate
from cellarwork.sources.state import State, load_state, save_state
from cellarwork.sources.tables import (
    require_columns,
    select_existing_columns,
    write_table,
)

log = logging.getLogger(__name__)

BLEND_SUFFIX = " blend"
STORED_COLUMNS = ("review_id", *CLEAN_COLUMNS)


def review_fingerprint(with_title: bool) -> Column:
    """Build the deduplication key from the title (optional), winery and description.

    Case and punctuation in the description are ignored.
    """
    title = F.col("title") if with_title else F.lit("")
    return fingerprint(
        title, F.col("winery"), ignoring_punctuation(F.col("description"))
    )


def with_fingerprint(reviews: DataFrame) -> DataFrame:
    """Add ``fingerprint`` unless it already exists. A missing title is treated as empty."""
    if "fingerprint" in reviews.columns:
        return reviews
    return reviews.withColumn(
        "fingerprint", review_fingerprint("title" in reviews.columns)
    )


def parse_numeric_columns(reviews: DataFrame) -> DataFrame:
    """Convert string or numeric ``points`` to an integer and ``price`` to a finite double."""
    dtypes = dict(reviews.dtypes)
    points, price = F.col("points"), F.col("price")
    parsed = {}
    if "points" in dtypes:
        is_string = dtypes["points"] == "string"
        parsed["points"] = (
            numbers.parse_integer(points) if is_string else points.try_cast("int")
        )
    if "price" in dtypes:
        is_string = dtypes["price"] == "string"
        parsed["price"] = (
            numbers.parse_amount(price)
            if is_string
            else numbers.finite_or_null(price.cast("double"))
        )
    return reviews.withColumns(parsed)


def clean_numeric_columns(reviews: DataFrame) -> DataFrame:
    """Apply ``parse_numeric_columns`` and replace non-positive prices with null."""
    parsed_df = parse_numeric_columns(reviews)
    if "price" not in reviews.columns:
        return parsed_df
    return parsed_df.withColumn("price", numbers.positive_or_null(F.col("price")))


def normalize_names(reviews: DataFrame, all_scripts: bool = False) -> DataFrame:
    """Add ``<name>_norm`` for each name column that exists.

    With ``all_scripts``, non-Latin names are also transliterated to ASCII so that they match their
    Latin spellings. This requires an extra pass, so it is not supported for streaming input.
    """
    outputs = {name: f"{name}_norm" for name in NAME_COLUMNS if name in reviews.columns}
    if not all_scripts:
        return reviews.withColumns(
            {dst: normalize_name(F.col(src)) for src, dst in outputs.items()}
        )
    if reviews.isStreaming:
        raise SettingError(
            "Names of all scripts can be spelled in ASCII only in batch jobs."
        )
    return transliterate(reviews, outputs)


def standardize(
    reviews: DataFrame, synonyms: DataFrame | None = None, all_scripts: bool = False
) -> DataFrame:
    """Apply the row-level cleaning rules, skipping missing columns.

    ``variety_canonical`` is added when ``synonyms`` is provided. Supports streaming input.
    """
    df = normalize_names(clean_numeric_columns(reviews), all_scripts)
    if synonyms is None:
        return df
    return canonicalize(df, "variety_norm", "variety_canonical", synonyms, BLEND_SUFFIX)


def first_copies(
    raw_df: DataFrame,
    columns: Sequence[str] = STORED_COLUMNS,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate reviews, keeping the first record and adding ``fingerprint`` and ``copies``.

    Only the fingerprint, sort keys and existing ``columns`` are shuffled. Duplicates are ordered by
    ``order_by``, which defaults to ``review_id``, or to the column values if the table has no IDs.
    """
    require_columns(raw_df, REQUIRED_COLUMNS)
    if order_by is None:
        existing_columns = [name for name in STORED_COLUMNS if name in raw_df.columns]
        order_by = (
            ["review_id"] if "review_id" in existing_columns else existing_columns
        )
    pruned_df = select_existing_columns(
        with_fingerprint(raw_df), ["fingerprint", *order_by, *columns]
    )
    return _fingerprint_to_hex(
        keep_first(_fingerprint_to_binary(pruned_df), "fingerprint", order_by)
    )


def _fingerprint_to_binary(df: DataFrame) -> DataFrame:
    """Convert the fingerprint to binary to halve its size; it dominates shuffles of narrow rows."""
    return df.withColumn("fingerprint", F.unhex("fingerprint"))


def _fingerprint_to_hex(df: DataFrame) -> DataFrame:
    return df.withColumn("fingerprint", F.lower(F.hex("fingerprint")))


@dataclass(frozen=True)
class PriceRules:
    """Fitted price parameters: group medians for imputation and bounds for clipping."""

    groups: GroupMedians
    bounds: ClipBounds

    @classmethod
    def fit(
        cls, reviews: DataFrame, clip_percents: tuple[int, int] = CLIP_PERCENTS
    ) -> "PriceRules":
        """Fit on deduplicated, standardized reviews. Clip bounds are computed after imputation."""
        keys = [key for key in PRICE_GROUP_COLUMNS if key in reviews.columns]
        prices = reviews.select(*keys, "price")
        group_medians = GroupMedians.fit(prices, "price", keys)
        imputed_df = group_medians.fill(prices, "price", "price_imputed")
        return cls(
            group_medians, ClipBounds.fit(imputed_df, "price_imputed", clip_percents)
        )

    def apply(self, reviews: DataFrame) -> DataFrame:
        """Add ``price_imputed`` and ``price_winsor``. Supports streaming input."""
        require_columns(reviews, self.groups.keys)
        imputed_df = self.groups.fill(reviews, "price", "price_imputed")
        return imputed_df.withColumn(
            "price_winsor", self.bounds.clip(F.col("price_imputed"))
        )


@dataclass(frozen=True)
class CleaningRules:
    """The fitted state needed to clean new reviews consistently with the stored ones."""

    synonyms: DataFrame
    prices: PriceRules
    all_scripts: bool = False

    def apply(self, reviews: DataFrame) -> DataFrame:
        """Clean each row independently, without refitting. Supports streaming input."""
        return self.prices.apply(standardize(reviews, self.synonyms, self.all_scripts))

    def clean_batch(
        self, raw_df: DataFrame, order_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Deduplicate and clean ``raw_df``, then select the clean table's columns."""
        return select_existing_columns(
            self.apply(first_copies(raw_df, order_by=order_by)), STORED_COLUMNS
        )

    def save(self, spark: SparkSession, path: str) -> None:
        groups = self.prices.groups
        bounds = self.prices.bounds
        medians = groups.medians.table
        tables = {
            "medians": (
                medians.coalesce(1) if groups.medians.fits_broadcast else medians
            ),
            "synonyms": self.synonyms,
        }
        parameters = {
            "median_keys": groups.keys,
            "bounds": asdict(bounds),
            "all_scripts": self.all_scripts,
        }
        save_state(spark, path, "cleaning", State(parameters, tables))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CleaningRules":
        state = load_state(spark, path, "cleaning")
        keys = tuple(state.parameters["median_keys"])
        group_medians = GroupMedians(keys, Lookup.of(state.tables["medians"]))
        price_rules = PriceRules(
            group_medians, ClipBounds(**state.parameters["bounds"])
        )
        return cls(
            state.tables["synonyms"],
            price_rules,
            state.parameters.get("all_scripts", False),
        )


@dataclass(frozen=True)
class CleaningResult:
    """The stored clean table, its rules, and the row counts before and after deduplication."""

    table: DataFrame
    rules: CleaningRules
    raw_rows: int
    distinct_rows: int


def run_cleaning(
    raw_df: DataFrame,
    synonyms: DataFrame,
    table_path: str,
    state_path: str,
    order_by: Sequence[str] | None = None,
    clip_percents: tuple[int, int] = CLIP_PERCENTS,
    all_scripts: bool = False,
) -> CleaningResult:
    """Clean the raw reviews, overwriting the clean table and the saved rules.

    The reviews are shuffled once, for deduplication. Medians and clip bounds are then computed from
    three columns of the staged result and joined back without another shuffle.
    """
    spark = raw_df.sparkSession
    deduped_df = standardize(
        first_copies(raw_df, order_by=order_by), synonyms, all_scripts
    )
    with staged(
        select_existing_columns(deduped_df, [*STORED_COLUMNS, "copies"]), "survivors"
    ) as staged_df:
        price_rules, (raw_count, deduped_count) = run_concurrently(
            spark,
            lambda: PriceRules.fit(staged_df, clip_percents),
            staged_df.agg(F.zeroifnull(F.sum("copies")), F.count("*")).first,
        )
        log.info("Deduplication kept %d of %d rows.", deduped_count, raw_count)
        rules = CleaningRules(synonyms, price_rules, all_scripts)
        clean_df = select_existing_columns(price_rules.apply(staged_df), STORED_COLUMNS)
        table, _ = run_concurrently(
            spark,
            lambda: write_table(clean_df, table_path),
            lambda: rules.save(spark, state_path),
        )
    return CleaningResult(table, rules, raw_count, deduped_count)


def compute_cleaning_metrics(reviews: DataFrame) -> DataFrame:
    """Return one row of cleaning metrics. The cleaned input must include the ``copies`` column."""
    raw_count = F.zeroifnull(F.sum("copies"))
    deduped_count = F.count("*")
    is_price_missing = F.isnull("price")
    imputed_price = F.col("price_imputed")
    return reviews.agg(
        raw_count.alias("raw_rows"),
        deduped_count.alias("dedup_rows"),
        (raw_count - deduped_count).alias("removed_rows"),
        deduped_count.alias("final_rows"),
        F.count_if(is_price_missing).alias("prices_missing"),
        F.count_if(is_price_missing & imputed_price.isNotNull()).alias(
            "prices_imputed"
        ),
        F.count_if(imputed_price != F.col("price_winsor")).alias("prices_clipped"),
        F.count_if(F.col("variety_norm") != F.col("variety_canonical")).alias(
            "varieties_renamed"
        ),
    )


def find_duplicate_conflicts(raw_df: DataFrame) -> DataFrame:
    """Summarize description, points and price conflicts, with one row per duplicated review.

    Duplicate fingerprints are found first, so the costly distinct counts run only on their rows.
    """
    df = _fingerprint_to_binary(with_fingerprint(clean_numeric_columns(raw_df))).select(
        "fingerprint",
        "review_id",
        "points",
        "price",
        # Compare descriptions by hash to avoid shuffling the full text.
        F.unhex(F.sha2("description", 256)).alias("note"),
    )
    df = stage(df, "fingerprints")
    duplicate_keys = (
        df.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    )
    duplicates = Lookup.of(duplicate_keys).join_to(df, ["fingerprint"], "inner")
    conflicts = duplicates.groupBy("fingerprint").agg(
        F.min("review_id").alias("survivor_id"),
        F.count("*").alias("copies"),
        F.count_distinct("note").alias("descriptions"),
        F.count_distinct("points").alias("points_values"),
        F.count_distinct("price").alias("price_values"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (F.isnull(F.min_by("price", "review_id")) & F.isnotnull(F.max("price"))).alias(
            "price_discarded"
        ),
    )
    return _fingerprint_to_hex(conflicts)
