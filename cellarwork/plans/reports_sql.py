"""DuckDB SQL queries for the reports."""

from collections.abc import Sequence

from cellarwork.columns import CLEAN_COLUMNS, REVIEW_COLUMNS
from cellarwork.plans.cleaning_sql import (
    ANY_PRICE,
    IS_TEST,
    POINTS,
    WITH_CLEAN,
    quantile,
)
from cellarwork.plans.dataset import RAW_SOURCE
from cellarwork.plans.reports import COUNTED_CATEGORIES, PRICE_GROUPINGS

MISSING_RATIO = (
    "((20000 * missing + reviews) // nullif(2 * reviews, 0)) / 10000 AS missing_ratio"
)


def with_numeric_casts(source: str) -> str:
    return f"SELECT * REPLACE ({POINTS} AS points, {ANY_PRICE} AS price) FROM {source}"


def missing_counts(
    source: str, columns: Sequence[str], keys: Sequence[str] = ()
) -> str:
    return " UNION ALL ".join(
        f"""SELECT {"".join(key + ", " for key in keys)} {position} AS position,
            '{name}' AS column_name, count(*) AS reviews,
            count(*) FILTER (coalesce(trim({name}::VARCHAR, ' '), '') = '') AS missing
        FROM {source} GROUP BY ({", ".join(keys)})"""
        for position, name in enumerate(columns)
    )


def _missing_report(source: str, columns: Sequence[str]) -> str:
    return f"""
        SELECT column_name, missing, {MISSING_RATIO},
            (row_number() OVER (ORDER BY missing DESC, position))::INTEGER AS rank
        FROM ({missing_counts(source, columns)})"""


def _top_ten(column: str) -> str:
    return f"""{WITH_CLEAN}
        SELECT (row_number() OVER (ORDER BY count(*) DESC, {column} NULLS LAST))::INTEGER AS rank,
            {column}, count(*) AS reviews
        FROM clean GROUP BY {column} QUALIFY rank <= 10"""


STAGE_COUNTS = f"""{WITH_CLEAN}
    SELECT (SELECT count(*) FROM raw_reviews) AS raw_rows,
        (SELECT count(DISTINCT fingerprint) FROM standard) AS dedup_rows,
        (SELECT count(*) - count(DISTINCT fingerprint) FROM standard) AS removed_rows,
        count(*) AS final_rows,
        count(*) FILTER (price IS NULL) AS prices_missing,
        count(price_imputed) FILTER (price IS NULL) AS prices_imputed,
        count(*) FILTER (price_imputed <> price_winsor) AS prices_clipped,
        count(*) FILTER (variety_norm <> variety_canonical) AS varieties_renamed
    FROM clean"""

RAW_MISSING_VALUES = f"""
    WITH typed AS MATERIALIZED ({with_numeric_casts("raw_reviews")})
    {_missing_report("typed", REVIEW_COLUMNS)}"""

CLEAN_MISSING_VALUES = (
    f"{WITH_CLEAN} {_missing_report('clean', CLEAN_COLUMNS)} QUALIFY rank <= 12"
)

TOP_COUNTRIES = _top_ten("country_norm")

TOP_VARIETIES = _top_ten("variety_canonical")

CATEGORY_COUNTS = WITH_CLEAN + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS label, count(*) AS reviews,
        count(DISTINCT {RAW_SOURCE[name]}) AS spellings
    FROM clean GROUP BY {name}""" for name in COUNTED_CATEGORIES
)

DUPLICATE_CONFLICTS = f"""{WITH_CLEAN}
    SELECT fingerprint, min(review_id) AS survivor_id, count(*) AS copies,
        count(DISTINCT description) AS descriptions, count(DISTINCT points) AS points_values,
        count(DISTINCT price) AS price_values, min(price) AS min_price, max(price) AS max_price,
        first(price ORDER BY review_id) IS NULL AND count(price) > 0 AS price_discarded
    FROM standard GROUP BY fingerprint HAVING count(*) > 1"""


def _imputation_error(grouping_name: str, keys: Sequence[str]) -> str:
    join_condition = " AND ".join(
        ["true", *[f"hidden.{key} = known.{key}" for key in keys]]
    )
    return f"""
        SELECT '{grouping_name}' AS median_of, count(*) AS hidden_rows, count(median) AS filled,
            avg(abs(median - price)) AS mae
        FROM (SELECT * FROM clean WHERE {IS_TEST} AND price IS NOT NULL) AS hidden
        LEFT JOIN (
            SELECT {", ".join([*keys, quantile("price", 50)])} AS median
            FROM clean WHERE NOT {IS_TEST} GROUP BY ALL
        ) AS known ON {join_condition}"""


IMPUTATION_ERRORS = WITH_CLEAN + " UNION ALL ".join(
    _imputation_error(name, keys) for name, keys in PRICE_GROUPINGS.items()
)

_LINEAR_FIT_AGGREGATES = """count(*) AS reviews,
    CASE WHEN count(DISTINCT points) > 1 AND count(DISTINCT price_winsor) > 1
        THEN corr(price_winsor, points) END AS correlation,
    CASE WHEN count(DISTINCT points) > 1 THEN regr_slope(price_winsor, points) END AS slope,
    CASE WHEN count(DISTINCT points) > 1
        THEN regr_intercept(price_winsor, points) END AS intercept"""

PRICE_SCORE_CORRELATION = f"""{WITH_CLEAN},
    pairs AS (SELECT * FROM clean WHERE points IS NOT NULL AND price IS NOT NULL)
    SELECT 'all' AS scope, '' AS label, {_LINEAR_FIT_AGGREGATES} FROM pairs
    UNION ALL
    SELECT 'country', country_norm, {_LINEAR_FIT_AGGREGATES} FROM pairs
    WHERE country_norm IS NOT NULL GROUP BY country_norm
    UNION ALL
    SELECT 'variety', variety_canonical, {_LINEAR_FIT_AGGREGATES} FROM pairs
    WHERE variety_canonical IS NOT NULL GROUP BY variety_canonical"""

PRICE_QUARTILES_BY_SCORE = f"""{WITH_CLEAN}
    SELECT points, count(*) AS reviews, count(price) AS priced,
        {quantile("price", 25)} AS price_q1, {quantile("price", 50)} AS price_median,
        {quantile("price", 75)} AS price_q3,
        avg(price_winsor) FILTER (price IS NOT NULL) AS mean_price_winsor
    FROM clean GROUP BY points"""

VARIETIES_BY_COUNTRY = f"""{WITH_CLEAN}
    SELECT country_norm, variety_canonical, count(*) AS reviews,
        count(*) / sum(count(*)) OVER (PARTITION BY country_norm) AS share_of_country,
        count(*) / sum(count(*)) OVER (PARTITION BY variety_canonical) AS share_of_variety,
        avg(points) AS mean_points, avg(price_winsor) AS mean_price_winsor
    FROM clean GROUP BY country_norm, variety_canonical"""
