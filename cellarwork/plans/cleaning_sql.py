"""DuckDB reference SQL for the cleaning rules, over views named after the input tables."""

from collections.abc import Sequence

from cellarwork.columns import CLEAN_COLUMNS, NAME_COLUMNS, REVIEW_COLUMNS
from cellarwork.functions.names import ASCII_REPLACEMENTS

LEGACY_NAMES = tuple(
    name for name in NAME_COLUMNS if name not in ("title", "taster_name")
)
LEGACY_COLUMNS = tuple(
    name for name in CLEAN_COLUMNS if not name.startswith(("title", "taster"))
)


def quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def parse_number(expr: str) -> str:
    trimmed = rf"regexp_replace({expr}, '^[\s\v]+|[\s\v]+$', '', 'g')"
    return rf"""CASE
        WHEN regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST({trimmed} AS DOUBLE))
        THEN TRY_CAST({trimmed} AS DOUBLE) END"""


def normalize_text(column: str) -> str:
    without_marks = (
        rf"regexp_replace(lower({column}), '[\x{{300}}-\x{{36F}}]', '', 'g')"
    )
    expr = rf"""array_to_string([
        if(regexp_matches(run, '^\p{{Latin}}'), strip_accents(run), run)
        FOR run IN regexp_extract_all({without_marks}, '\p{{Latin}}+|\P{{Latin}}+')], '')"""
    for old, new in ASCII_REPLACEMENTS.items():
        expr = f"replace({expr}, {quote_literal(old)}, {quote_literal(new)})"
    return rf"nullif(trim(regexp_replace({expr}, '[\s\v\x85\p{{Z}}]+', ' ', 'g'), ' '), '')"


def fingerprint(title: str = "title") -> str:
    description = "lower(regexp_replace(description, '[^A-Za-z0-9]+', ' ', 'g'))"
    parts = " || '||' || ".join(
        f"coalesce({part}, '')" for part in (title, "winery", description)
    )
    return f"sha256({parts})"


def quantile(column: str, percent: int) -> str:
    sorted_values = f"list({column} ORDER BY {column}) FILTER ({column} IS NOT NULL)"
    return f"({sorted_values})[(count({column}) * {percent} + 99) // 100]"


POINTS = f"TRY_CAST(trunc({parse_number('points::VARCHAR')}) AS INTEGER)"
ANY_PRICE = parse_number("replace(price::VARCHAR, ',', '')")
PRICE = f"CASE WHEN {ANY_PRICE} > 0 THEN {ANY_PRICE} END"
IS_TEST = "(right(fingerprint, 1) IN ('0', '1', '2'))"


def standardized(source: str, name_columns: Sequence[str] = NAME_COLUMNS) -> str:
    norm_exprs = ", ".join(
        f"{normalize_text(name)} AS {name}_norm" for name in name_columns
    )
    title = "title" if "title" in name_columns else "NULL"
    return f"""
        SELECT *, coalesce(
            (SELECT min(canonical) FROM variety_synonyms
             WHERE canonical = variety_norm OR list_contains(aliases, variety_norm)),
            if(suffix(variety_norm, ' blend'), replace(variety_norm, ' blend', ''), variety_norm)
        ) AS variety_canonical
        FROM (
            SELECT * REPLACE ({POINTS} AS points, {PRICE} AS price), {norm_exprs},
                {fingerprint(title)} AS fingerprint
            FROM {source})"""


def deduplicate_sql(source: str) -> str:
    return f"""
        SELECT *, count(*) OVER (PARTITION BY fingerprint) AS copies FROM {source}
        QUALIFY row_number() OVER (PARTITION BY fingerprint ORDER BY review_id) = 1"""


def priced(source: str) -> str:
    return f"""
        SELECT rows.*, coalesce(price, median) AS price_imputed,
            CASE WHEN price_imputed IS NOT NULL THEN least(
                greatest(price_imputed, (SELECT lower_bound FROM bounds)),
                (SELECT upper_bound FROM bounds)) END AS price_winsor
        FROM {source} AS rows LEFT JOIN medians USING (country_norm, variety_norm)"""


# Defines the `medians`, `bounds` and `clean` CTEs from the deduplicated `survivors` CTE.
PRICING = f"""
    medians AS (
        SELECT country_norm, variety_norm, {quantile("price", 50)} AS median FROM survivors
        WHERE country_norm IS NOT NULL AND variety_norm IS NOT NULL AND price IS NOT NULL
        GROUP BY ALL),
    bounds AS (
        SELECT {quantile("filled", 1)} AS lower_bound, {quantile("filled", 99)} AS upper_bound
        FROM (SELECT coalesce(price, median) AS filled
              FROM survivors LEFT JOIN medians USING (country_norm, variety_norm))),
    clean AS MATERIALIZED ({priced("survivors")})"""

WITH_CLEAN = f"""
    WITH standard AS MATERIALIZED ({standardized("raw_reviews")}),
    survivors AS MATERIALIZED ({deduplicate_sql("standard")}),
    {PRICING},
    new_standard AS ({standardized("new_reviews")}),
    new_survivors AS ({deduplicate_sql("new_standard")}),
    new_clean AS ({priced("new_survivors")})"""

TYPED_NUMBERS = f"""
    SELECT review_id, score AS points, amount AS price,
        points IS NOT NULL AND score IS NULL AS points_lost,
        price IS NOT NULL AND amount IS NULL AS price_lost
    FROM (SELECT *, {POINTS} AS score, {PRICE} AS amount FROM raw_reviews)"""

NORMALIZED_NAMES = f"""{WITH_CLEAN}
    SELECT review_id, {", ".join(name + "_norm" for name in NAME_COLUMNS)} FROM standard"""

DEDUPLICATED_REVIEWS = f"""
    WITH keyed AS (SELECT *, {fingerprint()} AS fingerprint FROM raw_reviews)
    SELECT review_id, fingerprint, copies, {", ".join(REVIEW_COLUMNS)}
    FROM ({deduplicate_sql("keyed")})"""

CANONICAL_VARIETIES = f"""{WITH_CLEAN}
    SELECT review_id, variety_norm, variety_canonical FROM standard"""

IMPUTED_PRICES = f"""{WITH_CLEAN}
    SELECT review_id, country_norm, variety_norm, price, price_imputed FROM clean"""

PRICES_IMPUTED_BY_PROVINCE = f"""{WITH_CLEAN},
    by_province AS (
        SELECT province_norm, variety_norm, {quantile("price", 50)} AS median
        FROM survivors GROUP BY ALL)
    SELECT review_id, province_norm, variety_norm, price,
        coalesce(price, median, (SELECT {quantile("price", 50)} FROM survivors)) AS price_imputed,
        CASE WHEN price IS NOT NULL THEN 'given' WHEN median IS NOT NULL THEN 'group'
            WHEN (SELECT count(price) FROM survivors) > 0 THEN 'overall' END AS filled_from
    FROM survivors LEFT JOIN by_province USING (province_norm, variety_norm)"""

CLIPPED_PRICES = f"""{WITH_CLEAN}
    SELECT review_id, price_imputed, price_winsor,
        (SELECT lower_bound FROM bounds) AS lower_bound,
        (SELECT upper_bound FROM bounds) AS upper_bound
    FROM clean"""

REVIEWS_AFTER_MISSING_RULES = f"""{WITH_CLEAN}
    SELECT review_id, points, price_winsor,
        coalesce(designation_norm, 'unknown') AS designation_norm,
        coalesce(region_1_norm, 'unknown') AS region_1_norm,
        coalesce(region_2_norm, 'unknown') AS region_2_norm
    FROM clean WHERE points IS NOT NULL AND price_winsor IS NOT NULL"""

CLEAN_TABLE = f"{WITH_CLEAN} SELECT review_id, {', '.join(CLEAN_COLUMNS)} FROM clean"

CLEAN_LEGACY_TABLE = f"""
    WITH standard AS ({standardized("legacy_reviews", LEGACY_NAMES)}),
    survivors AS MATERIALIZED ({deduplicate_sql("standard")}),
    {PRICING}
    SELECT review_id, {", ".join(LEGACY_COLUMNS)} FROM clean"""

CLEAN_NEW_REVIEWS = f"""{WITH_CLEAN}
    SELECT review_id, country_norm, province_norm, variety_norm, variety_canonical, winery_norm,
        description, points, price, price_imputed, price_winsor
    FROM new_clean"""

TABLE_WITH_NEW_REVIEWS = f"""{WITH_CLEAN}
    SELECT fingerprint, origin, review_id, title, country_norm, variety_canonical, points,
        price_imputed, price_winsor
    FROM (
        SELECT 'raw' AS origin, * FROM clean
        UNION ALL BY NAME
        SELECT 'new' AS origin, * FROM new_clean ANTI JOIN clean USING (fingerprint))"""

TABLE_WITH_LEGACY_REVIEWS = f"""
    WITH standard AS ({standardized("raw_reviews")}),
    legacy AS ({standardized("legacy_reviews", LEGACY_NAMES)}),
    survivors AS MATERIALIZED (
        SELECT 'raw' AS origin, * FROM ({deduplicate_sql("standard")})
        UNION ALL BY NAME
        SELECT 'legacy' AS origin, * FROM ({deduplicate_sql("legacy")})
        WHERE fingerprint NOT IN (SELECT {fingerprint("NULL")} FROM ({deduplicate_sql("standard")}))),
    {PRICING}
    SELECT origin, review_id, title, country_norm, variety_canonical, points, price,
        price_imputed, price_winsor
    FROM clean"""
