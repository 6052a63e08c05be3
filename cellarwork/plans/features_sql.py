"""DuckDB reference SQL for category indexes, assembled vectors and fitted state.

PCA cannot be expressed in SQL, so these results omit the norm of the reduced text vector.
"""

from cellarwork.columns import CATEGORICAL_FEATURES
from cellarwork.plans.cleaning_sql import WITH_CLEAN
from cellarwork.plans.text_sql import WITH_WEIGHTS, token_counts, weights


def label_rows(source: str) -> str:
    return " UNION ALL ".join(
        f"SELECT review_id, {index} AS block, '{name}' AS column_name, {name} AS label FROM {source}"
        for index, name in enumerate(CATEGORICAL_FEATURES)
    )


WITH_FEATURE_SPACE = f"""{WITH_WEIGHTS},
    indexed AS MATERIALIZED (
        SELECT column_name, label, count(*) AS reviews,
            (row_number() OVER (PARTITION BY block ORDER BY count(*) DESC, label) - 1)::INTEGER
                AS label_index,
            (row_number() OVER (ORDER BY block, count(*) DESC, label) + 1)::INTEGER AS slot
        FROM ({label_rows("clean")}) WHERE label IS NOT NULL GROUP BY block, column_name, label)"""

STRUCTURED_WIDTH = "(SELECT 2 + count(*) FROM indexed)::INTEGER"
TEXT_WIDTH = "(SELECT least(count(*), 500) FROM vocabulary)::INTEGER"
FEATURE_WIDTH = f"({STRUCTURED_WIDTH} + {TEXT_WIDTH})"


def _slot(column: str) -> str:
    return f"(SELECT slot FROM indexed WHERE column_name = '{column}' AND label = {column})"


_STRUCTURED_VALUES = f"""review_id, points::DOUBLE AS points_value, price_winsor AS price_value,
    {_slot("country_norm")} AS country_slot, {_slot("variety_canonical")} AS variety_slot,
    {_slot("province_norm")} AS province_slot"""


def featurize_sql(source: str) -> str:
    return f"""
        SELECT {_STRUCTURED_VALUES}, {FEATURE_WIDTH} AS feature_width,
            coalesce(terms, 0)::INTEGER AS known_terms, coalesce(length, 0) AS tfidf_length
        FROM {source} LEFT JOIN (
            SELECT review_id, count(*) AS terms, sqrt(sum(weight * weight)) AS length
            FROM ({weights(f"({token_counts(source)})")}) GROUP BY review_id
        ) USING (review_id)"""


LABEL_INDEXES = (
    f"{WITH_FEATURE_SPACE} SELECT column_name, label, label_index, reviews FROM indexed"
)

INDICATOR_VECTORS = f"""{WITH_FEATURE_SPACE},
    widths AS (SELECT column_name, count(*)::INTEGER AS labels FROM indexed GROUP BY ALL)
    SELECT origin, review_id, column_name, label,
        coalesce(indexed.label_index, labels, 0) AS label_index, coalesce(labels, 0) AS width,
        indexed.label_index AS hot_slot
    FROM (SELECT 'raw' AS origin, * FROM ({label_rows("clean")})
          UNION ALL SELECT 'new', * FROM ({label_rows("new_clean")}))
    LEFT JOIN indexed USING (column_name, label) LEFT JOIN widths USING (column_name)"""

_STRUCTURED_SLOTS = f"""
    SELECT review_id, 0 AS slot, coalesce(points::DOUBLE, 'NaN') AS value FROM clean
    UNION ALL SELECT review_id, 1, coalesce(price_winsor, 'NaN') FROM clean
    UNION ALL SELECT review_id, slot, 1
    FROM ({label_rows("clean")}) JOIN indexed USING (column_name, label)"""

STRUCTURED_VECTORS = f"""{WITH_FEATURE_SPACE}
    SELECT *, {STRUCTURED_WIDTH} AS width FROM ({_STRUCTURED_SLOTS}) WHERE value <> 0"""

SPARSE_VECTORS = f"""{WITH_FEATURE_SPACE}
    SELECT *, ({STRUCTURED_WIDTH} + (SELECT count(*) FROM vocabulary))::INTEGER AS width
    FROM ({_STRUCTURED_SLOTS}
          UNION ALL SELECT review_id, {STRUCTURED_WIDTH} + term_index, weight FROM weights)
    WHERE value <> 0 AND review_id IN (
        SELECT review_id FROM clean WHERE points IS NOT NULL AND price_winsor IS NOT NULL)"""

SLOT_NAMES = f"""{WITH_FEATURE_SPACE}
    SELECT *, (count(*) OVER (PARTITION BY block))::INTEGER AS block_width,
        (count(*) OVER ())::INTEGER AS feature_width
    FROM (
        SELECT 0 AS slot, 'number' AS block, 'points' AS name
        UNION ALL SELECT 1, 'number', 'price_winsor'
        UNION ALL SELECT slot, column_name, label FROM indexed
        UNION ALL SELECT {STRUCTURED_WIDTH} + term_index, 'tfidf_pca', 'pc_' || (term_index + 1)
        FROM vocabulary WHERE term_index < 500)"""


def _scaled(column: str, scaled_expr: str, fallback: float) -> str:
    return f"""CASE WHEN {column} IS NULL THEN NULL
        WHEN min({column}) OVER () = max({column}) OVER () THEN {fallback} ELSE {scaled_expr} END"""


def _z_score(column: str) -> str:
    return _scaled(
        column, f"({column} - avg({column}) OVER ()) / stddev_samp({column}) OVER ()", 0
    )


def _min_max_scaled(column: str) -> str:
    minimum = f"min({column}::DOUBLE) OVER ()"
    return _scaled(
        column, f"({column} - {minimum}) / (max({column}) OVER () - {minimum})", 0.5
    )


SCALED_NUMBERS = f"""{WITH_CLEAN}
    SELECT review_id, {_z_score("points")} AS points_z, {_z_score("price_winsor")} AS price_z,
        {_min_max_scaled("points")} AS points_unit, {_min_max_scaled("price_winsor")} AS price_unit
    FROM clean"""

FITTED_STATE = f"""{WITH_FEATURE_SPACE}
    SELECT 'median' AS kind, country_norm AS name, variety_norm AS detail,
        NULL::INTEGER AS position, median AS value
    FROM medians
    UNION ALL SELECT 'bound', 'lower', '', NULL, lower_bound FROM bounds WHERE lower_bound > 0
    UNION ALL SELECT 'bound', 'upper', '', NULL, upper_bound FROM bounds WHERE upper_bound > 0
    UNION ALL SELECT 'term', term, '', term_index, idf FROM vocabulary
    UNION ALL SELECT 'label', column_name, label, label_index, NULL FROM indexed
    UNION ALL SELECT 'width', 'text', '', NULL, {TEXT_WIDTH}
    UNION ALL SELECT 'width', 'features', '', NULL, {FEATURE_WIDTH}"""

MODEL_READY_SLOTS = f"""{WITH_FEATURE_SPACE}
    SELECT {_STRUCTURED_VALUES}, {TEXT_WIDTH} AS text_width, {FEATURE_WIDTH} AS feature_width
    FROM clean"""

NEW_REVIEW_SLOTS = f"{WITH_FEATURE_SPACE} {featurize_sql('new_clean')}"

UNSEEN_VALUES = f"""{WITH_FEATURE_SPACE}
    SELECT column_name AS kind, label AS name, count(*) AS new_rows, 0::BIGINT AS training_rows
    FROM ({label_rows("new_clean")}) ANTI JOIN indexed USING (column_name, label)
    WHERE label IS NOT NULL GROUP BY column_name, label
    UNION ALL
    SELECT 'term', term, count(*), (SELECT count(*) FROM counts WHERE counts.term = unseen.term)
    FROM ({token_counts("new_clean")}) AS unseen ANTI JOIN vocabulary USING (term) GROUP BY term"""
