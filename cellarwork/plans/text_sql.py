"""DuckDB SQL queries for tokens, vocabulary, TF-IDF weights and distinctive terms."""

from cellarwork.plans.cleaning_sql import WITH_CLEAN

WORDS = "[lower(word) FOR word IN regexp_extract_all(coalesce(description, ''), '[A-Za-z]+')]"


def token_counts(source: str, key: str = "review_id") -> str:
    return f"""
        SELECT {key}, term, count(*)::INTEGER AS term_count
        FROM (SELECT {key}, unnest({WORDS}) AS term FROM {source})
        ANTI JOIN stop_words ON term = word
        GROUP BY ALL"""


def vocabulary(counts_table: str, documents_table: str) -> str:
    return f"""
        SELECT term,
            (row_number() OVER (ORDER BY sum(term_count) DESC, term) - 1)::INTEGER AS term_index,
            count(*) AS doc_count, sum(term_count)::BIGINT AS total_count,
            ln(((SELECT count(*) FROM {documents_table}) + 1) / (count(*) + 1)) AS idf
        FROM {counts_table} SEMI JOIN {documents_table} USING (review_id)
        GROUP BY term HAVING count(*) >= 10 QUALIFY term_index < 262144"""


def weights(counts_table: str) -> str:
    return f"""
        SELECT counted.*, term_index, term_count * idf AS weight
        FROM {counts_table} AS counted JOIN vocabulary USING (term)"""


WITH_WEIGHTS = f"""{WITH_CLEAN},
    counts AS MATERIALIZED ({token_counts("clean")}),
    vocabulary AS MATERIALIZED ({vocabulary("counts", "clean")}),
    weights AS MATERIALIZED ({weights("counts")})"""

TOKENS = f"""{WITH_CLEAN},
    listed AS (
        SELECT review_id, {WORDS} AS words,
            (SELECT coalesce(list(word), []) FROM stop_words) AS stops
        FROM clean)
    SELECT review_id, [word FOR word IN words IF NOT list_contains(stops, word)] AS tokens,
        len(words)::INTEGER AS word_count, len(tokens)::INTEGER AS token_count
    FROM listed"""

VOCABULARY = f"{WITH_WEIGHTS} SELECT * FROM vocabulary"

TERM_WEIGHTS = f"{WITH_WEIGHTS} SELECT review_id, term, term_index, term_count, weight FROM weights"

KEY_TERMS = f"""{WITH_WEIGHTS}
    SELECT review_id, (row_number() OVER heaviest)::INTEGER AS rank, term, weight FROM weights
    WINDOW heaviest AS (PARTITION BY review_id ORDER BY round(weight, 9) DESC, term)
    QUALIFY rank <= 5"""


def _term_contrasts(label_col: str, agg_expr: str) -> str:
    return f"""{WITH_WEIGHTS},
        labeled AS (
            SELECT review_id, {label_col}, count(*) OVER (PARTITION BY {label_col}) AS own_rows,
                count(*) OVER () AS all_rows
            FROM clean WHERE {label_col} IS NOT NULL),
        sums AS (
            SELECT {label_col}, term, own_rows, all_rows, {agg_expr} AS amount
            FROM labeled JOIN weights USING (review_id) GROUP BY ALL),
        contrasts AS (
            SELECT *, amount / own_rows AS inside, coalesce(
                (sum(amount) OVER (PARTITION BY term) - amount) / nullif(all_rows - own_rows, 0), 0
            ) AS outside
            FROM sums)"""


VARIETY_TERMS = f"""{_term_contrasts("variety_canonical", "count(*)")}
    SELECT variety_canonical, (row_number() OVER telling)::INTEGER AS rank, term,
        amount AS reviews_with_term, inside AS share_inside, outside AS share_outside
    FROM contrasts WHERE inside > outside
    WINDOW telling AS (
        PARTITION BY variety_canonical ORDER BY round(inside - outside, 9) DESC, term)
    QUALIFY rank <= 10"""

COUNTRY_TERMS = f"""{_term_contrasts("country_norm", "sum(weight)")}
    SELECT country_norm, (row_number() OVER telling)::INTEGER AS rank, term,
        inside AS mean_inside, outside AS mean_outside
    FROM contrasts WHERE round(inside - outside, 9) > 0
    WINDOW telling AS (PARTITION BY country_norm ORDER BY round(inside - outside, 9) DESC, term)
    QUALIFY rank <= 10"""
