"""DuckDB SQL queries for exact, brute-force similarity search."""

from cellarwork.plans.text_sql import WITH_WEIGHTS, token_counts, weights


def _l2_normalize(source: str, key: str) -> str:
    return f"""
        SELECT {key}, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY {key})) AS unit
        FROM {source} WHERE weight > 0"""


SIMILAR_PROVINCES = f"""{WITH_WEIGHTS},
    profiles AS (
        SELECT country_norm, province_norm, term, sum(weight) AS weight
        FROM clean JOIN weights USING (review_id)
        WHERE country_norm IS NOT NULL AND province_norm IS NOT NULL GROUP BY ALL),
    places AS MATERIALIZED ({_l2_normalize("profiles", "country_norm, province_norm")}),
    pairs AS (
        SELECT own.country_norm, own.province_norm, other.country_norm AS other_country,
            other.province_norm AS other_province, sum(own.unit * other.unit) AS similarity
        FROM places AS own JOIN places AS other USING (term)
        WHERE own.country_norm <> other.country_norm OR own.province_norm <> other.province_norm
        GROUP BY ALL)
    SELECT country_norm, province_norm, (row_number() OVER nearest)::INTEGER AS rank,
        other_country, other_province, similarity
    FROM pairs
    WINDOW nearest AS (
        PARTITION BY country_norm, province_norm
        ORDER BY round(similarity, 9) DESC, other_country, other_province)
    QUALIFY rank <= 5"""

RECOMMENDATIONS = f"""{WITH_WEIGHTS},
    request_counts AS ({token_counts("taste_requests", "request_id")}),
    request_weights AS ({weights("request_counts")}),
    pairs AS (
        SELECT request_id, review_id, sum(wish.unit * note.unit) AS similarity
        FROM ({_l2_normalize("request_weights", "request_id")}) AS wish
        JOIN ({_l2_normalize("weights", "review_id")}) AS note USING (term)
        GROUP BY ALL)
    SELECT request_id, (row_number() OVER nearest)::INTEGER AS rank, review_id, title, similarity
    FROM pairs JOIN clean USING (review_id)
    WINDOW nearest AS (PARTITION BY request_id ORDER BY round(similarity, 9) DESC, review_id)
    QUALIFY rank <= 10"""
