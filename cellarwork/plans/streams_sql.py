"""DuckDB SQL queries for the expected streaming output after all input is processed."""

from cellarwork.columns import REVIEW_COLUMNS
from cellarwork.plans.cleaning_sql import fingerprint, priced
from cellarwork.plans.features_sql import WITH_FEATURE_SPACE, featurize_sql
from cellarwork.plans.reports_sql import (
    MISSING_RATIO,
    missing_counts,
    with_numeric_casts,
)

FEED_SLOTS = f"""{WITH_FEATURE_SPACE},
    feed AS MATERIALIZED ({priced("(SELECT DISTINCT * FROM new_standard)")})
    {featurize_sql("feed")}"""

NEW_REVIEW_REGISTER = f"""
    SELECT fingerprint, min(review_id) AS review_id, min(received_at) AS first_received_at,
        max(received_at) AS last_received_at, count(*) AS deliveries
    FROM (SELECT *, {fingerprint()} AS fingerprint FROM new_reviews)
    WHERE fingerprint NOT IN (SELECT {fingerprint()} FROM raw_reviews)
    GROUP BY fingerprint"""

MISSING_VALUES_BY_DAY = f"""
    WITH feed AS MATERIALIZED (
        SELECT DISTINCT *, make_timestamp(epoch_us(posted_at))::DATE AS posted_day
        FROM ({with_numeric_casts("new_reviews")}))
    SELECT posted_day, column_name, reviews, missing, {MISSING_RATIO}
    FROM ({missing_counts("feed", REVIEW_COLUMNS, ["posted_day"])})"""
