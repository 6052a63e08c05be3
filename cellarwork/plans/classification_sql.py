"""DuckDB reference SQL for multinomial naive Bayes."""

from cellarwork.plans.cleaning_sql import IS_TEST, WITH_CLEAN
from cellarwork.plans.text_sql import token_counts, vocabulary, weights

# Each variety's score is a baseline that treats every term as unseen, plus an adjustment for each
# term present in that variety's training data.
_WITH_PREDICTIONS = f"""{WITH_CLEAN},
    labeled AS MATERIALIZED (
        SELECT review_id, {IS_TEST} AS is_test, variety_canonical, description
        FROM clean WHERE variety_canonical IS NOT NULL),
    training AS (SELECT review_id, variety_canonical AS class FROM labeled WHERE NOT is_test),
    counts AS MATERIALIZED ({token_counts("labeled")}),
    vocabulary AS MATERIALIZED ({vocabulary("counts", "training")}),
    weights AS MATERIALIZED ({weights("counts")}),
    seen AS MATERIALIZED (
        SELECT class, term, sum(weight) AS mass
        FROM training JOIN weights USING (review_id) GROUP BY ALL),
    classes AS MATERIALIZED (
        SELECT class, ln((count(*) + 1) / sum(count(*) + 1) OVER ()) AS prior,
            ln(greatest(1, (SELECT count(*) FROM vocabulary) + (
                SELECT coalesce(sum(mass), 0) FROM seen WHERE seen.class = training.class
            ))) AS penalty
        FROM training GROUP BY class),
    options AS (
        SELECT review_id, total, unnest((SELECT list(class) FROM classes)) AS class
        FROM (SELECT review_id, coalesce(sum(weight), 0) AS total
              FROM labeled LEFT JOIN weights USING (review_id) GROUP BY ALL)),
    bonuses AS (
        SELECT review_id, class, sum(weight * ln(mass + 1)) AS bonus
        FROM weights JOIN seen USING (term) GROUP BY ALL),
    scores AS (
        SELECT review_id, class, prior - total * penalty + coalesce(bonus, 0) AS score
        FROM options JOIN classes USING (class) LEFT JOIN bonuses USING (review_id, class)
        QUALIFY score >= max(score) OVER (PARTITION BY review_id) - 1e-9),
    predictions AS (
        SELECT review_id, is_test, variety_canonical, min(class) AS prediction, max(score) AS score
        FROM labeled LEFT JOIN scores USING (review_id) GROUP BY ALL)"""

NAIVE_BAYES_VARIETIES = f"{_WITH_PREDICTIONS} SELECT * FROM predictions"

VARIETY_CONFUSION = f"""{_WITH_PREDICTIONS}
    SELECT variety_canonical, prediction, count(*) AS reviews,
        count(*) / sum(count(*)) OVER (PARTITION BY variety_canonical) AS share_of_actual,
        count(*) / sum(count(*)) OVER (PARTITION BY prediction) AS share_of_predicted
    FROM predictions WHERE is_test GROUP BY variety_canonical, prediction"""
