"""DuckDB equivalents of the corpus queries, limited to the columns expressible in SQL."""

WORDS_CTE = r"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
split AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts)"""

QUALITY_COUNTS_SQL = rf"""{WORDS_CTE},
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM places WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step)
    GROUP BY doc_id
),
lined AS (
    SELECT *, [x FOR x IN string_split(text, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')]
        AS lines
    FROM split
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)"""

WORD_MODEL_SCORES_SQL = f"""{WORDS_CTE},
tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
        translate(
            unnest(list_append(words, '')),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS token
    FROM split
),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens"""

SECRET_PATTERN_COUNTS = rf"""{WORDS_CTE}
SELECT doc_id,
    len([
        x FOR x IN regexp_extract_all(
            text, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([\w+/.=-]+)', 2
        ) IF length(x) >= 6
    ]) AS n_assign,
    len([x FOR x IN regexp_extract_all(text, 'AKIA[A-Z0-9]+') IF length(x) >= 20]) AS n_access,
    len([x FOR x IN regexp_extract_all(text, '[0-9a-f]+') IF length(x) >= 24]) AS n_hex
FROM texts"""

LONGEST_MATCHING_URL_RULES = """
WITH parts AS (
    SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules(domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'),
        ('com', '/de/')
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path"""
