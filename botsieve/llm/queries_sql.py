"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from botsieve.llm import quality, recipe

NEAREST_EMBEDDINGS = f"""
WITH vectors AS (
    SELECT vec_id, [floor({recipe.VECTOR_SCALE} * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, r.vec_id, list_inner_product(q.vector, r.vector)::BIGINT AS score
    FROM vectors q JOIN vectors r ON q.vec_id <> r.vec_id
    WHERE q.vec_id % {recipe.QUERY_SAMPLE_INTERVAL} = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= {recipe.NUM_NEIGHBOURS}
"""

_STOP_WORDS = sorted(
    {
        form
        for word in quality.STOP_WORDS
        for form in (word, word.capitalize(), word.upper())
    }
)

QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        len([word FOR word IN words IF list_contains({_STOP_WORDS}, word)]) AS n_stop_words,
        len(lines) AS n_lines,
        len([line FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦][\x20\x09-\x0D]')]) AS n_bullets,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…) *$')]) AS n_ellipses
    FROM texts LEFT JOIN covered USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'n_words', NULL),
        if(n_words = 0 OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'mean_word_length', NULL),
        if(10 * n_symbols > n_words, 'symbol_ratio', NULL),
        if(n_words = 0 OR 50 * n_stop_words < n_words, 'stop_word_ratio', NULL),
        if(2 * n_repeat_words > n_words, 'repeat_word_ratio', NULL),
        if(2 * n_dup_lines > n_lines, 'dup_line_ratio', NULL),
        if(10 * n_bullets > 9 * n_lines, 'bullet_line_ratio', NULL),
        if(10 * n_ellipses > 3 * n_lines, 'ellipsis_line_ratio', NULL)
    ) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged
"""

# The recipe's blocklist patterns, each paired with an equivalent regex over host and path.
_PATTERNS = [
    *(
        (f"*^{word}^*", f"^([^/]*[^A-Za-z0-9/])?{word}([^A-Za-z0-9]|$)")
        for word in recipe.BLOCKED_HOST_WORDS
    ),
    *((f"*/{folder}/", f"^[^/]*/{folder}/") for folder in ("cgi-bin", "wp-admin")),
    *(
        (f"**/{page}^", f"/{page}([^A-Za-z0-9]|$)")
        for page in ("cart", "checkout", "login")
    ),
    ("**.exe^", "(?s)/.*[.]exe([^A-Za-z0-9]|$)"),
]

URL_VERDICTS = f"""
WITH addresses AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), by_site AS (
    SELECT page_id, site || prefix AS rule, verdict
    FROM addresses JOIN (VALUES {", ".join(map(str, recipe.SITE_RULES))}) rules(site, prefix, verdict)
        ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
), by_pattern AS (
    SELECT page_id, max_by(pattern, (length(pattern), pattern)) AS pattern
    FROM addresses JOIN (VALUES {", ".join(map(str, _PATTERNS))}) patterns(pattern, regex)
        ON regexp_matches(host || path, regex)
    GROUP BY page_id
)
SELECT page_id, host, path, rule, coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict,
    if(rule IS NULL, pattern, NULL) AS pattern
FROM addresses LEFT JOIN by_site USING (page_id) LEFT JOIN by_pattern USING (page_id)
"""
