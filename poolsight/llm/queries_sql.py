"""DuckDB versions of the corpus queries expressible in SQL, written for clarity over speed."""


def _ascii_lower_sql(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _split_words_sql(table: str, key_cols: str) -> str:
    """Build SQL giving one row per `word`, with its 1-based `place` and the text's `n_words`."""
    words_expr = rf"regexp_extract_all({_ascii_lower_sql('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
    return f"""
    SELECT {key_cols}, unnest(words) AS word, generate_subscripts(words, 1) AS place,
        len(words) AS n_words
    FROM (SELECT *, {words_expr} AS words FROM {table})"""


EXACT_COPY_GROUPS = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

URL_VERDICTS = rf"""
WITH sites(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), wildcards(pattern, expression, verdict) AS (
    SELECT word, '^([^/]*[^a-z0-9/])?' || word || '([^a-z0-9]|$)',
        if(word = 'adult-education', 'allow', 'block')
    FROM unnest(['adult', 'adult-education', 'bets', 'betting', 'casino', 'poker', 'porn', 'xxx'])
        t(word)
    UNION ALL
    VALUES ('*-pills', '-pills([^a-z0-9]|$)', 'block'), ('/cart/', '/cart/', 'block'),
        ('/checkout/', '/checkout/', 'block'),
        ('/wp-login.php', '/wp-login\.php([^a-z0-9]|$)', 'block')
), urls AS (
    SELECT page_id, {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT DISTINCT ON (page_id) page_id, u.host, u.path, s.host || s.path AS rule,
    coalesce(s.verdict, w.verdict, 'allow') AS verdict, if(rule IS NULL, w.pattern, NULL) AS pattern
FROM urls u
LEFT JOIN sites s ON ends_with('.' || u.host, '.' || s.host) AND starts_with(u.path, s.path)
LEFT JOIN wildcards w ON regexp_matches({_ascii_lower_sql("u.host || u.path")}, w.expression)
ORDER BY page_id, length(rule) DESC, length(w.pattern) DESC, w.verdict DESC, w.pattern DESC
"""

LANGUAGE_MODEL_SCORES = f"""
WITH ngrams AS (
    SELECT *, lag(word) OVER text || ' ' || word AS two,
        lag(word, 2) OVER text || ' ' || two AS three
    FROM ({_split_words_sql("documents", "doc_id")}) WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), counted AS (
    SELECT doc_id, place, greatest(count(*) OVER () - n_words, 1) AS c0,
        count(word) OVER (PARTITION BY word) - count(word) OVER (PARTITION BY word, doc_id) AS c1,
        count(two) OVER (PARTITION BY two) - count(two) OVER (PARTITION BY two, doc_id) AS c2,
        count(three) OVER (PARTITION BY three)
            - count(three) OVER (PARTITION BY three, doc_id) AS c3
    FROM ngrams
), scored AS (
    SELECT doc_id, c1, least(place, 3) - sign(c1) - sign(c2) - sign(c3) AS backoffs,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER text WHEN c2 > 0 THEN c2 / lag(c1) OVER text
             ELSE greatest(c1, 1) / c0 END AS frequency
    FROM counted WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(c1) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
    count(*) FILTER (c1 = 0) AS n_unknown,
    coalesce(sum(log10(frequency * pow(0.4, backoffs))), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""

_TEN_WORD_WINDOW = "ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING"

BENCHMARK_CONTAMINATION = f"""
WITH words AS ({_split_words_sql("documents", "doc_id")}), windows AS (
    SELECT item_id, text, place AS item_place, least(n_words, 10) AS size,
        list(word) OVER (PARTITION BY item_id, text {_TEN_WORD_WINDOW}) AS words
    FROM ({_split_words_sql("(SELECT DISTINCT item_id, text FROM benchmark)", "item_id, text")})
    QUALIFY len(words) = size
), hits AS (
    SELECT doc_id, place, size, item_id, text, place - item_place AS shift
    FROM (
        SELECT doc_id, place, size, ahead[:size] AS words
        FROM (SELECT *, list(word) OVER (PARTITION BY doc_id {_TEN_WORD_WINDOW}) AS ahead FROM words),
            (SELECT DISTINCT size FROM windows)
    ) JOIN windows USING (size, words)
), quotations AS (
    SELECT doc_id, min(place) - 1 AS start, count(*) + size - 1 AS length
    FROM (
        SELECT *, place - row_number() OVER (
            PARTITION BY doc_id, item_id, text, shift ORDER BY place) AS run
        FROM hits
    ) GROUP BY doc_id, item_id, text, size, shift, run
), covered AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list(DISTINCT item_id::VARCHAR) AS items
    FROM (SELECT *, unnest(range(place, place + size)) AS hit FROM hits) GROUP BY doc_id
)
SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(list_count(items), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated, coalesce(length, 0) AS longest_match, start AS longest_start
FROM documents
LEFT JOIN (SELECT DISTINCT doc_id, n_words FROM words) USING (doc_id)
LEFT JOIN covered USING (doc_id)
LEFT JOIN (
    SELECT DISTINCT ON (doc_id) * FROM quotations ORDER BY doc_id, length DESC, start
) USING (doc_id)
"""
