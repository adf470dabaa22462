"""Straightforward DuckDB SQL reference implementations of the text queries.

For queries that use a fitted model, the SQL covers only the model-independent columns.
"""

import string

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"


def _lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def crc32(expr: str) -> str:
    """Return SQL that computes the CRC-32 of a number's string representation, bit by bit."""
    digits = f"string_split({expr}::VARCHAR, '')"
    bits = f"flatten([[(ord(c) >> k) & 1 FOR k IN range(8)] FOR c IN {digits}])"
    reducer = f"lambda crc, b: xor(crc >> 1, xor(crc & 1, b) * {0xEDB88320})"
    return f"xor(list_reduce({bits}, {reducer}, {2**32 - 1}), {2**32 - 1})"


def held_out(n_folds: int) -> str:
    """Return the holdout predicate: the CRC-32 of ``doc_id`` modulo ``n_folds`` equals 2."""
    return f"({crc32('doc_id')} % {n_folds} = 2)"


_LOWER_WORDS = f"""
    SELECT doc_id, regexp_extract_all({_lower("coalesce(text, '')")}, {_WORD_PATTERN}) AS w
    FROM documents"""

QUALITY_VERDICTS = f"""
WITH split AS (
    SELECT doc_id, lang, source, coalesce(text, '') AS body,
        regexp_extract_all(body, {_WORD_PATTERN}) AS w,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER d || ' ' || lead(word, 2) OVER d AS three
    FROM words WINDOW d AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word_no) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS word_no FROM repeats) GROUP BY ALL
), counts AS (
    SELECT doc_id, lang, source, len(w) AS n_words, len(lines) AS n_lines,
        length(regexp_replace(body, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (doc_id)
), signals AS (
    SELECT doc_id, lang, source, base_failed, unnest([1, 2, 3, 4]) AS signal_no,
        unnest(['word_length', 'symbol_rate', 'repeated_lines', 'repeated_words']) AS signal,
        unnest([0.25, 0.025, 0.075, 0.075]::DOUBLE[]) AS least_spread,
        unnest([word_chars, n_symbols, n_dup_lines, n_repeat_words])
            / nullif(unnest([n_words, n_words, n_lines, n_words]), 0) AS value
    FROM counts
), rounded AS (
    SELECT *, CASE WHEN value > 0
        THEN pow(1.01 / 0.99, ceil(ln(value) / ln(1.01 / 0.99))) * 0.99 ELSE 0 END AS coarse
    FROM signals WHERE NOT base_failed
), quartiles AS (
    SELECT signal, lang, source, grouping(lang, source) AS breadth,
        quantile_disc(coarse, 0.25) AS low, quantile_disc(coarse, 0.75) AS high
    FROM rounded GROUP BY signal, ROLLUP (lang, source)
    HAVING count(*) >= 100 OR breadth = 3
), limited AS (
    SELECT s.*, low, high, 4 * greatest(high - low, least_spread) AS margin
    FROM signals s JOIN quartiles q ON s.signal = q.signal
        AND (breadth = 3 OR s.lang IS NOT DISTINCT FROM q.lang)
        AND (breadth > 0 OR s.source IS NOT DISTINCT FROM q.source)
    WHERE NOT base_failed
    QUALIFY row_number() OVER (PARTITION BY doc_id, s.signal ORDER BY breadth) = 1
), broken AS (
    SELECT doc_id, string_agg(signal, ',' ORDER BY signal_no) AS failed FROM limited
    WHERE value > high + margin OR signal = 'word_length' AND value < low - margin GROUP BY ALL
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND failed IS NULL AS kept, coalesce(failed, '') AS failed_signals
FROM counts LEFT JOIN broken USING (doc_id)"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE split AS ({_LOWER_WORDS}
), words AS (
    SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER d, lead(word, 2) OVER d,
        lead(word, 3) OVER d, lead(word, 4) OVER d) AS shingle
    FROM words WINDOW d AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * n >= 75 * (x.n_shingles + y.n_shingles - n)
), reach (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles"""

LISTED_URL_VERDICTS = f"""
WITH rules (domain, prefix, verdict) AS (VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parts AS (
    SELECT page_id,
        {_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

UNIGRAM_BASELINE = f"""
WITH tokens AS (
    SELECT doc_id, {held_out(7)} AS held_out, unnest(list_append(w, ' ')) AS token
    FROM ({_LOWER_WORDS})
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c), 0) + count(*) + 1 FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out"""

EXACT_DUPLICATE_GROUPS = r"""
WITH squeezed AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS form
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY form ORDER BY size DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY form) AS group_size, doc_id = keep_id AS kept,
    sha256(form) AS text_sha256
FROM squeezed"""

ARCHIVED_RECORDS = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
        min(page_id) OVER (PARTITION BY payload) AS original,
        payload_bytes >= 100 AND original < page_id AS revisits
    FROM pages
)
SELECT page_id, payload_bytes, sha256(payload) AS payload_digest,
    CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN revisits THEN original END AS refers_to
FROM payloads"""

SOURCE_DIVERGENCES = rf"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        {_lower("coalesce(text, '')")} AS body
    FROM documents
), uses AS (
    SELECT doc, lang, source,
        unnest(regexp_extract_all(body, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), groups AS (
    SELECT DISTINCT lang, source FROM docs
), kept AS (
    SELECT lang, term, count(*)::HUGEINT + 2 AS n FROM uses
    GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), lang_shares AS (
    SELECT lang, term, 1 + 1000000000 * n // sum(n) OVER (PARTITION BY lang) AS q FROM kept
), counts AS (
    SELECT lang, source, term, q, count(doc)::HUGEINT AS n
    FROM groups JOIN lang_shares USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM counts
), items AS (
    SELECT g.lang, g.source, 'pair' AS part, h.source AS item,
        coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0) AS value
    FROM groups g JOIN groups h ON g.lang = h.lang AND g.source <> h.source
    LEFT JOIN shares x ON x.lang = g.lang AND x.source = g.source
    LEFT JOIN shares y ON y.lang = h.lang AND y.source = h.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares
    WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10"""


def prefix_trie_sql(conversations_sql: str) -> str:
    """Return prefix trie SQL for a query of ``conv_id`` and ``turns``, a list of [role, text]."""
    return f"""
WITH members AS (
    SELECT conv_id, turns[:depth] AS prefix, depth = len(turns) AS ends
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM ({conversations_sql}))
), nodes AS (
    SELECT prefix, len(prefix) AS depth, min(conv_id) AS conv_id, count(*) AS n_convs,
        sha256(coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (ends), '')) AS ends_sha256
    FROM members GROUP BY prefix
), below AS (
    SELECT *, prefix[:up] AS top FROM (SELECT *, unnest(range(depth + 1)) AS up FROM nodes)
), fanned AS (
    SELECT top AS prefix, count(*) FILTER (depth = up + 1) AS n_children FROM below GROUP BY top
), subtrees AS (
    SELECT top AS prefix, count(*) FILTER (n_children = 0) AS n_leaves,
        sum((n_convs - 1) * coalesce(length(below.prefix[-1][2]), 0))::BIGINT AS saved_tokens
    FROM below JOIN fanned USING (prefix) GROUP BY top
)
SELECT n.conv_id, n.depth, parent.conv_id AS parent_conv_id, n.n_convs, n_children, n_leaves,
    saved_tokens, n.ends_sha256
FROM nodes n JOIN fanned USING (prefix) JOIN subtrees USING (prefix)
LEFT JOIN nodes parent ON parent.depth = n.depth - 1 AND parent.prefix = n.prefix[:n.depth - 1]"""


PREFIX_TRIE = prefix_trie_sql("""
    SELECT conv_id, list(said ORDER BY turn NULLS FIRST, said) AS turns
    FROM (SELECT *, [coalesce(role, ''), coalesce(text, '')] AS said FROM conversations)
    GROUP BY conv_id""")
