"""DuckDB reference queries for the exact corpus jobs, using brute-force window comparison.

Rows are numbered first, since ids may be null or duplicated.
"""

_TEXTS_CTE = """
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text FROM documents
)"""

# Compare windows by MD5 digest, since the raw windows would be 200 times the size of the texts.
REPEATED_PASSAGES_SQL = f"""
WITH {_TEXTS_CTE},
contents AS (SELECT row_no, doc_id, encode(text) AS content, strlen(text) AS n_bytes FROM texts),
slices AS (
    SELECT row_no, origin, content[origin + 1 : origin + 400] AS slice
    FROM (SELECT *, unnest(range(0, n_bytes - 199, 201)) AS origin FROM contents)
),
repeats AS (
    SELECT row_no, origin + shift AS start
    FROM (SELECT *, unnest(range(octet_length(slice) - 199)) AS shift FROM slices)
    QUALIFY count(*) OVER (PARTITION BY md5_number(slice[shift + 1 : shift + 200])) > 1
),
gaps AS (
    SELECT row_no, start AS gap_end,
        coalesce(lag(start) OVER (PARTITION BY row_no ORDER BY start) + 200, 0) AS gap_start
    FROM (FROM repeats UNION ALL SELECT row_no, n_bytes FROM contents)
    QUALIFY gap_start < gap_end OR gap_end = 0
)
SELECT doc_id, n_bytes, n_bytes - sum(gap_end - gap_start)::BIGINT AS n_removed,
    count(*) FILTER (gap_end < n_bytes) AS n_spans,
    sha256(unhex(string_agg(hex(content[gap_start + 1 : gap_end]), '' ORDER BY gap_end)))
        AS kept_sha256
FROM contents JOIN gaps USING (row_no)
GROUP BY row_no, doc_id, n_bytes
"""

_LOWERCASE_TEXT_EXPR = """
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""

_WORDS_EXPR = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH {_TEXTS_CTE},
docs AS (SELECT row_no, doc_id, {_WORDS_EXPR} AS words FROM texts),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_EXPR} AS words FROM benchmark),
phrases AS (
    SELECT item_id, least(len(words), 10) AS size,
        array_to_string(words[start + 1 : start + 10], ' ') AS phrase
    FROM (SELECT *, unnest(range(greatest(len(words) - 9, 1))) AS start FROM items)
    WHERE len(words) > 0
),
runs AS (
    SELECT row_no, start, list(word) OVER ahead AS words
    FROM (SELECT row_no, unnest(range(len(words))) AS start, unnest(words) AS word FROM docs)
    WINDOW ahead AS (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
windows AS (
    SELECT row_no, start, array_to_string(words[:size], ' ') AS phrase
    FROM runs JOIN (SELECT DISTINCT size FROM phrases) ON size <= len(words)
),
hits AS (
    SELECT row_no, item_id, unnest(range(start, start + size)) AS place
    FROM windows JOIN phrases USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id, n_words
"""


def crc32(text: str) -> str:
    """Build a SQL expression for the bitwise CRC-32 of UTF-8 text, as DuckDB has no built-in."""
    return f"""xor(4294967295, list_reduce(
        [get_bit(encode({text})::BIT, xor(i, 7)::INT)::BIGINT FOR i IN range(8 * strlen({text}))],
        lambda sum, next: xor(sum >> 1, (xor(sum, next) & 1) * 3988292384), 4294967295
    ))"""


# Unigram baseline scores only. The context-mixing model has no SQL equivalent.
UNIGRAM_SCORES_SQL = rf"""
WITH {_TEXTS_CTE},
folded AS MATERIALIZED (
    SELECT *, coalesce({crc32("doc_id::VARCHAR")} % 7 = 2, false) AS held_out FROM texts
),
tokens AS (
    SELECT row_no, doc_id, held_out,
        unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM folded
),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_no, doc_id, held_out, train_tokens
"""

FILL_IN_MIDDLE_SQL = rf"""
WITH {_TEXTS_CTE},
drawn AS (
    SELECT doc_id, text,
        regexp_extract_all(text, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units,
        [('0x' || substr(sha256('42:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS lots
    FROM texts
),
cuts AS (
    SELECT *, list_sort([lots[1] % (len(units) + 1), lots[2] % (len(units) + 1)]) AS cut,
        CASE
            WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR doc_id IS NULL
                OR lots[3] % 100 >= 50 THEN 'plain'
            WHEN lots[4] % 100 < 80 THEN 'spm' ELSE 'psm'
        END AS form
    FROM drawn
),
parts AS (
    SELECT *, coalesce(array_to_string(units[: cut[1]], ''), '') AS prefix,
        coalesce(array_to_string(units[cut[1] + 1 : cut[2]], ''), '') AS middle,
        coalesce(array_to_string(units[cut[2] + 1 :], ''), '') AS suffix
    FROM cuts
)
SELECT doc_id, len(units) AS n, form,
    if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
        ELSE text
    END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM parts
"""

WORD_OCCURRENCES_SQL = f"""
SELECT doc_id, unnest(regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[a-zÀ-ÿ]{{6,}}')) AS word FROM documents
"""


def build_variants_query(occurrences_sql: str) -> str:
    """Build the spelling variants query from a subquery with one `word` row per occurrence.

    Words at edit distance 1 are found by joining on their single-character deletions.
    """
    return f"""
WITH words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM ({occurrences_sql})
    WHERE length(word) >= 6 GROUP BY word HAVING n >= 5
),
struck AS (
    SELECT word, place, word[: place] || word[place + 2 :] AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
),
pairs AS (
    SELECT one.word, two.word AS other FROM struck one JOIN struck two USING (place, rest)
    UNION SELECT word, rest FROM struck
    UNION SELECT rest, word FROM struck
),
near AS (
    SELECT pairs.word, count(*) AS n_near, max(n) AS best_n,
        first(other ORDER BY n DESC, other) AS best
    FROM pairs JOIN words ON words.word = other
    WHERE pairs.word <> other
    GROUP BY pairs.word
),
formed AS MATERIALIZED (
    SELECT word, if(best_n >= 5 * n, best, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
        if(best_n >= 5 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN near USING (word)
),
roots AS (
    WITH RECURSIVE led AS (
        SELECT word, word AS root FROM formed WHERE form IS NULL
        UNION ALL SELECT formed.word, root FROM formed JOIN led ON form = led.word
    )
    FROM led
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN roots USING (word)
"""


SPELLING_VARIANTS_SQL = build_variants_query(WORD_OCCURRENCES_SQL)
