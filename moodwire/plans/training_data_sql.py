"""DuckDB reference queries used by the tests to verify the training data jobs."""

from moodwire.plans.shared_sql import VALID_POSTS


def _multiply32_sql(value: str, factor: int) -> str:
    return f"((({value})::UBIGINT * {factor}::UBIGINT) % 4294967296)::BIGINT"


def _rotate_left32_sql(value: str, bits: int) -> str:
    return f"(((({value}) << {bits}) | (({value}) >> {32 - bits})) % 4294967296)"


def _murmur3_mix_sql(block: str) -> str:
    return _multiply32_sql(
        _rotate_left32_sql(_multiply32_sql(block, 0xCC9E2D51), 15), 0x1B873593
    )


def explode_tokens_sql(relation: str, column: str) -> str:
    """Build a subquery that explodes `column` into one row per ``token`` with its ``position``."""
    return rf"""(
        SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1)::INT AS position
        FROM (
            SELECT *, CASE WHEN regexp_full_match({column}, '[ \t-\r]+') THEN []
                           ELSE string_split(rtrim(spaced, ' '), ' ') END AS tokens
            FROM (
                SELECT *, regexp_replace(lower(special_cased), '[\t-\r]', ' ', 'g') AS spaced
                FROM (
                    -- The two Unicode rules that lower() lacks: dotted I and final sigma.
                    SELECT *, regexp_replace(
                        replace({column}, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'
                    ) AS special_cased
                    FROM {relation}
                )
            )
        ))"""


def hash_tokens_sql(relation: str) -> str:
    """Build a subquery that maps each distinct ``token`` to its hash ``bucket``.

    The bucket is the 32-bit MurmurHash3 of the token with seed 42, modulo 2**18.
    """
    block = "bytes[4*i+1] + (bytes[4*i+2] << 8) + (bytes[4*i+3] << 16) + (bytes[4*i+4] << 24)"
    hash_update = (
        f"({_rotate_left32_sql('xor(h, k)', 13)} * 5 + {0xE6546B64}) % 4294967296"
    )
    return f"""(
        WITH padded AS (
            SELECT token, strlen(token) AS size, list_transform(
                regexp_extract_all(hex(encode(token)) || '00000000', '..'),
                lambda byte: ('0x' || byte)::BIGINT
            ) AS bytes
            FROM (SELECT DISTINCT token FROM {relation})
        ), blocks AS (
            SELECT *, list_transform(range(size // 4 + 1), lambda i: {_murmur3_mix_sql(block)}) AS ks
            FROM padded
        ), body AS (
            SELECT token,
                   xor(xor(list_reduce([42] || ks[:-2], lambda h, k: {hash_update}), ks[-1]), size) AS h
            FROM blocks
        ),
        mixed AS (SELECT token, {_multiply32_sql("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM body),
        remixed AS (SELECT token, {_multiply32_sql("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM mixed)
        SELECT token, (xor(h, h >> 16) % 262144)::INT AS bucket FROM remixed)"""


def term_counts(cte_name: str, relation: str, column: str) -> str:
    """Build the CTEs that compute hashed term frequencies for `column`.

    `cte_name` adds a ``row_id`` to `relation`, `cte_name`_tokens explodes the tokens, and
    `cte_name`_tf counts them per row and bucket.
    """
    return f"""
        {cte_name} AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {relation}),
        {cte_name}_tokens AS MATERIALIZED (SELECT row_id, token FROM {explode_tokens_sql(cte_name, column)}),
        {cte_name}_tf AS MATERIALIZED (
            SELECT row_id, bucket, count(*)::INT AS tf
            FROM {cte_name}_tokens JOIN {hash_tokens_sql(f"{cte_name}_tokens")} USING (token)
            GROUP BY row_id, bucket
        )"""


FITTED_FEATURES = f"""
    {term_counts("posts", VALID_POSTS, "text")},
    idf AS (
        SELECT bucket, count(*) AS doc_freq,
               CASE WHEN count(*) >= 5 THEN ln(((SELECT count(*) FROM posts) + 1) / (count(*) + 1))
                    ELSE 0 END AS idf
        FROM posts_tf
        GROUP BY bucket
    )"""

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'
_LAST_FIELD_PATTERN = '(?:"((?:[^"]|"")*)|([^,]*))'

TRAINING_FILE_LOAD = f"""
SELECT * FROM (
    SELECT line_id,
           nullif(replace(fields.quoted, '""', '"') || fields.plain, '') AS text,
           TRY_CAST(regexp_extract(fields.first, '^"?([+-]?[0-9]+)"?$', 1) AS INT) AS target
    FROM (
        SELECT line_id, regexp_extract(
            payload, '^({_FIELD_PATTERN}),(?:{_FIELD_PATTERN},){{4}}{_LAST_FIELD_PATTERN}', ['first', 'quoted', 'plain']
        ) AS fields
        FROM training_lines
    )
)
WHERE text IS NOT NULL AND target IS NOT NULL
"""

_UNQUOTED_FIELD = """nullif(CASE WHEN field LIKE '"%'
    THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE field END, '')"""

LABELLED_FILE_IMPORT = rf"""
SELECT * FROM (
    SELECT TRY_CAST(regexp_extract(fields[2], '^[+-]?[0-9]+$') AS BIGINT) AS post_id,
           TRY_CAST(regexp_extract(fields[1], '^[+-]?[0-9]+$') AS INT) AS polarity,
           fields[3] AS posted, fields[4] AS search_term, fields[5] AS screen_name,
           fields[6] AS text
    FROM (
        SELECT list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
            lambda field: {_UNQUOTED_FIELD}
        ) AS fields
        FROM (SELECT unnest(regexp_split_to_array(payload, '[\r\n]')) AS line FROM training_lines)
    )
)
WHERE post_id IS NOT NULL
"""

TRAINING_ROW_COUNTS = """
SELECT count(*) AS rows_before, count(*) - count(text) AS null_text,
       count(*) - count(polarity) AS null_target,
       count(*) FILTER (text IS NOT NULL AND polarity IS NOT NULL) AS rows_after
FROM training_posts
"""

INDEX_LABELS = """
SELECT polarity AS target, count(*) AS n,
       (row_number() OVER (ORDER BY count(*) DESC, polarity::VARCHAR) - 1)::DOUBLE AS label,
       (row_number() OVER (ORDER BY polarity::VARCHAR) - 1)::DOUBLE AS label_alphabetical
FROM training_posts
WHERE text IS NOT NULL AND polarity IS NOT NULL
GROUP BY polarity
"""

TOKENIZE_POSTS = (
    f"SELECT post_id, position, token FROM {explode_tokens_sql(VALID_POSTS, 'text')}"
)

HASHED_TERM_COUNTS = f"""
WITH {FITTED_FEATURES}
SELECT post_id, bucket, tf FROM posts JOIN posts_tf USING (row_id)
"""

BUCKET_IDF = f"WITH {FITTED_FEATURES} SELECT * FROM idf"

TFIDF_FEATURES = f"""
WITH {FITTED_FEATURES}
SELECT post_id, polarity AS target, bucket, tf * idf.idf AS weight
FROM posts JOIN posts_tf USING (row_id) JOIN idf USING (bucket)
WHERE weight > 0
"""
