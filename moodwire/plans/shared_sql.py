"""Shared DuckDB SQL fragments for the reference queries in the ``*_sql`` modules.

They share no code or constants with the Spark jobs, so the tests compare two independent
implementations.
"""


def valid_json_sql(expr: str) -> str:
    """Build an expression that returns `expr` if it is a single valid JSON value, else null."""
    return f"CASE WHEN json_valid({expr}) THEN {expr} END"


def json_string_sql(json_expr: str, path: str) -> str:
    """Build an expression that extracts the string at a dotted path (null for other types)."""
    return f"""CASE WHEN json_type({json_expr}, '$.{path}') = 'VARCHAR'
        THEN json_extract_string({json_expr}, '$.{path}') END"""


def json_integer_sql(json_expr: str, path: str) -> str:
    """Build an expression that extracts the BIGINT at a dotted path (null for other types)."""
    return f"""CASE WHEN json_type({json_expr}, '$.{path}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string({json_expr}, '$.{path}') AS BIGINT) END"""


def count(expr: str) -> str:
    """Build an expression that parses a count as INT, truncating decimals (null if invalid)."""
    return (
        rf"TRY_CAST(regexp_extract({expr}, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INT)"
    )


def decode_text_sql(expr: str) -> str:
    """Build an expression that applies the collector's HTML unescaping and text replacements."""
    return rf"""({expr}).replace('&amp;', '&').replace('&lt;', '<').replace('&gt;', '>')
        .replace('&quot;', '"').replace('&#39;', '''').replace(';', ' ').replace('\u', ' ')"""


def match_keywords_sql(expr: str) -> str:
    """Build an expression that lists the default keywords found in `expr`, ignoring ASCII case."""
    lowercased = (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    keywords = "['#Covid19', 'Covid19', 'Coronavirus']"
    return f"list_filter({keywords}, lambda k: contains({lowercased}, lower(k)))"


def remove_links_sql(expr: str) -> str:
    """Build an expression that removes URLs from `expr`."""
    return f"regexp_replace({expr}, 'https?://[A-Za-z0-9./]*', '', 'g')"


def split_words_sql(expr: str) -> str:
    """Build an expression that splits `expr` into a list of lowercase words."""
    return f"list_transform(regexp_extract_all({expr}, '[A-Za-z0-9]{{2,}}'), lambda w: lower(w))"


def prose(relation: str, column: str = "tweet") -> str:
    """Build a subquery that drops retweets and adds the text without URLs as ``prose``."""
    return f"""(
        SELECT * FROM (SELECT *, {remove_links_sql(column)} AS prose FROM {relation})
        WHERE NOT starts_with(prose, 'RT'))"""


def count_content_words_sql(relation: str, group_by: str = "NULL") -> str:
    """Build a subquery of ``prose`` word counts (``grp``, ``word``, ``n``) without stop words."""
    return f"""(
        SELECT grp, word, count(*) AS n
        FROM (SELECT {group_by} AS grp, unnest({split_words_sql("prose")}) AS word FROM {relation})
        WHERE word NOT IN (SELECT word FROM stop_words)
        GROUP BY grp, word)"""


def word_cloud_sql(relation: str, group_by: str | None = None) -> str:
    """Build a query for the top 150 content words in ``prose``, overall or per `group_by` value."""
    return f"""
        SELECT {f"grp AS {group_by}," if group_by else ""}
               (row_number() OVER (PARTITION BY grp ORDER BY n DESC, word))::INT AS position,
               word, n
        FROM {count_content_words_sql(relation, group_by or "NULL")}
        QUALIFY position <= 150"""


def classify_statuses_sql(flat_statuses: str) -> str:
    """Build a subquery that adds ``tweet``, ``matched_keywords`` and ``outcome`` to each status."""
    return f"""(
        SELECT *, CASE WHEN tweet IS NULL OR screen_name IS NULL THEN 'unusable'
                       WHEN lang IS DISTINCT FROM 'en' THEN 'language'
                       WHEN len(hits) = 0 THEN 'off_topic'
                       WHEN contains(tweet, 'RT') THEN 'retweet'
                       WHEN tweet LIKE '%@%@%' THEN 'mentions'
                       WHEN tweet LIKE '%#%#%#%' THEN 'hashtags'
                       ELSE 'accepted' END AS outcome,
               array_to_string(hits, ', ') AS matched_keywords
        FROM (
            SELECT *, {match_keywords_sql("tweet")} AS hits
            FROM (SELECT *, {decode_text_sql("full_text")} AS tweet FROM {flat_statuses})
        ))"""


def collected(flat_statuses: str) -> str:
    """Build a query for the tweets that the collector accepts from `flat_statuses`."""
    return f"""
        SELECT tweet, matched_keywords, created_at, screen_name, source, status_id AS tweet_id,
               'https://social.example/statuses/' || status_id AS tweet_url
        FROM {classify_statuses_sql(flat_statuses)}
        WHERE outcome = 'accepted'"""


FLAT_STATUSES = """(
    SELECT *, author.screen_name AS screen_name,
           CASE WHEN extended_tweet IS NULL THEN text ELSE extended_tweet.full_text END AS full_text
    FROM statuses)"""

VALID_POSTS = (
    "(SELECT * FROM training_posts WHERE text IS NOT NULL AND polarity IN (0, 4))"
)
