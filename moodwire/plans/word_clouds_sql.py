"""DuckDB reference queries used by the tests to verify the word cloud jobs."""

from moodwire.plans.shared_sql import (
    VALID_POSTS,
    word_cloud_sql,
    count_content_words_sql,
    prose,
    remove_links_sql,
    split_words_sql,
)
from moodwire.plans.tweet_collection_sql import COLLECT_TWEETS_BATCH, DECODE_STATUS_TEXT

REMOVE_PATTERN = f"""
SELECT tweet_id, {remove_links_sql("tweet")} AS stripped,
       len(regexp_extract_all(tweet, 'https?://[A-Za-z0-9./]*'))::INT AS removed
FROM tweet_archive
"""

NORMALIZE_TWEET_TEXT = """
SELECT tweet_id, trim(regexp_replace(tweet, '[^A-Za-z0-9]+', ' ', 'g')) AS normalized
FROM tweet_archive
"""

ORIGINAL_ARCHIVED_TWEETS = """
SELECT * FROM tweet_archive
WHERE tweet NOT LIKE '%RT%' AND tweet NOT LIKE '%@%@%' AND tweet NOT LIKE '%#%#%#%'
"""

CLEAN_TWEETS = f"""
SELECT tweet_id, trim(regexp_replace(prose, '[^A-Za-z0-9]', ' ', 'g')) AS cleaned
FROM {prose("tweet_archive")}
"""

REMOVE_STOPWORDS = f"""
SELECT tweet_id, coalesce(array_to_string(content_words, ' '), '') AS content,
       len(content_words)::INT AS kept, (len(words) - len(content_words))::INT AS dropped
FROM (
    SELECT *, list_filter(words, lambda w: NOT list_contains(stop_list, w)) AS content_words
    FROM (
        SELECT tweet_id, {split_words_sql("prose")} AS words,
               (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list
        FROM {prose("tweet_archive")}
    )
)
"""

WORD_FREQUENCIES = f"""
SELECT word, count(*) AS n, count(DISTINCT row_id) AS tweets
FROM (
    SELECT row_id, unnest({split_words_sql("prose")}) AS word
    FROM (SELECT *, row_number() OVER () AS row_id FROM {prose("tweet_archive")})
)
GROUP BY word
"""

WORD_CLOUD_TOP_WORDS = word_cloud_sql(prose("tweet_archive"))

STATUSES_TO_WORD_CLOUD = word_cloud_sql(prose(f"({COLLECT_TWEETS_BATCH})"))

DAILY_TOP_WORDS = word_cloud_sql(
    prose(
        "(SELECT *, created_at::DATE AS day FROM tweet_archive WHERE day IS NOT NULL)"
    ),
    "day",
)

WORDS_BY_POLARITY = word_cloud_sql(prose(VALID_POSTS, "text"), "polarity")

_STATUS_TEXT_WITHOUT_LINKS = (
    f"(SELECT {remove_links_sql('tweet')} AS prose FROM ({DECODE_STATUS_TEXT}))"
)

# Exact counts for checking the `approx_top_words` estimates.
EXACT_STATUS_WORD_COUNTS = (
    f"SELECT word, n FROM {count_content_words_sql(_STATUS_TEXT_WITHOUT_LINKS)}"
)
