"""DuckDB reference queries used by the tests to verify the tweet collection jobs."""

from moodwire.plans.case_reports_sql import CURRENT_CASES_BY_DATE
from moodwire.plans.shared_sql import (
    FLAT_STATUSES,
    collected,
    decode_text_sql,
    classify_statuses_sql,
    match_keywords_sql,
)

FLATTEN_STATUSES = """
SELECT status_id, created_at, text, extended_tweet.full_text AS extended_tweet_full_text,
       author_id, author.screen_name AS author_screen_name, source, lang
FROM statuses
"""

DECODE_STATUS_TEXT = f"""
SELECT status_id, extended_tweet IS NOT NULL AS is_extended, {decode_text_sql("full_text")} AS tweet
FROM {FLAT_STATUSES}
"""

TRACK_KEYWORDS = f"""
SELECT status_id, array_to_string(hits, ', ') AS matched_keywords
FROM (SELECT *, {match_keywords_sql("full_text")} AS hits FROM {FLAT_STATUSES})
WHERE lang = 'en' AND len(hits) > 0
"""

STATUS_FILTER_FLAGS = rf"""
SELECT status_id,
       len(regexp_extract_all(tweet, '@'))::INT AS mentions,
       len(regexp_extract_all(tweet, '#'))::INT AS hashtags,
       mentions >= 2 OR hashtags >= 3 AS is_tag_spam,
       contains(tweet, 'RT') AS has_rt,
       starts_with(tweet, 'RT') AS starts_rt,
       regexp_matches(tweet, '(^|\W)RT(\W|$)') AS has_rt_word
FROM ({DECODE_STATUS_TEXT})
WHERE tweet IS NOT NULL
"""

COLLECT_TWEETS_BATCH = collected(FLAT_STATUSES)

TWEET_CSV_EXPORT = """
SELECT tweet, matched_keywords, created_at, screen_name, source, tweet_id, tweet_url
FROM tweet_archive
"""

COLLECTION_FUNNEL = f"""
SELECT created_at::DATE AS day, outcome, count(*) AS n FROM {classify_statuses_sql(FLAT_STATUSES)} GROUP BY ALL
"""

AUTHOR_FILTER_PROFILE = f"""
SELECT author_id, count(*) AS deliveries, count(DISTINCT status_id) AS posts,
       count(DISTINCT status_id) FILTER (outcome = 'accepted') AS accepted,
       count(DISTINCT status_id) FILTER (outcome = 'retweet') AS retweets,
       count(DISTINCT status_id) FILTER (outcome IN ('mentions', 'hashtags')) AS tag_spam,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM {classify_statuses_sql(FLAT_STATUSES)}
GROUP BY author_id
"""

COLLECTION_OUTAGES = """
SELECT *, (epoch_us(first_after) - epoch_us(last_before)) / 1e6 AS gap_seconds
FROM (
    SELECT lag(received_at) OVER (ORDER BY received_at) AS last_before, received_at AS first_after
    FROM status_lines
)
WHERE gap_seconds >= 1001
"""

TWEETS_VS_CASES_DAILY = f"""
SELECT day, coalesce(tweets, 0) AS tweets, cases, recovered
FROM (
    SELECT created_at::DATE AS day, count(DISTINCT tweet_id) AS tweets
    FROM ({TWEET_CSV_EXPORT} UNION ALL {COLLECT_TWEETS_BATCH})
    WHERE created_at IS NOT NULL
    GROUP BY day
)
FULL JOIN ({CURRENT_CASES_BY_DATE}) USING (day)
"""

# Exact counts for checking the `approx_daily_reach` estimates.
EXACT_DAILY_REACH = f"""
WITH mentions AS (
    SELECT unnest({match_keywords_sql("full_text")}) AS keyword, created_at::DATE AS day, author_id
    FROM {FLAT_STATUSES}
    WHERE author_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT keyword, day, count(DISTINCT author_id) AS authors,
       (SELECT count(DISTINCT author_id) FROM mentions earlier
        WHERE earlier.keyword = today.keyword AND earlier.day <= today.day) AS authors_to_date
FROM mentions today
GROUP BY keyword, day
"""
