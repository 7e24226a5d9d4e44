"""DuckDB batch reference queries that the tests compare with the streaming jobs' final results."""

from moodwire.plans.case_reports_sql import LATEST_PER_STATE
from moodwire.plans.sentiment_sql import score_tweets_sql
from moodwire.plans.shared_sql import (
    FLAT_STATUSES,
    collected,
    count_content_words_sql,
    json_integer_sql,
    json_string_sql,
    match_keywords_sql,
    prose,
    valid_json_sql,
)
from moodwire.plans.tweet_collection_sql import COLLECT_TWEETS_BATCH, TWEET_CSV_EXPORT

_DECODED_LINES = rf"""(
    SELECT *, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                   WHEN status_id IS NULL THEN 'no_id'
                   WHEN full_text IS NULL THEN 'no_text'
                   WHEN screen_name IS NULL THEN 'no_user' END AS reason,
           CASE WHEN regexp_full_match(
                    sent, '[A-Za-z]{{3}} [A-Z][a-z]{{2}} \d\d \d\d:\d\d:\d\d [+-]\d{{4}} \d{{4}}'
                ) THEN make_timestamp(epoch_us(try_strptime(sent[5:], '%b %d %H:%M:%S %z %Y')))
           END AS created_at
    FROM (
        SELECT *, {json_integer_sql("doc", "id")} AS status_id,
               {json_string_sql("doc", "created_at")} AS sent,
               CASE WHEN json_type(doc, '$.extended_tweet') <> 'NULL'
                    THEN {json_string_sql("doc", "extended_tweet.full_text")}
                    ELSE {json_string_sql("doc", "text")} END AS full_text,
               {json_string_sql("doc", "user.screen_name")} AS screen_name,
               {json_string_sql("doc", "source")} AS source,
               {json_string_sql("doc", "lang")} AS lang
        FROM (SELECT *, {valid_json_sql("payload")} AS doc FROM status_lines)
        WHERE NOT regexp_full_match(payload, '[ \t-\r]*')
    ))"""

STATUS_STREAM = f"""
SELECT line_id, status_id, created_at, full_text, screen_name, source, lang
FROM {_DECODED_LINES}
WHERE reason IS NULL
"""

QUARANTINE_BAD_RECORDS = f"""
SELECT line_id, reason, payload FROM {_DECODED_LINES} WHERE reason IS NOT NULL
"""

COLLECT_TWEETS_STREAM = collected(f"({STATUS_STREAM})")

COLLECT_TWEETS_RESUME = COLLECT_TWEETS_BATCH

MONITORED_COLLECTION = f"""
WITH decoded AS {_DECODED_LINES},
by_line AS (SELECT * REPLACE (line_id AS status_id) FROM decoded WHERE reason IS NULL),
accepted AS ({collected("by_line")})
SELECT date_trunc('hour', line.received_at) AS hour_start,
       CASE WHEN decoded.line_id IS NULL THEN 'keep_alive'
            WHEN reason IS NOT NULL THEN reason
            WHEN line.line_id IN (SELECT tweet_id FROM accepted) THEN 'accepted'
            ELSE 'filtered' END AS outcome,
       count(*) AS n
FROM status_lines AS line LEFT JOIN decoded ON decoded.line_id = line.line_id
GROUP BY 1, 2
"""

STREAM_TWEET_UPSERT = f"""
WITH arrived AS ({COLLECT_TWEETS_BATCH})
SELECT * FROM arrived
UNION
SELECT * FROM ({TWEET_CSV_EXPORT}) WHERE tweet_id NOT IN (SELECT tweet_id FROM arrived)
"""

STREAM_SCORE_TWEETS = f"""
SELECT tweet_id, created_at, log_odds, sentiment FROM {score_tweets_sql(f"({COLLECT_TWEETS_BATCH})")}
"""

STREAM_WORD_COUNTS = f"""
SELECT word, n FROM {count_content_words_sql(prose(f"({COLLECT_TWEETS_BATCH})"))}
"""

STREAM_KEYWORD_WINDOWS = f"""
SELECT time_bucket(INTERVAL 10 MINUTES, created_at) AS window_start, keyword, count(*) AS n
FROM (SELECT *, unnest({match_keywords_sql("full_text")}) AS keyword FROM {FLAT_STATUSES})
WHERE lang = 'en' AND created_at IS NOT NULL
GROUP BY ALL
"""

STREAM_STATE_MAP = f"""
SELECT province, code AS state, report_date, confirmed AS value
FROM ({LATEST_PER_STATE}) JOIN state_codes ON state_codes.state = province
"""
