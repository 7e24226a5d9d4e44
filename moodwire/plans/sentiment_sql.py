"""DuckDB reference queries used by the tests to verify the naive Bayes jobs."""

from moodwire.plans.shared_sql import word_cloud_sql, prose
from moodwire.plans.training_data_sql import (
    FITTED_FEATURES,
    term_counts,
    hash_tokens_sql,
    explode_tokens_sql,
)

_FITTED_MODEL = f"""
    {FITTED_FEATURES},
    priors AS (
        SELECT polarity, ln((count(row_id) + 1) / ((SELECT count(*) FROM posts) + 2)) AS log_prior
        FROM (VALUES (0), (4)) classes(polarity) LEFT JOIN posts USING (polarity)
        GROUP BY polarity
    ),
    class_weights AS (
        SELECT polarity, bucket, idf * coalesce(tokens, 0) AS weight
        FROM (SELECT *, unnest([0, 4]) AS polarity FROM idf WHERE doc_freq >= 5)
        LEFT JOIN (
            SELECT polarity, bucket, sum(tf) AS tokens
            FROM posts JOIN posts_tf USING (row_id)
            GROUP BY polarity, bucket
        ) USING (polarity, bucket)
    ),
    likelihoods AS (
        SELECT polarity, bucket,
               ln((weight + 1) / (sum(weight) OVER (PARTITION BY polarity) + 262144))
                   AS log_likelihood
        FROM class_weights
    )"""


def score_tweets_sql(tweets: str) -> str:
    """Build a subquery that adds ``log_odds`` and ``sentiment`` to `tweets` with non-null text."""
    return f"""(
        WITH {_FITTED_MODEL},
        {term_counts("tweets", f"(SELECT * FROM {tweets} WHERE tweet IS NOT NULL)", "tweet")},
        evidence AS (
            SELECT row_id, sum(tf * idf.idf * log_likelihood * sign(polarity - 2)) AS evidence
            FROM tweets_tf JOIN idf USING (bucket) JOIN likelihoods USING (bucket)
            GROUP BY row_id
        )
        SELECT *, CASE WHEN log_odds > 0 THEN 'positive' ELSE 'negative' END AS sentiment
        FROM (
            SELECT *, coalesce(evidence.evidence, 0)
                      + (SELECT sum(log_prior * sign(polarity - 2)) FROM priors) AS log_odds
            FROM tweets LEFT JOIN evidence USING (row_id)
        ))"""


NAIVE_BAYES_MODEL = f"""
WITH {_FITTED_MODEL}
SELECT polarity, bucket, log_prior, log_likelihood FROM likelihoods JOIN priors USING (polarity)
"""

NAIVE_BAYES_SCORES = (
    f"SELECT tweet_id, log_odds, sentiment FROM {score_tweets_sql('tweet_archive')}"
)

SENTIMENT_TOKEN_EFFECTS = f"""
WITH {_FITTED_MODEL},
used AS (SELECT token, count(*) AS n FROM {explode_tokens_sql("tweet_archive", "tweet")} GROUP BY token),
learned AS (SELECT token, count(DISTINCT row_id) AS posts FROM posts_tokens GROUP BY token),
effects AS (
    SELECT bucket, sum(idf.idf * log_likelihood * sign(polarity - 2)) AS push
    FROM likelihoods JOIN idf USING (bucket)
    GROUP BY bucket
)
SELECT token, n, coalesce(learned.posts, 0) AS training_rows,
       CASE WHEN push IS NULL THEN 'ignored'
            WHEN training_rows < 5 THEN 'borrowed' ELSE 'learned' END AS coverage,
       coalesce(push, 0) AS effect
FROM used JOIN {hash_tokens_sql("used")} USING (token)
LEFT JOIN learned USING (token) LEFT JOIN effects USING (bucket)
"""

DAILY_SENTIMENT_TREND = f"""
SELECT created_at::DATE AS day, count(*) AS tweets,
       count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'negative') AS negative,
       positive / count(*) AS positive_share
FROM {score_tweets_sql("tweet_archive")}
GROUP BY day
"""

SENTIMENT_WORD_CLOUDS = word_cloud_sql(
    prose(score_tweets_sql("tweet_archive")), "sentiment"
)
