"""Collector filters that accept statuses as tweets and report why the others are rejected.

The transformations take flattened statuses from `moodwire.sources.statuses`. Those that do
not aggregate are stateless and support both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.execution import with_column_no_pushdown
from moodwire.functions import text

ACCEPTED = "accepted"


@dataclass(frozen=True)
class CollectorRules:
    """Tracking and filtering configuration for the collector.

    Disable `require_keyword` for input that the provider has already filtered by its own rules.
    Enable `whole_word_retweets` so that words like ``ALERT`` or ``REPORT`` do not match ``RT``.
    """

    keywords: Sequence[str] = ("#Covid19", "Covid19", "Coronavirus")
    languages: Sequence[str] = ("en",)
    url_prefix: str = "https://social.example/statuses/"
    max_mentions: int = 1
    max_hashtags: int = 2
    require_keyword: bool = True
    whole_word_retweets: bool = False


DEFAULT_RULES = CollectorRules()


def filter_by_language(
    statuses: DataFrame, rules: CollectorRules = DEFAULT_RULES
) -> DataFrame:
    """Keep statuses whose language code exactly matches a tracked language."""
    return statuses.filter(_build_acceptance_checks(rules)["language"])


def filter_tracked_statuses(
    statuses: DataFrame, rules: CollectorRules = DEFAULT_RULES
) -> DataFrame:
    """Keep statuses in a tracked language that mention a keyword, adding ``matched_keywords``."""
    matched_keywords = text.match_keywords(F.col("full_text"), rules.keywords)
    with_keywords = with_column_no_pushdown(
        filter_by_language(statuses, rules), "matched_keywords", matched_keywords
    )
    return with_keywords.filter(F.col("matched_keywords") != "")


def explode_keyword_mentions(
    statuses: DataFrame, rules: CollectorRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per status and matched ``keyword``."""
    with_keywords = statuses.withColumn(
        "keyword", text.keyword_hits(F.col("full_text"), rules.keywords)
    )
    return with_keywords.withColumn("keyword", F.explode_outer("keyword")).dropna(
        subset="keyword"
    )


def collect_tweets(
    statuses: DataFrame, rules: CollectorRules = DEFAULT_RULES
) -> DataFrame:
    """Return the seven-column record of each accepted status. Redeliveries are not deduplicated."""
    accepted = _with_tweet_and_keywords(statuses, rules).filter(
        reduce(and_, _build_acceptance_checks(rules).values())
    )
    return to_status_record(accepted, rules.url_prefix)


def to_status_record(statuses: DataFrame, url_prefix: str) -> DataFrame:
    """Project statuses to the storage schema. Requires ``tweet`` and ``matched_keywords``."""
    return statuses.select(
        "tweet",
        "matched_keywords",
        "created_at",
        "screen_name",
        "source",
        F.col("status_id").alias("tweet_id"),
        F.concat(F.lit(url_prefix), F.col("status_id").cast("string")).alias(
            "tweet_url"
        ),
    )


def with_outcome(
    statuses: DataFrame, rules: CollectorRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``outcome``: the name of the first check that a status fails, or ``accepted``."""
    failures = [
        F.when(~check.eqNullSafe(True), name)
        for name, check in _build_acceptance_checks(rules).items()
    ]
    return _with_tweet_and_keywords(statuses, rules).withColumn(
        "outcome", F.coalesce(*failures, F.lit(ACCEPTED))
    )


def compute_filter_flags(
    statuses: DataFrame, rules: CollectorRules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate each retweet and spam rule for every status with non-null text."""
    tweet = F.col("tweet")
    with_text = statuses.filter(F.col("full_text").isNotNull())
    return with_text.withColumn(
        "tweet", text.unescape_entities(F.col("full_text"))
    ).select(
        "status_id",
        text.count_character(tweet, "@").alias("mentions"),
        text.count_character(tweet, "#").alias("hashtags"),
        text.is_tag_spam(tweet, rules.max_mentions, rules.max_hashtags).alias(
            "is_tag_spam"
        ),
        text.has_retweet_marker(tweet).alias("has_rt"),
        text.starts_with_retweet_marker(tweet).alias("starts_rt"),
        text.has_retweet_marker(tweet, whole_word=True).alias("has_rt_word"),
    )


def count_daily_outcomes(
    statuses: DataFrame, rules: CollectorRules = DEFAULT_RULES
) -> DataFrame:
    """Count deliveries by day and outcome."""
    day = F.to_date("created_at").alias("day")
    return (
        with_outcome(statuses, rules)
        .groupBy(day, "outcome")
        .agg(F.count("*").alias("n"))
    )


def count_author_outcomes(
    statuses: DataFrame, rules: CollectorRules = DEFAULT_RULES
) -> DataFrame:
    """Count deliveries, posts and outcomes per author.

    Redeliveries are aggregated per post first, which also avoids skew from high-volume authors.
    """
    outcome = F.col("outcome")
    posts = (
        with_outcome(statuses, rules)
        .groupBy("status_id", "author_id", "created_at", "outcome")
        .agg(F.count("*").alias("deliveries"))
    )
    return posts.groupBy("author_id").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("posts"),
        F.count_if(outcome == ACCEPTED).alias("accepted"),
        F.count_if(outcome == "retweet").alias("retweets"),
        F.count_if(outcome.isin("mentions", "hashtags")).alias("tag_spam"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def _with_tweet_and_keywords(statuses: DataFrame, rules: CollectorRules) -> DataFrame:
    unescaped = with_column_no_pushdown(
        statuses, "tweet", text.unescape_entities(F.col("full_text"))
    )
    matched_keywords = text.match_keywords(F.col("tweet"), rules.keywords)
    return with_column_no_pushdown(unescaped, "matched_keywords", matched_keywords)


def _build_acceptance_checks(rules: CollectorRules) -> dict[str, Column]:
    """Return the predicates a status must satisfy, in order, keyed by rejection reason."""
    tweet = F.col("tweet")
    return {
        "unusable": tweet.isNotNull() & F.col("screen_name").isNotNull(),
        "language": F.col("lang").isin(list(rules.languages)),
        "off_topic": (F.col("matched_keywords") != "")
        | F.lit(not rules.require_keyword),
        "retweet": ~text.has_retweet_marker(tweet, rules.whole_word_retweets),
        "mentions": text.count_character(tweet, "@") <= rules.max_mentions,
        "hashtags": text.count_character(tweet, "#") <= rules.max_hashtags,
    }
