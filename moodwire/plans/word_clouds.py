"""Jobs for cleaning collected tweets and computing word counts for word clouds."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from moodwire.execution import with_column_no_pushdown
from moodwire.functions import text
from moodwire.operators import cleaning, phrases, sketches, words
from moodwire.operators.collection import collect_tweets
from moodwire.operators.relational import drop_nulls
from moodwire.plans.inputs import (
    read_archive_csv,
    read_archived_tweets,
    round_trip_tweets_csv,
    read_labelled_posts,
    read_statuses,
)
from moodwire.sources.tables import read_table
from moodwire.workspace import Materializer, checkpointed

log = logging.getLogger(__name__)


def remove_pattern(
    spark: SparkSession, data_dir: str, pattern: str = text.URL_PATTERN
) -> DataFrame:
    """Remove and count the matches of `pattern` (URLs by default) in each archived tweet."""
    return read_table(spark, data_dir, "tweet_archive").select(
        "tweet_id",
        text.remove_pattern(F.col("tweet"), pattern).alias("stripped"),
        F.regexp_count("tweet", F.lit(pattern)).alias("removed"),
    )


def normalize_tweet_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each archived tweet to ASCII alphanumeric words separated by single spaces."""
    normalized = text.trim_whitespace(
        text.strip_non_alnum(F.col("tweet")), collapse=True
    )
    archive_df = read_table(spark, data_dir, "tweet_archive")
    return archive_df.select("tweet_id", normalized.alias("normalized"))


def original_archived_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current retweet and spam filters to tweets archived by less strict earlier runs."""
    archive_df = read_table(spark, data_dir, "tweet_archive")
    return cleaning.drop_tag_spam(cleaning.drop_retweets(archive_df))


def clean_tweets(
    spark: SparkSession,
    data_dir: str,
    tweets_csv: str | None = None,
    store: Materializer = checkpointed,
) -> DataFrame:
    """Remove URLs, retweets and special characters from a tweet CSV. Logs the input row count."""
    metrics = Observation()
    tweets_df = read_archive_csv(spark, data_dir, tweets_csv).select(
        "tweet_id", "tweet"
    )
    observed_df = tweets_df.observe(metrics, F.count("*").alias("rows"))
    cleaned_df = store(cleaning.clean_tweets(observed_df).toDF("tweet_id", "cleaned"))
    log.info("loaded %d tweets", metrics.get["rows"])
    return cleaned_df


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from cleaned tweets, preserving order, and count kept and dropped words."""
    cleaned_df = cleaning.remove_urls_and_retweets(
        read_archived_tweets(spark, data_dir)
    )
    tokenized_df = with_column_no_pushdown(
        cleaned_df, "words", text.words(F.col("tweet"))
    )
    counted_df = tokenized_df.select(
        "tweet_id", "words", F.array_size("words").alias("all_words")
    )
    kept_count = F.array_size("words")
    return words.remove_stopwords(
        counted_df, "words", _stop_words(spark, data_dir)
    ).select(
        "tweet_id",
        F.array_join("words", " ").alias("content"),
        kept_count.alias("kept"),
        (F.col("all_words") - kept_count).alias("dropped"),
    )


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count and tweet count of each word in the cleaned archive."""
    cleaned_df = cleaning.remove_urls_and_retweets(
        read_archived_tweets(spark, data_dir)
    )
    return words.word_frequencies(cleaned_df, "tweet").withColumnRenamed(
        "texts", "tweets"
    )


def word_cloud_top_words(
    spark: SparkSession, data_dir: str, tweets_csv: str | None = None
) -> DataFrame:
    """Return the 150 most frequent content words in a tweet CSV, for use in a word cloud."""
    cleaned_df = cleaning.remove_urls_and_retweets(
        read_archive_csv(spark, data_dir, tweets_csv)
    )
    return words.get_top_words(cleaned_df, "tweet", _stop_words(spark, data_dir))


def word_cloud_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 150 word cloud terms as they are displayed.

    Plurals are merged, each term keeps its most common casing, and collocations are joined.
    """
    cleaned_df = cleaning.remove_urls_and_retweets(
        read_archived_tweets(spark, data_dir)
    )
    return phrases.compute_word_cloud_terms(
        cleaned_df, "tweet", _stop_words(spark, data_dir)
    )


def statuses_to_word_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect and export original, on-topic English tweets, then return their top 150 words."""
    tweets_df = round_trip_tweets_csv(collect_tweets(read_statuses(spark, data_dir)))
    return words.get_top_words(
        cleaning.remove_urls_and_retweets(tweets_df),
        "tweet",
        _stop_words(spark, data_dir),
    )


def daily_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 150 words for each day in the archive."""
    tweets_df = drop_nulls(read_archived_tweets(spark, data_dir), ["created_at"])
    cleaned_df = cleaning.remove_urls_and_retweets(
        tweets_df.withColumn("day", F.to_date("created_at"))
    )
    return words.get_top_words(
        cleaned_df, "tweet", _stop_words(spark, data_dir), per=["day"]
    )


def words_by_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 150 words in the labelled posts for each polarity."""
    posts_df = read_labelled_posts(spark, data_dir).withColumnRenamed(
        "target", "polarity"
    )
    cleaned_df = cleaning.remove_urls_and_retweets(posts_df, "text")
    return words.get_top_words(
        cleaned_df, "text", _stop_words(spark, data_dir), per=["polarity"]
    )


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 150 words across all delivered statuses using fixed memory."""
    cleaned_text = text.strip_urls(text.unescape_entities(F.col("full_text")))
    texts_df = read_statuses(spark, data_dir).select(cleaned_text.alias("text"))
    return sketches.approx_top_words(texts_df, "text", _stop_words(spark, data_dir))


def _stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")
