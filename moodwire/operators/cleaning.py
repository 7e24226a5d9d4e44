"""Filters and cleaning steps for a text column. None of them requires a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.execution import with_column_no_pushdown
from moodwire.functions import text
from moodwire.operators.collection import DEFAULT_RULES


def drop_retweets(
    df: DataFrame, column: str = "tweet", whole_word: bool = False
) -> DataFrame:
    """Drop rows whose text is null or contains ``RT`` (as a word, if `whole_word` is set)."""
    return df.filter(~text.has_retweet_marker(F.col(column), whole_word))


def drop_retweet_prefix(df: DataFrame, column: str = "tweet") -> DataFrame:
    """Drop rows whose text is null or starts with ``RT``."""
    return df.filter(~text.starts_with_retweet_marker(F.col(column)))


def drop_tag_spam(
    df: DataFrame,
    column: str = "tweet",
    max_mentions: int = DEFAULT_RULES.max_mentions,
    max_hashtags: int = DEFAULT_RULES.max_hashtags,
) -> DataFrame:
    """Drop rows whose text is null or has too many ``@`` or ``#`` characters."""
    return df.filter(~text.is_tag_spam(F.col(column), max_mentions, max_hashtags))


def remove_urls_and_retweets(df: DataFrame, column: str = "tweet") -> DataFrame:
    """Strip URLs from `column`, then drop rows whose text is null or starts with ``RT``."""
    return drop_retweet_prefix(
        with_column_no_pushdown(df, column, text.strip_urls(F.col(column))), column
    )


def clean_tweets(df: DataFrame, column: str = "tweet") -> DataFrame:
    """Apply `remove_urls_and_retweets`, then keep only ASCII letters, digits and inner spaces."""
    cleaned = text.trim_whitespace(text.strip_non_alnum(F.col(column)))
    return remove_urls_and_retweets(df, column).withColumn(column, cleaned)
