"""Jobs for collecting tweets from stored statuses and reporting collector metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions import text
from moodwire.operators import collection, sketches
from moodwire.operators.cases import compute_latest_daily_totals
from moodwire.operators.collection import DEFAULT_RULES, CollectorRules
from moodwire.operators.outages import find_outages
from moodwire.operators.relational import profile_columns, drop_nulls, flatten_struct
from moodwire.plans.inputs import export_archive, round_trip_tweets_csv, read_statuses
from moodwire.sources.csv_files import read_csv_with_header
from moodwire.sources.tables import read_table


def flatten_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested structs of each status into top-level ``parent_child`` columns."""
    return flatten_struct(read_table(spark, data_dir, "statuses"), "_")


def decode_status_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full text of each status with HTML entities decoded."""
    extended_tweet = F.col("extended_tweet")
    return read_table(spark, data_dir, "statuses").select(
        "status_id",
        extended_tweet.isNotNull().alias("is_extended"),
        text.unescape_entities(text.full_text(F.col("text"), extended_tweet)).alias(
            "tweet"
        ),
    )


def track_keywords(
    spark: SparkSession, data_dir: str, rules: CollectorRules = DEFAULT_RULES
) -> DataFrame:
    """Return statuses in a tracked language that mention a keyword, with the matched keywords."""
    tracked_df = collection.filter_tracked_statuses(
        read_statuses(spark, data_dir), rules
    )
    return tracked_df.select("status_id", "matched_keywords")


def status_filter_flags(
    spark: SparkSession, data_dir: str, rules: CollectorRules = DEFAULT_RULES
) -> DataFrame:
    """Flag which retweet and tag-spam rules would reject each status."""
    return collection.compute_filter_flags(read_statuses(spark, data_dir), rules)


def collect_tweets_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: CollectorRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the collector over the stored statuses and export the accepted tweets as CSV."""
    return round_trip_tweets_csv(
        collection.collect_tweets(read_statuses(spark, data_dir), rules), output
    )


def tweet_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the tweet archive as CSV and read it back. The round trip is lossless."""
    return round_trip_tweets_csv(read_table(spark, data_dir, "tweet_archive"), output)


def tweet_csv_profile(
    spark: SparkSession, data_dir: str, tweets_csv: str | None = None
) -> DataFrame:
    """Profile the inferred types and null counts of a tweet CSV to validate it before import."""
    path = tweets_csv or export_archive(spark, data_dir)
    return profile_columns(read_csv_with_header(spark, path))


def collection_funnel(
    spark: SparkSession, data_dir: str, rules: CollectorRules = DEFAULT_RULES
) -> DataFrame:
    """Count the deliveries accepted, and those rejected by each collector rule, per day."""
    return collection.count_daily_outcomes(read_statuses(spark, data_dir), rules)


def author_filter_profile(
    spark: SparkSession, data_dir: str, rules: CollectorRules = DEFAULT_RULES
) -> DataFrame:
    """Count each author's posts and how many are rejected as retweets or tag spam."""
    return collection.count_author_outcomes(read_statuses(spark, data_dir), rules)


def collection_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: gaps in which no lines or keep-alives were received and posts were lost."""
    return find_outages(read_table(spark, data_dir, "status_lines"))


def approx_daily_reach(
    spark: SparkSession, data_dir: str, rules: CollectorRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the daily and cumulative number of distinct authors mentioning each keyword."""
    mentions_df = collection.explode_keyword_mentions(
        read_statuses(spark, data_dir), rules
    )
    return sketches.approx_daily_reach(mentions_df)


def tweets_vs_cases_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily counts of distinct archived and newly collected tweets with global case totals."""
    collected_df = collection.collect_tweets(read_statuses(spark, data_dir))
    tweets_df = read_table(spark, data_dir, "tweet_archive").unionByName(collected_df)
    daily_tweets_df = (
        drop_nulls(tweets_df, ["created_at"])
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count_distinct("tweet_id").alias("tweets"))
    )
    daily_cases_df = compute_latest_daily_totals(
        read_table(spark, data_dir, "case_timeline")
    )
    return daily_tweets_df.join(daily_cases_df, "day", "full").select(
        "day", F.zeroifnull("tweets").alias("tweets"), "cases", "recovered"
    )
