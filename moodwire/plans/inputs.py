"""Input readers shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.execution import repartition_if_small
from moodwire.ml.features import to_labeled_examples
from moodwire.ml.labels import filter_labeled_posts
from moodwire.sources import csv_files
from moodwire.sources.statuses import flatten_stored_statuses
from moodwire.sources.tables import TABLE_SCHEMAS, read_table
from moodwire.workspace import new_scratch_path


def feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw responses from all case-count feeds."""
    return repartition_if_small(read_table(spark, data_dir, "feed_documents"))


def read_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored statuses, flattened to the collector's input schema."""
    return flatten_stored_statuses(
        repartition_if_small(read_table(spark, data_dir, "statuses"))
    )


def read_archived_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tweets stored by earlier collection runs."""
    return repartition_if_small(read_table(spark, data_dir, "tweet_archive"))


def read_labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labeled posts that are usable for training."""
    return filter_labeled_posts(read_table(spark, data_dir, "training_posts"))


def load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labeled posts with their hashed term counts."""
    return to_labeled_examples(
        repartition_if_small(read_labelled_posts(spark, data_dir))
    )


def round_trip_tweets_csv(tweets: DataFrame, output: str | None = None) -> DataFrame:
    """Write collected tweets to CSV, the format downstream jobs consume, and read them back."""
    spark = tweets.sparkSession
    path = output or new_scratch_path(spark, "tweets-csv")
    csv_files.write_tweets(tweets, path)
    return csv_files.read_tweets(spark, path)


def export_archive(spark: SparkSession, data_dir: str) -> str:
    """Export the tweet archive to a new CSV directory and return its path."""
    path = new_scratch_path(spark, "tweets-csv")
    csv_files.write_tweets(read_archived_tweets(spark, data_dir), path)
    return path


def read_archive_csv(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read collected tweets from the CSV at `path`, defaulting to a new export of the archive."""
    return csv_files.read_tweets(spark, path or export_archive(spark, data_dir))


def read_lookup_csv(
    spark: SparkSession, data_dir: str, table_name: str, path: str | None = None
) -> DataFrame:
    """Read a manually maintained lookup CSV from `path`, defaulting to a new export of `table_name`.

    All columns are read as strings to preserve codes such as ``NA`` and ``007``.
    """
    if not path:
        path = new_scratch_path(spark, f"{table_name}-csv")
        csv_files.write_csv(read_table(spark, data_dir, table_name), path)
    return csv_files.csv_header_scan(spark, path, TABLE_SCHEMAS[table_name])
