"""Ingest downloaded and manually maintained files into the stored tables."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodwire.functions.text import lower_case
from moodwire.sources import csv_files, feeds
from moodwire.sources.json_documents import read_json_documents
from moodwire.sources.tables import TABLE_SCHEMAS, append_missing, get_table_path
from moodwire.sources.training_file import read_training_file

log = logging.getLogger(__name__)

# Returns (valid rows, rejected records). The latter is None if the reader never rejects records.
Reader = Callable[[SparkSession, str], tuple[DataFrame, DataFrame | None]]


def _read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    words = spark.read.text(path).select(lower_case(F.trim("value")).alias("word"))
    return words.filter(F.col("word") != "").distinct()


def _make_reader_without_rejects(
    read_fn: Callable[..., DataFrame], **options
) -> Reader:
    return lambda spark, path: (read_fn(spark, path, **options), None)


# Maps each file kind to its target table and reader.
FILE_KINDS: dict[str, tuple[str, Reader]] = {
    **{
        f"{feed}_json": (
            "feed_documents",
            _make_reader_without_rejects(read_json_documents, feed=feed),
        )
        for feed in feeds.RECORDS_KEY_BY_FEED
    },
    **{
        f"{table}_csv": (
            table,
            _make_reader_without_rejects(
                csv_files.csv_header_scan, schema=TABLE_SCHEMAS[table]
            ),
        )
        for table in ("country_codes", "state_codes")
    },
    "tweets_csv": ("tweet_archive", csv_files.read_checked_tweets),
    "training_csv": ("training_posts", read_training_file),
    "stop_words_text": ("stop_words", _make_reader_without_rejects(_read_stop_words)),
}


def import_files(
    spark: SparkSession, kind: str, path: str, data_dir: str, skip_stored: bool = False
) -> None:
    """Append the files at `path` to their target table and log the row counts.

    Records that violate the table's constraints are written unchanged to ``rejected/<kind>``
    under `data_dir`. Importing a file twice duplicates its rows unless `skip_stored` is set,
    which first compares them against the entire table.
    """

    def append_and_count(df: DataFrame, output_path: str) -> int:
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        if skip_stored:
            append_missing(observed_df, output_path)
        else:
            observed_df.write.mode("append").parquet(output_path)
        return observation.get["rows"]

    table, read_fn = FILE_KINDS[kind]
    valid_df, rejected_df = read_fn(spark, path)
    typed_df = valid_df.to(StructType.fromDDL(TABLE_SCHEMAS[table]))
    n_stored = append_and_count(typed_df, get_table_path(data_dir, table))
    n_rejected = (
        0
        if rejected_df is None
        else append_and_count(rejected_df, f"{data_dir}/rejected/{kind}")
    )
    log.info("stored %d rows in %s and rejected %d", n_stored, table, n_rejected)
