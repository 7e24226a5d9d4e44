"""Jobs for each stage of turning labelled posts into training features."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from moodwire.ml import features, labels, splits
from moodwire.operators.relational import (
    build_completeness_aggregates,
    drop_nulls,
    row_count,
)
from moodwire.plans.inputs import load_examples, read_labelled_posts
from moodwire.sources.imports import import_files
from moodwire.sources.tables import read_table
from moodwire.sources.training_file import parse_training_lines, read_training_lines
from moodwire.workspace import Materializer, checkpointed, new_scratch_path

log = logging.getLogger(__name__)


def training_file_load(
    spark: SparkSession,
    data_dir: str,
    training_csv: str | None = None,
    store: Materializer = checkpointed,
) -> DataFrame:
    """Load the labelled CSV file, dropping rows with a null text or target.

    Reads the files at `training_csv`, or the ``training_lines`` table by default. Logs the row
    counts before and after filtering.
    """
    if training_csv:
        lines_df = read_training_lines(spark, training_csv)
    else:
        lines_df = read_table(spark, data_dir, "training_lines")
    metrics = Observation()
    required_cols = ["text", "target"]
    target = F.col("polarity").alias("target")
    parsed_df = parse_training_lines(lines_df).select("line_id", "text", target)
    valid_df = store(
        drop_nulls(
            parsed_df.observe(metrics, *build_completeness_aggregates(required_cols)),
            required_cols,
        )
    )
    log.info(
        "read %(rows_before)d lines and kept %(rows_after)d complete ones", metrics.get
    )
    return valid_df


def labelled_file_import(
    spark: SparkSession,
    data_dir: str,
    training_csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Import a labelled CSV file into ``training_posts`` and quarantine rejected lines.

    Reads `training_csv`, or a fresh export of ``training_lines`` by default. The `output` directory
    can be passed to the training jobs as `data_dir`. Logs the stored and rejected row counts.
    """
    if not training_csv:
        training_csv = new_scratch_path(spark, "training-csv")
        payloads_df = read_table(spark, data_dir, "training_lines").select("payload")
        drop_nulls(payloads_df).write.text(training_csv)
    output = output or new_scratch_path(spark, "tables")
    import_files(spark, "training_csv", training_csv, output, skip_stored=True)
    return read_table(spark, output, "training_posts")


def training_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled rows before and after dropping those with a null text or target."""
    return row_count(
        labels.select_text_and_target(read_table(spark, data_dir, "training_posts"))
    )


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target value's class index by frequency and by alphabetical order."""
    posts_df = labels.select_text_and_target(
        read_table(spark, data_dir, "training_posts")
    )
    return labels.index_labels(drop_nulls(posts_df))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled posts deterministically into 70% train, 1% validation and 29% test."""
    return splits.random_split(read_labelled_posts(spark, data_dir)).drop("draw")


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per classifier token of each labelled post, with its 1-based position."""
    tokens_df = features.tokenize(read_labelled_posts(spark, data_dir)).select(
        "post_id", F.posexplode_outer("tokens").alias("position", "token")
    )
    return drop_nulls(tokens_df, ["token"]).withColumn(
        "position", F.col("position") + 1
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term frequency per hash bucket for each labelled post."""
    examples_df = load_examples(spark, data_dir)
    entries_df = examples_df.select(
        "post_id", F.inline(features.get_vector_entries("tf"))
    )
    return entries_df.select(
        "post_id", "bucket", F.col("value").cast("int").alias("tf")
    )


def bucket_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document frequency and IDF of each hash bucket used by the labelled posts."""
    term_stats = features.compute_term_statistics(load_examples(spark, data_dir))
    used_buckets = np.flatnonzero(term_stats.doc_freq).astype(np.int32)
    columns = {
        "bucket": used_buckets,
        "doc_freq": term_stats.doc_freq[used_buckets],
        "idf": term_stats.idf[used_buckets],
    }
    return spark.createDataFrame(pa.table(columns))


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero TF-IDF weights of each labelled post."""
    examples_df = load_examples(spark, data_dir)
    tfidf_df = features.compute_term_statistics(examples_df).tfidf(examples_df)
    entries = F.inline(features.get_vector_entries("features")).alias(
        "bucket", "weight"
    )
    return tfidf_df.select("post_id", "target", entries).filter(F.col("weight") > 0)
