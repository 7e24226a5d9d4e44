"""Streaming jobs that replay a stored table until all available data is processed.

A replay backfills a new output from historical data and shows what the live job would have produced.
"""

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators.collection import collect_tweets
from moodwire.plans.sentiment import fit_naive_bayes
from moodwire.sources.csv_files import read_tweets
from moodwire.sources.statuses import STATUS_COLUMNS, flatten_stored_statuses
from moodwire.sources.tables import read_table
from moodwire.streaming import collector, live_tables
from moodwire.streaming.sinks import Schedule, write_parquet_stream
from moodwire.streaming.sources import replay_table, replay_table_incrementally
from moodwire.workspace import new_scratch_path

REPLAY_BATCHES = 2


def status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stream of raw JSON lines into typed statuses."""
    statuses = collector.decode_status_stream(
        replay_table(spark, data_dir, "status_lines")
    )
    return _run_append_stream(statuses.select("line_id", *STATUS_COLUMNS), "statuses")


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines with a rejection reason while continuing to process valid ones."""
    output, config = _create_run(spark, "quarantine")
    lines = replay_table(spark, data_dir, "status_lines")
    valid_path = f"{output}/statuses"
    quarantine_path = f"{output}/quarantine"
    collector.quarantine_bad_records(
        lines, valid_path, quarantine_path, config
    ).awaitTermination()
    quarantine_reader = spark.read.schema(
        "line_id BIGINT, reason STRING, payload STRING"
    )
    return quarantine_reader.parquet(quarantine_path).drop("batch")


def collect_tweets_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect tweets from the stream of raw JSON lines into CSV, logging skipped lines."""
    output, config = _create_run(spark, "collected")
    statuses = collector.decode_status_stream(
        replay_table(spark, data_dir, "status_lines")
    )
    collector.monitor_query(collector.collect_to_csv(statuses, output, config))
    return read_tweets(spark, output)


def collect_tweets_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect tweets into one CSV directory across restarts; the last restart has no new input."""
    output, config = _create_run(spark, "resumed")
    for stream in replay_table_incrementally(
        spark, data_dir, "statuses", REPLAY_BATCHES
    ):
        collector.collect_to_csv(
            flatten_stored_statuses(stream), output, config
        ).awaitTermination()
    collector.collect_to_csv(
        flatten_stored_statuses(stream), output, config
    ).awaitTermination()
    return read_tweets(spark, output)


def monitored_collection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run collection and quarantine across a restart, and count all lines by hour and outcome.

    Writes ``tweets_csv``, ``quarantine`` and ``counts`` under `output`, a new directory.
    """
    default_output, config = _create_run(spark, "monitored")
    output_paths = (
        f"{output or default_output}/{name}"
        for name in ("tweets_csv", "quarantine", "counts")
    )
    collection = collector.MonitoredCollection(*output_paths)
    for lines in replay_table_incrementally(
        spark, data_dir, "status_lines", REPLAY_BATCHES
    ):
        collection.start(lines, config).awaitTermination()
    return collection.hourly_outcomes(spark)


def stream_tweet_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed tweets into the archive by ID, so redeliveries and restarts add no duplicates."""
    output, config = _create_run(spark, "archive")
    archive = collector.open_archive(
        spark, output, read_table(spark, data_dir, "tweet_archive")
    )
    for stream in replay_table_incrementally(
        spark, data_dir, "statuses", REPLAY_BATCHES
    ):
        collector.collect_to_archive(
            flatten_stored_statuses(stream), archive, config
        ).awaitTermination()
    return archive.read()


def stream_score_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accepted tweets with a naive Bayes model fitted before the stream starts."""
    scored = fit_naive_bayes(spark, data_dir).weigh_tweets(
        collect_tweets(
            flatten_stored_statuses(replay_table(spark, data_dir, "statuses"))
        )
    )
    return _run_append_stream(
        scored.select("tweet_id", "created_at", "log_odds", "sentiment"), "scored"
    )


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the word cloud counts from the status stream."""
    tweets = collect_tweets(
        flatten_stored_statuses(
            replay_table(spark, data_dir, "statuses", REPLAY_BATCHES)
        )
    )
    stop_words = read_table(spark, data_dir, "stop_words")
    return _await_live_table(
        live_tables.start_word_counts(tweets, stop_words, *_create_run(spark, "words"))
    )


def stream_keyword_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed statuses per tracked keyword in ten-minute tumbling windows."""
    statuses = flatten_stored_statuses(
        replay_table(spark, data_dir, "statuses", REPLAY_BATCHES)
    )
    return _await_live_table(
        live_tables.start_keyword_windows(statuses, *_create_run(spark, "windows"))
    )


def stream_state_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the state map with each state's latest report from the stream."""
    reports = replay_table(spark, data_dir, "state_reports", REPLAY_BATCHES)
    state_codes = read_table(spark, data_dir, "state_codes")
    return _await_live_table(
        live_tables.start_state_map(
            reports, state_codes, *_create_run(spark, "state-map")
        )
    )


def _create_run(spark: SparkSession, run_name: str) -> tuple[str, Schedule]:
    run_dir = new_scratch_path(spark, run_name)
    return f"{run_dir}/output", Schedule(f"{run_dir}/progress")


def _run_append_stream(stream: DataFrame, run_name: str) -> DataFrame:
    output, config = _create_run(stream.sparkSession, run_name)
    write_parquet_stream(stream, output, config).awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(output)


def _await_live_table(live_table: live_tables.LiveTable) -> DataFrame:
    table, query = live_table
    query.awaitTermination()
    return table.read()
