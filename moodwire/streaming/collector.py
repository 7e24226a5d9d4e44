"""Streaming jobs that collect and store tweets from raw lines or statuses."""

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.execution import cached
from moodwire.functions.parsing import truncate_to_hour
from moodwire.operators.collection import (
    DEFAULT_RULES,
    CollectorRules,
    collect_tweets,
    with_outcome,
)
from moodwire.sources.csv_files import (
    TWEET_COLUMNS,
    TWEET_SCHEMA,
    append_tweets,
    rename_to_csv_header,
)
from moodwire.sources.keyed_table import KeyedTable
from moodwire.sources.statuses import (
    FAILURE_REASONS,
    bad_records,
    decode_lines,
    good_records,
    get_keep_alive_lines,
)
from moodwire.sources.tables import append_missing, create_small_dataframe
from moodwire.streaming.sinks import Schedule, write_csv_stream
from moodwire.workspace import glob_paths

log = logging.getLogger(__name__)

FAILED_LINES_METRIC = "failed_lines"


def decode_status_stream(lines: DataFrame) -> DataFrame:
    """Decode a stream of raw lines into statuses.

    Invalid lines are skipped. Their counts per failure reason are reported in the query progress
    under `FAILED_LINES_METRIC`.
    """
    failure_counts = [
        F.count_if(F.col("reason") == reason).alias(reason)
        for reason in FAILURE_REASONS
    ]
    return good_records(
        decode_lines(lines).observe(FAILED_LINES_METRIC, *failure_counts)
    )


def failed_lines(query: StreamingQuery) -> dict[str, int]:
    """Count the lines skipped by `decode_status_stream` in recent micro-batches, per reason."""
    totals = Counter(dict.fromkeys(FAILURE_REASONS, 0))
    for progress in query.recentProgress:
        if FAILED_LINES_METRIC in progress.observedMetrics:
            totals.update(progress.observedMetrics[FAILED_LINES_METRIC].asDict())
    return dict(totals)


def monitor_query(query: StreamingQuery, report_seconds: int = 60) -> None:
    """Wait for a `decode_status_stream` query to terminate, periodically logging failure counts."""
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(report_seconds)
        failure_counts = failed_lines(query)
        if any(failure_counts.values()):
            log.warning(
                "failing lines skipped in recent micro-batches: %s", failure_counts
            )


def collect_to_csv(
    statuses: DataFrame,
    path: str,
    config: Schedule,
    rules: CollectorRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append the accepted tweets to a CSV folder. Call again to resume from the checkpoint."""
    return write_csv_stream(
        rename_to_csv_header(collect_tweets(statuses, rules)), path, config
    )


def quarantine_bad_records(
    lines: DataFrame, good_path: str, quarantine_path: str, config: Schedule
) -> StreamingQuery:
    """Decode raw lines once, writing valid statuses and quarantining invalid lines with reasons."""

    def write_batch(decoded: DataFrame, batch_id: int) -> None:
        with cached(decoded):
            for filter_fn, path in (
                (good_records, good_path),
                (bad_records, quarantine_path),
            ):
                append_missing(filter_fn(decoded), f"{path}/batch={batch_id}")

    return config.writer(decode_lines(lines)).foreachBatch(write_batch).start()


@dataclass(frozen=True)
class MonitoredCollection:
    """A streaming job that stores accepted tweets, quarantines invalid lines and counts outcomes.

    Each of the three outputs gets a ``batch=N`` partition per micro-batch. Writes are idempotent:
    a micro-batch that is retried after a crash appends only the missing rows.
    """

    tweets_csv: str
    quarantine: str
    counts: str

    def start(
        self, lines: DataFrame, config: Schedule, rules: CollectorRules = DEFAULT_RULES
    ) -> StreamingQuery:
        """Start or resume the query. `lines` must have ``payload`` and ``received_at`` columns."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(decode_lines(batch_df)) as decoded:
                tweets = collect_tweets(good_records(decoded), rules)
                append_tweets(tweets, f"{self.tweets_csv}/batch={batch_id}")
                append_missing(
                    bad_records(decoded), f"{self.quarantine}/batch={batch_id}"
                )
                outcome_counts = _count_outcomes(batch_df, decoded, rules)
                append_missing(outcome_counts, f"{self.counts}/batch={batch_id}")

        return config.writer(lines).foreachBatch(write_batch).start()

    def hourly_outcomes(self, spark: SparkSession) -> DataFrame:
        """Return the number of lines processed so far, by arrival hour and outcome."""
        schema = "hour_start TIMESTAMP_NTZ, outcome STRING, n BIGINT"
        if not glob_paths(spark, self.counts):
            return create_small_dataframe(spark, [], schema)
        by_hour = (
            spark.read.schema(schema)
            .parquet(self.counts)
            .groupBy("hour_start", "outcome")
        )
        return by_hour.agg(F.sum("n").alias("n"))


def open_archive(
    spark: SparkSession, path: str, initial: DataFrame | None = None
) -> KeyedTable:
    """Open the tweet archive at `path`, keyed by tweet id, seeding it with `initial` if empty."""
    archive = KeyedTable(spark, path, TWEET_SCHEMA, ["tweet_id"])
    if initial is not None and archive.is_empty():
        archive.upsert(_deduplicate_tweets(initial))
    return archive


def collect_to_archive(
    statuses: DataFrame,
    archive: KeyedTable,
    config: Schedule,
    rules: CollectorRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Upsert the accepted tweets into `archive` by id.

    The archive deduplicates by id, so the query is stateless and handles redelivered tweets
    however late they arrive.
    """

    def upsert_batch(tweets: DataFrame, _batch_id: int) -> None:
        archive.upsert(_deduplicate_tweets(tweets))

    return (
        config.writer(collect_tweets(statuses, rules))
        .foreachBatch(upsert_batch)
        .start()
    )


def _count_outcomes(
    lines: DataFrame, decoded: DataFrame, rules: CollectorRules
) -> DataFrame:
    filter_outcome = F.when(F.col("outcome") == "accepted", "accepted").otherwise(
        "filtered"
    )
    decoded_outcomes = with_outcome(decoded, rules).select(
        "received_at", F.coalesce("reason", filter_outcome)
    )
    outcomes = decoded_outcomes.union(
        get_keep_alive_lines(lines).select("received_at", F.lit("keep_alive"))
    )
    hour = truncate_to_hour(F.col("received_at")).alias("hour_start")
    by_hour = outcomes.toDF("received_at", "outcome").groupBy(hour, "outcome")
    return by_hour.agg(F.count("*").alias("n"))


def _deduplicate_tweets(tweets: DataFrame) -> DataFrame:
    return tweets.select(*TWEET_COLUMNS).dropDuplicates(["tweet_id"])
