"""Tables that are incrementally maintained by streaming aggregations.

The queries have no watermark, so late data is never dropped. The state store holds one entry per
word, geographic state or ten-minute window, and each micro-batch upserts the changed entries.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.operators import collection
from moodwire.operators.cases import get_latest_state_reports
from moodwire.operators.cleaning import remove_urls_and_retweets
from moodwire.operators.collection import DEFAULT_RULES, CollectorRules
from moodwire.operators.lookups import state_map
from moodwire.operators.words import without_stop_words, count_words
from moodwire.sources.keyed_table import KeyedTable
from moodwire.streaming.sinks import Schedule, upsert_aggregate_stream

KEYWORD_WINDOW = "10 minutes"

LiveTable = tuple[KeyedTable, StreamingQuery]


def start_word_counts(
    tweets: DataFrame, stop_words: DataFrame, path: str, config: Schedule
) -> LiveTable:
    """Start a running word count over the collected tweets, excluding stop words."""
    counts = count_words(remove_urls_and_retweets(tweets), "tweet")
    table = KeyedTable(tweets.sparkSession, path, counts.schema, ["word"])
    remove_stop_words = partial(without_stop_words, stop_words=stop_words)
    return table, upsert_aggregate_stream(counts, table, config, remove_stop_words)


def start_keyword_windows(
    statuses: DataFrame,
    path: str,
    config: Schedule,
    rules: CollectorRules = DEFAULT_RULES,
) -> LiveTable:
    """Start counting statuses in the tracked languages per keyword and ``created_at`` window."""
    mentions = collection.explode_keyword_mentions(
        collection.filter_by_language(statuses, rules), rules
    )
    counts = (
        mentions.groupBy(F.window("created_at", KEYWORD_WINDOW), "keyword")
        .agg(F.count("*").alias("n"))
        .select(F.col("window.start").alias("window_start"), "keyword", "n")
    )
    table = KeyedTable(
        statuses.sparkSession, path, counts.schema, ["window_start", "keyword"]
    )
    return table, upsert_aggregate_stream(counts, table, config)


def start_state_map(
    reports: DataFrame, state_codes: DataFrame, path: str, config: Schedule
) -> LiveTable:
    """Start a query that updates the state map table with each state's latest report."""

    def build_map_rows(latest_reports: DataFrame) -> DataFrame:
        return state_map(latest_reports, state_codes).select(
            "province", "state", "report_date", "value"
        )

    schema = "province STRING, state STRING, report_date STRING, value BIGINT"
    table = KeyedTable(reports.sparkSession, path, schema, ["province"])
    return table, upsert_aggregate_stream(
        get_latest_state_reports(reports), table, config, build_map_rows
    )
