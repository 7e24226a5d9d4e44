"""Tests for restarts, crash recovery and late data. All statuses and lines are synthetic."""

import json
import os
import time
from datetime import datetime
from pathlib import Path

import pytest

from moodwire.operators.collection import collect_tweets
from moodwire.plans import replays, replays_sql
from moodwire.plans.catalog import JOBS
from moodwire.sources.csv_files import read_tweets
from moodwire.sources.statuses import STATUS_COLUMNS, flatten_stored_statuses
from moodwire.sources.tables import read_table, get_table_path
from moodwire.streaming import collector, live_tables
from moodwire.streaming.sinks import Schedule, write_parquet_stream
from moodwire.streaming.sources import (
    read_parquet_stream,
    read_line_stream,
    replay_table,
)
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    get_reference_sql,
    make_table,
)

NOON = datetime(2020, 4, 9, 12)


def status(
    status_id: int, text: str = "covid19 news", created_at: datetime = NOON
) -> dict:
    common_fields = {"author": {"screen_name": "ann"}, "lang": "en"}
    return {
        "status_id": status_id,
        "text": text,
        "created_at": created_at,
        **common_fields,
    }


def append_input_rows(df, input_dir: str) -> None:
    df.write.mode("append").parquet(input_dir)


class Site:
    """The input, output and checkpoint directories of a streaming job."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.progress = base_dir / "progress"
        self.inbox = str(base_dir / "inbox")
        self.output = str(base_dir / "output")
        self.schedule = Schedule(str(self.progress))

    def receive(self, *statuses: dict):
        append_input_rows(
            make_table(self.spark, "statuses", statuses).coalesce(1), self.inbox
        )
        return flatten_stored_statuses(
            read_parquet_stream(self.spark, self.inbox, "statuses")
        )

    def lose_last_commit(self) -> None:
        """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
        commits_dir = self.progress / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def site(spark, tmp_path) -> Site:
    return Site(spark, tmp_path)


def test_csv_collection_recovers_from_crash_and_keeps_source_duplicates(spark, site):
    stream = site.receive(status(1), status(1), status(2, "off topic"))
    collector.collect_to_csv(stream, site.output, site.schedule).awaitTermination()
    site.lose_last_commit()

    for stream in [site.receive(status(1), status(3))] * 2:
        collector.collect_to_csv(stream, site.output, site.schedule).awaitTermination()
    assert_rows_equal(
        read_tweets(spark, site.output).select("tweet_id"), [(1,), (1,), (1,), (3,)]
    )


def test_archive_upsert_keeps_latest_row_per_id_after_crash(spark, site):
    old_df = make_table(
        spark,
        "tweet_archive",
        [{"tweet_id": n, "tweet": "old"} for n in (1, 9, 9, 2**60)],
    )
    for batch in ([status(1), status(2), status(2)], [status(2), status(3)]):
        archive = collector.open_archive(spark, site.output, initial=old_df)
        query = collector.collect_to_archive(
            site.receive(*batch), archive, site.schedule
        )
        query.awaitTermination()
        site.lose_last_commit()

    upserted = [(tweet_id, "covid19 news") for tweet_id in (1, 2, 3)]
    assert_rows_equal(
        archive.read().select("tweet_id", "tweet"),
        [*upserted, (9, "old"), (2**60, "old")],
    )


def test_word_counts_update_per_batch_without_double_counting_after_crash(spark, site):
    stop_words = make_table(spark, "stop_words", [{"word": "the"}])

    def run_word_counts(*statuses: dict) -> dict[str, int]:
        tweets = collect_tweets(site.receive(*statuses))
        table, query = live_tables.start_word_counts(
            tweets, stop_words, site.output, site.schedule
        )
        query.awaitTermination()
        return dict(table.read().collect())

    assert run_word_counts(status(1, "the covid19 news")) == {"covid19": 1, "news": 1}
    site.lose_last_commit()
    assert run_word_counts(status(2, "Covid19 masks")) == {
        "covid19": 2,
        "news": 1,
        "masks": 1,
    }


def test_late_status_is_counted_in_its_event_time_window(site):
    later = datetime(2021, 1, 1, 0, 10)
    for created_at in (NOON, later, datetime(2020, 4, 9, 12, 9, 59)):
        stream = site.receive(status(1, created_at=created_at))
        table, query = live_tables.start_keyword_windows(
            stream, site.output, site.schedule
        )
        query.awaitTermination()
    assert_rows_equal(table.read(), [(NOON, "Covid19", 2), (later, "Covid19", 1)])


def test_state_map_retains_reports_received_while_lookup_was_empty(spark, site):
    def run_state_map(report_date: str, codes: list[dict]):
        report = {"province": "Avon", "report_date": report_date, "confirmed": 5}
        append_input_rows(
            make_table(spark, "state_reports", [report]).coalesce(1), site.inbox
        )
        reports = read_parquet_stream(spark, site.inbox, "state_reports")
        lookup = make_table(spark, "state_codes", codes)
        table, query = live_tables.start_state_map(
            reports, lookup, site.output, site.schedule
        )
        query.awaitTermination()
        return table.read()

    assert_rows_equal(run_state_map("2020-04-02", []), [])
    after_late_report = run_state_map("2020-04-01", [{"state": "Avon", "code": "AV"}])
    assert_rows_equal(after_late_report, [("Avon", "AV", "2020-04-02", 5)])


def test_lines_are_routed_to_statuses_or_quarantine(spark, site, awkward_data):
    valid_dir = f"{site.output}/good"
    quarantine_dir = f"{site.output}/bad"
    for _ in range(2):
        lines = replay_table(spark, awkward_data, "status_lines", deliveries=2)
        collector.quarantine_bad_records(
            lines, valid_dir, quarantine_dir, site.schedule
        ).awaitTermination()
        site.lose_last_commit()

    statuses = spark.read.parquet(valid_dir).select("line_id", *STATUS_COLUMNS)
    assert_matches_sql(statuses, awkward_data, replays_sql.STATUS_STREAM)
    quarantined = spark.read.parquet(quarantine_dir).select(
        "line_id", "reason", "payload"
    )
    assert_matches_sql(quarantined, awkward_data, replays_sql.QUARANTINE_BAD_RECORDS)


def test_running_collector_ingests_new_files_and_reports_invalid_lines(spark, site):
    line = json.dumps(
        {"id": 7, "text": "covid19", "user": {"screen_name": "ann"}, "lang": "en"}
    )
    Path(site.inbox).mkdir()
    statuses = collector.decode_status_stream(read_line_stream(spark, site.inbox))
    stream_config = Schedule(str(site.progress), every="0 seconds")
    query = collector.collect_to_csv(statuses, site.output, stream_config)
    try:
        for index, content in enumerate(
            [f"{line}\n\n{line[:-1]}\n", f'{{"limit":1}}\n{line}\n']
        ):
            temp_file = Path(site.inbox, f".{index}")
            temp_file.write_text(content)
            temp_file.rename(Path(site.inbox, f"{index}.jsonl"))
            query.processAllAvailable()
    finally:
        query.stop()

    assert_rows_equal(read_tweets(spark, site.output).select("tweet_id"), [(7,), (7,)])
    assert collector.failed_lines(query) == {
        "malformed": 1,
        "no_id": 1,
        "no_text": 0,
        "no_user": 0,
    }


def test_single_file_table_is_fully_replayed_in_multiple_micro_batches(
    spark, site, tiny_data
):
    stream = replay_table(spark, tiny_data, "state_reports", deliveries=2)
    query = write_parquet_stream(stream, site.output, site.schedule)
    query.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 2
    assert_rows_equal(
        spark.read.parquet(site.output), read_table(spark, tiny_data, "state_reports")
    )


@pytest.fixture(scope="module")
def partitioned_data(spark, tiny_data, tmp_path_factory) -> str:
    """Return a directory of the tiny tables, with each streamed table partitioned by a column."""
    data_dir = tmp_path_factory.mktemp("partitioned")
    hour_expr = "hour(received_at) AS hour"
    for name, column in [
        ("statuses", "lang"),
        ("state_reports", "province"),
        ("status_lines", ""),
    ]:
        df = read_table(spark, tiny_data, name)
        writer = (df if column else df.selectExpr("*", hour_expr)).write
        writer.partitionBy(column or "hour").parquet(
            get_table_path(str(data_dir), name)
        )
    for path in Path(tiny_data).iterdir():
        if not (data_dir / path.name).exists():
            (data_dir / path.name).symlink_to(path)
    return str(data_dir)


@pytest.mark.parametrize(
    "job", [job for job in JOBS if JOBS[job].__module__ == replays.__name__]
)
def test_replay_of_partitioned_table_matches_reference_sql(
    spark, tiny_data, partitioned_data, job
):
    assert assert_matches_sql(
        JOBS[job](spark, partitioned_data), tiny_data, get_reference_sql(job)
    )


def test_month_old_file_arriving_after_restart_is_ingested_once(spark, site):
    Path(site.inbox).mkdir()
    for tweet_id, age_in_days in [(1, 0), (2, 30), (3, 6)]:
        record = {
            "id": tweet_id,
            "text": "covid19",
            "user": {"screen_name": "ann"},
            "lang": "en",
        }
        file = Path(site.inbox, f"{tweet_id}.jsonl")
        file.write_text(json.dumps(record))
        os.utime(file, (time.time() - age_in_days * 86_400,) * 2)
        statuses = collector.decode_status_stream(read_line_stream(spark, site.inbox))
        collector.collect_to_csv(
            statuses, site.output, site.schedule
        ).awaitTermination()
    assert_rows_equal(
        read_tweets(spark, site.output).select("tweet_id"), [(1,), (2,), (3,)]
    )


def test_monitored_collection_recovers_all_outputs_after_crash(
    spark, site, awkward_data
):
    output_dirs = [f"{site.output}/{name}" for name in ("csv", "quarantine", "counts")]
    collection = collector.MonitoredCollection(*output_dirs)
    lines = replay_table(spark, awkward_data, "status_lines", deliveries=2)
    collection.start(lines, site.schedule).awaitTermination()
    site.lose_last_commit()
    # Simulate a crash after the task files were written but before the job commit moved them.
    temp_dir = Path(site.output, "counts/batch=1/_temporary/0/task_1_0001_m_000000")
    temp_dir.mkdir(parents=True)
    for file in Path(site.output, "counts/batch=1").glob("part-*"):
        file.rename(temp_dir / file.name)
    collection.start(lines, site.schedule).awaitTermination()

    quarantined = spark.read.parquet(collection.quarantine).select(
        "line_id", "reason", "payload"
    )
    for output_df, sql in [
        (read_tweets(spark, collection.tweets_csv), replays_sql.COLLECT_TWEETS_STREAM),
        (quarantined, replays_sql.QUARANTINE_BAD_RECORDS),
        (collection.hourly_outcomes(spark), replays_sql.MONITORED_COLLECTION),
    ]:
        assert assert_matches_sql(output_df, awkward_data, sql)
