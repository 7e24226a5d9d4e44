"""Tests for the CLI, the shared working directory and job logging."""

import json
import logging
from types import SimpleNamespace

import pytest

from moodwire import workspace
from moodwire.cli import main
from moodwire.plans.case_reports_sql import SUMMARY_COUNTRY_RECORDS
from moodwire.plans.catalog import JOBS
from moodwire.plans.training_data_sql import TRAINING_FILE_LOAD
from moodwire.sources.csv_files import read_tweets
from moodwire.sources.imports import FILE_KINDS
from moodwire.sources.tables import read_table
from tests.helpers import assert_rows_equal, run_sql


def test_list_command_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    listed = dict(line.split(": ", 1) for line in capsys.readouterr().out.splitlines())
    assert listed.keys() == JOBS.keys() and all(
        text.endswith(".") for text in listed.values()
    )


def test_run_command_accepts_options_and_writes_output(spark, tiny_data, tmp_path):
    output = str(tmp_path / "result")
    options = ["--data", tiny_data, "--output", output, "--option", "pattern", "(?s).+"]
    main(["run", "remove_pattern", *options])
    assert {row.stripped for row in spark.read.parquet(output).collect()} - {None} == {
        ""
    }


@pytest.mark.parametrize(
    "option", [("colour", "red"), ("batches", "many"), ("data_dir", "x")]
)
def test_invalid_option_error_lists_valid_options(option):
    with pytest.raises(SystemExit, match="takes .'batches', 'output'."):
        main(["run", "country_latest_upsert", "--data", "unread", "--option", *option])


@pytest.mark.parametrize(
    ("kind", "content", "expected"),
    [
        ("state_codes_csv", "State,Code\nAvon,NA\n", [("Avon", "NA")]),
        ("stop_words_text", "The\n\nthe \nof\n", [("the",), ("of",)]),
        (
            "training_csv",
            '"4","7","d","q","ann","a ""b"""\nx,8,d,q,bo,\n',
            [(7, 4, "d", "q", "ann", 'a "b"'), (8, None, "d", "q", "bo", None)],
        ),
        (
            "tweets_csv",
            "Tweet,Matched Keywords,Date,User,Source,Tweet ID,Tweet URL\nhi,,,ann,web,7,u\n",
            [(7, "hi", None, None, "ann", "web", "u")],
        ),
    ],
)
def test_import_command_loads_files_into_tables(
    spark, tmp_path, kind, content, expected
):
    (tmp_path / "file").write_text(content)
    main(["import", kind, str(tmp_path / "file"), "--data", str(tmp_path)])
    assert_rows_equal(read_table(spark, str(tmp_path), FILE_KINDS[kind][0]), expected)


def test_collect_command_is_idempotent(spark, tmp_path):
    # A synthetic status.
    status = {
        "id": 7,
        "text": "new masks",
        "user": {"screen_name": "ann"},
        "lang": "en",
    }
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "first.jsonl").write_text(json.dumps(status))
    dir_args = [
        f"--{name}={tmp_path / name}" for name in ("lines", "output", "checkpoint")
    ]
    for _ in range(2):
        main(["collect", *dir_args, "--keywords", "Mask", "Soap"])
    tweets = read_tweets(spark, str(tmp_path / "output"))
    assert_rows_equal(tweets.select("tweet_id", "matched_keywords"), [(7, "Mask")])


def test_collect_command_with_monitor_quarantines_malformed_lines(spark, tmp_path):
    # A synthetic status, a keep-alive and a truncated line.
    status = {"id": 7, "text": "covid19", "user": {"screen_name": "ann"}, "lang": "en"}
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "first.jsonl").write_text(json.dumps(status) + '\n\n{"id": 8')
    dir_names = ("lines", "output", "checkpoint", "monitor")
    main(["collect", *(f"--{name}={tmp_path / name}" for name in dir_names)])

    assert_rows_equal(
        read_tweets(spark, f"{tmp_path}/output").select("tweet_id"), [(7,)]
    )
    quarantine = spark.read.parquet(f"{tmp_path}/monitor/quarantine")
    assert_rows_equal(
        quarantine.select("payload", "reason"), [('{"id": 8', "malformed")]
    )
    counts = spark.read.parquet(f"{tmp_path}/monitor/counts").select("outcome", "n")
    assert_rows_equal(counts, [("accepted", 1), ("keep_alive", 1), ("malformed", 1)])


@pytest.mark.parametrize(
    ("job", "counted"),
    [
        ("country_confirmed_report", [SUMMARY_COUNTRY_RECORDS]),
        ("clean_tweets", ["FROM tweet_archive"]),
        ("training_file_load", ["FROM training_lines", TRAINING_FILE_LOAD]),
    ],
)
def test_load_jobs_log_row_counts(spark, awkward_data, caplog, job, counted):
    with caplog.at_level(logging.INFO, "moodwire"):
        JOBS[job](spark, awkward_data)
    logged_counts = [
        int(word) for word in caplog.messages[-1].split() if word.isdigit()
    ]
    assert logged_counts == [len(run_sql(awkward_data, sql)[1]) for sql in counted]


def test_materialize_writes_to_shared_directory(spark):
    materialized = workspace.materialize(spark.range(3), "numbers")
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        path.startswith(f"file://{shared_dir}/") for path in materialized.inputFiles()
    )
    assert_rows_equal(materialized, [(0,), (1,), (2,)])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
