"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from moodwire.operators.collection import collect_tweets
from moodwire.plans.catalog import JOBS
from moodwire.plans.inputs import read_statuses
from moodwire.sources.statuses import decode_lines, good_records
from moodwire.sources.tables import read_table
from tests.helpers import get_physical_plan


@pytest.fixture
def plan_of(spark, settings, sample_data):
    """Return a function that gets a job's physical plan.

    Small input splits simulate large tables, which have more partitions than there are cores.
    """
    settings({"spark.sql.files.maxPartitionBytes": "1k"})
    return lambda job: get_physical_plan(JOBS[job](spark, sample_data))


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"\bExchange (\w+)", plan)


@pytest.mark.parametrize(
    "job",
    [
        "global_totals_report",
        "state_feed_records",
        "world_case_map",
        "state_case_map",
        "feed_document_check",
        "summary_totals_check",
    ],
)
def test_feed_jobs_parse_json_once_without_shuffles(plan_of, job):
    plan = plan_of(job)
    assert plan.count("parseJson") == 1
    assert find_shuffles(plan) == []


@pytest.mark.parametrize(
    "job", ["remove_stopwords", "tfidf_features", "naive_bayes_scores"]
)
def test_row_wise_jobs_have_no_python_udfs_or_shuffles(plan_of, job):
    plan = plan_of(job)
    assert find_shuffles(plan) == [] and "Python" not in plan


def test_collector_pushes_down_filters_and_decodes_once(spark, plan_of, sample_data):
    plan = get_physical_plan(collect_tweets(read_statuses(spark, sample_data)))
    assert "EqualTo(lang,en)" in plan and "author_id" not in plan
    assert plan.count("&amp;") == 1 and find_shuffles(plan) == []

    statuses = good_records(
        decode_lines(read_table(spark, sample_data, "status_lines"))
    )
    assert get_physical_plan(collect_tweets(statuses)).count("parseJson") == 1


def test_word_counts_prune_columns_and_shuffle_partial_aggregates_once(plan_of):
    plan = plan_of("word_frequencies")
    assert (
        "ReadSchema: struct<tweet:string>" in plan
        and plan.count("regexp_extract_all") == 1
    )
    assert find_shuffles(plan) == ["hashpartitioning"] and "partial_count" in plan


def test_skewed_groups_are_reduced_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 150, Partial", plan_of("daily_top_words"))
    latest_plan = plan_of("latest_per_state")
    assert "partial_max" in latest_plan and "Window" not in latest_plan


def test_scores_are_never_broadcast(plan_of):
    assert "Broadcast" not in plan_of("roc_pr_curve")
    assert re.search("BroadcastHashJoin .* BuildRight", plan_of("binned_score_auc"))


@pytest.mark.parametrize("job", ["score_auc", "roc_pr_curve"])
def test_score_windows_are_partitioned_by_slice(plan_of, job):
    windows = re.findall(
        r"windowspecdefinition\((.*?), specifiedwindowframe", plan_of(job)
    )
    score_windows = [window for window in windows if "score#" in window]
    assert score_windows and all("slice" in window for window in score_windows)
