"""Test reports against hand-computed results on a small synthetic dataset."""

import json
from datetime import date, datetime

import pytest

from moodwire.plans.catalog import JOBS
from tests.helpers import assert_rows_equal, write_tables

NOON = datetime(2020, 4, 9, 12)

SUMMARY = {
    "Global": {
        "NewConfirmed": 5,
        "TotalConfirmed": 100,
        "TotalDeaths": "n/a",
        "Other": 1,
    },
    "Countries": [
        {"TotalConfirmed": 40},
        {"TotalConfirmed": 40},
        {"TotalConfirmed": "7"},
        None,
    ],
}
TIMELINE = [
    ("a", " 12.7 "),
    ("a", "-2"),
    ("a", "1,204"),
    ("b", "3000000000"),
    (None, "+1"),
]
POLL = [("a", "2147483647", "n/a"), ("a", "2147483647", "3"), ("a ", "", None)]
REPORTS = [
    ("2020-04-01", 10),
    ("2020-04-01T00:00:00Z", 8),
    ("2020-02-30", 1),
    ("2020-04-05", 6),
]
POSTS = [
    (None, "de"),
    ("RT covid19", "EN"),
    ("RT covid 19", "en"),
    ("@a @b COVID19 ALERT", "en"),
    ("@a @b ###covid19", "en"),
    ("#a #covid19 &#62;", "en"),
    ("@a #b #covid19 &#39;", "en"),
    ("coronavirus", "en"),
]

EXPECTED = {
    "global_totals_report": [(1, NOON, 5, 100, None, None)],
    "summary_totals_check": [(1, 3, 80, 100, 20), (2, 0, None, None, None)],
    "cases_by_date": [(4, "a", 10), (4, "b", None), (4, None, 1)],
    "cases_vs_recovered": [(1, "a", 4_294_967_294, 3), (1, "a ", None, None)],
    "state_daily_new_cases": [
        ("Avon", date(2020, 4, 1), 8, None, None),
        ("Avon", date(2020, 4, 5), 6, date(2020, 4, 1), -2),
    ],
    "collection_funnel": [
        (NOON.date(), outcome, 2 if outcome == "accepted" else 1)
        for outcome in "unusable language off_topic retweet mentions hashtags accepted".split()
    ],
}


@pytest.fixture(scope="module")
def worked_data(spark, tmp_path_factory) -> str:
    timeline = {"data": [{"date": day, "cases": cases} for day, cases in TIMELINE]}
    responses = [
        ("summary", json.dumps(SUMMARY)),
        ("summary", '{"Countries": []}'),
        ("summary", json.dumps(SUMMARY)[:-1]),
        ("timeline", json.dumps(timeline)),
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("worked"),
        feed_documents=[
            (n, feed, NOON, body) for n, (feed, body) in enumerate(responses, 1)
        ],
        case_timeline=[
            (1, NOON, "AV", day, cases, None, recovered)
            for day, cases, recovered in POLL
        ],
        state_reports=[
            (1, NOON, "Avon", day, confirmed, 0) for day, confirmed in REPORTS
        ],
        statuses=[
            (n, NOON, text, None, 1, ("ann",), "web", lang)
            for n, (text, lang) in enumerate(POSTS)
        ],
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_expected_rows(spark, worked_data, job):
    assert_rows_equal(JOBS[job](spark, worked_data), EXPECTED[job])
