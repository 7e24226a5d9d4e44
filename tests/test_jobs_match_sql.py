"""Compare each SQL-expressible job with its reference SQL on sample, edge-case and empty data."""

import pytest

from moodwire.plans.catalog import JOBS
from tests.helpers import assert_matches_sql, get_reference_sql


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
@pytest.mark.parametrize("tables", ["sample_data", "awkward_data", "empty_data"])
def test_job_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    compared = assert_matches_sql(
        JOBS[name](spark, data_dir), data_dir, get_reference_sql(name)
    )
    assert compared or tables == "empty_data"


@pytest.mark.parametrize("name", [name for name in JOBS if not get_reference_sql(name)])
def test_job_without_reference_sql_handles_empty_tables(spark, empty_data, name):
    expected_row_counts = {
        "sentiment_model_search": 7,
        "sentiment_holdout_report": 1,
        "saved_model_report": 1,
        "tweet_csv_profile": 7,
        "run_all_jobs": 13,
    }
    assert len(JOBS[name](spark, empty_data).collect()) == expected_row_counts.get(
        name, 0
    )
