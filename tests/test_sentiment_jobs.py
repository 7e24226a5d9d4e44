"""Tests for the model training jobs, based on holdout accuracy and training objectives."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from moodwire.ml import search
from moodwire.ml.store import load_model
from moodwire.plans import sentiment, sentiment_sql, training_data
from moodwire.plans.catalog import JOBS
from moodwire.plans.daily_run import run_all_jobs
from moodwire.plans.training_data_sql import FITTED_FEATURES, TRAINING_FILE_LOAD
from tests.helpers import assert_rows_equal, pairwise_auc, run_sql, get_reference_sql

TWEETS_WITH_TEXT = "SELECT tweet_id, tweet FROM tweet_archive WHERE tweet IS NOT NULL"


@pytest.mark.parametrize(
    ("job", "min_area", "min_accuracy"),
    [
        ("logistic_regression_holdout", 0.72, 0.64),
        ("naive_bayes_holdout", 0.74, 0.65),
        ("random_forest_holdout", 0.65, 0.55),
    ],
)
def test_holdout_metrics_meet_thresholds(
    spark, sample_data, job, min_area, min_accuracy
):
    rows = JOBS[job](spark, sample_data).collect()
    assert_rows_equal(
        [row[:4] for row in rows], training_data.random_split(spark, sample_data)
    )
    assert all(row.predicted == (4 if row.p_positive > 0.5 else 0) for row in rows)

    test_rows = [row for row in rows if row.split == "test"]
    assert (
        min_area
        < pairwise_auc((row.target == 4, row.p_positive) for row in test_rows)
        < 0.95
    )
    assert sum(row.predicted == row.target for row in test_rows) > min_accuracy * len(
        test_rows
    )


class LogisticObjective:
    """Elastic net log loss on dense, standardized features, with a proximal gradient solver."""

    def __init__(self, data_dir: str):
        def run_query(select_sql: str) -> list[tuple]:
            return run_sql(data_dir, f"WITH {FITTED_FEATURES} {select_sql}")[1]

        self.buckets = sorted(
            bucket for (bucket,) in run_query("SELECT bucket FROM idf WHERE idf > 0")
        )
        posts = run_query("""
            SELECT polarity, list((bucket, tf * idf.idf)) FILTER (idf.idf > 0)
            FROM posts LEFT JOIN posts_tf USING (row_id) LEFT JOIN idf USING (bucket)
            GROUP BY row_id, polarity""")
        features = np.zeros((len(posts), len(self.buckets)))
        column_by_bucket = {bucket: index for index, bucket in enumerate(self.buckets)}
        for row, (_, entries) in enumerate(posts):
            for bucket, weight in entries or []:
                features[row, column_by_bucket[bucket]] = weight
        self.labels = np.array([polarity == 4 for polarity, _ in posts])
        self.means = features.mean(axis=0)
        self.deviations = features.std(axis=0, ddof=1)
        self.features = (features - self.means) / self.deviations

    def at(
        self, intercept: float, w: np.ndarray, reg_param: float, l1_ratio: float
    ) -> float:
        margins = self.features @ w + intercept
        loss = np.mean(np.logaddexp(0, margins) - self.labels * margins)
        return loss + reg_param * (
            l1_ratio * np.abs(w).sum() + (1 - l1_ratio) * (w @ w) / 2
        )

    def minimum(self, reg_param: float, l1_ratio: float, step: float = 0.5) -> float:
        intercept, w = 0.0, np.zeros(len(self.buckets))
        for _ in range(1000):
            errors = 1 / (1 + np.exp(-(self.features @ w + intercept))) - self.labels
            intercept -= step * errors.mean()
            w = w - step * (
                errors @ self.features / len(errors) + reg_param * (1 - l1_ratio) * w
            )
            w = np.sign(w) * np.maximum(np.abs(w) - step * reg_param * l1_ratio, 0)
        return self.at(intercept, w, reg_param, l1_ratio)


@pytest.fixture(scope="module")
def objective(sample_data) -> LogisticObjective:
    return LogisticObjective(sample_data)


def test_exported_coefficients_minimize_objective(spark, sample_data, objective):
    exported = dict(sentiment.logistic_regression_weights(spark, sample_data).collect())
    assert sorted(exported) == [-1, *objective.buckets]
    weights = np.array([exported[bucket] for bucket in objective.buckets])
    intercept = exported[-1] + weights @ objective.means
    actual_loss = objective.at(intercept, weights * objective.deviations, 0.01, 0.1)
    assert actual_loss == pytest.approx(objective.minimum(0.01, 0.1), rel=1e-3)


def test_training_loss_decreases_from_label_entropy_to_near_minimum(
    spark, sample_data, objective
):
    rows = sorted(sentiment.logistic_training_curve(spark, sample_data).collect())
    pos_rate = objective.labels.mean()
    entropy = -pos_rate * math.log(pos_rate) - (1 - pos_rate) * math.log(1 - pos_rate)

    assert len(rows) == 44
    for index, params in enumerate(
        [(0.01, 0.1), (0.01, 0.4), (0.04, 0.1), (0.04, 0.4)], 1
    ):
        curve = [row.objective for row in rows if row[:3] == (index, *params)]
        assert len(curve) == 11 and curve[0] == pytest.approx(entropy)
        assert all(current <= previous for previous, current in pairwise(curve))
        assert 1 - 1e-6 < curve[-1] / objective.minimum(*params) < 1.02


@pytest.fixture(scope="module")
def run(spark, sample_data, tmp_path_factory):
    """Run all the main jobs once and return the output directory and per-job row counts."""
    output = tmp_path_factory.mktemp("run")
    return output, dict(run_all_jobs(spark, sample_data, str(output)).collect())


def stored(spark, run, job: str) -> list:
    return sorted(spark.read.parquet(str(run[0] / job)).collect())


def test_run_all_jobs_returns_row_count_per_job(sample_data, run):
    _, tweets = run_sql(sample_data, TWEETS_WITH_TEXT)
    expected = {"sentiment_model_search": 7, "sentiment_holdout_report": 1}
    expected["score_tweets"] = len(tweets)
    for job in run[1].keys() - expected.keys():
        expected[job] = len(run_sql(sample_data, get_reference_sql(job))[1])
    assert run[1] == expected and len(expected) == 13


def test_run_all_jobs_is_idempotent(spark, sample_data, run):
    model_jobs = ("sentiment_model_search", "sentiment_holdout_report", "score_tweets")
    before = [stored(spark, run, job) for job in model_jobs]
    assert dict(run_all_jobs(spark, sample_data, str(run[0])).collect()) == run[1]
    for job, rows in zip(model_jobs, before):
        assert_rows_equal(stored(spark, run, job), rows)


def test_model_search_ranks_seven_candidates(spark, run):
    leaderboard = stored(spark, run, "sentiment_model_search")
    assert [row.model for row in leaderboard] == [
        "LogisticRegression[0.01, 0.1]",
        "LogisticRegression[0.01, 0.4]",
        "LogisticRegression[0.04, 0.1]",
        "LogisticRegression[0.04, 0.4]",
        "RandomForestClassifier[]",
        "NaiveBayes[0.4]",
        "NaiveBayes[1.0]",
    ]
    aucs = [row.avg_auc for row in leaderboard]
    assert min(aucs) > 0.65 and 0.74 < max(aucs) < 0.95
    assert [row.avg_auc for row in leaderboard if row.is_best] == [max(aucs)]
    assert [row.avg_auc for row in leaderboard if row.is_worst] == [min(aucs)]


def test_holdout_report_evaluates_saved_best_model_on_test_split(
    spark, sample_data, run
):
    (report,) = stored(spark, run, "sentiment_holdout_report")
    (best_name,) = (
        row.model for row in stored(spark, run, "sentiment_model_search") if row.is_best
    )
    model = load_model(spark, str(run[0] / "model"))
    rows = model.score_tweets(
        training_data.random_split(spark, sample_data), "text"
    ).collect()
    test_rows = [
        (row.target == 4, row.p_positive) for row in rows if row.split == "test"
    ]

    tp, fp, fn, tn = (
        sum((is_positive, p > 0.5) == cell for is_positive, p in test_rows)
        for cell in [(True, True), (False, True), (True, False), (False, False)]
    )
    precision, recall = tp / (tp + fp), tp / (tp + fn)
    hard_roc = (recall + tn / (tn + fp)) / 2
    hard_pr = (
        recall * precision + (1 - recall) * (precision + (tp + fn) / len(test_rows)) / 2
    )
    counts = (tp + tn, fp + fn, tp + fn, fp + tn, tp + fp, fn + tn, tp)
    expected = (
        best_name,
        len(rows),
        len(test_rows),
        pairwise_auc(test_rows),
        hard_roc,
        hard_pr,
        *counts,
    )
    assert_rows_equal([report], [expected])
    assert 0.74 < report.auc < 0.95 and report.correct > 0.65 * report.test_rows


def test_reports_use_saved_model_without_retraining(
    spark, sample_data, run, monkeypatch
):
    monkeypatch.delattr(search, "cross_validate")
    model_path = str(run[0] / "model")
    holdout_report = sentiment.sentiment_holdout_report(spark, sample_data, model_path)
    assert_rows_equal(holdout_report, stored(spark, run, "sentiment_holdout_report"))

    (report,) = sentiment.saved_model_report(spark, sample_data, model_path).collect()
    leaderboard = sorted(
        stored(spark, run, "sentiment_model_search"), key=lambda row: row.avg_auc
    )
    assert report[:3] == (
        leaderboard[-1].model,
        leaderboard[-1].avg_auc,
        leaderboard[0].model,
    )
    _, eval_rows = run_sql(
        sample_data, f"FROM ({TRAINING_FILE_LOAD}) WHERE target IN (0, 4)"
    )
    posts = spark.createDataFrame(eval_rows, "line_id LONG, tweet STRING, target INT")
    scored = load_model(spark, model_path).score_tweets(posts).collect()
    confusion_matrix = Counter(
        (row.target == 4, row.p_positive > 0.5) for row in scored
    )
    assert report[5:9] == tuple(
        confusion_matrix[cell] for cell in [(1, 1), (0, 1), (1, 0), (0, 0)]
    )
    assert report.auc == pytest.approx(
        pairwise_auc((r.target == 4, r.p_positive) for r in scored)
    )
    assert 0.74 < report.auc < 0.95 and report.tp + report.tn > 0.65 * len(eval_rows)


def test_best_model_broadly_agrees_with_naive_bayes_on_tweets(spark, sample_data, run):
    _, naive_bayes_scores = run_sql(sample_data, sentiment_sql.NAIVE_BAYES_SCORES)
    positive_ids = {
        tweet_id for tweet_id, log_odds, _ in naive_bayes_scores if log_odds > 0
    }
    scored = stored(spark, run, "score_tweets")
    _, tweets = run_sql(sample_data, TWEETS_WITH_TEXT)

    assert_rows_equal([row[:2] for row in scored], tweets)
    assert all(
        (row.sentiment == "positive") == (row.p_positive > 0.5) for row in scored
    )
    assert (
        pairwise_auc((row.tweet_id in positive_ids, row.p_positive) for row in scored)
        > 0.72
    )
