import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from moodwire.operators import curves, tallies
from moodwire.plans import evaluation
from moodwire.plans.evaluation_sql import EXACT_FOLD_AUC
from tests.helpers import assert_rows_equal, pairwise_auc, run_sql


def test_counts_and_auc_match_known_confusion_matrix(spark):
    rows = [(1.0, 1.0)] * 110 + [(0.0, 1.0)] * 3 + [(1.0, 0.0)] * 2 + [(0.0, 0.0)] * 12
    df = spark.createDataFrame(rows, "label DOUBLE, prediction DOUBLE")

    assert_rows_equal(
        tallies.count_correct_and_incorrect(df), [("correct", 122), ("incorrect", 5)]
    )
    marginals = {"actual 1": 112, "predicted 1": 113, "actual 0": 15, "predicted 0": 14}
    assert_rows_equal(tallies.count_actual_and_predicted(df), marginals.items())

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="prediction")
    aucs = [
        evaluator.setMetricName(name).evaluate(df)
        for name in ("areaUnderROC", "areaUnderPR")
    ]
    assert aucs == pytest.approx([0.891071, 0.972634], abs=1e-6)
    assert_rows_equal(tallies.compute_hard_label_auc(df), [(110, 3, 2, 12, *aucs)])


def test_exact_auc_and_roc_pr_curve_match_brute_force(spark):
    rng = random.Random(1)
    rows = [(float(n % 2), rng.randint(0, 200) / 7 + n % 2 * 3) for n in range(600)]
    df = spark.createDataFrame(rows, "label DOUBLE, score DOUBLE")
    assert_rows_equal(curves.score_auc(df), [(300, 300, pairwise_auc(rows))])

    expected_points = []
    for position, threshold in enumerate(
        sorted({s for _, s in rows}, reverse=True), start=1
    ):
        labels_above = [label for label, score in rows if score >= threshold]
        tp = labels_above.count(1)
        fp = labels_above.count(0)
        expected_points.append(
            (position, threshold, tp, fp, tp / 300, fp / 300, tp / len(labels_above))
        )
    assert_rows_equal(curves.roc_pr_curve(df), expected_points)


def test_binned_auc_approximates_exact_for_clustered_tied_and_imbalanced_data(spark):
    rng = random.Random(2)
    score_samplers = {
        "spread": lambda label: rng.gauss(label, 1),
        "crowded": lambda label: 0.5 + 1e-12 * rng.gauss(label, 1),
        "beside_a_tie": lambda label: 0.5 + label * 1e-9 * rng.random(),
        "below_a_tie": lambda label: 0.5 - label * 1e-9 * rng.random(),
        "huge": lambda label: 10 ** rng.gauss(20 * label, 40),
    }
    rows = [
        (name, rows_per_positive, float(label), sample_score(label))
        for name, sample_score in score_samplers.items()
        for rows_per_positive in (2, 2000)
        for label in (n % rows_per_positive == 0 for n in range(8000))
    ]
    df = spark.createDataFrame(
        rows, "shape STRING, rarity INT, label DOUBLE, score DOUBLE"
    )
    exact = sorted(curves.score_auc(df, ["shape", "rarity"]).collect())
    binned = sorted(curves.binned_score_auc(df, ["shape", "rarity"]).collect())
    assert [row[:-1] for row in binned] == [row[:-1] for row in exact]
    assert [row.auc for row in binned] == pytest.approx(
        [row.auc for row in exact], abs=0.003
    )


@pytest.mark.parametrize("tables", ["sample_data", "awkward_data"])
def test_binned_auc_approximates_exact_sql_for_logged_folds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = sorted(run_sql(data_dir, EXACT_FOLD_AUC)[1])
    binned = sorted(evaluation.binned_score_auc(spark, data_dir).collect())
    assert [row[:3] for row in binned] == [
        (c, fold, p + n) for c, fold, p, n, _ in exact
    ]
    assert [row.auc for row in binned] == pytest.approx(
        [row[-1] for row in exact], abs=0.003
    )


def test_rank_models_breaks_best_and_worst_ties_by_lowest_candidate_id(spark):
    candidate_aucs = [(1, 0.6 + 1e-12), (2, 0.9), (3, 0.9 + 1e-12), (4, 0.6)]
    ranked_df = curves.rank_models(
        spark.createDataFrame(candidate_aucs, "candidate INT, avg_auc DOUBLE")
    )
    assert_rows_equal(
        ranked_df.drop("avg_auc"),
        [
            (2, 1, True, False),
            (3, 2, False, False),
            (1, 3, False, True),
            (4, 4, False, False),
        ],
    )
