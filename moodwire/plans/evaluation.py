"""Evaluation reports on the holdout predictions logged by earlier model comparisons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.operators import curves, tallies
from moodwire.sources.tables import read_table

_CANDIDATE_KEYS = ("candidate",)


def correct_incorrect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count correct and incorrect predictions per candidate."""
    return tallies.count_correct_and_incorrect(
        _read_prediction_log(spark, data_dir), _CANDIDATE_KEYS
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actual and predicted labels per class and candidate."""
    return tallies.count_actual_and_predicted(
        _read_prediction_log(spark, data_dir), _CANDIDATE_KEYS
    )


def hard_label_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's confusion matrix, ROC AUC and PR AUC from its 0/1 predictions."""
    return tallies.compute_hard_label_auc(
        _read_prediction_log(spark, data_dir), _CANDIDATE_KEYS
    )


def misclassified_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return misclassified posts with the number of candidates that misclassified each."""
    return tallies.find_misclassified_posts(_read_prediction_log(spark, data_dir))


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's exact ROC AUC, pooling all its folds."""
    return curves.score_auc(_read_prediction_log(spark, data_dir), _CANDIDATE_KEYS)


def binned_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC per candidate and fold to within 0.003, using about 1,000 score bins."""
    auc_df = curves.binned_score_auc(
        _read_prediction_log(spark, data_dir), ["candidate", "fold"]
    )
    row_count = F.col("positives") + F.col("negatives")
    return auc_df.select("candidate", "fold", row_count.alias("n"), "auc")


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's full ROC and precision-recall curves for threshold selection."""
    return curves.roc_pr_curve(_read_prediction_log(spark, data_dir), _CANDIDATE_KEYS)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidates by mean ROC AUC across folds and flag the best and worst."""
    return curves.rank_models(
        curves.compute_mean_fold_auc(_read_prediction_log(spark, data_dir))
    )


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")
