"""Classification metrics for hard predictions, from ``label`` and ``prediction`` columns.

Each model report is a single aggregation, either overall or grouped by `group_cols`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def count_correct_and_incorrect(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count correct and incorrect predictions, ignoring rows with a null label or prediction."""
    is_correct = F.col("label") == F.col("prediction")
    return _count_by_condition(
        predictions,
        group_cols,
        "metric",
        {"correct": is_correct, "incorrect": ~is_correct},
    )


def count_actual_and_predicted(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the actual and predicted occurrences of each class."""
    conditions = {
        "actual 1": F.col("label") == 1,
        "predicted 1": F.col("prediction") == 1,
        "actual 0": F.col("label") == 0,
        "predicted 0": F.col("prediction") == 0,
    }
    return _count_by_condition(predictions, group_cols, "measure", conditions)


def compute_confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the `CONFUSION_CELLS` over the rows whose label and prediction are both 0 or 1."""
    label = F.col("label")
    prediction = F.col("prediction")
    cell_counts = [
        F.count_if((label == actual) & (prediction == predicted)).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return (
        predictions.filter(label.isin(0, 1) & prediction.isin(0, 1))
        .groupBy(*group_cols)
        .agg(*cell_counts)
    )


def compute_hard_label_auc(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts and the ROC and precision-recall AUCs of 0/1 predictions.

    Both curves have a single interior point, so their areas have a closed form. An area is
    null if any ratio it depends on has a zero denominator.
    """
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    specificity = F.try_divide(tn, tn + fp)
    base_rate = F.try_divide(tp + fn, tp + fp + fn + tn)
    return compute_confusion_counts(predictions, group_cols).withColumns(
        {
            "roc_area": (recall + specificity) / 2,
            "pr_area": recall * precision + (1 - recall) * (precision + base_rate) / 2,
        }
    )


def find_misclassified_posts(predictions: DataFrame) -> DataFrame:
    """Return posts misclassified by any candidate, with total and incorrect candidate counts."""
    label = F.col("label")
    prediction = F.col("prediction")
    candidate_results = (
        predictions.filter(label.isNotNull() & prediction.isNotNull())
        .groupBy("post_id", "candidate")
        .agg(F.bool_or(label != prediction).alias("wrong"))
    )
    return (
        candidate_results.groupBy("post_id")
        .agg(
            F.count("*").alias("candidates"),
            F.count_if("wrong").alias("wrong_candidates"),
        )
        .filter(F.col("wrong_candidates") > 0)
        .withColumn("all_wrong", F.col("candidates") == F.col("wrong_candidates"))
    )


def _count_by_condition(
    df: DataFrame,
    group_cols: Sequence[str],
    name_column: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Return one row per group and condition with its match count as ``value``, even if zero."""
    counts = df.groupBy(*group_cols).agg(
        *(F.count_if(c).alias(name) for name, c in conditions.items())
    )
    return counts.unpivot(list(group_cols), list(conditions), name_column, "value")
