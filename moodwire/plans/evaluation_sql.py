"""DuckDB reference queries that the tests compare with the evaluation job results."""

_VALID_PREDICTIONS = (
    "(SELECT * FROM prediction_log WHERE label IN (0, 1) AND isfinite(score))"
)


def _roc_auc_sql(keys: str) -> str:
    """Build a query for ROC AUC grouped by `keys`, using the mean ranks of the positive rows."""
    return f"""
        SELECT {keys}, count(*) FILTER (label = 1) AS positives,
               count(*) FILTER (label = 0) AS negatives,
               (sum(mean_rank) FILTER (label = 1) - positives * (positives + 1) / 2)
                   / nullif(positives * negatives, 0) AS auc
        FROM (
            SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
            FROM {_VALID_PREDICTIONS}
            WINDOW by_score AS (PARTITION BY {keys} ORDER BY score)
        )
        GROUP BY {keys}"""


CORRECT_INCORRECT = """
UNPIVOT (
    SELECT candidate, count(*) FILTER (label = prediction) AS correct,
           count(*) FILTER (label <> prediction) AS incorrect
    FROM prediction_log
    GROUP BY candidate
) ON correct, incorrect INTO NAME metric VALUE value
"""

ACTUAL_VS_PREDICTED = """
UNPIVOT (
    SELECT candidate,
           count(*) FILTER (label = 1) AS "actual 1",
           count(*) FILTER (prediction = 1) AS "predicted 1",
           count(*) FILTER (label = 0) AS "actual 0",
           count(*) FILTER (prediction = 0) AS "predicted 0"
    FROM prediction_log
    GROUP BY candidate
) ON COLUMNS(* EXCLUDE (candidate)) INTO NAME measure VALUE value
"""

HARD_LABEL_AREAS = """
SELECT candidate, tp, fp, fn, tn, (r + s) / 2 AS roc_area, r * p + (1 - r) * (p + b) / 2 AS pr_area
FROM (
    SELECT candidate,
           count(*) FILTER (label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (label = 1 AND prediction = 0) AS fn,
           count(*) FILTER (label = 0 AND prediction = 0) AS tn,
           tp / nullif(tp + fp, 0) AS p, tp / nullif(tp + fn, 0) AS r,
           tn / nullif(tn + fp, 0) AS s, (tp + fn) / count(*) AS b
    FROM prediction_log
    WHERE label IN (0, 1) AND prediction IN (0, 1)
    GROUP BY candidate
)
"""

MISCLASSIFIED_POSTS = """
SELECT post_id, count(DISTINCT candidate) AS candidates,
       count(DISTINCT candidate) FILTER (label <> prediction) AS wrong_candidates,
       candidates = wrong_candidates AS all_wrong
FROM prediction_log
WHERE label IS NOT NULL AND prediction IS NOT NULL
GROUP BY post_id
HAVING wrong_candidates > 0
"""

SCORE_AUC = _roc_auc_sql("candidate")

# The exact AUC values that `binned_score_auc` approximates.
EXACT_FOLD_AUC = _roc_auc_sql("candidate, fold")

ROC_PR_CURVE = f"""
SELECT candidate, position, threshold, tp, fp, tp / nullif(positives, 0) AS recall,
       fp / nullif(negatives, 0) AS false_positive_rate, tp / (tp + fp) AS precision
FROM (
    SELECT DISTINCT candidate, dense_rank() OVER downwards AS position, score AS threshold,
           count(*) FILTER (label = 1) OVER downwards AS tp,
           count(*) FILTER (label = 0) OVER downwards AS fp,
           count(*) FILTER (label = 1) OVER (PARTITION BY candidate) AS positives,
           count(*) FILTER (label = 0) OVER (PARTITION BY candidate) AS negatives
    FROM {_VALID_PREDICTIONS}
    WINDOW downwards AS (PARTITION BY candidate ORDER BY score DESC)
)
"""

MODEL_LEADERBOARD = f"""
SELECT *, (row_number() OVER (ORDER BY round(avg_auc, 9) DESC, candidate))::INT AS position,
       position = 1 AS is_best,
       row_number() OVER (ORDER BY round(avg_auc, 9), candidate) = 1 AS is_worst
FROM (
    SELECT candidate, count(*)::INT AS folds, avg(auc) AS avg_auc
    FROM ({EXACT_FOLD_AUC})
    WHERE auc IS NOT NULL
    GROUP BY candidate
)
"""
