"""Model selection by cross-validation, and evaluation of the selected model."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import add, or_

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from moodwire.execution import map_concurrently
from moodwire.ml.features import TrainingSet, compute_fold_statistics
from moodwire.ml.forest import RandomForest
from moodwire.ml.logistic import LogisticRegression
from moodwire.ml.models import Classifier, SentimentModel
from moodwire.ml.naive_bayes import NaiveBayes
from moodwire.ml.splits import assign_fold
from moodwire.operators.curves import (
    TIE_DECIMALS,
    rank_models,
    compute_mean_fold_auc,
    score_auc,
)
from moodwire.operators.tallies import CONFUSION_CELLS, compute_hard_label_auc
from moodwire.sources.tables import create_small_dataframe
from moodwire.workspace import checkpointed

FOLDS = 3

# Hyperparameter values for the grid search.
PENALTIES = (0.01, 0.04)
L1_SHARES = (0.1, 0.4)
SMOOTHINGS = (0.4, 1.0)


@dataclass(frozen=True)
class SearchResult:
    """The leaderboard, and the best candidate refitted on all examples used in the search."""

    leaderboard: DataFrame
    model: SentimentModel

    @property
    def best(self) -> Row:
        return self.leaderboard.filter("is_best").first()

    @property
    def worst(self) -> Row:
        return self.leaderboard.filter("is_worst").first()


def build_logistic_grid() -> list[LogisticRegression]:
    """Return a logistic regression for each combination of penalty and L1 ratio."""
    return [LogisticRegression(*params) for params in product(PENALTIES, L1_SHARES)]


def build_param_grid() -> list[Classifier]:
    """Return the seven default candidate classifiers."""
    return [*build_logistic_grid(), RandomForest(), *map(NaiveBayes, SMOOTHINGS)]


def cross_validate(
    examples: DataFrame,
    candidates: Sequence[Classifier] | None = None,
    folds: int = FOLDS,
) -> SearchResult:
    """Rank `candidates` by mean validation ROC AUC and refit the best one.

    `examples` must have a ``draw`` column and is read many times, so materialize it first. All
    candidates use the same folds. Terms are counted once, and each fold's IDF weights come from
    the counts of the other folds. AUC is computed from probabilities, since raw scores are not
    comparable across model types.
    """
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    spark = examples.sparkSession
    candidates = list(candidates or build_param_grid())
    with_folds = examples.select(
        "draw", "label", "tf", assign_fold(folds).alias("fold")
    )
    fold_stats = compute_fold_statistics(with_folds, folds)

    def build_training_set(held_out_fold: int) -> TrainingSet:
        train_stats = reduce(
            add, fold_stats[:held_out_fold] + fold_stats[held_out_fold + 1 :]
        )
        return TrainingSet(
            with_folds.filter(F.col("fold") != held_out_fold), train_stats
        )

    models = _fit_candidates(
        candidates, [build_training_set(fold) for fold in range(folds)]
    )

    def score_fold(fold: int) -> DataFrame:
        held_out = with_folds.filter(F.col("fold") == fold)
        return _score_with_models(
            held_out, [models[candidate][fold] for candidate in candidates]
        )

    scored = checkpointed(
        reduce(DataFrame.union, map_concurrently(spark, score_fold, range(folds)))
    )
    exploded = scored.select(
        "fold", "label", F.posexplode("scores").alias("candidate", "score")
    )
    predictions = exploded.withColumn("candidate", F.col("candidate") + 1)
    leaderboard = build_leaderboard(predictions, candidates)
    best_candidate = candidates[leaderboard.filter("is_best").first().candidate - 1]
    best_model = best_candidate.fit(TrainingSet(with_folds, reduce(add, fold_stats)))
    return SearchResult(leaderboard, best_model)


def build_leaderboard(
    predictions: DataFrame, candidates: Sequence[Classifier]
) -> DataFrame:
    """Return each candidate's number, name and mean AUC, which is null if no fold has an AUC."""
    mean_aucs = compute_mean_fold_auc(predictions).select(
        "candidate", F.round("avg_auc", TIE_DECIMALS)
    )
    auc_by_candidate = dict(mean_aucs.collect())
    rows = [
        (i, c.name, auc_by_candidate.get(i)) for i, c in enumerate(candidates, start=1)
    ]
    schema = "candidate INT, model STRING, avg_auc DOUBLE"
    ranked = rank_models(create_small_dataframe(predictions.sparkSession, rows, schema))
    return ranked.orderBy("position").drop("position")


def evaluate(model: SentimentModel, examples: DataFrame) -> DataFrame:
    """Return one row of confusion matrix counts and AUC metrics for `model` on labeled examples."""
    scores = checkpointed(model.predict(examples, "score").select("label", "score"))
    predictions = scores.withColumn("prediction", (F.col("score") > 0.5).cast("double"))
    return compute_hard_label_auc(predictions).select(
        (F.col("tp") + F.col("fn")).alias("actual_1"),
        (F.col("fp") + F.col("tn")).alias("actual_0"),
        *CONFUSION_CELLS,
        score_auc(predictions).select("auc").scalar().alias("auc"),
        F.col("roc_area").alias("hard_roc"),
        F.col("pr_area").alias("hard_pr"),
    )


def evaluate_on_holdout(model: SentimentModel, examples: DataFrame) -> DataFrame:
    """Return one row of AUC metrics and prediction counts for `model` on a holdout set."""
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    return evaluate(model, examples).select(
        (tp + fp + fn + tn).alias("test_rows"),
        "auc",
        "hard_roc",
        "hard_pr",
        (tp + tn).alias("correct"),
        (fp + fn).alias("incorrect"),
        "actual_1",
        "actual_0",
        (tp + fp).alias("predicted_1"),
        (fn + tn).alias("predicted_0"),
        tp.alias("true_positives"),
    )


def _fit_candidates(
    candidates: Sequence[Classifier], training_sets: Sequence[TrainingSet]
) -> dict[Classifier, list[SentimentModel]]:
    """Fit every candidate on every training set, running the classifier types concurrently."""

    def fit_classifier_type(
        classifier_cls: type[Classifier],
    ) -> dict[Classifier, list[SentimentModel]]:
        estimators = [
            candidate for candidate in candidates if type(candidate) is classifier_cls
        ]
        return dict(zip(estimators, classifier_cls.fit_grid(estimators, training_sets)))

    spark = training_sets[0].examples.sparkSession
    return reduce(
        or_,
        map_concurrently(spark, fit_classifier_type, list(set(map(type, candidates)))),
    )


def _score_with_models(
    examples: DataFrame, models: Sequence[SentimentModel]
) -> DataFrame:
    """Score each example with all models in a single pass, producing a ``scores`` array."""
    score_cols = [f"score_{index}" for index in range(len(models))]
    for model, score_col in zip(models, score_cols):
        examples = model.predict(examples, score_col)
    return examples.select("fold", "label", F.array(*score_cols).alias("scores"))
