"""Jobs for training, selecting and applying sentiment models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.ml import search
from moodwire.ml.explain import compute_token_effects
from moodwire.ml.features import TrainingSet, to_labeled_examples
from moodwire.ml.forest import RandomForest
from moodwire.ml.labels import POLARITIES, SENTIMENTS, to_polarity
from moodwire.ml.logistic import LogisticRegression
from moodwire.ml.models import Classifier
from moodwire.ml.naive_bayes import NaiveBayes, NaiveBayesModel
from moodwire.ml.search import SearchResult
from moodwire.ml.splits import random_split
from moodwire.ml.store import load_model, load_search, save_model, save_search
from moodwire.operators.cleaning import remove_urls_and_retweets
from moodwire.operators.words import get_top_words
from moodwire.plans.inputs import (
    load_examples,
    read_archive_csv,
    read_archived_tweets,
    read_labelled_posts,
)
from moodwire.plans.training_data import training_file_load
from moodwire.sources.tables import read_table, create_small_dataframe
from moodwire.workspace import checkpointed, new_scratch_path

log = logging.getLogger(__name__)


def search_models(spark: SparkSession, data_dir: str) -> SearchResult:
    """Cross-validate the default candidates on the train split and refit the best model."""
    train_df = split_examples(spark, data_dir).filter("split = 'train'")
    return search.cross_validate(checkpointed(train_df))


def split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled posts as hashed term-frequency examples with a ``split`` column."""
    examples_df = to_labeled_examples(
        random_split(read_labelled_posts(spark, data_dir))
    )
    return examples_df.select("split", "draw", "label", "tf")


def search_and_evaluate(
    spark: SparkSession, data_dir: str
) -> tuple[SearchResult, DataFrame]:
    """Select a model on the train split and evaluate it on the test split, splitting only once."""
    examples_df = checkpointed(split_examples(spark, data_dir))
    search_result = search.cross_validate(examples_df.filter("split = 'train'"))
    return search_result, _build_test_report(search_result, examples_df)


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> NaiveBayesModel:
    """Fit naive Bayes on all labelled posts in a single pass."""
    return NaiveBayes().fit(TrainingSet.of(load_examples(spark, data_dir)))


def sentiment_model_search(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Run 3-fold cross-validation on seven classifiers, then refit and save the best one."""
    search_result = search_models(spark, data_dir)
    model_path = model_path or new_scratch_path(spark, "best-model")
    save_search(spark, search_result, model_path)
    log.info("stored the best model at %s", model_path)
    return search_result.leaderboard


def sentiment_holdout_report(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Evaluate the best model on the test split, which is held out from model selection.

    Training is skipped if `model_path` points to the output of `sentiment_model_search`.
    """
    if not model_path:
        return search_and_evaluate(spark, data_dir)[1]
    examples_df = checkpointed(split_examples(spark, data_dir))
    return _build_test_report(load_search(spark, model_path), examples_df)


def saved_model_report(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    training_csv: str | None = None,
) -> DataFrame:
    """Evaluate the saved best model on a new labelled file.

    Training is skipped if `model_path` points to the output of `sentiment_model_search`.
    If no path is given, that search runs first. The file is read with `training_file_load`.
    """
    if not model_path:
        model_path = new_scratch_path(spark, "best-model")
        sentiment_model_search(spark, data_dir, model_path)
    search_result = load_search(spark, model_path)
    posts_df = training_file_load(spark, data_dir, training_csv)
    examples_df = to_labeled_examples(
        posts_df.filter(F.col("target").isin(*POLARITIES))
    )
    best_candidate = search_result.best
    return search.evaluate(search_result.model, examples_df).select(
        F.lit(best_candidate.model).alias("model"),
        F.lit(best_candidate.avg_auc).cast("double").alias("cv_auc"),
        F.lit(search_result.worst.model).alias("worst_model"),
        "*",
    )


def sentiment_token_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive token's effect on the naive Bayes log odds and its training coverage."""
    model = fit_naive_bayes(spark, data_dir)
    return compute_token_effects(
        model,
        read_archived_tweets(spark, data_dir),
        read_labelled_posts(spark, data_dir),
    )


def score_tweets(
    spark: SparkSession,
    data_dir: str,
    tweets_csv: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Classify a CSV of tweets as negative or positive using a saved or newly selected model."""
    model = (
        load_model(spark, model_path)
        if model_path
        else search_models(spark, data_dir).model
    )
    tweets_df = read_archive_csv(spark, data_dir, tweets_csv)
    return model.score_tweets(tweets_df.select("tweet_id", "tweet"))


def logistic_regression_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on the train split and score all labelled posts."""
    return _predict_all_splits(spark, data_dir, LogisticRegression())


def random_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 50-tree random forest on the train split and score all labelled posts."""
    return _predict_all_splits(spark, data_dir, RandomForest())


def naive_bayes_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes on the train split and score all labelled posts."""
    return _predict_all_splits(spark, data_dir, NaiveBayes(smoothing=0.4))


def naive_bayes_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit naive Bayes on all labelled posts, save it, and return the reloaded parameters."""
    model_path = model_path or new_scratch_path(spark, "naive-bayes")
    save_model(spark, fit_naive_bayes(spark, data_dir), model_path)
    return load_model(spark, model_path).parameters(spark)


def naive_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive Bayes log odds and predicted sentiment for each archived tweet."""
    return _score_archive(spark, data_dir).select("tweet_id", "log_odds", "sentiment")


def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative archived tweets per day, as classified by naive Bayes."""
    negative_count, positive_count = (
        F.count_if(F.col("sentiment") == label) for label in SENTIMENTS
    )
    return (
        _score_archive(spark, data_dir)
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(
            F.count("*").alias("tweets"),
            positive_count.alias("positive"),
            negative_count.alias("negative"),
        )
        .withColumn("positive_share", F.col("positive") / F.col("tweets"))
    )


def sentiment_word_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 150 words for each sentiment predicted by naive Bayes."""
    cleaned_df = remove_urls_and_retweets(_score_archive(spark, data_dir))
    return get_top_words(
        cleaned_df,
        "tweet",
        read_table(spark, data_dir, "stop_words"),
        per=["sentiment"],
    )


def logistic_regression_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression to convergence on all labelled posts and return its coefficients.

    The result is empty for single-class data, which has no finite optimum.
    """
    training_set = _load_training_set(spark, data_dir)
    model = LogisticRegression(max_iterations=100, tolerance=1e-3).fit(training_set)
    return model.parameters(spark).filter(
        F.lit(training_set.statistics.has_both_classes)
    )


def logistic_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objective history of each logistic regression candidate.

    Use this to check whether ten iterations are enough. A fit that converges early is padded
    with its last value. The result is empty for single-class data.
    """
    training_set = _load_training_set(spark, data_dir)
    grid = (
        search.build_logistic_grid() if training_set.statistics.has_both_classes else []
    )
    curves = [
        model.objectives
        for (model,) in LogisticRegression.fit_grid(grid, [training_set])
    ]
    rows = [
        (
            candidate_id,
            params.penalty,
            params.l1_share,
            iteration,
            float(curve[min(iteration, len(curve) - 1)]),
        )
        for candidate_id, (params, curve) in enumerate(zip(grid, curves), start=1)
        for iteration in range(params.max_iterations + 1)
    ]
    schema = "candidate INT, penalty DOUBLE, l1_share DOUBLE, iteration INT, objective DOUBLE"
    return create_small_dataframe(spark, rows, schema)


def _predict_all_splits(
    spark: SparkSession, data_dir: str, classifier: Classifier
) -> DataFrame:
    examples_df = checkpointed(
        to_labeled_examples(random_split(read_labelled_posts(spark, data_dir)))
    )
    model = classifier.fit(
        TrainingSet.of(examples_df.filter(F.col("split") == "train"))
    )
    predictions_df = model.predict(examples_df)
    polarity = to_polarity(F.col("p_positive") > 0.5).alias("predicted")
    return predictions_df.select(
        "post_id", "text", "target", "split", "p_positive", polarity
    )


def _score_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_naive_bayes(spark, data_dir)
    return model.weigh_tweets(read_archived_tweets(spark, data_dir))


def _build_test_report(
    search_result: SearchResult, examples_df: DataFrame
) -> DataFrame:
    return search.evaluate_on_holdout(
        search_result.model, examples_df.filter("split = 'test'")
    ).select(
        F.lit(search_result.best.model).alias("model"),
        examples_df.groupBy().count().scalar().alias("usable_rows"),
        "*",
    )


def _load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.of(
        checkpointed(load_examples(spark, data_dir).select("label", "tf"))
    )
