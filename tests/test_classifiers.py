import random
import subprocess
import sys
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml import classification
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from moodwire.ml import search
from moodwire.ml.batches import TermBatch
from moodwire.ml.features import (
    NUM_BUCKETS,
    TrainingSet,
    to_labeled_examples,
    build_feature_pipeline,
    compute_fold_statistics,
    compute_term_statistics,
)
from moodwire.ml.forest import RandomForest
from moodwire.ml.logistic import LogisticRegression
from moodwire.ml.naive_bayes import NaiveBayes
from moodwire.ml.splits import with_random_draw
from moodwire.ml.store import load_model, save_model
from moodwire.plans.inputs import read_labelled_posts
from moodwire.workspace import materialize
from tests.helpers import assert_rows_equal, pairwise_auc

CLASSIFIERS = [NaiveBayes(), LogisticRegression(), RandomForest(trees=20, max_depth=3)]


def make_examples(spark, posts):
    df = spark.createDataFrame(posts, "text STRING, target INT")
    return materialize(to_labeled_examples(with_random_draw(df)), "test-examples")


@pytest.fixture(scope="module")
def training(spark) -> TrainingSet:
    """Build synthetic, mostly positive posts with a few repeating, class-correlated words."""
    rng = random.Random(1)
    vocabulary = ["good", "nice", "day", "bus", "tea", "poor", "bad"]
    word_weights = {4: [6, 4, 3, 3, 3, 2, 1], 0: [1, 2, 3, 3, 3, 4, 6]}
    posts = [
        (
            " ".join(
                rng.choices(vocabulary, word_weights[target], k=rng.randint(1, 8))
            ),
            target,
        )
        for target in rng.choices([0, 4], [2, 3], k=1500)
    ]
    return TrainingSet.of(
        make_examples(spark, [*posts, ("", 4), (" ", 0), ("rare", 0)])
    )


@pytest.mark.parametrize(
    "classifier", CLASSIFIERS, ids=lambda classifier: classifier.name
)
def test_model_predicts_sentiment_and_round_trips_through_storage(
    spark, training, tmp_path, classifier
):
    tweets = [
        "good GOOD nice",
        "Good good NICE",
        "bad bad poor",
        "",
        " ",
        "unseen",
        None,
    ]
    df = spark.createDataFrame([(tweet,) for tweet in tweets], "tweet STRING")
    model = classifier.fit(training)
    scored = model.score_tweets(df).collect()

    assert [row.sentiment for row in scored[:3]] == ["positive", "positive", "negative"]
    assert scored[0].p_positive == scored[1].p_positive
    assert len(scored) == 6 and all(0 <= row.p_positive <= 1 for row in scored)

    save_model(spark, model, str(tmp_path / "model"))
    assert (
        load_model(spark, str(tmp_path / "model")).score_tweets(df).collect() == scored
    )


@pytest.mark.parametrize(
    "classifier", CLASSIFIERS, ids=lambda classifier: classifier.name
)
@pytest.mark.parametrize(
    "posts",
    [[("a", 4), ("b", 4)] * 9, [("a", 4), ("b", 4), ("c", 4), ("d", 4), ("e", 0)]],
)
def test_predicts_majority_class_with_single_class_or_no_frequent_terms(
    spark, classifier, posts
):
    model = classifier.fit(TrainingSet.of(make_examples(spark, posts)))
    df = spark.createDataFrame([("a e",)], "tweet STRING")
    assert model.score_tweets(df).first().sentiment == "positive"


def test_load_model_rejects_mismatched_label_mapping(spark, training, tmp_path):
    save_model(spark, NaiveBayes().fit(training), str(tmp_path / "model"))
    model_df = spark.read.parquet(str(tmp_path / "model"))
    model_df.withColumn("polarities", F.reverse("polarities")).write.parquet(
        str(tmp_path / "other")
    )
    with pytest.raises(ValueError, match="polarities"):
        load_model(spark, str(tmp_path / "other"))


@pytest.mark.parametrize("family", ["naive_bayes", "logistic"])
def test_linear_models_match_mllib_pipeline(spark, tiny_data, family):
    classifier, mllib_classifier = {
        "naive_bayes": (NaiveBayes(0.4), classification.NaiveBayes(smoothing=0.4)),
        "logistic": (
            LogisticRegression(0.04, 0.4),
            classification.LogisticRegression(
                regParam=0.04, elasticNetParam=0.4, maxIter=10
            ),
        ),
    }[family]
    # Use a new session: MLlib cannot serialize a logistic model once its session has observed a metric.
    posts = read_labelled_posts(spark.newSession(), tiny_data)
    expected = build_feature_pipeline(mllib_classifier).fit(posts).transform(posts)
    predicted = classifier.fit(TrainingSet.of(to_labeled_examples(posts))).score_tweets(
        posts, "text"
    )
    assert_rows_equal(
        predicted.select("text", "p_positive"),
        expected.select("text", vector_to_array("probability")[1]),
    )


def reference_tree_probabilities(
    counts: np.ndarray, labels: np.ndarray, depth: int
) -> np.ndarray:
    """Return each row's positive-class probability from an exhaustive-split tree on a dense matrix."""

    def impurity(mask: np.ndarray) -> float:
        return sum(
            len(subset) * subset.var() for subset in (labels[mask], labels[~mask])
        )

    split_masks = [
        column >= value for column in counts.T for value in np.unique(column)[1:]
    ]
    probabilities = np.full(len(labels), labels.mean())
    if depth and split_masks:
        best_split = min(split_masks, key=impurity)
        for mask in (best_split, ~best_split):
            probabilities[mask] = reference_tree_probabilities(
                counts[mask], labels[mask], depth - 1
            )
    return probabilities


def test_single_tree_without_sampling_matches_decision_tree(training):
    tree = RandomForest(
        trees=1, max_depth=3, buckets_per_node=100, bootstrap=False
    ).fit(training)
    assert tree.min_count.max() > 1

    active_buckets = training.statistics.weighted_buckets.tolist()
    slicer = VectorSlicer(inputCol="tf", outputCol="features", indices=active_buckets)
    predicted = slicer.transform(tree.predict(training.examples))
    mllib_tree = classification.DecisionTreeClassifier(maxDepth=3).fit(predicted)
    rows = mllib_tree.transform(predicted).collect()

    counts = np.array([row.features.toArray() for row in rows])
    expected = reference_tree_probabilities(
        counts, np.array([row.label for row in rows]), depth=3
    )
    assert [row.p_positive for row in rows] == pytest.approx(expected)
    # MLlib merges sibling leaves with the same class, so only predicted classes are comparable.
    assert all((row.p_positive > 0.5) == row.prediction for row in rows)


def test_forest_depends_only_on_seed_and_training_rows(training):
    forest = RandomForest(trees=10, max_depth=2)
    repartitioned = TrainingSet(training.examples.repartition(3), training.statistics)
    subset = TrainingSet.of(training.examples.filter(F.col("draw") > 0))
    baseline_shares = forest.fit(training).positive_share
    ((_, grid_model),) = RandomForest.fit_grid([forest], [subset, repartitioned])

    assert np.array_equal(baseline_shares, grid_model.positive_share)
    assert len(set(baseline_shares[:, 1])) > 5
    reseeded_model = RandomForest(trees=10, max_depth=2, seed=1).fit(training)
    assert not np.array_equal(baseline_shares, reseeded_model.positive_share)


def test_rejects_forest_too_large_to_broadcast(training):
    with pytest.raises(ValueError, match="too many trials"):
        RandomForest(max_depth=20).fit(training)


def test_term_batch_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['moodwire'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(TermBatch), check=True
    )


def test_distributed_logistic_fit_matches_single_task_for_any_partitioning(training):
    single_task_model = LogisticRegression().fit(training)
    for repartitioned_df in (
        training.examples.repartition(5),
        training.examples.repartition(3, "draw"),
    ):
        model = LogisticRegression(rows_per_task=300).fit(
            TrainingSet(repartitioned_df, training.statistics)
        )
        assert model.coefficients == pytest.approx(
            single_task_model.coefficients, abs=1e-9
        )
        assert model.intercept == pytest.approx(single_task_model.intercept, abs=1e-9)


def test_cross_validation_does_not_leak_held_out_fold(training):
    fit_calls = []

    @dataclass(frozen=True)
    class NaiveBayesSpy(NaiveBayes):
        def fit(self, training):
            fit_calls.append((training, super().fit(training)))
            return fit_calls[-1][1]

    result = search.cross_validate(training.examples, [NaiveBayesSpy()])
    *fold_fits, (refit_set, best_model) = fit_calls
    assert (
        result.model is best_model
        and refit_set.examples.count() == training.examples.count()
    )

    fold_aucs, held_out_draws = [], []
    for train_set, model in fold_fits:
        expected_stats = compute_term_statistics(train_set.examples)
        assert np.array_equal(train_set.statistics.idf, expected_stats.idf)
        assert np.array_equal(
            train_set.statistics.term_counts, expected_stats.term_counts
        )
        held_out_rows = model.predict(
            training.examples.join(train_set.examples, "draw", "anti")
        ).collect()
        fold_aucs.append(
            pairwise_auc((row.label, row.p_positive) for row in held_out_rows)
        )
        held_out_draws += [(row.draw,) for row in held_out_rows]

    assert_rows_equal(held_out_draws, training.examples.select("draw"))
    assert_rows_equal(
        result.leaderboard, [(1, "NaiveBayes[1.0]", sum(fold_aucs) / 3, True, True)]
    )


def test_fold_statistics_collect_few_bytes_per_bucket(spark, monkeypatch):
    # Synthetic posts in which every word occurs in every fold and class.
    texts = [
        " ".join(f"w{n // 2}" for n in range(start, start + 99))
        for start in range(0, 9000, 50)
    ]
    posts = [
        (text, target, fold) for text in texts for target in (0, 4) for fold in range(3)
    ]
    posts += [("", 4, 0), (" ", 0, 1), ("often " * 70_000, 4, 2)]
    examples = to_labeled_examples(
        spark.createDataFrame(posts, "text STRING, target INT, fold INT")
    )
    to_arrow, collected = type(examples).toArrow, []

    def to_arrow_spy(df):
        collected.append(to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(examples), "toArrow", to_arrow_spy)
    statistics = compute_fold_statistics(examples, 3)

    class_sizes = np.zeros((3, 2))
    doc_freq = np.zeros((3, NUM_BUCKETS))
    term_counts = np.zeros((3, 2, NUM_BUCKETS))
    for fold, label, tf in examples.select(
        "fold", F.col("label").cast("int"), "tf"
    ).collect():
        class_sizes[fold, label] += 1
        doc_freq[fold, tf.indices] += 1
        term_counts[fold, label, tf.indices] += tf.values
    assert np.array_equal([fold.class_sizes for fold in statistics], class_sizes)
    assert np.array_equal([fold.doc_freq for fold in statistics], doc_freq)
    assert np.array_equal([fold.term_counts for fold in statistics], term_counts)
    assert (
        0 < sum(table.nbytes for table in collected) < 32 * doc_freq.any(axis=0).sum()
    )


def test_term_statistics_are_zero_for_empty_input(training):
    statistics = compute_term_statistics(training.examples.filter("label > 1"))
    assert statistics.class_sizes.tolist() == [0, 0]
    assert np.array_equal(statistics.doc_freq, np.zeros(NUM_BUCKETS))
    assert np.array_equal(statistics.term_counts, np.zeros((2, NUM_BUCKETS)))
