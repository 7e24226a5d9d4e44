import math
from collections import Counter

from pyspark.sql import functions as F

from moodwire.ml import splits
from moodwire.plans import training_data
from moodwire.plans.inputs import read_labelled_posts
from tests.helpers import assert_rows_equal


def assert_in_proportion(samples: list, probabilities: dict) -> None:
    counts, total = Counter(samples), len(samples)
    assert counts.keys() <= probabilities.keys()
    for name, p in probabilities.items():
        assert abs(counts[name] - total * p) <= 5 * math.sqrt(total * p * (1 - p))


def test_split_preserves_rows_and_is_proportional_across_classes_and_ids(
    spark, sample_data
):
    split_df = training_data.random_split(spark, sample_data)
    assert_rows_equal(split_df.drop("split"), read_labelled_posts(spark, sample_data))

    rows = sorted(split_df.collect())
    half = len(rows) // 2
    by_target = ([row for row in rows if row.target == target] for target in (0, 4))
    for subset in (rows, rows[:half], rows[half:], *by_target):
        assert_in_proportion([row.split for row in subset], splits.SPLIT_WEIGHTS)


def test_split_depends_on_seed_but_not_partitioning_or_row_order(spark, awkward_data):
    posts = read_labelled_posts(spark, awkward_data)
    shuffled = posts.repartition(5).sortWithinPartitions(F.desc("text"))
    assert_rows_equal(splits.random_split(shuffled), splits.random_split(posts))
    assert set(splits.random_split(posts, seed=1).collect()).isdisjoint(
        splits.random_split(posts).collect()
    )


def test_duplicate_rows_are_distributed_across_splits_folds_and_partitions(spark):
    df = spark.range(75_001).select(
        F.when(F.col("id") < 30_000, F.col("id")).alias("post")
    )
    split_df = splits.random_split(df).select(
        "*", splits.assign_fold(3), F.spark_partition_id()
    )
    rows = split_df.toDF("post", "draw", "split", "fold", "task").collect()
    duplicates = [row for row in rows if row.post is None]

    assert len({row.draw for row in rows}) == 75_001 and len(duplicates) == 45_001
    assert len({row.task for row in duplicates}) > 1
    assert_in_proportion([row.split for row in duplicates], splits.SPLIT_WEIGHTS)
    train_folds = [row.fold for row in rows if row.split == "train"]
    assert_in_proportion(train_folds, dict.fromkeys(range(3), 1 / 3))
