from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from moodwire.execution import BROADCAST_LIMIT_SETTING, broadcast_if_small
from moodwire.operators import collection, ranking, relational
from moodwire.operators.collection import CollectorRules
from moodwire.operators.joins import skew_aware_join
from moodwire.plans import case_reports
from moodwire.sources.statuses import flatten_stored_statuses
from tests.helpers import assert_rows_equal, get_physical_plan, make_table, write_tables


def test_flatten_struct_is_recursive_and_preserves_arrays(spark):
    schema = "id INT, a STRUCT<`b.c`: STRUCT<d: INT>, e: ARRAY<STRUCT<f: INT>>>"
    nested = spark.createDataFrame([(1, ((2,), [(3,)])), (4, None)], schema)
    flat = relational.flatten_struct(nested)
    assert flat.dtypes == [
        ("id", "int"),
        ("a.b.c.d", "int"),
        ("a.e", "array<struct<f:int>>"),
    ]
    assert_rows_equal(
        relational.select_and_rename(flat, {"a.b.c.d": "d", "id": "n"}),
        [(2, 1), (None, 4)],
    )


def test_flatten_struct_raises_on_column_name_collision(spark):
    with pytest.raises(ValueError, match="one name"):
        relational.flatten_struct(
            spark.createDataFrame([], "a_b INT, a STRUCT<b: INT>"), "_"
        )


def test_batches_contain_each_row_exactly_once(spark):
    df = spark.createDataFrame([(n % 40 or None,) for n in range(100)], "id INT")
    batches = [batch.collect() for batch in relational.split_into_batches(df, "id", 3)]
    assert all(batches)
    assert_rows_equal([row for batch in batches for row in batch], df)


def test_row_numbering_is_consecutive_and_spreads_ties_across_partitions(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = [None if n % 50 == 0 else 500 if n % 2 else n for n in range(4000)]
    numbered = ranking.with_row_number_desc(
        spark.createDataFrame([(v,) for v in values], "v INT"), ["v"]
    )

    sorted_values = sorted(
        values, key=lambda value: -1 if value is None else value, reverse=True
    )
    assert_rows_equal(numbered, enumerate(sorted_values, start=1))
    partition_sizes = numbered.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 2000


def test_duplicate_reports_from_one_file_are_sorted_across_partitions(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    data_dir = write_tables(spark, tmp_path, state_reports=[{"fetch_id": 1}] * 4000)
    numbered = case_reports.state_reports_sorted(spark, data_dir)

    assert_rows_equal(numbered.select("position"), zip(range(1, 4001)))
    partition_sizes = numbered.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 1000


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10_000, True), (100, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, settings, max_bytes, is_broadcast
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            BROADCAST_LIMIT_SETTING: max_bytes,
        }
    )
    names = spark.range(20).select(F.col("id").cast("string").alias("name"))
    joined = names.join(broadcast_if_small(names), "name")
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_broadcast
    assert joined.count() == 20


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, without_broadcasts, how):
    key = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 7 > 0, F.col("id") % 50)
    skewed_df = spark.range(900).withColumn("key", key)
    lookup = spark.createDataFrame(
        [(1, 10), (1, 11), (2, 12), (None, 13)], "key LONG, v INT"
    )
    salted = skew_aware_join(skewed_df, lookup, "key", ["id"], how, min_hot_rows=20)
    assert_rows_equal(salted, skewed_df.join(lookup, "key", how))


def test_skew_aware_join_spreads_hot_key_across_partitions(
    spark, settings, without_broadcasts
):
    settings({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(30_000).withColumn(
        "key", F.greatest(F.col("id") - 20_000, F.lit(0))
    )
    joined = skew_aware_join(skewed_df, spark.range(10_000).toDF("key"), "key", ["id"])
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 10_000


def test_collector_rules_are_configurable(spark):
    posts = ["Maske auf", "ALERT maske", "RT maske", "@a @b maske", "nichts"]
    statuses = flatten_stored_statuses(
        make_table(
            spark,
            "statuses",
            (
                {
                    "status_id": n,
                    "text": post,
                    "lang": "de",
                    "author": {"screen_name": "ann"},
                }
                for n, post in enumerate(posts)
            ),
        )
    )
    rules = CollectorRules(
        keywords=["MASKE"], languages=["de", "fr"], url_prefix="post:"
    )

    def collect_urls(**overrides) -> list[str]:
        tweets = collection.collect_tweets(statuses, replace(rules, **overrides))
        return [row.tweet_url for row in tweets.collect()]

    assert collect_urls() == ["post:0"]
    assert collect_urls(whole_word_retweets=True) == ["post:0", "post:1"]
    assert collect_urls(max_mentions=2) == ["post:0", "post:3"]
    assert collect_urls(require_keyword=False) == ["post:0", "post:4"]
    assert collect_urls(languages=["en"]) == collect_urls(keywords=[]) == []
