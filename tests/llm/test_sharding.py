import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodwire.llm.ordering import with_running_total
from moodwire.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    compute_shard_bounds,
    write_shards,
)
from moodwire.sources.tables import create_small_dataframe
from tests.helpers import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

DIMENSIONS = ["lang", "source", "n_chars"]


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (5, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_adjacent_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_running_total_spans_partitions_and_batches(spark, settings, many_tasks):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    weight = F.nullif(F.col("id") % 5, F.lit(3))
    cumulative_df, total = with_running_total(
        spark.range(300), "before", weight, ["id"]
    )
    weights = [0 if n % 5 == 3 else n % 5 for n in range(300)]
    assert_rows_equal(cumulative_df, zip(range(300), accumulate(weights, initial=0)))
    assert total == sum(weights)


def assert_shards_follow_curve(rows) -> None:
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in rows
    )
    shard_sizes = Counter(row.shard for row in sorted_rows)
    assert [row.slot for row in sorted_rows] == [
        slot for n in shard_sizes.values() for slot in range(n)
    ]


def test_shards_are_balanced_with_edge_case_rows_and_skewed_cell(spark, many_tasks):
    skewed_rows = [(100 + n, "same", "en", "web", 4) for n in range(60)]
    other_rows = [(200 + n, "other", "de", f"site{n % 7}", n) for n in range(30)]
    docs = documents(spark, EDGE_CASE_TEXTS + skewed_rows + other_rows)
    sharded_df = assign_hilbert_shards(
        docs.withColumn("slot", F.lit("taken")), DIMENSIONS, 8
    )

    rows = sharded_df.collect()
    assert_shards_follow_curve(rows)
    assert sorted(Counter(row.shard for row in rows).values()) == [12] + [13] * 7
    assert_rows_equal(sharded_df.drop("curve_index", "shard", "slot"), docs)


def test_weighted_shards_are_balanced_and_allow_data_skipping_on_each_dimension(
    spark, tmp_path
):
    rng = random.Random(1)
    points = [
        (n, rng.random(), rng.randrange(99) ** 3, n % 40 + 1) for n in range(4000)
    ]
    df = create_small_dataframe(
        spark, points, "doc_id LONG, x DOUBLE, y LONG, size LONG"
    )
    write_shards(
        assign_hilbert_shards(df, ["x", "y"], 64, weight="size"), f"{tmp_path}/shards"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/shards")

    rows = stored_df.collect()
    shard_weights = defaultdict(int)
    assert_shards_follow_curve(rows)
    for row in rows:
        shard_weights[row.shard] += row.size
    assert all(
        abs(shard_weights[shard] - 4000 * 20.5 / 64) <= 40 for shard in range(64)
    )
    bounds = compute_shard_bounds(stored_df, ["x", "y"]).collect()
    assert sum(shard.x.low <= 0.3 <= shard.x.high for shard in bounds) <= 16
    assert sum(shard.y.low <= 70**3 <= shard.y.high for shard in bounds) <= 16


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "only nulls"])
def test_sharding_handles_empty_and_null_metadata_tables(spark, rows):
    sharded_df = assign_hilbert_shards(documents(spark, rows), DIMENSIONS, 8)
    assert_rows_equal(sharded_df.select("shard", "slot"), [(0, 0)] * len(rows))
