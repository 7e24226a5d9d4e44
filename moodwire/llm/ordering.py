"""Distributed prefix sums that avoid moving the whole table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.workers import Batches, map_batches
from moodwire.sources.tables import create_small_dataframe
from moodwire.workspace import materialize


def with_running_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order_by: Sequence[Column | str],
    ties: Sequence[Column | str] = (),
) -> tuple[DataFrame, int]:
    """Return `df` with the exclusive prefix sum of `weight` as `output_col`, and the grand total.

    Rows are range-partitioned by `order_by`, summed within each partition and materialized. Only
    the per-partition totals are collected. `ties` adds tie-breaking sort keys whose values are too
    large to use as range bounds. A null weight counts as 0.
    """
    partitioned_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by, *ties)
        .select(
            F.struct("*").alias("row"),
            F.coalesce(weight.cast("long"), F.lit(0)).alias("weight"),
            F.spark_partition_id().alias("part"),
        )
    )
    schema = partitioned_df.withColumn("before", F.col("weight")).schema
    local_sums_df = materialize(
        map_batches(partitioned_df, _add_prefix_sums, schema), "ranges"
    )
    partition_totals = dict(
        sorted(local_sums_df.groupBy("part").agg(F.sum("weight")).collect())
    )
    offsets = list(
        zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    )
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "part INT, base BIGINT"
    )
    row = (
        F.col("row").withField(output_col, F.col("base") + F.col("before")).alias("row")
    )
    return local_sums_df.join(F.broadcast(offsets_df), "part").select(row).select(
        "row.*"
    ), sum(partition_totals.values())


def _add_prefix_sums(batches: Batches) -> Batches:
    running_total = 0
    for batch in batches:
        weights = batch["weight"].to_numpy()
        yield batch.append_column(
            "before", pa.array(running_total + np.cumsum(weights) - weights)
        )
        running_total += int(weights.sum())
