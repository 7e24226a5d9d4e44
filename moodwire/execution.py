"""Helpers for controlling Spark execution: pushdown, partitioning, broadcast and concurrency."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_PARALLELISM = 8
BROADCAST_LIMIT_SETTING = "spark.moodwire.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 32 * 2**20

_ROW_OVERHEAD_BYTES = 64


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column like `withColumn`, but block predicate pushdown on it.

    Spark pushes a filter below a projection by inlining the projected expression once per
    reference. It cannot do that for generator output, while filters on other columns are still
    pushed down to the scan. The value is projected first because subexpression elimination
    applies to the projection but not to the generator.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition an input with few partitions to one per core, ahead of CPU-heavy work.

    A few compressed megabytes can take seconds to parse. Inputs that already use more than half
    of the cores are returned unchanged, so large inputs are never shuffled. For a streaming
    DataFrame, pass its source table as `scan`.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if scan is None else scan).rdd.getNumPartitions()
    return df.repartition(num_cores) if 2 * num_partitions <= num_cores else df


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(MAX_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast limit."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    return (df.select(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_limit(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` fits the limit. For skewed keys, see `skew_aware_join`."""
    return F.broadcast(df) if fits_broadcast(df) else df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` within a `with` block. Lineage is kept, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Sequence[Item],
    parallelism: int = DEFAULT_PARALLELISM,
) -> list[Result]:
    """Run independent Spark actions concurrently, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        # Wrap per item: threads that share a wrapper also share its mutable job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
