"""Skew-resistant operators for latest row per key, top-k and global row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.workspace import checkpointed


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_cols`, breaking ties on the remaining columns.

    Nulls sort lowest. Uses an aggregate rather than a window, so each task reduces a key to one
    row before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*").select(*df.columns)


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows by `order_by`, overall or per group, with a 1-based ``position``.

    Each task keeps only its local top `k` rows before the shuffle. With groups, Spark does so
    only for `k` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    if not group_cols:
        return df.orderBy(*order_by).limit(k).withColumn("position", position)
    return df.withColumn("position", position).filter(F.col("position") <= k)


def with_row_number_desc(
    df: DataFrame, columns: Sequence[str], salt: Column | None = None
) -> DataFrame:
    """Apply `with_row_number`, ordering by `columns` descending with nulls last."""
    return with_row_number(df, [F.desc_nulls_last(name) for name in columns], salt)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], salt: Column | None = None
) -> DataFrame:
    """Prepend a 1-based ``position`` column by `order_by`, without a single-partition sort.

    Each range partition is sorted and numbered independently, then offset by the row count of
    the preceding partitions. The partitions are checkpointed first because their boundaries come
    from a random sample and must be the same when counting rows and applying offsets.

    `salt` spreads large runs of tied rows over several partitions and must be deterministic
    across task retries. It defaults to the input partition ID.
    """
    partitioned_df = checkpointed(
        df.withColumn("_salt", F.spark_partition_id() if salt is None else salt)
        .repartitionByRange(*order_by, "_salt")
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_serial"),
        )
    )
    # One row per shuffle partition, regardless of data size.
    partition_sizes = partitioned_df.groupBy("_range").agg(
        F.count("*").alias("rows"), F.max("_serial").alias("last")
    )
    cumulative_rows = F.sum("rows").over(Window.orderBy("_range"))
    offsets = partition_sizes.select(
        "_range", (cumulative_rows - F.col("last")).alias("_shift")
    )
    return partitioned_df.join(F.broadcast(offsets), "_range").select(
        (F.col("_serial") + F.col("_shift")).alias("position"), *df.columns
    )
