"""Shard rows along a Hilbert curve to cluster them on several metadata columns at once.

Sorting by one column enables data skipping on that column only. Along a Hilbert curve,
neighbouring rows are close in every dimension, so Parquet's per-file min/max statistics prune
most files for a filter on any of them.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.ordering import with_running_total
from moodwire.llm.workers import ship_package

MAX_BITS_PER_DIMENSION = 10


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    tie_breakers: Sequence[str] = ("doc_id",),
    weight: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index`, `shard` and `slot` (the gapless position within the shard) to each row.

    Each dimension is quantised into `2 ** bits` roughly equal-frequency bins. Rows are sorted by
    the Hilbert index of their bins, then by `tie_breakers`, and split into `n_shards` contiguous
    ranges. Without `weight`, shard sizes differ by at most one row; with it, each shard is within
    one row's weight of the mean. A heavily skewed cell is split across shards.

    Nulls go in the lowest bin, and a weight that is null or below 1 counts as 1. Duplicate rows get
    distinct slots. Existing columns with the three output names are overwritten. Empty input
    returns no rows.
    """
    if (
        n_shards < 1
        or not 1 <= bits <= MAX_BITS_PER_DIMENSION
        or not 1 <= bits * len(dimensions) <= 63
    ):
        raise ValueError(
            f"need a shard, 1 to {MAX_BITS_PER_DIMENSION} bits a dimension and at most 63 in all"
        )
    ship_package(df.sparkSession)

    @F.arrow_udf("long")
    def curve_index(bins: pa.Array) -> pa.Array:
        coords = bins.flatten().to_numpy().reshape(-1, len(dimensions))
        return pa.array(hilbert_index(coords, bits))

    indexed_df = df.withColumn(
        "curve_index", curve_index(F.array(_quantize_dimensions(df, dimensions, bits)))
    )
    row_weight = F.greatest(F.col(weight), F.lit(1)) if weight else F.lit(1)
    cumulative_df, total_weight = with_running_total(
        indexed_df, "slot", row_weight, ["curve_index", *tie_breakers]
    )
    shard = F.expr(f"CAST(slot AS DECIMAL(20)) * {n_shards} div {max(total_weight, 1)}")
    sharded_df = cumulative_df.withColumn("shard", shard.cast("int"))
    if weight:
        sharded_df, _ = with_running_total(sharded_df, "slot", F.lit(1), ["slot"])
    min_slot_by_shard = dict(sharded_df.groupBy("shard").agg(F.min("slot")).collect())
    shard_offsets = F.lit(
        np.array([min_slot_by_shard.get(shard_id, 0) for shard_id in range(n_shards)])
    )
    return sharded_df.withColumn("slot", F.col("slot") - shard_offsets[F.col("shard")])


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with one contiguous curve range per file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def compute_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's `n_rows` and per-dimension `low` and `high` bounds for data skipping."""
    bounds = [
        F.struct(F.min(d).alias("low"), F.max(d).alias("high")).alias(d)
        for d in dimensions
    ]
    return sharded_df.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of coordinates (Skilling, 2004)."""
    axes = coords.T.astype(np.int64)
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for mask in bit_masks:
        for axis in axes:
            is_reflected = (axis & mask) != 0
            swap_bits = np.where(is_reflected, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_reflected, mask - 1, swap_bits)
            axis ^= swap_bits
    axes = np.bitwise_xor.accumulate(axes)
    flip_bits = np.zeros(len(coords), np.int64)
    for mask in bit_masks:
        flip_bits ^= np.where(axes[-1] & mask, mask - 1, 0)
    axes ^= flip_bits
    index = np.zeros(len(coords), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | axis >> bit & 1
    return index


def _quantize_dimensions(
    df: DataFrame, dimensions: Sequence[str], bits: int
) -> list[Column]:
    """Return one column per dimension that bins each value by its exact rank among all rows.

    Only each bin's lower bound is collected to the driver: at most `2 ** bits` per dimension.
    """
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    counts_df = (
        df.select(*dimensions)
        .toDF(*axes)
        .groupingSets([[axis] for axis in axes], *axes)
        .agg(F.grouping_id().alias("dimension"), F.count("*").alias("n"))
    )
    ranked_df, total = with_running_total(
        counts_df, "before", F.col("n"), ["dimension", *axes]
    )
    n_rows = max(total // len(axes), 1)
    bin_index = F.floor((F.col("before") % n_rows + F.col("n") / 2) / n_rows * 2**bits)
    lower_bounds_df = ranked_df.groupBy(bin_index.alias("level")).agg(
        *(F.min(axis).alias(axis) for axis in axes)
    )
    bins = sorted(lower_bounds_df.collect(), key=lambda row: row.level)

    def assign_bin(dimension: str, axis: str) -> Column:
        axis_bins = [row for row in bins if row[axis] is not None]
        bounds_below = F.filter(
            F.lit([row[axis] for row in axis_bins]),
            lambda bound: bound <= F.col(dimension),
        )
        return F.lit([0, *(row.level for row in axis_bins)])[F.size(bounds_below)]

    return [assign_bin(dimension, axis) for dimension, axis in zip(dimensions, axes)]
