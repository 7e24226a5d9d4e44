"""Deterministic dataset splits and folds, independent of row order and partitioning.

`DataFrame.randomSplit` and `rand` depend on the file layout, and may give different results when
a task is retried. Instead, each row gets a seeded hash, ``draw``, from which all random
assignments are derived.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.execution import get_shuffle_partitions

SEED = 2000
SPLIT_WEIGHTS = {"train": 0.7, "validation": 0.01, "test": 0.29}

_COPIES_PER_CHUNK = 10_000


def with_random_draw(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``draw``, a seeded 64-bit hash. Duplicate rows are numbered to get independent values.

    Duplicates are counted before the shuffle and exploded after it. To avoid skew, heavily
    duplicated rows are exploded in chunks that are distributed across partitions.
    """
    row = F.col("row")
    copies = F.col("copies")
    chunk_start = F.col("first")
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    distinct = counted.select(
        F.struct(*df.columns).alias("row"), F.col("_copies").alias("copies")
    )

    unskewed = distinct.filter(copies <= _COPIES_PER_CHUNK).withColumn(
        "first", F.lit(1).cast("bigint")
    )
    skewed = (
        distinct.filter(copies > _COPIES_PER_CHUNK)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), copies, F.lit(_COPIES_PER_CHUNK)))
        )
        .repartition(get_shuffle_partitions(df), row, chunk_start)
    )
    chunk_end = F.least(copies, chunk_start + (_COPIES_PER_CHUNK - 1))
    numbered = unskewed.unionByName(skewed).withColumn(
        "copy", F.explode(F.sequence(chunk_start, chunk_end))
    )
    return numbered.select("row.*", F.xxhash64(F.lit(seed), row, "copy").alias("draw"))


def uniform(*columns: Column) -> Column:
    """Hash `columns` to a deterministic, uniformly distributed number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def random_split(
    df: DataFrame, weights: Mapping[str, float] = SPLIT_WEIGHTS, seed: int = SEED
) -> DataFrame:
    """Add ``draw`` and ``split``, a key of `weights` sampled in proportion to its weight."""
    sample = uniform(F.col("draw"), F.lit("split")) * sum(weights.values())
    *names, last_name = weights
    branches = [
        F.when(sample < bound, name)
        for name, bound in zip(names, accumulate(weights.values()))
    ]
    return with_random_draw(df, seed).withColumn(
        "split", F.coalesce(*branches, F.lit(last_name))
    )


def assign_fold(num_folds: int) -> Column:
    """Return each row's zero-based cross-validation fold, independent of its split."""
    return F.floor(uniform(F.col("draw"), F.lit("fold")) * num_folds).cast("int")
