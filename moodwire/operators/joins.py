"""Skew-aware join that salts hot keys to keep partitions balanced."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.execution import fits_broadcast, get_shuffle_partitions
from moodwire.workspace import materialize

MIN_HOT_ROWS = 1000

_SALTS_PER_PARTITION = 4


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    salt_cols: Sequence[str],
    how: str = "inner",
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Join `df` to `lookup` (inner, left, semi or anti), handling skewed join keys in `df`.

    The lookup is broadcast if its measured size is small enough. Otherwise the keys of `df` are
    counted, hot keys are salted with a hash of `salt_cols`, and only their lookup rows are
    replicated. Both sides are read twice, so materialize expensive inputs first.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, how)
    hot_keys = F.broadcast(_find_hot_keys(df, on, min_hot_rows))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(hot_keys, on, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), num_salts)
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_lookup = lookup.join(hot_keys, on, "left").withColumn(
        "_salt", exploded_salts
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_lookup.drop("_salts"), [on, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(df: DataFrame, on: str, min_hot_rows: int) -> DataFrame:
    """Return the hot keys and their salt counts, at most four keys per shuffle partition."""
    key_counts = df.groupBy(on).agg(F.count("*").alias("_rows"))
    frequent_keys = materialize(
        key_counts.filter(F.col("_rows") > min_hot_rows), "frequent-keys"
    )
    total_rows = frequent_keys.select(F.sum("_rows")).first()[0] or 0
    rows_per_salt = max(
        min_hot_rows, total_rows / (_SALTS_PER_PARTITION * get_shuffle_partitions(df))
    )
    salt_counts = frequent_keys.select(
        on, F.ceil(F.col("_rows") / rows_per_salt).alias("_salts")
    )
    return salt_counts.filter(F.col("_salts") > 1)
