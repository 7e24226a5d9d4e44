"""Bloom-filtered joins for lookup tables that are too large to broadcast but match few rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.execution import fits_broadcast
from moodwire.operators.joins import skew_aware_join
from moodwire.workspace import materialize

# Caps the filter at 16 MiB, for a false positive rate of about 1% at ten million keys.
_BLOOM_BLOCKS = 2**16
_WORDS_PER_BLOCK = 32


def bloom_filtered_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or semi `skew_aware_join`, computing `df` once and shuffling only likely matches."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), on, how)
    candidates_df = materialize(bloom_prefilter(df, lookup_df, on), "screened")
    return skew_aware_join(candidates_df, lookup_df, on, salt_cols, how)


def bloom_prefilter(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Return the rows whose key is in `lookup_df`, plus a few false positives, without shuffling `df`.

    The keys are added to a broadcast Bloom filter of bounded size. Each sets three bits in one word.
    """
    key_hash = F.xxhash64(on)
    one = F.lit(1).cast("long")
    block_index = F.pmod(key_hash, F.lit(_BLOOM_BLOCKS))
    word_index = F.pmod(F.shiftright(key_hash, 20), F.lit(_WORDS_PER_BLOCK)).cast("int")
    bit1, bit2, bit3 = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (32, 40, 48)
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)

    masks_df = lookup_df.select(
        block_index.alias("_block"), word_index.alias("word"), mask.alias("bits")
    )
    words = (
        F.bit_or(F.when(F.col("word") == i, F.col("bits")))
        for i in range(_WORDS_PER_BLOCK)
    )
    bloom_df = masks_df.groupBy("_block").agg(F.array(*words).alias("_words"))
    might_contain = F.col("_words")[word_index].bitwiseAND(mask) == mask
    return df.join(
        F.broadcast(bloom_df),
        (block_index == F.col("_block")) & might_contain,
        "left_semi",
    )
