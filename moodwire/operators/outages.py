"""Outage detection from gaps between arrival timestamps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.parsing import to_epoch_seconds

# How long the stream client waits before it reconnects.
RECONNECT_WAIT_SECONDS = 1001

_SLOTS_PER_BLOCK = 4096


def find_outages(
    lines: DataFrame, min_seconds: int = RECONNECT_WAIT_SECONDS
) -> DataFrame:
    """Return every pair of consecutive ``received_at`` timestamps at least `min_seconds` apart.

    The input is never sorted. Such a gap cannot fit inside a time slot of `min_seconds`, so each
    slot is reduced to its first and last arrival before the shuffle. Gaps are then detected
    between the slots of each block and between blocks (eight blocks per year by default).
    """
    slot = F.floor(to_epoch_seconds(F.col("received_at")) / min_seconds)
    slots = (
        lines.groupBy(slot.alias("slot"))
        .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
        .withColumn("block", F.floor(F.col("slot") / _SLOTS_PER_BLOCK))
    )
    blocks = slots.groupBy("block").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )

    gaps = _pair_adjacent_spans(slots, "block").unionByName(
        _pair_adjacent_spans(blocks)
    )
    gap_seconds = to_epoch_seconds(F.col("first_after")) - to_epoch_seconds(
        F.col("last_before")
    )
    return gaps.filter(gap_seconds >= min_seconds).withColumn(
        "gap_seconds", gap_seconds.cast("double")
    )


def _pair_adjacent_spans(spans: DataFrame, *partition_cols: str) -> DataFrame:
    previous_end = F.lag("last").over(
        Window.partitionBy(*partition_cols).orderBy("first")
    )
    return spans.select(
        previous_end.alias("last_before"), F.col("first").alias("first_after")
    )
