"""Approximate aggregations using mergeable sketches whose size does not grow with the data."""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions import text
from moodwire.operators.joins import skew_aware_join
from moodwire.operators.words import WORD_CLOUD_SIZE

# Each task buffers this many words per counter before pruning its summary.
_WORDS_PER_COUNTER = 20
# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14


def approx_top_words(
    df: DataFrame,
    column: str,
    stop_words: DataFrame,
    k: int = WORD_CLOUD_SIZE,
    relative_error: float = 0.0001,
) -> DataFrame:
    """Estimate the `k` most frequent content words without keeping a count for every word.

    Each task builds a fixed-size Misra-Gries summary in one pass, and the summaries are summed.
    An ``estimate`` never overcounts, and undercounts by at most `relative_error` times the total
    number of content words. Words whose counters reach zero are retained, so the result is
    filled up to `k` rows even when no word is frequent.
    """
    num_counters = max(k, math.ceil(1 / relative_error))

    def prune_counters(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(batches).group_by("word", use_threads=False)
        sorted_counts = grouped.aggregate([("n", "sum")]).sort_by(
            [("n_sum", "descending")]
        )
        decrement = (
            sorted_counts["n_sum"][num_counters]
            if len(sorted_counts) > num_counters
            else 0
        )
        top_counts = sorted_counts.slice(0, num_counters)
        return pa.table(
            {
                "word": top_counts["word"],
                "n": pc.subtract(top_counts["n_sum"], decrement),
            }
        ).to_batches()

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(pa.record_batch(batch.columns, ["word", "n"]))
            if sum(map(len, buffer)) > _WORDS_PER_COUNTER * num_counters:
                buffer = prune_counters(buffer)
        yield from prune_counters(buffer) if buffer else []

    texts = df.select(
        F.col(column).alias("text"), F.xxhash64(column).alias("text_hash")
    )
    occurrences = texts.select(
        "text_hash", F.explode(text.words(F.col("text"))).alias("word")
    )
    content_words = skew_aware_join(
        occurrences, stop_words, "word", ["text_hash"], "left_anti"
    )
    unit_counts = content_words.select("word", F.lit(1).cast("long").alias("n"))
    summaries_by_word = unit_counts.mapInArrow(
        summarize_partition, "word STRING, n BIGINT"
    ).groupBy("word")
    estimates = summaries_by_word.agg(
        F.greatest(F.sum("n"), F.lit(1)).alias("estimate")
    )
    return estimates.orderBy(F.desc("estimate"), "word").limit(k)


def approx_daily_reach(mentions: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative distinct authors per ``keyword`` with HyperLogLog.

    Only sketches are shuffled, and the window processes one sketch per keyword and day.
    """
    daily_sketches = (
        mentions.dropna(subset=["author_id", "created_at"])
        .groupBy("keyword", F.to_date("created_at").alias("day"))
        .agg(F.hll_sketch_agg("author_id", _HLL_LOG_REGISTERS).alias("sketch"))
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("keyword").orderBy("day")
    )
    return daily_sketches.select(
        "keyword",
        "day",
        F.hll_sketch_estimate("sketch").alias("authors"),
        F.hll_sketch_estimate(cumulative_sketch).alias("authors_to_date"),
    )
