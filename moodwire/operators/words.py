"""Word counts and stop word removal. A stop list is a DataFrame with a ``word`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions import text
from moodwire.operators.ranking import top_k
from moodwire.workspace import materialize

WORD_CLOUD_SIZE = 150
MAX_INLINE_STOP_WORDS = 10_000


def count_words(df: DataFrame, column: str, per: Sequence[str] = ()) -> DataFrame:
    """Count each word's occurrences as ``n``, overall or `per` group. Supports streaming input."""
    occurrences = df.select(*per, F.explode(text.words(F.col(column))).alias("word"))
    return occurrences.groupBy(*per, "word").agg(F.count("*").alias("n"))


def word_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Compute each word's total count (``n``) and document frequency (``texts``).

    Each row emits all its words followed by its distinct words, so both counts are plain sums
    and no row ID has to be shuffled.
    """
    tokenized_df = df.select(text.words(F.col(column)).alias("words"))
    exploded_df = tokenized_df.select(
        F.array_size("words").alias("length"),
        F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
            "place", "word"
        ),
    )
    is_occurrence = F.col("place") < F.col("length")
    return exploded_df.groupBy("word").agg(
        F.count_if(is_occurrence).alias("n"), F.count_if(~is_occurrence).alias("texts")
    )


def without_stop_words(counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop the rows whose ``word`` is a stop word. Joining after aggregation avoids key skew."""
    return counts.join(stop_words, "word", "left_anti")


def get_top_words(
    df: DataFrame,
    column: str,
    stop_words: DataFrame,
    k: int = WORD_CLOUD_SIZE,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the top `k` content words by count, overall or `per` group, with ties alphabetical."""
    counts = without_stop_words(count_words(df, column, per), stop_words)
    return top_k(counts, [F.desc("n"), F.asc("word")], k, per).select(
        *per, "position", "word", "n"
    )


def remove_stopwords(
    df: DataFrame,
    column: str,
    stop_words: DataFrame,
    max_inline: int = MAX_INLINE_STOP_WORDS,
) -> DataFrame:
    """Remove stop words from an array column, preserving the order of the remaining words.

    A stop list of up to `max_inline` words is inlined in the query plan to avoid a shuffle.
    Longer lists are joined.
    """
    inline_stop_words = [
        row.word for row in stop_words.dropna(subset="word").take(max_inline + 1)
    ]
    if len(inline_stop_words) <= max_inline:
        return df.withColumn(
            column, F.filter(column, lambda word: ~word.isin(inline_stop_words))
        )

    # Materialize so that the generated IDs are the same on both sides of the join.
    indexed_df = materialize(
        df.withColumn("_row", F.monotonically_increasing_id()), "numbered"
    )
    # Deduplicate words per block of 65,536 rows so that common words do not skew the join.
    occurrences = indexed_df.select(
        "_row",
        F.shiftright("_row", 16).alias("_block"),
        F.explode(F.array_distinct(column)).alias("word"),
    )
    block_stop_words = (
        occurrences.select("_block", "word")
        .distinct()
        .join(stop_words, "word", "left_semi")
    )
    row_stop_words = (
        occurrences.join(block_stop_words, ["_block", "word"], "left_semi")
        .groupBy("_row")
        .agg(F.collect_list("word").alias("_stop_words"))
    )

    def is_content_word(word: Column) -> Column:
        return ~F.array_contains("_stop_words", word).eqNullSafe(True)

    filtered_df = indexed_df.join(row_stop_words, "_row", "left").withColumn(
        column, F.filter(column, is_content_word)
    )
    return filtered_df.select(*df.columns)
