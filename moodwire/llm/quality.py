"""Quality filtering with thresholds learned per language and source.

Long words are normal in German and symbols are normal in source code, so a single fixed cutoff
either admits junk or rejects entire sources. Instead, each signal is summarised per origin
(language and source) in a KLL quantile sketch, and a document is rejected if it falls far outside
its origin's interquartile range. Only built-in Spark functions are used.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.text import ASCII_WHITESPACE
from moodwire.llm.documents import (
    document_key,
    join_decisions,
    bind_once,
    map_sliding_windows,
    text_or_empty,
)
from moodwire.operators.joins import skew_aware_join
from moodwire.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SKETCH_SIZE = 1000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two count columns. `min_spread` is a floor on the interquartile range (IQR)."""

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.75, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.05),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.06),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.12),
)


@dataclass(frozen=True)
class OutlierRules:
    """Outlier detection settings. `spreads` is the IQR multiplier for the Tukey fences, and
    `min_documents` is the sample size a source or language needs to get its own thresholds.
    """

    spreads: float = 3.0
    min_documents: int = 50


def evaluate_quality(
    docs: DataFrame, rules: OutlierRules = OutlierRules()
) -> DataFrame:
    """Return the `compute_text_metrics` output for each row, plus `failed_signals` and a `kept` flag.

    A document is kept if it passes the base rules and every signal is within its thresholds, which
    are inclusive. A null or empty text has no words and fails the base rules. A null language or
    source is treated as a regular value. Duplicate rows are each counted and returned. Other input
    columns are ignored, and empty input returns no rows.
    """
    metrics_df = materialize(compute_text_metrics(docs), "text-measures")
    thresholds_df = compute_quality_thresholds(build_signal_sketches(metrics_df), rules)
    joined_df = skew_aware_join(metrics_df, thresholds_df, "origin", ["document"])
    failed_signals = F.array_compact(
        F.array(*(F.when(_is_outlier(s), s.name) for s in QUALITY_SIGNALS))
    )
    passes_checks = ~F.col("base_failed") & ~reduce(
        operator.or_, map(_is_outlier, QUALITY_SIGNALS)
    )
    return joined_df.withColumns(
        {"failed_signals": failed_signals, "kept": passes_checks}
    ).drop("limits")


def drop_low_quality(
    docs: DataFrame, rules: OutlierRules = OutlierRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all columns unchanged."""
    rejected_df = (
        evaluate_quality(docs, rules).filter(~F.col("kept")).select("document")
    )
    return join_decisions(docs, materialize(rejected_df, "rejected"), "left_anti")


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Compute each document's full-text counts, `origin` (language and source) and `base_failed`.

    The base rules apply to every origin: a document needs at least 50 words, at most half of which
    may be part of a repeated word trigram.
    """
    text = text_or_empty()
    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    whitespace = F.lit(ASCII_WHITESPACE)
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, whitespace) != "")
    counts_df = docs.select(
        document_key().alias("document"),
        F.struct("lang", "source").alias("origin"),
        bind_once(words, _compute_word_stats).alias("words"),
        bind_once(lines, _compute_line_stats).alias("lines"),
        F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    ).select("document", "origin", "words.*", "lines.*", "n_symbols", "n_capitals")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return counts_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def build_signal_sketches(metrics_df: DataFrame) -> DataFrame:
    """Build one KLL sketch per origin and signal. Map-side aggregation handles skewed origins."""
    return metrics_df.groupBy("origin").agg(
        F.count_if(F.col("n_words") > 0).alias("n_documents"),
        *(
            F.kll_sketch_agg_double(s.value(), SKETCH_SIZE).alias(s.name)
            for s in QUALITY_SIGNALS
        ),
    )


def compute_quality_thresholds(
    sketches_df: DataFrame, rules: OutlierRules = OutlierRules()
) -> DataFrame:
    """Compute each origin's `limits`: a `low` and a `high` threshold per signal.

    `sketches_df` may be a union of stored sketches from several crawls. An origin with too few
    documents falls back to its language's merged sketches, then to the whole corpus. Sketch
    compaction is non-deterministic, so the result is materialized to keep the limits stable.
    """

    def merge_sketches(df: DataFrame, key: Column) -> DataFrame:
        merged_df = df.groupBy(key.alias("origin")).agg(
            F.sum("n_documents").alias("n_documents"),
            *(
                F.kll_merge_agg_double(s.name, SKETCH_SIZE).alias(s.name)
                for s in QUALITY_SIGNALS
            ),
        )
        return materialize(merged_df, "sketches")

    limits = F.struct(
        *(_compute_signal_limits(signal, rules.spreads) for signal in QUALITY_SIGNALS)
    )
    reliable_limits = F.when(
        F.col("n_documents") >= max(rules.min_documents, 1), limits
    )
    language = F.struct("origin.lang")
    source_sketches_df = merge_sketches(sketches_df, F.col("origin"))
    language_sketches_df = merge_sketches(source_sketches_df, language)
    corpus_limits_df = (
        merge_sketches(language_sketches_df, F.lit("all"))
        .filter(F.col("n_documents") > 0)
        .select(limits)
    )
    fallback_limits_df = language_sketches_df.select(
        F.col("origin").alias("language"),
        F.coalesce(reliable_limits, corpus_limits_df.scalar()).alias("inherited"),
    )
    source_limits_df = source_sketches_df.select(
        "origin", language.alias("language"), reliable_limits.alias("own")
    )
    thresholds_df = skew_aware_join(
        source_limits_df, fallback_limits_df, "language", ["origin"]
    ).select("origin", F.coalesce("own", "inherited").alias("limits"))
    return materialize(thresholds_df, "thresholds")


def _compute_signal_limits(signal: QualitySignal, iqr_multiplier: float) -> Column:
    q1, q3 = (
        F.kll_sketch_get_quantile_double(signal.name, F.lit(q)) for q in (0.25, 0.75)
    )
    margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(signal.min_spread))
    low = q1 - margin if signal.two_sided else F.lit(0.0)
    return F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(signal.name)


def _is_outlier(signal: QualitySignal) -> Column:
    limits = F.col("limits")[signal.name]
    return F.coalesce(
        ~signal.value().between(limits["low"], limits["high"]), F.lit(False)
    )


def _compute_word_stats(words: Column) -> Column:
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _count_repeated_words(words).cast("long").alias("n_repeat_words"),
    )


def _compute_line_stats(lines: Column) -> Column:
    n_lines = F.size(lines).cast("long")
    n_duplicates = n_lines - F.size(F.array_distinct(lines))
    return F.struct(n_lines.alias("n_lines"), n_duplicates.alias("n_dup_lines"))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once, in O(n log n).

    Each trigram is packed into a long, with its hash in the high bits and its position in the low
    bits, so a cheap sort finds the few candidates. Only those are then sorted by their actual
    words, so hash collisions do not affect the result.
    """
    packed_hashes = map_sliding_windows(
        words, 3, lambda trigram, pos: F.shiftleft(F.xxhash64(trigram), 32) + pos
    )
    candidates = _filter_to_duplicates(
        packed_hashes, lambda packed: F.shiftright(packed, 32)
    )
    starts = F.transform(
        candidates, lambda packed: packed.bitwiseAND(2**31 - 1).cast("int")
    )
    trigrams = F.transform(
        starts,
        lambda pos: F.struct(F.slice(words, pos, 3).alias("words"), pos.alias("at")),
    )
    duplicates = _filter_to_duplicates(trigrams, lambda trigram: trigram["words"])
    covered_positions = F.flatten(
        F.transform(duplicates["at"], lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return F.size(F.array_distinct(covered_positions))


def _filter_to_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose key occurs more than once. Elements must sort by that key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(F.get(sorted_values, i - 1)))
            | (key(value) == key(F.get(sorted_values, i + 1))),
        )

    return bind_once(F.sort_array(values), keep_adjacent_duplicates)
