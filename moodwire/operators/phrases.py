"""Word cloud term extraction: words and collocations, each in its most frequent spelling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.text import lower_case
from moodwire.operators.joins import skew_aware_join
from moodwire.operators.ranking import top_k
from moodwire.operators.words import WORD_CLOUD_SIZE
from moodwire.workspace import materialize

# The log-likelihood ratio above which a bigram is treated as a phrase.
PHRASE_THRESHOLD = 30.0


def compute_word_cloud_terms(
    df: DataFrame,
    column: str,
    stop_words: DataFrame,
    k: int = WORD_CLOUD_SIZE,
    threshold: float = PHRASE_THRESHOLD,
) -> DataFrame:
    """Return the top `k` terms with ``position``, ``term``, ``is_phrase``, ``n`` and ``weight``.

    Stop words, numbers and single characters are excluded. A plural is merged with its singular
    if both occur. Each term uses its most frequent spelling, singular or not, so that a single
    truncated ``viru`` cannot rename ``virus``. A bigram of content words that occurs far more
    often than expected by chance becomes a phrase, and word counts exclude occurrences inside
    phrases. ``weight`` is ``n`` divided by the count of the most frequent term.

    The input is scanned twice: once to count bigrams and once to find overlapping phrases.
    """
    occurrences = _extract_term_occurrences(df, column)
    bigram_counts = materialize(_count_bigrams(occurrences, stop_words), "neighbours")
    spellings = materialize(_spellings(bigram_counts), "spellings")
    collocations = materialize(
        _find_collocations(bigram_counts, spellings, threshold), "phrases"
    )

    words = _merge_term_variants(
        spellings.withColumnRenamed("spelling", "term"), ["stem"]
    )
    phrases = _merge_term_variants(collocations, ["first_stem", "second_stem"])

    # A word shared by two overlapping phrases is counted in both, so subtract one per overlap.
    phrase_stems = collocations.select(
        F.explode(F.array("first_stem", "second_stem")).alias("stem"), "n"
    )
    overlap_corrections = _find_phrase_overlaps(occurrences, collocations).select(
        "stem", F.lit(-1)
    )
    in_phrase_counts = (
        phrase_stems.union(overlap_corrections)
        .groupBy("stem")
        .agg(F.sum("n").alias("taken"))
    )
    unigrams = (
        words.join(in_phrase_counts, "stem", "left")
        .withColumn("n", F.col("n") - F.zeroifnull("taken"))
        .filter(F.col("n") > 0)
        .select("term", F.lit(False).alias("is_phrase"), "n")
    )
    terms = unigrams.unionByName(
        phrases.select("term", F.lit(True).alias("is_phrase"), "n")
    )

    max_count = F.first("n").over(Window.orderBy("position"))
    return top_k(terms, [F.desc("n"), F.asc("term")], k).select(
        "position", "term", "is_phrase", "n", (F.col("n") / max_count).alias("weight")
    )


def _extract_term_occurrences(df: DataFrame, column: str) -> DataFrame:
    """Return each valid token as ``first``, with its previous and next tokens.

    These are ``before`` and ``second``, and are null if missing, numeric or a single character.
    """
    tokens = F.regexp_extract_all(column, F.lit(r"\p{Alnum}+"), 0)
    masked_tokens = F.transform(
        tokens, lambda token: F.when((F.length(token) > 1) & token.rlike(r"\D"), token)
    )
    tokenized_df = df.select(
        masked_tokens.alias("runs"), F.xxhash64(column).alias("text_hash")
    )
    exploded_df = tokenized_df.select(
        "*", F.posexplode_outer("runs").alias("place", "first")
    )
    return exploded_df.filter(F.col("first").isNotNull()).select(
        "text_hash",
        F.get("runs", F.col("place") - 1).alias("before"),
        "first",
        F.get("runs", F.col("place") + 1).alias("second"),
    )


def _count_bigrams(occurrences: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count content word bigrams by spelling. ``second`` is null if no content word follows."""
    stop_word_flags = stop_words.select(
        "word", F.lit(True).alias("is_stop_word")
    ).distinct()
    keyed_by_first = occurrences.withColumn("word", lower_case(F.col("first")))
    content_df = skew_aware_join(
        keyed_by_first, stop_word_flags, "word", ["text_hash"], "left_anti"
    )
    keyed_by_second = content_df.withColumn("word", lower_case(F.col("second")))
    flagged_df = skew_aware_join(
        keyed_by_second, stop_word_flags, "word", ["text_hash"], "left"
    )
    second_word = F.when(F.col("is_stop_word").isNull(), F.col("second")).alias(
        "second"
    )
    return flagged_df.groupBy("first", second_word).agg(F.count("*").alias("n"))


def _find_phrase_overlaps(occurrences: DataFrame, collocations: DataFrame) -> DataFrame:
    """Return the occurrences that end one phrase and start another, with their ``stem``."""
    phrase_lookup = collocations.select("term", F.col("first_stem").alias("stem"))
    left_bigrams = occurrences.dropna().withColumn(
        "term", F.concat_ws(" ", "before", "first")
    )
    phrase_ends = skew_aware_join(
        left_bigrams, phrase_lookup, "term", ["text_hash"], "left_semi"
    )
    right_bigrams = phrase_ends.withColumn("term", F.concat_ws(" ", "first", "second"))
    return skew_aware_join(right_bigrams, phrase_lookup, "term", ["text_hash"])


def _spellings(bigram_counts: DataFrame) -> DataFrame:
    """Return each ``spelling`` of a content word with its count ``n`` and its ``stem``."""
    word = F.col("word")
    spellings = (
        bigram_counts.groupBy(F.col("first").alias("spelling"))
        .agg(F.sum("n").alias("n"))
        .withColumn("word", lower_case(F.col("spelling")))
    )
    plurals = (
        spellings.filter(~word.endswith("s"))
        .select(F.concat(word, F.lit("s")).alias("word"), word.alias("singular"))
        .distinct()
    )
    return spellings.join(plurals, "word", "left").select(
        "spelling", "n", F.coalesce("singular", "word").alias("stem")
    )


def _find_collocations(
    bigram_counts: DataFrame, spellings: DataFrame, threshold: float
) -> DataFrame:
    """Return each bigram ``term``, with its count ``n``, whose stems form a collocation."""
    stem_counts = spellings.groupBy("stem").agg(
        F.sum("n").cast("double").alias("stem_n")
    )
    spelling_stems = spellings.join(stem_counts, "stem").select(
        "spelling", "stem", "stem_n"
    )
    stem_lookup = materialize(spelling_stems, "stems")
    bigrams = bigram_counts.dropna()
    for join_key, salt_col in (("first", "second"), ("second", "first")):
        bigrams = skew_aware_join(
            bigrams,
            stem_lookup.toDF(join_key, f"{join_key}_stem", f"{join_key}_n"),
            join_key,
            [salt_col],
        )
    stem_pair_window = Window.partitionBy("first_stem", "second_stem")
    bigram_stats = bigrams.withColumn(
        "both", F.sum("n").over(stem_pair_window).cast("double")
    )

    total_n = F.lit(float(spellings.select(F.sum("n")).first()[0] or 0))
    joint_n = F.col("both")
    first_n = F.col("first_n")
    second_n = F.col("second_n")
    is_above_chance = joint_n * total_n > first_n * second_n
    is_collocation = is_above_chance & (
        _log_likelihood_ratio(joint_n, first_n, second_n, total_n) > threshold
    )
    term = F.concat_ws(" ", "first", "second").alias("term")
    return bigram_stats.filter(is_collocation).select(
        "first_stem", "second_stem", term, "n"
    )


def _merge_term_variants(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``n`` per key and keep the most frequent ``term``, preferring lower case on ties."""
    most_frequent_term = F.max(F.struct("n", "term"))["term"]
    return counts.groupBy(*keys).agg(
        most_frequent_term.alias("term"), F.sum("n").alias("n")
    )


def _log_likelihood_ratio(
    joint_n: Column, first_n: Column, second_n: Column, total_n: Column
) -> Column:
    """Compute the G-squared statistic of a 2x2 contingency table (Dunning, 1993)."""

    def sum_n_log_n(*counts: Column) -> Column:
        return sum(F.when(n > 0, n * F.log(n)).otherwise(0.0) for n in counts)

    cells = sum_n_log_n(
        joint_n,
        first_n - joint_n,
        second_n - joint_n,
        total_n - first_n - second_n + joint_n,
    )
    marginals = sum_n_log_n(first_n, total_n - first_n, second_n, total_n - second_n)
    return 2 * (cells - marginals + sum_n_log_n(total_n))
