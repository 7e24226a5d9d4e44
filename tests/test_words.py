import math
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from moodwire.operators import phrases, sketches, words
from moodwire.plans import tweet_collection, word_clouds
from moodwire.plans.shared_sql import prose
from moodwire.plans.tweet_collection_sql import EXACT_DAILY_REACH
from moodwire.plans.word_clouds_sql import EXACT_STATUS_WORD_COUNTS
from tests.helpers import assert_rows_equal, get_physical_plan, run_sql, make_table


@pytest.fixture
def stop_words(spark):
    return make_table(spark, "stop_words", [{"word": "the"}, {"word": "of"}])


@pytest.mark.parametrize("max_inline", [10, 1], ids=["inline", "joined"])
def test_remove_stopwords_preserves_word_order(spark, stop_words, max_inline):
    word_lists = [["the", "b", "of", "a", "b", "the"]] * 2 + [["of"], ["x"], [], None]
    df = spark.createDataFrame(
        [(value,) for value in word_lists], "words ARRAY<STRING>"
    )
    expected = [["b", "a", "b"]] * 2 + [[], ["x"], [], None]
    assert_rows_equal(
        words.remove_stopwords(df, "words", stop_words, max_inline), zip(expected)
    )


def test_word_cloud_normalizes_plurals_and_case_and_detects_collocations(
    spark, stop_words
):
    texts = ["New York"] * 20 + [
        "new york",
        "new",
        "Mask",
        "Mask",
        "Masks of the mask",
        None,
    ]
    texts += ["glass", "glas", "virus", "virus", "viru", "2020 x"]
    texts += [f"filler{n}" for n in range(200)]
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    assert_rows_equal(
        phrases.compute_word_cloud_terms(df, "text", stop_words, k=1000)
        .filter(~F.col("term").startswith("filler"))
        .drop("position"),
        [
            ("New York", True, 21, 1.0),
            ("Mask", False, 4, 4 / 21),
            ("virus", False, 3, 3 / 21),
            *((word, False, 1, 1 / 21) for word in ("New", "glass", "glas")),
        ],
    )


@pytest.mark.parametrize("is_large", [False, True], ids=["broadcast", "shuffled"])
def test_word_in_overlapping_phrases_is_subtracted_once(
    spark, request, stop_words, is_large
):
    if is_large:
        request.getfixturevalue("without_broadcasts")
    texts = (
        ["stay home now"] * 40 + ["the home"] * 35 + [f"filler{n}" for n in range(300)]
    )
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    terms_df = phrases.compute_word_cloud_terms(df, "text", stop_words, k=4).select(
        "term", "n"
    )
    assert_rows_equal(
        terms_df, [("stay home", 40), ("home now", 40), ("home", 35), ("filler0", 1)]
    )


def brute_force_word_cloud(texts: list[str], stopword_set: set[str]) -> list[tuple]:
    def is_content_word(token: str) -> bool:
        return (
            len(token) > 1 and not token.isdigit() and token.lower() not in stopword_set
        )

    tokenized_texts = [re.findall("[A-Za-z0-9]+", text) for text in texts]
    content_words = [
        token
        for tokens in tokenized_texts
        for token in tokens
        if is_content_word(token)
    ]
    vocabulary = {token.lower() for token in content_words}
    total = len(content_words)

    def stem(token: str) -> str:
        word = token.lower()
        return (
            word[:-1] if re.search("[^s]s$", word) and word[:-1] in vocabulary else word
        )

    spellings = defaultdict(Counter)
    for token in content_words:
        spellings[stem(token),][token] += 1
    for bigram in (
        pair
        for tokens in tokenized_texts
        for pair in pairwise(tokens)
        if all(map(is_content_word, pair))
    ):
        spellings[tuple(map(stem, bigram))][" ".join(bigram)] += 1

    counts = Counter()
    for key in [key for key in spellings if len(key) == 2]:
        n_ab, n_a, n_b = (spellings[k].total() for k in (key, key[:1], key[1:]))
        cells = [
            (n_ab, n_a, n_b),
            (n_a - n_ab, n_a, total - n_b),
            (n_b - n_ab, total - n_a, n_b),
        ]
        cells.append((total - n_a - n_b + n_ab, total - n_a, total - n_b))
        g2 = 2 * sum(
            n * math.log(n * total / (row * column))
            for n, row, column in cells
            if n > 0
        )
        if n_ab * total > n_a * n_b and g2 > 30:
            counts[key] = n_ab
    for tokens in tokenized_texts:
        stems = [
            None,
            *(stem(token) if is_content_word(token) else None for token in tokens),
            None,
        ]
        for prev_word, word, next_word in zip(stems, stems[1:], stems[2:]):
            if (
                word
                and (prev_word, word) not in counts
                and (word, next_word) not in counts
            ):
                counts[word,] += 1

    def get_display_term(key: tuple) -> str:
        return max(
            spellings[key], key=lambda spelling: (spellings[key][spelling], spelling)
        )

    ranked_keys = sorted(
        (key for key in counts if counts[key] > 0),
        key=lambda k: (-counts[k], get_display_term(k)),
    )
    return [
        (
            position,
            get_display_term(key),
            len(key) == 2,
            counts[key],
            counts[key] / counts[ranked_keys[0]],
        )
        for position, key in enumerate(ranked_keys[:150], start=1)
    ]


@pytest.mark.parametrize("tables", ["sample_data", "awkward_data"])
def test_word_cloud_terms_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, text_rows = run_sql(data_dir, f"SELECT prose FROM {prose('tweet_archive')}")
    _, stopword_rows = run_sql(data_dir, "SELECT word FROM stop_words")
    expected = brute_force_word_cloud(
        [t for (t,) in text_rows], {word for (word,) in stopword_rows}
    )
    assert_rows_equal(word_clouds.word_cloud_phrases(spark, data_dir), expected)


def assert_approximate_top_k(
    estimates: dict[str, int], exact_counts: dict[str, int], k: int, error: float
) -> None:
    tolerance = math.ceil(error * sum(exact_counts.values()))
    assert len(estimates) == min(k, len(exact_counts))
    assert all(
        abs(estimate - exact_counts[word]) <= tolerance
        for word, estimate in estimates.items()
    )
    max_omitted_count = max(
        (n for word, n in exact_counts.items() if word not in estimates), default=0
    )
    assert (
        max_omitted_count
        <= min(exact_counts[word] for word in estimates) + 2 * tolerance
    )


@pytest.mark.parametrize("tables", ["sample_data", "awkward_data"])
def test_approx_top_words_are_within_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = dict(word_clouds.approx_top_words(spark, data_dir).collect())
    assert_approximate_top_k(
        estimates, dict(run_sql(data_dir, EXACT_STATUS_WORD_COUNTS)[1]), 150, 0.0001
    )


@pytest.mark.parametrize(
    "frequent", [{"hot": 3000, "warm": 500}, {}], ids=["skewed", "flat"]
)
def test_sketch_over_capacity_returns_k_words_in_single_scan(
    spark, settings, stop_words, frequent
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    exact_counts = frequent | {f"rare{n}": 1 for n in range(6000)}
    df = spark.createDataFrame(
        [(f"the {w}",) for w in Counter(exact_counts).elements()], "text STRING"
    )
    estimates_df = sketches.approx_top_words(
        df.coalesce(2), "text", stop_words, 20, 0.01
    )
    assert get_physical_plan(estimates_df).count("Scan ExistingRDD[text") == 1
    assert_approximate_top_k(dict(estimates_df.collect()), exact_counts, 20, 0.01)


@pytest.mark.parametrize("tables", ["sample_data", "awkward_data"])
def test_approx_daily_reach_is_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_reach = {row[:2]: row[2:] for row in run_sql(data_dir, EXACT_DAILY_REACH)[1]}
    rows = tweet_collection.approx_daily_reach(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact_reach)
    assert all(row[2:] == pytest.approx(exact_reach[row[:2]], rel=0.05) for row in rows)
