import random
import re
from collections import Counter

from moodwire.llm import quality
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def make_hashtag_text(seed) -> str:
    return " ".join(f"#{word}" for word in prose(80, seed).split())


def test_metrics_match_hand_computed_values(spark):
    docs = documents(spark, [(1, "a b c\n\n \na b c\n a b c\n\n<x> é")])
    assert_rows_equal(
        quality.compute_text_metrics(docs).select(METRIC_COLUMNS),
        [(11, 13, 2, 1, 9, True)],
    )


def test_metrics_match_brute_force_without_python_udfs(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab  \n", k=rng.randrange(300))) for _ in range(200)
    ]
    boundary_texts = [
        prose(49, 1),
        prose(50, 1),
        "x " * 50 + prose(50, 2),
        "x " * 51 + prose(50, 2),
    ]
    rows = EDGE_CASE_TEXTS + list(
        enumerate([*random_texts, *boundary_texts, "la " * 100_000], start=100)
    )
    metrics_df = quality.compute_text_metrics(documents(spark, rows))
    expected = [(doc_id, *brute_force_metrics(text or "")) for doc_id, text in rows]
    assert_rows_equal(metrics_df.select("document.id", *METRIC_COLUMNS), expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(metrics_df))


def test_uses_source_thresholds_with_language_fallback(spark, either_join):
    rows = [(100 + n, prose(80, n), "en", "news") for n in range(400)]
    rows += [(600 + n, make_hashtag_text(n), "en", "tags") for n in range(60)]
    rows += [(700 + n, make_hashtag_text(n), "xx", "tags") for n in range(60)]
    group_keys = [
        ("en", "news"),
        ("en", "tags"),
        ("en", "rare"),
        ("xx", "rare"),
        (None, None),
    ]
    rows += [(n, make_hashtag_text("probe"), *key) for n, key in enumerate(group_keys)]

    evaluated_df = quality.evaluate_quality(documents(spark, rows))
    rejected_df = evaluated_df.where("NOT kept").select("document.id", "failed_signals")
    assert_rows_equal(rejected_df, [(doc_id, ["symbols"]) for doc_id in (0, 2, 4)])


def test_merged_sketches_give_thresholds_for_combined_crawls(spark):
    rows = [(n, " ".join(["x" * (n + 1)] * 2), "en", "web") for n in range(100)]
    first_sketches, second_sketches = (
        quality.build_signal_sketches(
            quality.compute_text_metrics(documents(spark, crawl))
        )
        for crawl in (rows[:30], rows[30:])
    )
    thresholds = quality.compute_quality_thresholds(
        first_sketches.union(second_sketches)
    )
    assert_rows_equal(
        thresholds.select("limits.word_length.*"), [(25.0 - 3 * 50, 75.0 + 3 * 50)]
    )


def test_drops_only_rejected_rows_and_preserves_columns(spark):
    low_quality_rows = [
        (7, prose(80, 0).upper()),
        (None, make_hashtag_text(0)),
        (20, "buy now " * 60),
    ]
    clean_rows = EDGE_CASE_TEXTS[5:] + [(100 + n, prose(50 + n, n)) for n in range(20)]
    filtered_df = quality.drop_low_quality(
        documents(spark, EDGE_CASE_TEXTS[:5] + low_quality_rows + clean_rows)
    )
    assert_rows_equal(filtered_df, documents(spark, clean_rows))


def test_rejects_all_rows_when_corpus_has_no_words(spark):
    evaluated_df = quality.evaluate_quality(documents(spark, EDGE_CASE_TEXTS[:3]))
    assert_rows_equal(evaluated_df.select("kept", "failed_signals"), [(False, [])] * 3)
