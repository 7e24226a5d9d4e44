"""Tests for language identification. All pages, URLs and vocabularies are synthetic."""

import pytest

from moodwire.llm.language_id import LanguageModel, identify_languages
from moodwire.llm.tables import read_corpus_table
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_table,
    documents,
    prose,
    with_conflicting_columns,
)

SYLLABLES = {"de": "sch ung keit ü ver".split(), "fr": "eau ment é que oi".split()}


def generate_text(language: str, seed=0, words: int = 200) -> str:
    return prose(words, seed, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    labeled_rows = [
        (n, generate_text(language, n), language)
        for n, language in enumerate([*SYLLABLES] * 5)
    ]
    return LanguageModel.fit(
        documents(spark, [*EDGE_CASE_TEXTS, *labeled_rows, (99, None, "xx")])
    )


def run_language_id(spark, model: LanguageModel, rows: list[tuple]):
    return identify_languages(
        with_conflicting_columns(make_corpus_table(spark, "pages", rows)), model
    )


def test_text_model_classifies_held_out_documents(spark, sample_data):
    docs_df = read_corpus_table(spark, sample_data, "documents")
    fitted_model = LanguageModel.fit(docs_df.filter("doc_id % 2 = 0"))
    held_out = docs_df.filter("doc_id % 2 = 1").collect()
    is_correct = [
        fitted_model.languages[fitted_model.log_likelihoods(d.text).argmax()] == d.lang
        for d in held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_each_signal_determines_language_when_others_are_absent(
    spark, either_join, model
):
    crawl_rows = [
        (100 + n, "http://www.one.com/", generate_text("fr", n)) for n in range(10)
    ]
    crawl_rows += [
        (200 + n, "http://two.com/", generate_text("de", n)) for n in range(20)
    ]
    cases = [
        ("http://new.org/", "", "de"),
        ("http://www.one.com/", "", "fr"),
        ("http://blog.one.com/", "", "fr"),
        ("http://new.fr/", "", "fr"),
        ("http://other.org/", '<HTML class="x" LANG="FR-ca">', "fr"),
        (None, '<meta content="fr" http-equiv="Content-Language">', "fr"),
        (
            "http://wrong.mc/",
            f"<html lang=fr><nav>{generate_text('fr')}</nav>{generate_text('de')}",
            "de",
        ),
    ]
    rows = crawl_rows + [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    result_df = (
        run_language_id(spark, model, rows)
        .filter("page_id < 100")
        .select("page_id", "language")
    )
    assert_rows_equal(
        result_df, [(n, language) for n, (_, _, language) in enumerate(cases)]
    )


def test_host_prior_matches_hand_computed_value(spark, model):
    rows = [(n, "http://one.com/", generate_text("fr", n)) for n in (1, 2, 3)] + [
        (0, "http://one.com/")
    ]
    blank_page_df = (
        run_language_id(spark, model, rows)
        .filter("page_id = 0")
        .select("language", "confidence")
    )
    crawl_prior = (3 + 1) / (3 + 2)
    assert_rows_equal(blank_page_df, [("fr", (3 + 5 * crawl_prior) / (3 + 5))])


def test_assigns_language_to_edge_case_pages(spark, model):
    long_page = (None, "::", generate_text("fr", words=100_000))
    rows = [
        (1, None, None),
        (2, "", "<html lang=''>"),
        (3, "http://10.0.0.1/", "<html lang=tlh>"),
    ]
    result_df = run_language_id(spark, model, [*rows, long_page, long_page]).drop(
        "url", "confidence"
    )
    expected = [(1, "fr", None, None), (2, "fr", None, None), (3, "fr", None, "tlh")]
    assert_rows_equal(result_df, expected + [(None, "fr", "fr", None)] * 2)


def test_tie_resolves_to_first_language_and_empty_model_returns_und(spark, model):
    empty_model = LanguageModel.fit(documents(spark, []))
    for fitted_model, expected in ((model, ("de", 0.5)), (empty_model, ("und", 1.0))):
        assert_rows_equal(
            run_language_id(spark, fitted_model, [(1,)]).select(
                "language", "confidence"
            ),
            [expected],
        )
