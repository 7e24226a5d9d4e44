from datetime import date, datetime
from functools import partial

import pytest
from pyspark.ml.feature import Tokenizer

from moodwire.functions import parsing, text
from moodwire.operators import cleaning
from moodwire.operators.collection import DEFAULT_RULES
from tests.awkward_tables import TEXTS
from tests.helpers import evaluate

CASES = {
    "unescape_entities": (
        text.unescape_entities,
        {
            "a &amp; b": "a & b",
            "&amp;lt;3": "<3",
            "&amp;amp;": "&amp ",
            "&quot;it&#39;s&quot;": '"it\'s"',
            "x&#62;y;z": "x&#62 y z",
            "wait\\u2026": "wait 2026",
            "untouched": "untouched",
        },
    ),
    "match_keywords": (
        partial(text.match_keywords, keywords=DEFAULT_RULES.keywords),
        {
            "#COVID19 news": "#Covid19, Covid19",
            "coronavirus or covid19": "Covid19, Coronavirus",
            "covid-19": "",
            None: "",
        },
    ),
    "match_other_keywords": (
        partial(text.match_keywords, keywords=["Mask", "a.b", "Mask"]),
        {"MASK a.b": "Mask, a.b", "mas\N{KELVIN SIGN} axb": "", None: ""},
    ),
    "strip_urls": (
        text.strip_urls,
        {
            "see https://example.com/Ab1 now": "see  now",
            "http://example.com/a-b?c=1": "-b?c=1",
            "http://a.example/b http://a.example/bc": " ",
        },
    ),
    "strip_non_alnum": (text.strip_non_alnum, {"it's café😀": "it s caf  "}),
    "trim_whitespace": (text.trim_whitespace, {"  a   b ": "a   b"}),
    "collapse_whitespace": (
        partial(text.trim_whitespace, collapse=True),
        {"  a   b ": "a b"},
    ),
    "words": (
        text.words,
        {"It's A café_42 \N{KELVIN SIGN}m": ["it", "caf", "42"], "": []},
    ),
    "parse_count": (
        parsing.parse_count,
        {
            " 12 ": 12,
            "+12": 12,
            "0012": 12,
            "12.7": 12,
            "-0.9": 0,
            "-2147483648": -(2**31),
        }
        | dict.fromkeys(["", "n/a", "1,204", "1e3", "3000000000", "12\n", ".5"]),
    ),
    "parse_day": (
        parsing.parse_day,
        {"2020-02-29": date(2020, 2, 29)}
        | dict.fromkeys(["2021-02-29", "2020-2-9", "2020", ""]),
    ),
    "parse_status_time": (
        parsing.parse_status_time,
        {
            "Fri May 01 18:03:11 +0200 2020": datetime(2020, 5, 1, 16, 3, 11),
            "Tue Mar 08 02:30:00 +0000 2020": datetime(2020, 3, 8, 2, 30),
            "Fri May 01 18:03:11 -0000 2020": datetime(2020, 5, 1, 18, 3, 11),
            "Fri Apr 31 10:00:00 +0000 2020": None,
            "Fri May 01 24:00:00 +0000 2020": None,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_function(spark, name):
    function, examples = CASES[name]
    examples = {None: None} | examples
    assert evaluate(spark, function, examples) == list(examples.values())


def test_tokens_match_mllib_tokenizer(spark):
    texts = [value for value in TEXTS if value is not None] + [" a", "a  ", " a  b\r\n"]
    df = spark.createDataFrame([(value,) for value in texts], "text STRING")
    expected = Tokenizer(inputCol="text", outputCol="tokens").transform(df).collect()
    assert evaluate(spark, text.tokens, texts) == [row.tokens for row in expected]


@pytest.mark.parametrize(
    ("step", "kept", "dropped"),
    [
        (cleaning.drop_retweets, ["alert issued"], ["RT @ann: hi", "ALERT issued"]),
        (
            partial(cleaning.drop_retweets, whole_word=True),
            ["ALERT", "RT_"],
            ["so RT: hi", "éRT"],
        ),
        (cleaning.drop_retweet_prefix, ["hi RT", " RT"], ["RT hi", "RTs"]),
        (cleaning.drop_tag_spam, ["@ann #a #b", ""], ["@ann bo@example.com", "###"]),
    ],
)
def test_text_filter(spark, step, kept, dropped):
    df = spark.createDataFrame(
        [(value,) for value in [*kept, *dropped, None]], "tweet STRING"
    )
    assert [row.tweet for row in step(df).collect()] == kept


def test_clean_tweets_preserves_case_inner_whitespace_and_regular_words(spark):
    tweets = [
        "Stay home, all! https://example.com/x #Covid19",
        "Rowling Tweets",
        "RT gone",
        None,
    ]
    df = spark.createDataFrame([(value,) for value in tweets], "tweet STRING")
    cleaned = [row.tweet for row in cleaning.clean_tweets(df).collect()]
    assert cleaned == ["Stay home  all    Covid19", "Rowling Tweets"]


def test_tokens_keywords_and_words_are_unaffected_by_turkish_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        functions = [
            text.tokens,
            partial(text.match_keywords, keywords=["Covid19"]),
            text.words,
        ]
        results = [
            evaluate(spark, function, ["COVID19 IS here é"])[0]
            for function in functions
        ]
    finally:
        locale.setDefault(original_locale)
    assert results == [
        ["covid19", "is", "here", "é"],
        "Covid19",
        ["covid19", "is", "here"],
    ]
