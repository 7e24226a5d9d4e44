"""All HTML pages and URLs in these tests are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from moodwire.llm.main_text import extract_main_text
from moodwire.llm.suffix_array import PageTokenStreams, build_suffix_array
from moodwire.llm.web_pages import host_of, parse_blocks
from tests.helpers import assert_rows_equal, evaluate, get_physical_plan
from tests.llm.corpus import make_corpus_table, prose, with_conflicting_columns


def run_extraction(spark, rows: list[tuple], **options):
    pages = with_conflicting_columns(make_corpus_table(spark, "pages", rows))
    return extract_main_text(pages, **options).select("page_id", "text")


def make_non_semantic_page(*paragraphs: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    blocks = [prose(12, "welcome"), "Home", "About us", *paragraphs, prose(30, "terms")]
    return "".join(f"<div>{block}</div>" for block in blocks)


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p>a <b>b</B>c\n\t d<br>e<p>f&amp;&lt;&#233;&nbsp;&copy",
            ["a bc d e", "f&<é ©"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>c -->x',
            ["x"],
        ),
        (
            '<p title="a>b">1 < 2<span hidden>no</span><svg><text>no</text></svg>',
            ["1 < 2"],
        ),
        ("<ul><li>a<li>b</ul></div>c<table><tr><td>d<td>e", ["a", "b", "c", "d", "e"]),
        ("a<script>never closed <p>b", ["a"]),
        ("a<p class='cut off", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000 + "<a " * 50_000, ["deep"]),
    ],
    ids=range(8),
)
def test_parse_blocks_extracts_visible_text_from_malformed_html(html, texts):
    assert [block.text for block in parse_blocks(html)] == texts


def test_extracts_normalized_host_from_url(spark):
    urls = [
        "HTTPS://me:pw@WWW.Example.org.:80/a@b",
        "example.org/x",
        "//example.org?q",
        "",
        None,
    ]
    assert evaluate(spark, host_of, urls) == [
        "www.example.org",
        *["example.org"] * 2,
        "",
        "",
    ]


@pytest.mark.parametrize("depth", [1, 2, 3, 6, 8, 500])
def test_suffix_array_sorts_to_depth_and_groups_by_prefix(depth):
    tokens = random.Random(depth).choices(range(3), k=400)
    order, intervals = build_suffix_array(np.array(tokens), depth)
    prefixes = [tokens[start : start + depth] for start in order]
    assert prefixes == sorted(tokens[start : start + depth] for start in range(400))
    assert np.diff(intervals).tolist() == [
        a != b for a, b in zip(prefixes, prefixes[1:])
    ]


def test_repeated_windows_count_distinct_pages_and_respect_page_boundaries():
    rng = random.Random(0)
    pages = [rng.choices("abc", k=rng.randint(1, 40)) for _ in range(30)]
    windows = [[tuple(page[i : i + 5]) for i in range(len(page) - 4)] for page in pages]
    counts = Counter(window for page in windows for window in set(page))
    expected = [
        max(
            (counts[w] for w in page_windows[max(i - 4, 0) : i + 1] if counts[w] >= 3),
            default=0,
        )
        for page, page_windows in zip(pages, windows)
        for i in range(len(page))
    ]
    streams = PageTokenStreams(
        pa.array([[" ".join(page)] for page in pages]), np.arange(30), 5
    )
    repeats, n_pages = streams.repeated_windows(3)
    assert streams.pages_with(repeats).tolist() == n_pages.tolist()
    assert streams.coverage(repeats, n_pages).tolist() == expected


@pytest.mark.parametrize("pages_per_slice", [600, 250, 30])
def test_extracts_article_by_repetition_alone_for_any_slice_size(
    spark, pages_per_slice
):
    advert = prose(20, "advert")
    quotation = prose(20, "quotation")
    articles = [
        [f"Story {n}", prose(40, n), *[quotation] * (n < 5)] for n in range(600)
    ]
    stamp = prose(15, "stamp")
    rows = [
        (
            n,
            f"http://a.example/{n}",
            make_non_semantic_page(*blocks, *[advert] * (n > 593), f"{stamp} {n}"),
        )
        for n, blocks in enumerate(articles)
    ]
    rows.append((600, "http://b.example/", f"<div>{advert}</div>"))
    expected = [*enumerate(map("\n".join, articles)), (600, advert)]
    assert_rows_equal(
        run_extraction(spark, rows, pages_per_slice=pages_per_slice), expected
    )


@pytest.mark.parametrize("tag", ["article", "div"])
def test_removes_only_host_wide_boilerplate_from_article(spark, tag):
    boilerplate = prose(12, "plea")
    credit = prose(12, "credit")
    articles = [
        [prose(4, -n), prose(30, n % 19), *[credit] * (n % 2)] for n in range(20)
    ]
    bodies = [
        f"<{tag}><h1>{blocks[0]}</h1><p>{'<p>'.join(blocks[1:])}<p>{boilerplate}"
        for blocks in articles
    ]
    rows = [
        (n, "http://a.example/", f"{body}</{tag}><p>{prose(9, f'advert {n % 4}')}")
        for n, body in enumerate(bodies)
    ]
    assert_rows_equal(run_extraction(spark, rows), enumerate(map("\n".join, articles)))


def test_classifies_non_repeated_text_by_markup(spark):
    story = prose(60, "story")
    semantic_html = f"""
        <body class="has-sidebar"><header><h1>Site</h1></header><nav>Menu</nav><p>Notice</p>
        <main><article><header><h1>Title</h1></header><p>{story}</p><div class="ad-slot">Buy</div>
        <p><a href="/">Source</a></p><article>A comment</article><form>Reply</form></article>
        <article>A teaser</article></main><aside>Beside</aside><footer>End</footer>"""
    class_hint_html = f"""
        <div id="cookie_notice">Accept</div><div><a href="/">Home</a> | <a href="/">News</a></div>
        <p>{story}</p><div class="comments"><p>{prose(90, "comment")}</div>"""
    nested_html = f"<div>Top</div><div><h1>Title</h1><div><p>{story}</div></div><div><p>A comment</div>"
    rows = [
        (n, f"http://{n}.example/", html)
        for n, html in enumerate([semantic_html, class_hint_html, nested_html])
    ]
    expected = [f"Title\n{story}\nSource", story, f"Title\n{story}"]
    assert_rows_equal(run_extraction(spark, rows), enumerate(expected))


def test_handles_edge_case_and_duplicate_pages(spark):
    long_text = prose(200_000, "long")
    duplicate_text = prose(30, "copied")
    unique_text = prose(30, "other")
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://c.example", "<p> </p>"),
        (None, None, "bare"),
    ]
    rows += [(4, "not an address", f"<p>{long_text}")] * 2
    rows += [
        (10 + n, "http://a.example/", make_non_semantic_page(duplicate_text))
        for n in range(4)
    ]
    rows.append((20, "http://a.example/", make_non_semantic_page(unique_text)))
    rows.append((21, "http://a.example/", make_non_semantic_page()))
    rows += [
        (page_id, "http://mirror.example/", f"<p>{duplicate_text}")
        for page_id in (30, 31)
    ]
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (None, "bare"),
        (4, long_text),
        (4, long_text),
        (20, unique_text),
    ]
    expected += [(21, ""), (30, duplicate_text), (31, duplicate_text)]
    assert_rows_equal(
        run_extraction(spark, rows),
        expected + [(10 + n, duplicate_text) for n in range(4)],
    )


def test_near_duplicate_pages_keep_shared_text(spark):
    articles = [[prose(90, "copied"), prose(5, n)] for n in range(2)]
    articles += [[prose(40, n)] for n in range(2, 9)]
    rows = [
        (n, "http://a.example/", make_non_semantic_page(*blocks))
        for n, blocks in enumerate(articles)
    ]
    assert_rows_equal(run_extraction(spark, rows), enumerate(map("\n".join, articles)))


def test_pages_are_parsed_and_shuffled_once(spark):
    result = run_extraction(
        spark,
        [(n, "http://a.example/", make_non_semantic_page(f"{n}")) for n in range(3)],
    )
    result.collect()
    assert (
        get_physical_plan(result).partition("Initial Plan")[0].count("ReusedExchange")
        == 2
    )
