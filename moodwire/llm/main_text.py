"""Extract the main text of web pages by removing boilerplate repeated across each host.

The token streams of a host's pages are concatenated, and a suffix array finds the long substrings
shared by many distinct pages. Blocks covered by those substrings are dropped; the rest are kept.

To scale to any size, a host is partitioned into slices, each with its own suffix array. A slice
reports the token windows whose page frequency exceeds half the boilerplate threshold. Unreported
counts therefore sum to less than half the threshold, so the reports yield a bounded candidate set
with no false negatives. All slices then count the candidates exactly, which gives the same result
as a single suffix array over the whole host.

Reader comments, one-off adverts and the menu of a single-page host are never repeated, so a final
step filters the remaining blocks using the page's own markup.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.documents import text_or_empty
from moodwire.llm.suffix_array import PageTokenStreams
from moodwire.llm.web_pages import host_of, parse_blocks
from moodwire.llm.workers import flat_map_rows
from moodwire.operators.joins import skew_aware_join
from moodwire.workspace import materialize

PAGES_PER_SLICE = 256

_BYTES_PER_SLICE = 16 * 2**20
_MIN_ARTICLE_SHARE = 0.4
_MIN_COPIED_SHARE = 0.8
_SLICED_PAGE_SCHEMA = """
    host STRING, slice BIGINT, slices BIGINT, host_pages BIGINT, all_alike BOOLEAN, page BIGINT,
    page_id BIGINT, url STRING, lines BINARY, layout BINARY"""
_COUNT_SCHEMA = (
    "host STRING, slices BIGINT, min_pages BIGINT, window BIGINT, pages BIGINT"
)
_RESULT_SCHEMA = (
    "page_id BIGINT, url STRING, text STRING, n_blocks BIGINT, n_repeated_blocks BIGINT"
)
_LAYOUT_DTYPE = np.dtype(
    [
        ("headline", "?"),
        ("paragraph", "?"),
        ("furniture", "?"),
        ("mostly_links", "?"),
        ("article", "<i4"),
        ("shared_depth", "<i4"),
    ]
)


@dataclass(frozen=True)
class BoilerplateRules:
    """Boilerplate thresholds: `min_tokens` consecutive tokens on `min_share` of a host's pages.

    At least two pages are always required. Because articles quote each other, the threshold inside
    an article is `article_share`, with a minimum of five pages if the markup declares the article.
    """

    min_tokens: int = 6
    min_share: float = 0.01
    article_share: float = 0.8

    def min_pages(self, host_pages: int) -> int:
        return max(2, ceil(self.min_share * host_pages))

    def min_pages_in_article(self, host_pages: int, has_article_markup: bool) -> int:
        lower_bound = 5 if has_article_markup else 0
        return max(
            lower_bound,
            self.min_pages(host_pages),
            ceil(self.article_share * host_pages),
        )


def extract_main_text(
    pages: DataFrame,
    rules: BoilerplateRules = BoilerplateRules(),
    pages_per_slice: int = PAGES_PER_SLICE,
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` (one block per line) for each input row.

    `n_blocks` counts all visible blocks, and `n_repeated_blocks` those dropped because repeats
    cover over half of their words. If nearly all of a page's non-template text is repeated, the
    page is treated as a duplicate and keeps the blocks that occur on no more pages than that text.

    Null, empty and textless HTML yields empty text. So does a template-only page, unless its markup
    declares an article or the host has no other content. Pages without a host are grouped as one
    host. Duplicate rows count as one page, but each gets an output row. Other input columns are
    ignored, and empty input returns no rows.
    """

    def find_candidates(slice_table: pa.Table) -> pa.Table:
        return _HostSlice(slice_table, rules).report()

    def count_candidates(slice_table: pa.Table, candidates: pa.Table) -> pa.Table:
        return _HostSlice(slice_table, rules).count(candidates)

    def strip_boilerplate(slice_table: pa.Table, repeats: pa.Table) -> pa.Table:
        return _HostSlice(slice_table, rules).strip(repeats)

    # Parse and shuffle the pages once; all three passes reuse the shuffle output.
    sliced_df = _slice_pages_by_host(pages, pages_per_slice).repartition(
        "host", "slice"
    )

    def cogroup_with_slices(windows_df: DataFrame):
        replicated_df = windows_df.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
        )
        return sliced_df.groupBy("host", "slice").cogroup(
            replicated_df.groupBy("host", "slice")
        )

    def sum_page_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(counts_df.columns[:-1]).agg(
            F.sum("pages").alias("pages")
        )

    reported_df = sum_page_counts(
        sliced_df.groupBy("host", "slice").applyInArrow(find_candidates, _COUNT_SCHEMA)
    )
    cogrouped = cogroup_with_slices(reported_df.filter("2 * pages > min_pages"))
    repeats_df = sum_page_counts(
        cogrouped.applyInArrow(count_candidates, _COUNT_SCHEMA)
    ).filter("pages >= min_pages")
    return cogroup_with_slices(repeats_df).applyInArrow(
        strip_boilerplate, _RESULT_SCHEMA
    )


def _slice_pages_by_host(pages: DataFrame, pages_per_slice: int) -> DataFrame:
    keyed_df = pages.select(
        host_of(F.col("url")).alias("host"),
        F.xxhash64("page_id", "html").alias("page"),
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").alias("html"),
    )
    # Round down, because a slice with few pages would have to report nearly every window.
    slices_by_count = F.floor(F.count("*") / pages_per_slice)
    slices_by_size = 1 + F.floor(F.sum(F.octet_length("html")) / _BYTES_PER_SLICE)
    host_stats_df = keyed_df.groupBy("host").agg(
        F.greatest(slices_by_count, slices_by_size).alias("slices"),
        F.count_distinct("page").alias("host_pages"),
        (F.min(F.xxhash64("html")) == F.max(F.xxhash64("html"))).alias("all_alike"),
    )
    sliced_df = skew_aware_join(
        keyed_df, materialize(host_stats_df, "hosts"), "host", ["page"]
    ).select(
        "html",
        "host",
        F.pmod("page", "slices"),
        *host_stats_df.columns[1:],
        "page",
        "page_id",
        "url",
    )
    return flat_map_rows(sliced_df, _parse_page, _SLICED_PAGE_SCHEMA)


def _parse_page(html: str, *carried) -> Iterator[tuple]:
    """Parse a page into one token line per block, starting with its tag, and a packed layout array.

    The lines are compressed because they are read over the network three times.
    """
    blocks = parse_blocks(html)
    layout = np.array(
        [(b.tag == "h1", b.tag == "p", *b[2:]) for b in blocks], _LAYOUT_DTYPE
    )
    lines = "\n".join(f"<{block.tag}> {block.text}" for block in blocks)
    yield *carried, zlib.compress(lines.encode(), level=1), layout.tobytes()


class _HostSlice:
    """Runs the report, count and strip passes on one slice of a host's pages, which may be empty."""

    def __init__(self, pages: pa.Table, rules: BoilerplateRules):
        self._pages, self._rules = pages, rules
        self._host_pages = pages["host_pages"][0].as_py() if len(pages) else 1
        self._all_alike = len(pages) > 0 and pages["all_alike"][0].as_py()
        self._min_pages = rules.min_pages(self._host_pages)
        self._distinct, page_indices = np.unique(
            pages["page"].to_numpy(), return_inverse=True
        )
        self._lines = [
            zlib.decompress(page).splitlines() for page in pages["lines"].to_pylist()
        ]
        lines = pa.array(self._lines, pa.list_(pa.binary()))
        self._streams = PageTokenStreams(lines, page_indices, rules.min_tokens)

    def report(self) -> pa.Table:
        half_threshold = self._min_pages * len(self._distinct) // (2 * self._host_pages)
        return self._as_counts(*self._streams.repeated_windows(half_threshold + 1))

    def count(self, candidates: pa.Table) -> pa.Table:
        windows = candidates["window"].to_numpy()
        page_counts = self._streams.pages_with(windows)
        return self._as_counts(windows[page_counts > 0], page_counts[page_counts > 0])

    def strip(self, repeats: pa.Table) -> pa.Table:
        coverage = self._streams.coverage(
            repeats["window"].to_numpy(), repeats["pages"].to_numpy()
        )
        support = _compute_block_support(
            coverage, self._streams.line_starts, self._rules.min_tokens
        )
        block_sizes = np.diff(self._streams.line_starts)
        texts, n_blocks, n_repeated, end = [], [], [], 0
        for lines, layout_bytes in zip(self._lines, self._pages["layout"].to_pylist()):
            layout = np.frombuffer(layout_bytes, _LAYOUT_DTYPE)
            start, end = end, end + len(layout)
            is_repeated, is_main_text = self._judge_page(
                layout, block_sizes[start:end], support[start:end]
            )
            texts.append(
                b"\n".join(
                    line.partition(b" ")[2] for line in compress(lines, is_main_text)
                )
            )
            n_blocks.append(len(layout))
            n_repeated.append(np.count_nonzero(is_repeated))
        return (
            self._pages.select(["page_id", "url"])
            .append_column("text", pa.array(texts, pa.string()))
            .append_column("n_blocks", pa.array(n_blocks, pa.int64()))
            .append_column("n_repeated_blocks", pa.array(n_repeated, pa.int64()))
        )

    def _judge_page(
        self, layout: np.ndarray, block_sizes: np.ndarray, support: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two boolean masks over a page's blocks: repeated boilerplate and main text."""
        article_threshold = partial(self._rules.min_pages_in_article, self._host_pages)
        has_article_markup = layout["article"] > 0
        is_prose = ~(
            layout["furniture"]
            | layout["mostly_links"] & ~has_article_markup & ~layout["headline"]
        )
        is_repeated = support >= np.where(
            has_article_markup,
            article_threshold(has_article_markup=True),
            self._min_pages,
        )
        is_template = support >= article_threshold(has_article_markup=False)
        if is_template[is_prose].all():
            is_template &= ~(has_article_markup | self._all_alike)
        content_sizes = block_sizes * (is_prose & ~is_template)
        if content_sizes[is_repeated].sum() > _MIN_COPIED_SHARE * content_sizes.sum():
            # Duplicate page: the support of its longest repeated block is the number of copies.
            is_repeated &= support > support[np.argmax(content_sizes * is_repeated)]
        in_article = _find_article_blocks(
            layout, block_sizes * (is_prose & ~is_repeated)
        )
        if not in_article.all():
            # Keep article paragraphs that occur on only some pages, since they are quotations.
            is_repeated &= ~(in_article & layout["paragraph"] & ~is_template)
        return is_repeated, in_article & is_prose & ~is_repeated

    def _as_counts(self, windows: np.ndarray, pages: np.ndarray) -> pa.Table:
        zeros = np.zeros(len(windows), np.int64)
        return (
            self._pages.select(["host", "slices"])
            .take(zeros)
            .append_column("min_pages", pa.array(zeros + self._min_pages))
            .append_column("window", pa.array(windows))
            .append_column("pages", pa.array(pages))
        )


def _compute_block_support(
    coverage: np.ndarray, block_starts: np.ndarray, min_words: int
) -> np.ndarray:
    """Return each block's support: the number of pages on which over half of its words repeat.

    At least `min_words` words must repeat, or all of them in a shorter block. This ignores repeats
    that merely spill over from the previous block onto the tag and perhaps a common first word.
    """
    positions = np.setdiff1d(np.flatnonzero(coverage), block_starts, assume_unique=True)
    block_ids = np.searchsorted(block_starts, positions) - 1
    sorted_coverage = coverage[positions][np.lexsort((-coverage[positions], block_ids))]
    word_counts = np.diff(block_starts) - 1
    offsets = np.searchsorted(positions, block_starts)
    cutoff_indices = offsets[:-1] + np.maximum(
        word_counts // 2, np.minimum(word_counts, min_words) - 1
    )
    support = np.zeros(len(word_counts), np.int64)
    is_covered = cutoff_indices < offsets[1:]
    support[is_covered] = sorted_coverage[cutoff_indices[is_covered]]
    return support


def _find_article_blocks(layout: np.ndarray, unique_tokens: np.ndarray) -> np.ndarray:
    """Return a mask of the blocks in the article's container, or of all blocks if none is found.

    The container is, in order of preference: the article element with the headline, an article
    element with enough of the unique text, or the smallest element around the headline with enough.
    """
    min_tokens = _MIN_ARTICLE_SHARE * unique_tokens.sum()
    article_ids = layout["article"]
    headline_indices = np.flatnonzero(unique_tokens * layout["headline"])
    if article_id := next(filter(None, article_ids[headline_indices].tolist()), 0):
        return article_ids == article_id
    tokens_per_article = np.bincount(article_ids, unique_tokens, minlength=2)[1:]
    if tokens_per_article.max() >= min_tokens:
        return (article_ids == tokens_per_article.argmax() + 1) | layout["headline"]
    if not len(headline_indices):
        return np.ones(len(layout), bool)
    adjacent_depths = layout["shared_depth"]
    anchor = headline_indices[0]
    before = np.minimum.accumulate(adjacent_depths[anchor:0:-1])
    after = np.minimum.accumulate(adjacent_depths[anchor + 1 :])
    ancestor_depths = np.concatenate([before[::-1], [adjacent_depths.max()], after])
    candidate_depths = np.unique(
        np.delete(ancestor_depths, anchor)[np.delete(unique_tokens, anchor) > 0]
    )[::-1]
    return ancestor_depths >= next(
        (
            d
            for d in candidate_depths
            if unique_tokens[ancestor_depths >= d].sum() >= min_tokens
        ),
        0,
    )
