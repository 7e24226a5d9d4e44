"""Extract a web page's host and visible text blocks for the page operators."""

import re
from collections import defaultdict
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodwire.functions.text import lower_case

# An unclosed comment, script or tag matches to the end of the page, which keeps the scan linear.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s>])
             (?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"(?<![a-z0-9])([a-z]++)[0-9]?(?![a-z0-9])")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# HTML tags grouped by how they affect text layout.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Tags, and keywords in a class, id or role attribute, that mark boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog foot footer
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element as boilerplate.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())


class TextBlock(NamedTuple):
    """A block of text, such as a paragraph, heading or list item, with its markup metadata."""

    text: str
    tag: str
    furniture: bool
    mostly_links: bool
    # One-based index of the enclosing article element, or 0 if there is none.
    article: int
    # Number of elements that enclose both this block and the previous one.
    shared_depth: int


def host_of(url: Column) -> Column:
    """Extract the lowercase host from a URL with or without a scheme; empty if there is none."""
    pattern = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?([^/?#:\s]*+)"
    return F.btrim(
        lower_case(F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1)), F.lit(".")
    )


def parse_blocks(html: str) -> list[TextBlock]:
    """Parse possibly malformed HTML into visible text blocks.

    Character references are decoded and whitespace is collapsed.
    """
    parser = _BlockParser()
    parts = _MARKUP_PATTERN.split(html)
    parser.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        *(parts[i::5] for i in range(2, 6))
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _Element(NamedTuple):
    tag: str
    # Stack index of the innermost block element, which may be this element.
    block: int
    furniture: bool
    hidden: bool
    link: bool
    article: int


class _BlockParser:
    """A minimal HTML parser that tracks the stack of open elements to assign text to blocks."""

    def __init__(self):
        self.blocks: list[TextBlock] = []
        self._stack = [_Element("body", 0, False, False, False, 0)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = self._articles = self._shared_depth = 0

    def add_text(self, text: str) -> None:
        if not self._stack[-1].hidden:
            if "&" in text:
                text = unescape(
                    _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._pieces.append(text)
            if self._stack[-1].link:
                self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.close("p")
            if (
                tag in _SIBLING_CLOSED_TAGS
                and self._stack[self._stack[-1].block].tag == tag
            ):
                self.close(tag)
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or tag != "a" and attributes.endswith("/"):
            return
        _, block_index, is_boilerplate, is_hidden, in_link, article_id = self._stack[-1]
        kind = _classify_element(tag, attributes)
        # A nested article is a user comment. A header in an article or main is a title, not a banner.
        is_boilerplate = is_boilerplate and tag != "main" or kind == "furniture"
        is_banner = kind == "header" and not (article_id or self._places["main"])
        is_boilerplate = (
            is_boilerplate or is_banner or kind == "article" and article_id > 0
        )
        if kind == "article" and not article_id:
            article_id = self._articles = self._articles + 1
        stack_index = len(self._stack)
        is_hidden = is_hidden or kind == "hidden"
        in_link = in_link or tag == "a"
        self._places[tag].append(stack_index)
        self._stack.append(
            _Element(
                tag,
                stack_index if is_block else block_index,
                is_boilerplate,
                is_hidden,
                in_link,
                article_id,
            )
        )

    def close(self, tag: str) -> None:
        open_indices = self._places[tag]
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
        if open_indices and (
            is_block
            or self._stack[-1].hidden
            or open_indices[-1] > self._stack[-1].block
        ):
            depth = open_indices[-1]
            while len(self._stack) > depth:
                self._places[self._stack.pop().tag].pop()
            self._shared_depth = min(self._shared_depth, depth)

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            tag, block_index, is_boilerplate, _, _, article_id = self._stack[
                self._stack[-1].block
            ]
            mostly_links = 2 * self._link_chars > len(text)
            self.blocks.append(
                TextBlock(
                    text,
                    tag,
                    is_boilerplate,
                    mostly_links,
                    article_id,
                    self._shared_depth,
                )
            )
            self._shared_depth = block_index + 1
        self._pieces, self._link_chars = [], 0


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> str:
    """Classify an element as "hidden", "furniture" (boilerplate), "article", "header" or "plain"."""
    attrs = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    style = attrs.get("style", "").replace(" ", "")
    if tag in _NON_TEXT_TAGS or "hidden" in attrs or "display:none" in style:
        return "hidden"
    if tag not in _BLOCK_TAGS or tag in ("html", "body", "main"):
        return "plain"
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    word_sets = (set(_NAME_WORD_PATTERN.findall(name)) for name in names)
    words = set().union(
        *(word_set for word_set in word_sets if not word_set & _MODIFIER_WORDS)
    )
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return "furniture"
    if tag == "article":
        return "article"
    is_header = tag == "header" or "header" in words
    return (
        "header" if is_header and not words & {"article", "entry", "post"} else "plain"
    )
