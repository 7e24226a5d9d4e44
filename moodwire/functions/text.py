"""Column expressions for decoding, matching, cleaning and tokenizing post text.

Patterns use Java regex syntax, in which ``\\p{Alnum}``, ``\\w`` and ``\\s`` match ASCII only.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacements applied by the collector, in order: five HTML entities, leftover semicolons and the
# prefix of an undecoded Unicode escape.
ESCAPE_REPLACEMENTS = (
    ("&amp;", "&"),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    (";", " "),
    ("\\u", " "),
)

# Matches a URL up to the first character that is not a letter, digit, dot or slash.
URL_PATTERN = "https?://[A-Za-z0-9./]*"

RETWEET_MARKER = "RT"
ASCII_WHITESPACE = " \t\n\v\f\r"

# The only non-ASCII characters whose lowercase form contains an ASCII letter.
_ASCII_LOOKALIKES = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"


def lower_case(text: Column) -> Column:
    """Lowercase by Unicode rules. Plain `lower` uses the JVM locale (dotless i in Turkish)."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def full_text(text: Column, extended_tweet: Column) -> Column:
    """Return the untruncated text of a status, which long posts store in `extended_tweet`."""
    return F.when(extended_tweet.isNotNull(), extended_tweet["full_text"]).otherwise(
        text
    )


def unescape_entities(text: Column) -> Column:
    """Apply `ESCAPE_REPLACEMENTS` sequentially, so ``&amp;lt;`` becomes ``<``."""
    decoded = text
    for escaped, replacement in ESCAPE_REPLACEMENTS:
        decoded = F.replace(decoded, F.lit(escaped), F.lit(replacement))
    # Fast path: most posts have nothing to replace, so they need two scans instead of seven.
    return F.when(text.contains(";") | text.contains("\\u"), decoded).otherwise(text)


def fold_case(text: Column) -> Column:
    """Lowercase `text` without mapping non-ASCII lookalikes to ASCII letters."""
    for lookalike in _ASCII_LOOKALIKES:
        text = F.replace(text, F.lit(lookalike), F.lit("\N{REPLACEMENT CHARACTER}"))
    return lower_case(text)


def keyword_hits(text: Column, keywords: Sequence[str]) -> Column:
    """Return an array of the distinct keywords, with null for any not in `text` (ignoring case)."""
    folded = fold_case(text)
    hits = [
        F.when(folded.contains(fold_case(F.lit(keyword))), F.lit(keyword))
        for keyword in dict.fromkeys(keywords)
    ]
    return F.array(*hits).cast("array<string>")


def match_keywords(text: Column, keywords: Sequence[str]) -> Column:
    """Return the keywords found in `text`, comma-separated, in their given order and spelling."""
    return F.array_join(keyword_hits(text, keywords), ", ")


def count_character(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def is_tag_spam(text: Column, max_mentions: int, max_hashtags: int) -> Column:
    """Return whether `text` has too many ``@`` or ``#`` characters, regardless of position."""
    return (count_character(text, "@") > max_mentions) | (
        count_character(text, "#") > max_hashtags
    )


def has_retweet_marker(text: Column, whole_word: bool = False) -> Column:
    """Return whether `text` contains ``RT``. Unless `whole_word` is set, ``ALERT`` also matches."""
    if whole_word:
        return text.contains(RETWEET_MARKER) & text.rlike(
            rf"(?<!\w){RETWEET_MARKER}(?!\w)"
        )
    return text.contains(RETWEET_MARKER)


def starts_with_retweet_marker(text: Column) -> Column:
    """Return whether `text` starts with ``RT``."""
    return text.startswith(RETWEET_MARKER)


def remove_pattern(text: Column, pattern: str) -> Column:
    """Remove all matches of a regular expression in a single left-to-right pass."""
    return F.regexp_replace(text, pattern, "")


def strip_urls(text: Column) -> Column:
    """Remove URLs. A suffix such as ``-b?c=1`` does not match `URL_PATTERN` and is kept."""
    return remove_pattern(text, URL_PATTERN)


def strip_non_alnum(text: Column) -> Column:
    """Replace each code point that is not an ASCII letter or digit with a space."""
    return F.regexp_replace(text, r"[^\p{Alnum} ]", " ")


def trim_whitespace(text: Column, collapse: bool = False) -> Column:
    """Trim leading and trailing spaces and, if `collapse` is set, collapse repeated spaces."""
    return F.trim(F.regexp_replace(text, "  +", " ") if collapse else text)


def words(text: Column) -> Column:
    """Extract lowercase words of two or more ASCII letters or digits for the word cloud."""
    return F.regexp_extract_all(fold_case(text), F.lit(r"\p{Alnum}{2,}"), 0)


def tokens(text: Column) -> Column:
    """Tokenize for the classifiers: lowercase and split on each ASCII whitespace character.

    As with MLlib's `Tokenizer`, only trailing empty tokens are dropped, and an empty string
    yields one empty token. Unlike `Tokenizer`, null input returns null instead of raising.
    """
    trimmed = F.rtrim(text, F.lit(ASCII_WHITESPACE))
    is_blank = (trimmed == "") & (text != "")
    return F.when(is_blank, F.array()).otherwise(F.split(lower_case(trimmed), r"\s"))
