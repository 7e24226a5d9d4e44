"""Language identification for web pages, using Bayesian fusion of four kinds of evidence.

    P(language | page) ~ P(text | language) P(declared | language) P(language | host, suffix)

For long texts, the text likelihood dominates. For short or empty ones, the result depends on the
declared language, the URL and other pages from the same site. The reliability of these signals is
learned from the crawl itself by summing text-only posteriors per declared language, suffix, domain
and host. Priors are smoothed hierarchically (host towards domain, domain towards suffix, suffix
towards the whole crawl), so the suffix matters most when other evidence is sparse. Each sum
excludes what a more specific level already counts, so a page never reinforces its own prediction.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.text import lower_case
from moodwire.llm.documents import bind_once, text_or_empty
from moodwire.llm.web_pages import host_of, parse_blocks
from moodwire.llm.workers import Batches, flat_map_rows, map_batches, iter_row_chunks
from moodwire.operators.joins import skew_aware_join
from moodwire.workspace import materialize

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 256

# Country-code TLDs by the majority language of their sites. Crawl statistics refine this prior.
SUFFIXES_BY_LANGUAGE = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_BUCKET_BITS = 16
_CHUNK_BYTES = 2**16
_NGRAM_BYTES = 3
_SMOOTHING = 0.1
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html(?=\s)[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*+))$"
)
_GROUP_COLUMNS = ("host", "domain", "suffix", "declared")


@dataclass(frozen=True)
class LanguageModel:
    """Multinomial naive Bayes over hashed UTF-8 byte trigrams, using 256 KiB per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageModel":
        """Fit on the full `text` of all rows with a `lang`. With no such rows, the only language is `und`."""
        labelled = docs.filter((F.col("lang") != "") & (F.col("text") != ""))
        language_rows = labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
        if len(language_rows) > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        languages = sorted(row.lang for row in language_rows) or [UNDETERMINED_LANGUAGE]
        indexed = labelled.select(
            F.array_position(F.lit(languages), F.col("lang")) - 1,
            F.col("text").cast("binary"),
        )
        partial_counts = map_batches(indexed, _count_ngrams, "cell BIGINT, n BIGINT")
        totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros((len(languages), 2**_BUCKET_BITS))
        counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        # Give unseen trigrams the same probability in every language, regardless of training set size.
        unseen_prob = _SMOOTHING * len(languages) / max(counts.sum(), 1)
        return cls(
            tuple(languages),
            np.log(frequencies + unseen_prob).T.astype(np.float32, order="C"),
        )

    def log_likelihoods(self, text: str) -> np.ndarray:
        """Return per-language log-likelihoods, scaled down because trigrams count each byte three times."""
        total = np.zeros(len(self.languages))
        for buckets in _hash_ngrams(text.encode()):
            total += np.ones(len(buckets), np.float32) @ self.log_probabilities.take(
                buckets, 0
            )
        return total / _NGRAM_BYTES


def identify_languages(
    pages: DataFrame, model: LanguageModel, prior_pages: float = 5.0, trust: float = 0.8
) -> DataFrame:
    """Return `page_id`, `url`, the most probable `language` and its `confidence` for each row.

    `text_language` and `declared_language` are based only on the text and the markup respectively,
    and are null when unavailable. `prior_pages` is the weight of the parent prior in each group,
    as a pseudo-count of pages. `trust` is the assumed accuracy of a declared language or country
    suffix before crawl statistics are applied.

    A page with null or textless HTML is classified from its other evidence and does not affect
    other pages. A null URL or missing declaration contributes no evidence. Ties are broken
    alphabetically. Duplicate rows are each counted and each produce an output row. Other input
    columns are ignored, and empty input returns no rows.
    """
    if prior_pages <= 0 or not 0 <= trust < 1:
        raise ValueError("need prior_pages above 0 and a trust from 0 to under 1")
    languages = F.lit(list(model.languages))
    scored = materialize(_score_page_texts(pages, model), "language-evidence")
    with_sums, crawl_prior = _with_group_sums(scored, len(model.languages))

    def smooth_prior(group_col: str, excluded_col: str, parent_prior: Column) -> Column:
        counts = F.zip_with(
            group_col, excluded_col, lambda a, b: F.greatest(a - b, F.lit(0.0))
        )
        smoothed = F.zip_with(counts, parent_prior, lambda n, p: n + prior_pages * p)
        return _normalize(F.coalesce(smoothed, parent_prior))

    def prior_from_hint(hint: Column) -> Column:
        weights = F.zip_with(
            languages,
            crawl_prior,
            lambda lang, p: (1 - trust) * p + _value_or_zero(lang == hint, trust),
        )
        return _normalize(weights)

    suffix_prior = smooth_prior(
        "suffix_sum", "domain_sum", prior_from_hint(F.col("suffix_language"))
    )
    host_prior = smooth_prior(
        "host_sum", "own", smooth_prior("domain_sum", "host_sum", suffix_prior)
    )
    declared_posterior = smooth_prior(
        "declared_sum", "own", prior_from_hint(F.col("declared"))
    )
    # By Bayes' rule, P(declared | language) is proportional to this ratio.
    declared_likelihood = F.zip_with(
        declared_posterior, crawl_prior, lambda posterior, prior: posterior / prior
    )
    context_scores = F.zip_with(
        declared_likelihood, host_prior, lambda a, b: F.log(a * b)
    )
    scores = F.zip_with("text_scores", context_scores, lambda a, b: a + b)

    def argmax_language(column: str) -> Column:
        return F.element_at(
            languages, F.array_position(column, F.array_max(column)).cast("int")
        )

    return with_sums.withColumn("posterior", _softmax(scores)).select(
        "page_id",
        "url",
        argmax_language("posterior").alias("language"),
        F.round(F.array_max("posterior"), 6).alias("confidence"),
        F.when(F.col("has_text"), argmax_language("text_scores")).alias(
            "text_language"
        ),
        F.col("declared").alias("declared_language"),
    )


def _score_page_texts(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each page's grouping keys, `text_scores` and text-only posterior (`own`)."""
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def score_page(html: str, *passthrough) -> Iterator[tuple]:
        blocks = parse_blocks(html)
        # Prefer content blocks, since menus and footers are often in a different language.
        text = " ".join(
            block.text for block in [b for b in blocks if not b.furniture] or blocks
        )
        yield *passthrough, bool(text), broadcast_model.value.log_likelihoods(
            text
        ).tolist()

    def extract_first(text: Column, pattern: str) -> Column:
        return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)

    html = text_or_empty("html")
    declared = lower_case(
        F.coalesce(
            *(
                extract_first(html, pattern)
                for pattern in _LANGUAGE_DECLARATION_PATTERNS
            )
        )
    )
    host = F.nullif(host_of(F.col("url")), F.lit(""))
    scored = flat_map_rows(
        pages.select(html, F.col("page_id").cast("long"), "url", host, declared),
        score_page,
        """page_id BIGINT, url STRING, host STRING, declared STRING, has_text BOOLEAN,
        text_scores ARRAY<DOUBLE>""",
    )
    suffix = extract_first(F.col("host"), r"\.([a-z][^.]*+)$")
    suffix_languages = (
        F.when(suffix.isin(s.split()), lang) for lang, s in SUFFIXES_BY_LANGUAGE.items()
    )
    text_posterior = F.transform(
        _softmax(F.col("text_scores")), lambda p: _value_or_zero(F.col("has_text"), p)
    )
    return scored.withColumns(
        {
            "domain": F.coalesce(extract_first(F.col("host"), _DOMAIN_PATTERN), "host"),
            "suffix": suffix,
            "suffix_language": F.coalesce(*suffix_languages),
            "own": text_posterior,
        }
    )


def _with_group_sums(scored: DataFrame, n_languages: int) -> tuple[DataFrame, Column]:
    """Return the pages joined with their groups' summed posteriors, and the crawl-wide prior."""
    total = F.array(*(F.sum(F.col("own")[i]) for i in range(n_languages))).alias(
        "total"
    )
    groups = scored.groupingSets(
        [*([name] for name in _GROUP_COLUMNS), []], *_GROUP_COLUMNS
    )
    sums = materialize(
        groups.agg(total, F.grouping_id().alias("left_out")), "language-sums"
    )
    grand_total = sums.filter(F.col("left_out") == 2 ** len(_GROUP_COLUMNS) - 1).first()
    counts = np.array(grand_total.total if grand_total else [0] * n_languages) + 1.0
    for name in _GROUP_COLUMNS:
        group_sums = sums.filter(F.col(name).isNotNull()).select(name, "total")
        scored = skew_aware_join(
            scored, group_sums.toDF(name, f"{name}_sum"), name, ["page_id"], "left"
        )
    return scored, F.lit((counts / counts.sum()).tolist())


def _value_or_zero(condition: Column, value: Column | float) -> Column:
    return F.when(condition, value).otherwise(0.0)


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return bind_once(
            total, lambda divisor: F.transform(values, lambda weight: weight / divisor)
        )

    return bind_once(weights, divide_by_sum)


def _softmax(scores: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return bind_once(
            F.array_max(values),
            lambda max_score: F.transform(values, lambda x: F.exp(x - max_score)),
        )

    return _normalize(bind_once(scores, exponentiate))


def _hash_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all trigrams in `text`, in chunks of bounded size."""
    padded = np.frombuffer(b" " + text.lower().replace(b"\n", b" ") + b" ", np.uint8)
    for start in range(0, len(padded) - 2, _CHUNK_BYTES):
        chunk = padded[start : start + _CHUNK_BYTES + 2].astype(np.uint32)
        trigrams = chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:]
        yield (trigrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS).astype(np.intp)


def _count_ngrams(batches: Batches) -> Batches:
    counts = defaultdict(lambda: np.zeros(2**_BUCKET_BITS, np.int64))
    for rows in iter_row_chunks(batches):
        for language, text in rows:
            for buckets in _hash_ngrams(text):
                np.add.at(counts[language], buckets, 1)
    for language, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            [language << _BUCKET_BITS | nonzero, bucket_counts[nonzero]], ["cell", "n"]
        )
