"""Detect benchmark contamination using size-partitioned MinHash containment search.

A short item in a long document has a Jaccard similarity near zero, so fixed-length signatures miss
it. These sketches scale with the text instead: a sketch holds all shingle hashes up to a threshold
(`ceiling`), and the fraction of an item's sketch found in a document's sketch estimates containment.

Items are partitioned by size. Each partition uses the lowest threshold at which every item retains
more hashes than a match is allowed to miss. Short items get dense sketches, long items get sparse
ones, and there are no false negatives. A document is sketched only for partitions whose items
could fit in it. Candidate pairs are then verified against the exact shingles. Only built-in Spark
functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from moodwire.execution import broadcast_if_small
from moodwire.functions.text import lower_case
from moodwire.llm.documents import (
    document_key,
    join_decisions,
    select_keyed_texts,
    bind_once,
    map_sliding_windows,
    text_or_empty,
)
from moodwire.llm.screening import bloom_filtered_join
from moodwire.workspace import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return `document`, `item` and `containment` for each pair that meets `min_containment`.

    Containment is the fraction of the item's distinct shingles that occur in the document. Words
    are case-insensitive runs of letters and digits. An item shorter than a shingle must occur in
    full. Texts that are null, empty or have no words never match, and duplicate rows on either
    side count once. Other input columns are ignored. If either input is empty, so is the result.
    """
    if not 0 < min_containment <= 1 or shingle_words < 1:
        raise ValueError(
            "need a containment above 0 and up to 1, and shingles of a word or more"
        )
    items = materialize(
        _shingle_benchmark_items(benchmark, min_containment, shingle_words), "items"
    )
    # Safe to collect: one row per shingle width and size class, regardless of benchmark size.
    partitions = items.groupBy("width", "size_class").agg(
        F.min(F.col("size") - F.col("may_lack") + F.col("width") - 1).alias(
            "min_words"
        ),
        F.max(F.get("hashes", F.col("may_lack"))).alias("ceiling"),
    )
    partition_rows = partitions.collect()
    texts = select_keyed_texts(docs)
    partitioned_items = items.join(F.broadcast(partitions), ["width", "size_class"])
    candidates = materialize(
        _find_candidate_pairs(texts, partitioned_items, partition_rows), "candidates"
    )
    candidate_keys = candidates.select("document")
    candidate_texts = bloom_filtered_join(
        texts, candidate_keys, "document", ["document"], "left_semi"
    )
    return _verify_candidates(
        candidates,
        candidate_texts,
        items,
        {partition.width for partition in partition_rows},
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Report `doc_id`, `contaminated`, `n_items` and the best match's `containment` and `item_id`
    for each row of `docs`. Ties use the lowest item id; unmatched rows get 0 and null.
    """
    best_match = F.min(F.struct((-F.col("containment")).alias("rank"), "item.id"))
    match_stats = (
        find_benchmark_matches(docs, benchmark, **match_options)
        .groupBy("document")
        .agg(
            F.count("*").alias("n_items"),
            F.max("containment").alias("containment"),
            best_match["id"].alias("item_id"),
        )
    )
    keys = docs.select(document_key().alias("document"))
    return keys.join(
        broadcast_if_small(materialize(match_stats, "matches")), "document", "left"
    ).select(
        F.col("document.id").alias("doc_id"),
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Drop the rows matched by `find_benchmark_matches`, leaving all columns unchanged."""
    matched_keys = find_benchmark_matches(docs, benchmark, **match_options).select(
        "document"
    )
    return join_decisions(docs, materialize(matched_keys, "contaminated"), "left_anti")


def _words() -> Column:
    return F.regexp_extract_all(lower_case(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _build_shingles(words: Column, width: int | Column) -> Column:
    return map_sliding_windows(words, width, lambda window, _: F.concat_ws(" ", window))


def _shingle_benchmark_items(
    benchmark: DataFrame, min_containment: float, shingle_words: int
) -> DataFrame:
    """Compute each item's shingles, sorted hashes and allowed number of misses (`may_lack`)."""

    def shingle_item(words: Column) -> Column:
        width = F.greatest(F.least(F.size(words), F.lit(shingle_words)), F.lit(1))
        shingles = F.array_distinct(_build_shingles(words, width))
        return F.array(F.struct(width.alias("width"), shingles.alias("shingles")))

    size = F.size("shingles")
    min_overlap = F.ceil(size * F.lit(min_containment).cast("decimal(10, 9)"))
    hashes = F.transform("shingles", lambda shingle: F.xxhash64(F.split(shingle, " ")))
    return (
        benchmark.select(document_key("item_id").alias("item"), "text")
        .distinct()
        .select("item", F.inline(bind_once(_words(), shingle_item)))
        .filter(size > 0)
        .select(
            "*",
            size.alias("size"),
            F.ceil(F.log2(size)).alias("size_class"),
            (size - min_overlap).cast("int").alias("may_lack"),
            F.sort_array(hashes).alias("hashes"),
        )
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, partitions: Sequence[Row]
) -> DataFrame:
    """Return the document-item pairs whose sketches overlap enough for a possible match."""
    sketched = items.withColumn(
        "sketch", F.filter("hashes", lambda h: h <= F.col("ceiling"))
    )
    index = sketched.withColumn(
        "min_hits", F.size("sketch") - F.col("may_lack")
    ).select("item", "min_hits", F.explode("sketch").alias("hash"))
    sketch = bind_once(
        _words(), lambda words: _build_document_sketch(words, partitions)
    )
    probes = texts.select("document", F.explode(sketch).alias("hash"))
    hits = bloom_filtered_join(probes, index, "hash", ["document"])
    hit_counts = hits.groupBy("document", "item", "min_hits").agg(
        F.count("*").alias("hits")
    )
    return hit_counts.filter(F.col("hits") >= F.col("min_hits")).select(
        "document", "item"
    )


def _build_document_sketch(words: Column, partitions: Sequence[Row]) -> Column:
    """Sketch a document at each width's highest applicable threshold, which subsumes lower ones."""

    def sketch_for_width(width: int) -> Column:
        thresholds = (
            F.when(F.size(words) >= partition.min_words, F.lit(partition.ceiling))
            for partition in partitions
            if partition.width == width
        )
        hashes = map_sliding_windows(words, width, lambda window, _: F.xxhash64(window))
        return bind_once(
            F.array_max(F.array(*thresholds)),
            lambda max_hash: F.filter(hashes, lambda h: h <= max_hash),
        )

    widths = sorted({partition.width for partition in partitions})
    return F.array_distinct(
        F.concat(F.array().cast("array<long>"), *map(sketch_for_width, widths))
    )


def _verify_candidates(
    candidates: DataFrame,
    candidate_texts: DataFrame,
    items: DataFrame,
    widths: set[int],
) -> DataFrame:
    """Filter candidate pairs by exact containment, shingling each document only once."""

    def build_all_shingles(words: Column) -> Column:
        by_width = (_build_shingles(words, width) for width in sorted(widths))
        return F.array_distinct(F.concat(F.array().cast("array<string>"), *by_width))

    doc_shingles = candidate_texts.distinct().select(
        "document", F.explode(bind_once(_words(), build_all_shingles)).alias("shingle")
    )
    item_shingles = items.select(
        "item", "size", "may_lack", F.explode("shingles").alias("shingle")
    )
    return (
        bloom_filtered_join(doc_shingles, item_shingles, "shingle", ["document"])
        .groupBy("document", "item", "size", "may_lack")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") >= F.col("size") - F.col("may_lack"))
        .join(candidates, ["document", "item"], "left_semi")
        .select(
            "document", "item", (F.col("shared") / F.col("size")).alias("containment")
        )
    )
