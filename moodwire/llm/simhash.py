"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.components import connected_components
from moodwire.llm.documents import (
    DOCUMENT_KEY_SCHEMA,
    join_decisions,
    select_keyed_texts,
)
from moodwire.llm.hamming_join import find_spanning_edges
from moodwire.llm.workers import flat_map_rows
from moodwire.operators.joins import skew_aware_join
from moodwire.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `document` key, `fingerprint` and `keeper`, its group's canonical document.

    Fingerprints that differ in at most `max_distance` bits are linked, and each connected component
    is a group. The canonical document has the smallest id, with nulls last and ties broken by text
    hash. Fingerprints are deduplicated before the search, so exact copies add nothing to its cost.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Duplicate rows
    each get an output row. Other input columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprint(document: dict, text: bytes) -> Iterator[tuple]:
        yield document, simhash(text, shingle_words)

    schema = f"{DOCUMENT_KEY_SCHEMA}, fingerprint BIGINT"
    fingerprints_df = materialize(
        flat_map_rows(select_keyed_texts(docs, "binary"), compute_fingerprint, schema),
        "simhash",
    )
    sort_key = F.struct(F.col("document.id").isNull().alias("unnamed"), "document")
    fingerprint_stats_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n_rows")
    )
    distinct_df = materialize(fingerprint_stats_df, "fingerprints")
    components_df = connected_components(
        find_spanning_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "root")
    members_df = distinct_df.join(components_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups_df = members_df.groupBy("root").agg(
        F.min("first")["document"].alias("keeper"), F.sum("n_rows").alias("n_rows")
    )
    duplicate_groups_df = materialize(
        groups_df.filter("n_rows > 1").drop("n_rows"), "groups"
    )
    canonical_df = skew_aware_join(
        members_df, duplicate_groups_df, "root", ["fingerprint"]
    )
    canonical_df = materialize(canonical_df.select("fingerprint", "keeper"), "keepers")
    return skew_aware_join(
        fingerprints_df, canonical_df, "fingerprint", ["document"], "left"
    ).select(
        "document", "fingerprint", F.coalesce("keeper", "document").alias("keeper")
    )


def drop_near_duplicates(docs: DataFrame, **similarity_options) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`, with all columns unchanged."""
    groups_df = find_near_duplicate_groups(docs, **similarity_options)
    by_document = groups_df.groupBy(
        "document", (F.col("document") == F.col("keeper")).alias("keep")
    )
    duplicates_df = materialize(
        by_document.count().filter("NOT keep OR count > 1"), "duplicates"
    )
    unique_df = join_decisions(docs, duplicates_df.select("document"), "left_anti")
    canonical_copies_df = join_decisions(
        docs, duplicates_df.filter("keep").select("document"), "left_semi"
    )
    return unique_df.union(canonical_copies_df.dropDuplicates(["doc_id", "text"]))


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash by bitwise majority vote over the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lower-cased. Every occurrence of a shingle
    counts, and a text shorter than one shingle is treated as a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bits = np.unpackbits(batch.astype(">u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    majority_bits = 2 * bit_counts > len(words) - shingle_size + 1
    return int.from_bytes(np.packbits(majority_bits).tobytes(), "big", signed=True)
