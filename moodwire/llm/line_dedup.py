"""Reversible deduplication of lines that occur in many documents.

A `LineIndex` stores the document frequency of each line, plus sharded cuckoo filters of the lines
that are currently frequent. Tasks probe the filters first, so most lines never enter a join, and
the remaining candidates are verified against the exact counts. Deleting documents decrements the
counts and removes lines that fall below the threshold from the filters, which restores those lines
in the other documents.

A line's key is its text with leading and trailing ASCII whitespace stripped and A-Z lowercased,
stored as a 128-bit digest. Blank lines have no key and are never dropped.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, compress

import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.execution import get_broadcast_limit, get_shuffle_partitions
from moodwire.llm.cuckoo import CuckooFilter, ShardedCuckooFilter
from moodwire.llm.documents import (
    DOCUMENT_KEY_SCHEMA,
    join_decisions,
    select_keyed_texts,
    bind_once,
    text_or_empty,
    get_unique_column_name,
)
from moodwire.llm.workers import (
    Batches,
    arrow_schema,
    flat_map_rows,
    map_batches,
    iter_row_chunks,
    ship_package,
    to_record_batch,
)
from moodwire.operators.joins import skew_aware_join
from moodwire.sources.tables import create_small_dataframe, store_table
from moodwire.workspace import glob_paths, materialize, new_scratch_path

MIN_DOCUMENTS = 10

# The first column of each table is its key. A document row with null `lines` is a tombstone.
_TABLE_SCHEMAS = {
    "documents": f"{DOCUMENT_KEY_SCHEMA}, lines ARRAY<BINARY>",
    "counts": "line BINARY, n_before BIGINT, n_documents BIGINT",
    "filters": "shard INT, buckets BINARY",
}
_COMMIT_SCHEMA = "version INT, base INT, min_documents INT, shards INT"


class LineIndex:
    """Versioned line counts and filters stored in a folder. Supports one writer at a time.

    Each update writes a version containing only the documents, counts and filters it changed. A
    version becomes visible once its commit record is written, so a failed update is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        """Open an existing index at `path`, previously initialized with `create`."""
        self._spark, self._path = spark, path
        markers = sorted(glob_paths(spark, f"{path}/v*/commit/_SUCCESS"))
        if not markers:
            raise FileNotFoundError(f"no line index at {path}")
        folders = [marker.removesuffix("/commit/_SUCCESS") for marker in markers]
        latest_commit = (
            spark.read.schema(_COMMIT_SCHEMA).parquet(f"{folders[-1]}/commit").first()
        )
        self._version, base_version, self.min_documents, self.shards = latest_commit
        self._folders = folders[len(folders) - (self._version - base_version) :]

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        shards: int,
        min_documents: int = MIN_DOCUMENTS,
    ) -> "LineIndex":
        """Create an empty index. Each shard's frequent-line digests must fit in one task's memory."""
        if shards < 1 or min_documents < 1:
            raise ValueError("shards and min_documents must be at least 1")
        if glob_paths(spark, f"{path}/*"):
            raise FileExistsError(f"{path} is not empty")
        commit = create_small_dataframe(
            spark, [(0, 0, min_documents, shards)], _COMMIT_SCHEMA
        )
        commit.write.parquet(f"{path}/v{0:09d}/commit")
        return cls(spark, path)

    def insert(self, docs: DataFrame) -> None:
        """Index the lines of `docs`. Duplicate or already indexed documents are counted once."""
        new_docs = flat_map_rows(
            select_keyed_texts(docs, "binary"),
            _hash_distinct_lines,
            _TABLE_SCHEMAS["documents"],
        )
        new_docs = new_docs.distinct().join(self._documents(), "document", "left_anti")
        folder = self._next_folder()
        self._recount(folder, self._store(folder, "documents", new_docs), step=1)

    def delete(self, doc_ids: DataFrame) -> None:
        """Remove documents whose `doc_id` is in `doc_ids` from the index. Unknown IDs are ignored."""
        join_condition = F.col("document.id").eqNullSafe(F.col("doc_id"))
        matched = self._documents().join(
            doc_ids.select("doc_id").distinct(), join_condition, "left_semi"
        )
        deleted = materialize(matched, "deleted")
        folder = self._next_folder()
        tombstones = deleted.withColumn("lines", F.lit(None).cast("array<binary>"))
        self._store(folder, "documents", tombstones)
        self._recount(folder, deleted, step=-1)

    def compact(self) -> None:
        """Rewrite the state as a single version. Older folders are no longer read and can be expired."""
        folder = self._next_folder()
        self._store(folder, "documents", self._documents())
        self._store(folder, "counts", self._newest("counts").filter("n_documents > 0"))
        self._store(folder, "filters", self._newest("filters"))
        self._commit([folder])

    def reference_counts(self) -> DataFrame:
        """Return each indexed `line` digest with `n_documents`, the number of documents containing it."""
        return self._newest("counts").filter("n_documents > 0").drop("n_before")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove the currently frequent lines from `docs` and add `n_lines` and `n_dropped`.

        All rows are preserved, including duplicates and rows whose text becomes empty. Null or
        empty text counts as one blank line and is left unchanged. Existing `n_lines` and
        `n_dropped` columns are overwritten, and other columns pass through. Empty input returns
        no rows.
        """
        filters = self._spark.sparkContext.broadcast(self._load_filters())
        schema = f"{DOCUMENT_KEY_SCHEMA}, position INT, line BINARY"
        probe = partial(_probe_filters, filters, arrow_schema(schema))
        candidates = materialize(
            map_batches(select_keyed_texts(docs, "binary"), probe, schema), "suspects"
        )
        frequent = materialize(self._frequent_lines(), "frequent-lines")
        confirmed = skew_aware_join(
            candidates, frequent, "line", ["document"], "left_semi"
        )
        temp_col = get_unique_column_name(docs, "dropped")
        positions_by_doc = confirmed.groupBy("document").agg(
            F.collect_set("position").alias(temp_col)
        )
        lines = F.split(text_or_empty(), "\n")
        dropped = F.col(temp_col)
        deduped_text = bind_once(
            lines, lambda values: F.array_join(_remove_positions(values, dropped), "\n")
        )
        output_columns = {
            "text": F.when(dropped.isNull(), F.col("text")).otherwise(deduped_text),
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.coalesce(F.array_size(dropped), F.lit(0)).cast("long"),
        }
        joined = join_decisions(
            docs, materialize(positions_by_doc, "dropped-lines"), "left"
        )
        return joined.withColumns(output_columns).drop(temp_col)

    def _recount(self, folder: str, documents: DataFrame, step: int) -> None:
        """Add `step` to the count of each line in `documents`, update the filters and commit."""
        lines = documents.select(F.explode("lines").alias("line"))
        deltas = lines.groupBy("line").agg((step * F.count("*")).alias("change"))
        old_count = F.coalesce("n_documents", F.lit(0))
        counts = deltas.join(self.reference_counts(), "line", "left").select(
            "line",
            old_count.alias("n_before"),
            (old_count + F.col("change")).alias("n_documents"),
        )
        self._store(
            folder,
            "filters",
            self._changed_filters(self._store(folder, "counts", counts)),
        )
        self._commit([*self._folders, folder])

    def _changed_filters(self, counts: DataFrame) -> DataFrame:
        """Return updated filters for the shards in which a line count crossed the threshold."""
        ship_package(self._spark)
        was_frequent, is_frequent = (
            F.col(name) >= self.min_documents for name in ("n_before", "n_documents")
        )
        prefix = F.conv(F.hex(F.substring("line", 1, 4)), 16, 10).cast("long")
        shard = (prefix % self.shards).cast("int").alias("shard")
        changed_lines = counts.filter(was_frequent != is_frequent).select(
            shard,
            "line",
            F.when(is_frequent, "add").otherwise("remove").alias("action"),
        )
        changed_shards = F.broadcast(changed_lines.select("shard").distinct())
        existing_lines = self._frequent_lines().select(
            shard, "line", F.lit("hold").alias("action")
        )
        lines = changed_lines.union(
            existing_lines.join(changed_shards, "shard", "left_semi")
        )
        filters = self._newest("filters").join(changed_shards, "shard", "left_semi")
        by_shard = lines.groupBy("shard").cogroup(filters.groupBy("shard"))
        return by_shard.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])

    def _load_filters(self) -> ShardedCuckooFilter:
        """Load the filters that fit the broadcast limit. Other shards fall back to the exact counts."""
        filters = self._newest("filters")
        sizes = dict(sorted(filters.select("shard", F.length("buckets")).collect()))
        limit = get_broadcast_limit(self._spark)
        shards_to_load = [
            shard
            for shard, size in zip(sizes, accumulate(sizes.values()))
            if size <= limit
        ]
        loaded = filters.filter(
            F.col("shard") <= max(shards_to_load, default=-1)
        ).collect()
        return ShardedCuckooFilter(self.shards, dict.fromkeys(sizes) | dict(loaded))

    def _frequent_lines(self) -> DataFrame:
        # Rows below the threshold both before and after an update cannot affect the result, so
        # filter them out in the scan.
        was_frequent, is_frequent = (
            F.col(name) >= self.min_documents for name in ("n_before", "n_documents")
        )
        return (
            self._newest("counts", among=was_frequent | is_frequent)
            .filter(is_frequent)
            .select("line")
        )

    def _documents(self) -> DataFrame:
        return self._newest("documents").filter(F.col("lines").isNotNull())

    def _newest(self, table: str, among: Column | str = "true") -> DataFrame:
        if not self._folders:
            return create_small_dataframe(self._spark, [], _TABLE_SCHEMAS[table]).limit(
                0
            )
        reader = self._spark.read.schema(f"{_TABLE_SCHEMAS[table]}, version INT")
        df = reader.parquet(*(f"{folder}/{table}" for folder in self._folders)).filter(
            among
        )
        key_col, *value_cols, _ = df.columns
        return df.groupBy(key_col).agg(
            *(F.max_by(name, "version").alias(name) for name in value_cols)
        )

    def _next_folder(self) -> str:
        return f"{self._path}/v{self._version + 1:09d}-{uuid.uuid4().hex}"

    def _store(self, folder: str, table: str, df: DataFrame) -> DataFrame:
        versioned = df.withColumn("version", F.lit(self._version + 1))
        return store_table(versioned, f"{folder}/{table}")

    def _commit(self, folders: list[str]) -> None:
        version = self._version + 1
        if glob_paths(self._spark, f"{self._path}/v{version:09d}-*/commit/_SUCCESS"):
            raise RuntimeError(
                f"{self._path} was changed by another writer; open it again"
            )
        record = (version, version - len(folders), self.min_documents, self.shards)
        create_small_dataframe(self._spark, [record], _COMMIT_SCHEMA).write.parquet(
            f"{folders[-1]}/commit"
        )
        self._version, self._folders = version, folders


def drop_frequent_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Index `docs` in a scratch folder and deduplicate their lines with `LineIndex.deduplicate`."""
    spark = docs.sparkSession
    folder = new_scratch_path(spark, "line-index")
    index = LineIndex.create(spark, folder, get_shuffle_partitions(docs), min_documents)
    index.insert(docs)
    return index.deduplicate(docs)


def _hash_lines(text: bytes) -> Iterator[tuple[int, bytes]]:
    keys = map(bytes.strip, text.lower().split(b"\n"))
    return (
        (position, xxhash.xxh3_128_digest(key))
        for position, key in enumerate(keys)
        if key
    )


def _hash_distinct_lines(document: dict, text: bytes) -> Iterator[tuple]:
    yield document, sorted({digest for _, digest in _hash_lines(text)})


def _probe_filters(filters: Broadcast, schema: pa.Schema, batches: Batches) -> Batches:
    for rows in iter_row_chunks(batches):
        lines = [
            (document, *line) for document, text in rows for line in _hash_lines(text)
        ]
        is_candidate = filters.value.may_contain([digest for _, _, digest in lines])
        yield to_record_batch(list(compress(lines, is_candidate)), schema)


def _update_filter(lines: pa.Table, stored: pa.Table) -> pa.Table:
    """Update one shard's filter incrementally, or rebuild it from the line digests on overflow."""
    keys = {"add": [], "remove": [], "hold": []}
    for line, action in sorted(
        zip(lines["line"].to_pylist(), lines["action"].to_pylist())
    ):
        keys[action].append(line)
    cuckoo_filter = (
        CuckooFilter(stored["buckets"][0].as_py())
        if len(stored)
        else CuckooFilter.holding([])
    )
    cuckoo_filter.remove(keys["remove"])
    if not cuckoo_filter.add(keys["add"]):
        cuckoo_filter = CuckooFilter.holding(
            sorted({*keys["hold"], *keys["add"]} - {*keys["remove"]})
        )
    return pa.table(
        {"shard": lines["shard"][:1], "buckets": [cuckoo_filter.to_bytes()]}
    )


def _remove_positions(values: Column, positions: Column) -> Column:
    remaining_positions = F.array_except(
        F.sequence(F.lit(0), F.size(values) - 1), positions
    )
    return F.transform(remaining_positions, lambda position: values[position])
