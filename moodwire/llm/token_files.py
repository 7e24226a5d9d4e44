"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

Each part consists of three headerless little-endian arrays:

- `NAME.tokens`: the concatenated token ids of its documents, as uint16 if the vocabulary fits and
  uint32 otherwise;
- `NAME.offsets`: each document's start offset, followed by the last one's end offset, as uint64;
- `NAME.doc_ids`: the document ids, as int64.

The Parquet table `manifest` lists the parts in order, each with its `token_base` and
`document_base`: the prefix sums over the preceding parts. The manifest is written last and only
references files from successful task attempts, so failed and retried tasks are harmless.
"""

import uuid
from array import array
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.llm.documents import text_or_empty
from moodwire.llm.tokenization import WIDE_ID, DocumentEncoder
from moodwire.llm.workers import (
    Batches,
    arrow_schema,
    map_batches,
    iter_row_chunks,
    to_record_batch,
)
from moodwire.sources.tables import store_table
from moodwire.workspace import qualify_path

_PART_SCHEMA = (
    "part INT, name STRING, id_type STRING, n_documents BIGINT, n_tokens BIGINT"
)
_MANIFEST_SCHEMA = f"{_PART_SCHEMA}, document_base BIGINT, token_base BIGINT"
_DOCUMENT_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
_OFFSET = np.dtype("<u8")
_DOC_ID = np.dtype("<i8")
_DOCUMENT_BATCH_SIZE = 512


def write_token_files(
    docs: DataFrame, encoder: DocumentEncoder, path: str
) -> DataFrame:
    """Write each document's token ids to a new folder in `doc_id` order and return the manifest.

    Each task tokenizes one `doc_id` range directly into its own files, so `path` must be on storage
    that all executors share and that PyArrow can open.

    Texts are not truncated, and a null or empty text encodes to just the end id. Rows that share a
    `doc_id`, including exact duplicates, are all written, ordered by text. Null `doc_id`s sort last
    and have no entry in `.doc_ids`. Extra columns are ignored; empty input gives an empty manifest.
    """
    folder = qualify_path(docs.sparkSession, path)
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    id_order = F.col("doc_id").asc_nulls_last()
    sorted_texts = texts.repartitionByRange(id_order).sortWithinPartitions(
        id_order, "text"
    )
    parts = map_batches(
        sorted_texts,
        partial(_write_part, encoder, folder, arrow_schema(_PART_SCHEMA)),
        _PART_SCHEMA,
    )
    # An unpartitioned window is safe here: there is only one row per task.
    preceding_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums = {
        base_col: F.coalesce(F.sum(count_col).over(preceding_parts), F.lit(0))
        for base_col, count_col in (
            ("document_base", "n_documents"),
            ("token_base", "n_tokens"),
        )
    }
    return store_table(parts.withColumns(prefix_sums), f"{folder}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, corpus-wide `start` offset, `n_tokens` and 32-bit `ids`."""
    folder = qualify_path(spark, path)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    parts = manifest.repartitionByRange(max(manifest.count(), 1), "part")
    return map_batches(
        parts,
        partial(_read_parts, folder, arrow_schema(_DOCUMENT_SCHEMA)),
        _DOCUMENT_SCHEMA,
    )


class TokenPartReader:
    """Random access to the documents of one part. Files on a mounted disk are memory-mapped."""

    def __init__(self, folder: str, name: str, id_type: str):
        self._id_type = np.dtype(id_type)
        self.offsets = np.frombuffer(
            _open_file(folder, f"{name}.offsets").read_buffer(), _OFFSET
        )
        self.doc_ids = np.frombuffer(
            _open_file(folder, f"{name}.doc_ids").read_buffer(), _DOC_ID
        )
        self._tokens = _open_file(folder, f"{name}.tokens")
        if self._tokens.size() != int(self.offsets[-1]) * self._id_type.itemsize:
            raise OSError(f"{folder}/{name}.tokens is not as long as its offsets say")

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, position: int) -> np.ndarray:
        """Return the token ids of the document at a zero-based position."""
        start, end = (
            int(self.offsets[position + i]) * self._id_type.itemsize for i in (0, 1)
        )
        self._tokens.seek(start)
        return np.frombuffer(self._tokens.read_buffer(end - start), self._id_type)

    def doc_id(self, position: int) -> int | None:
        return int(self.doc_ids[position]) if position < len(self.doc_ids) else None


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style folder URI to a PyArrow file system and path."""
    if folder.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _open_file(folder: str, name: str) -> pa.NativeFile:
    file_system, root = _resolve_filesystem(folder)
    return file_system.open_input_file(f"{root}/{name}")


def _write_part(
    encoder: DocumentEncoder, folder: str, schema: pa.Schema, batches: Batches
) -> Batches:
    chunks = iter_row_chunks(batches)
    if not (rows := next(chunks, None)):
        return
    partition_id = TaskContext.get().partitionId()
    name = f"part-{partition_id:06d}-{uuid.uuid4().hex}"
    file_system, root = _resolve_filesystem(folder)
    file_system.create_dir(root)
    offsets, doc_ids = array("Q", [0]), array("q")
    with file_system.open_output_stream(f"{root}/{name}.tokens") as token_stream:
        while rows:
            encoded = [encoder.encode(text) for _, text in rows]
            token_stream.write(np.concatenate(encoded).tobytes())
            offsets.extend(
                (offsets[-1] + np.cumsum([len(ids) for ids in encoded])).tolist()
            )
            doc_ids.extend(doc_id for doc_id, _ in rows if doc_id is not None)
            rows = next(chunks, None)
    for suffix, values, dtype in (
        ("offsets", offsets, _OFFSET),
        ("doc_ids", doc_ids, _DOC_ID),
    ):
        with file_system.open_output_stream(f"{root}/{name}.{suffix}") as stream:
            stream.write(np.array(values, dtype).tobytes())
    yield to_record_batch(
        [(partition_id, name, encoder.id_type.str, len(offsets) - 1, offsets[-1])],
        schema,
    )


def _read_parts(folder: str, schema: pa.Schema, batches: Batches) -> Batches:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        reader = TokenPartReader(folder, entry["name"], entry["id_type"])
        for batch_start in range(0, len(reader), _DOCUMENT_BATCH_SIZE):
            rows = []
            for position in range(
                batch_start, min(batch_start + _DOCUMENT_BATCH_SIZE, len(reader))
            ):
                ids = reader[position]
                start = entry["token_base"] + int(reader.offsets[position])
                rows.append(
                    (
                        reader.doc_id(position),
                        start,
                        len(ids),
                        ids.astype(WIDE_ID).tobytes(),
                    )
                )
            yield to_record_batch(rows, schema)
