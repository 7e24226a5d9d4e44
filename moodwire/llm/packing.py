"""Pack documents into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacities: tokens, documents and attention cost. When documents do not attend
to each other, attention cost is the sum of the squared piece lengths. Pieces are placed longest
first, each into the best-fitting open sequence with remaining capacity in all three dimensions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.documents import text_or_empty
from moodwire.llm.tokenization import WIDE_ID, DocumentEncoder
from moodwire.llm.workers import flat_map_rows

PIECES_PER_POOL = 4096

_PIECE_BATCH_SIZE = 128
_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_PIECE_SORT_KEYS = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("piece", "ascending"),
    ("ids", "ascending"),
]


@dataclass(frozen=True)
class PackingRules:
    """Sequence capacities and the heuristic that selects a sequence for each piece.

    `max_attention` defaults to the cost of one full-length piece. A piece that exceeds it consumes
    a sequence's entire attention budget. `weights` apply to tokens, documents and attention, each
    normalised by its capacity. The `residual_norm` rule selects the sequence with the least
    capacity left after placement; `dot_product` selects the one whose load aligns best with the piece.
    """

    max_tokens: int = 4096
    max_documents: int = 512
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self):
        if self.capacity().min() < 1 or self.rule not in (
            "residual_norm",
            "dot_product",
        ):
            raise ValueError(
                "need positive capacities and the rule residual_norm or dot_product"
            )

    def capacity(self) -> np.ndarray:
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return np.array([self.max_tokens, self.max_documents, attention])


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    rules: PackingRules = PackingRules(),
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The output columns are `doc_id`, `piece`, `start`, `length`, `ids`, `sequence_id` and `offset`.
    Only documents longer than a sequence are split, into full-length pieces and a remainder. `ids`
    holds little-endian 32-bit token ids. Pieces are hash-partitioned into pools of about
    `pieces_per_pool`, which are packed in parallel. Each pool is a random sample of the lengths, so
    this wastes about half a sequence per pool, and the result is independent of input partitioning.

    A null or empty text yields one piece containing only the end-of-document token. Ties between
    equal-length pieces are broken by id, nulls last, and ties between sequences by creation order.
    Duplicate rows are each packed. Other input columns are ignored, and empty input returns no rows.
    """
    max_tokens = rules.max_tokens
    texts_df = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    # Each token is at least one byte, which bounds the piece count without tokenizing twice.
    max_pieces = (
        texts_df.select(F.sum(F.ceil((F.length("text") + 1) / max_tokens))).first()[0]
        or 1
    )

    def split_document(doc_id: int | None, text: bytes) -> Iterator[tuple]:
        ids = encoder.encode(text)
        for piece_index, start in enumerate(range(0, len(ids), max_tokens)):
            piece = ids[start : start + max_tokens]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()

    def pack_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool = pa.Table.from_batches(batches).sort_by(_PIECE_SORT_KEYS)
        sequence_ids, offsets = vector_best_fit(pool["length"].to_numpy(), rules)
        packed = (
            pool.drop_columns("pool")
            .append_column(
                "sequence_id", pa.array(pool["pool"].to_numpy() << 32 | sequence_ids)
            )
            .append_column("offset", pa.array(offsets))
        )
        # Upcasting copies the ids several times, so use small batches to limit memory.
        for batch in packed.to_batches(_PIECE_BATCH_SIZE):
            narrow_ids = (
                np.frombuffer(ids, encoder.id_type) for ids in batch["ids"].to_pylist()
            )
            wide_ids = pa.array(
                [ids.astype(WIDE_ID).tobytes() for ids in narrow_ids], pa.binary()
            )
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", wide_ids)

    pool_id = F.pmod(
        F.xxhash64("doc_id", "piece", "ids"), F.lit(ceil(max_pieces / pieces_per_pool))
    )
    pools = (
        flat_map_rows(texts_df, split_document, _PIECE_SCHEMA)
        .withColumn("pool", pool_id)
        .groupBy("pool")
    )
    return pools.applyInArrow(
        pack_pool, f"{_PIECE_SCHEMA}, sequence_id BIGINT, offset BIGINT"
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def vector_best_fit(
    lengths: np.ndarray, rules: PackingRules
) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces in the given order and return the sequence index and token offset of each."""
    capacity = rules.capacity()
    scale = np.array(rules.weights) / capacity.astype(float) ** 2
    demands = np.minimum(
        np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1), capacity
    )
    residual = np.repeat(capacity[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    n_open = 0
    for piece_index, demand in enumerate(demands):
        candidates = np.flatnonzero(
            (residual[:, :n_open] >= demand[:, None]).all(axis=0)
        )
        if not len(candidates):
            best, n_open = n_open, n_open + 1
        elif rules.rule == "residual_norm":
            best = candidates[
                np.argmin(scale @ (residual[:, candidates] - demand[:, None]) ** 2.0)
            ]
        else:
            best = candidates[
                np.argmax(
                    (scale * demand) @ (capacity[:, None] - residual[:, candidates])
                )
            ]
        sequence_ids[piece_index], offsets[piece_index] = (
            best,
            rules.max_tokens - residual[0, best],
        )
        residual[:, best] -= demand
    return sequence_ids, offsets
