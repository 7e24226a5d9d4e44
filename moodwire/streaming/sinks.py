"""Streaming sinks with exactly-once semantics across query failures and restarts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodwire.sources.csv_files import WRITE_OPTIONS
from moodwire.sources.keyed_table import KeyedTable
from moodwire.workspace import checkpointed


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming query.

    A query started from an existing `checkpoint` reads only unprocessed input. If `every` is set
    to a trigger interval, such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """

    checkpoint: str
    every: str | None = None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return stream.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )


def write_csv_stream(stream: DataFrame, path: str, config: Schedule) -> StreamingQuery:
    """Append to a CSV folder. Spark readers see only files from committed micro-batches."""
    return config.writer(stream).format("csv").options(**WRITE_OPTIONS).start(path)


def write_parquet_stream(
    stream: DataFrame, path: str, config: Schedule
) -> StreamingQuery:
    """Append to a Parquet folder. Spark readers see only files from committed micro-batches."""
    return config.writer(stream).format("parquet").start(path)


def upsert_aggregate_stream(
    aggregate_df: DataFrame,
    table: KeyedTable,
    config: Schedule,
    transform_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch's updated aggregate rows, applying `transform_fn` first if given."""

    def upsert_batch(changes: DataFrame, _batch_id: int) -> None:
        # State is committed only if the batch is consumed, and a join with an empty DataFrame could
        # skip reading it, so materialize the batch before transforming it.
        table.upsert(transform_fn(checkpointed(changes)) if transform_fn else changes)

    return (
        config.writer(aggregate_df)
        .outputMode("update")
        .foreachBatch(upsert_batch)
        .start()
    )
