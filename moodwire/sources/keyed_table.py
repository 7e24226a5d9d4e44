"""Upserts into plain Parquet folders, with a cost that scales with change size, not table size."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodwire.operators.ranking import get_latest_per_key
from moodwire.sources.tables import create_small_dataframe
from moodwire.workspace import get_folder_size, glob_paths, delete_scratch_folder

MAX_ACTIVE_FOLDERS = 8

_BATCH_FOLDER_PATTERN = re.compile(r"/batches-(\d+)-(\d+)$")


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A single-writer, merge-on-read Parquet table that supports upserts by key.

    Each batch is written to its own folder, which becomes visible only once it has a ``_SUCCESS``
    marker. Reads return the latest rows for each key, so upserts are atomic and idempotent. Above
    `MAX_ACTIVE_FOLDERS`, the newest folders are compacted into one. A large older folder is
    included only once the newer ones total at least half its size.

    If `recency` columns are set, each key keeps the row with the highest values in those columns,
    regardless of batch order.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str]
    recency: Sequence[str] = ()
    _written: set[tuple[int, int]] = field(default_factory=set, init=False)

    def read(self) -> DataFrame:
        """Return the current snapshot. It stays readable until the second subsequent compaction."""
        return self._merged(self._live_folders())

    def is_empty(self) -> bool:
        """Return True if no batch has been committed."""
        return not self._live_folders()

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df`, inserting new keys and replacing the stored rows of existing keys."""
        batch_id = 1 + max(
            (_parse_batch_range(folder)[1] for folder in self._glob("batches-*")),
            default=0,
        )
        changes = (
            get_latest_per_key(df, self.keys, self.recency) if self.recency else df
        )
        self._write(changes, batch_id, batch_id)
        if len(active_folders := self._live_folders()) > MAX_ACTIVE_FOLDERS:
            self._compact(active_folders)

    def superseded_folders(self) -> list[str]:
        """Return the folders that were replaced by compaction or never committed.

        This instance deletes only the ones it wrote. The rest are left to a retention job.
        """
        active_folders = self._live_folders()
        latest_batch_id = (
            _parse_batch_range(active_folders[-1])[1] if active_folders else 0
        )
        return [
            f
            for f in self._glob("batches-*")
            if f not in active_folders and _parse_batch_range(f)[1] <= latest_batch_id
        ]

    def _compact(self, active_folders: list[str]) -> None:
        for folder in self.superseded_folders():
            if _parse_batch_range(folder) in self._written:
                delete_scratch_folder(self.spark, folder)
                self._written.remove(_parse_batch_range(folder))
        sizes = [get_folder_size(self.spark, folder) for folder in active_folders]
        start = len(active_folders) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        self._write(
            self._merged(active_folders[start:]),
            _parse_batch_range(active_folders[start])[0],
            _parse_batch_range(active_folders[-1])[1],
        )

    def _merged(self, folders: list[str]) -> DataFrame:
        if len(folders) <= 1:
            return self._read(folders).drop("_batch")
        if self.recency:
            return get_latest_per_key(
                self._read(folders).drop("_batch"), self.keys, self.recency
            )
        # The oldest folder is by far the largest, so anti-join it instead of sorting it in a window.
        base_df = self._read(folders[:1])
        changes = self._read(folders[1:])
        join_condition = [base_df[key].eqNullSafe(changes[key]) for key in self.keys]
        batch_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))
        )
        latest_changes = changes.withColumn("_batch", batch_rank).filter(
            F.col("_batch") == 1
        )
        return (
            base_df.join(changes, join_condition, "left_anti")
            .unionByName(latest_changes)
            .drop("_batch")
        )

    def _live_folders(self) -> list[str]:
        """Return the committed folders not covered by a wider batch range, oldest first."""
        committed_folders = [
            path.removesuffix("/_SUCCESS") for path in self._glob("batches-*/_SUCCESS")
        ]
        active_folders = []
        for folder in sorted(
            committed_folders,
            key=lambda f: (_parse_batch_range(f)[0], -_parse_batch_range(f)[1]),
        ):
            if (
                not active_folders
                or _parse_batch_range(folder)[1]
                > _parse_batch_range(active_folders[-1])[1]
            ):
                active_folders.append(folder)
        return active_folders

    def _read(self, folders: list[str]) -> DataFrame:
        empty_df = create_small_dataframe(self.spark, [], self.schema).withColumn(
            "_batch", F.lit(0)
        )
        return (
            self.spark.read.schema(empty_df.schema).parquet(*folders)
            if folders
            else empty_df
        )

    def _write(self, df: DataFrame, first_batch_id: int, last_batch_id: int) -> None:
        writer = df.withColumn("_batch", F.lit(last_batch_id)).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/batches-{first_batch_id}-{last_batch_id}")
        self._written.add((first_batch_id, last_batch_id))

    def _glob(self, pattern: str) -> list[str]:
        return glob_paths(self.spark, f"{self.path}/{pattern}")


def _parse_batch_range(folder: str) -> tuple[int, int]:
    """Parse the first and last batch ids from a folder name."""
    first_batch_id, last_batch_id = _BATCH_FOLDER_PATTERN.search(folder).groups()
    return int(first_batch_id), int(last_batch_id)
