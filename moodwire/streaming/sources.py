"""Streaming sources that read from landing folders or replay stored tables."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from moodwire.execution import repartition_if_small
from moodwire.operators.relational import assign_batch
from moodwire.sources.json_documents import file_modification_time
from moodwire.sources.tables import TABLE_SCHEMAS, read_table, get_table_path
from moodwire.workspace import glob_paths, move_folder, new_scratch_path

# Split a large backlog into several micro-batches so that a failure reprocesses only one of them.
MAX_FILES_PER_BATCH = 10_000

# By default Spark silently skips files that are a week older than the newest it has seen. The
# trade-off of raising the limit is that a query tracks the name of every file it has read.
_MAX_FILE_AGE = "365000d"


def read_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the text files that a client writes to `folder`, with each line as ``payload``."""
    return (
        _create_stream_reader(spark)
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("file"),
            file_modification_time().alias("received_at"),
            F.col("value").alias("payload"),
        )
    )


def read_parquet_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream the Parquet files that arrive in `folder`, using the schema of `table`."""
    return _create_stream_reader(spark).schema(TABLE_SCHEMAS[table]).parquet(folder)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, deliveries: int = 1
) -> DataFrame:
    """Replay a stored table as a stream of `deliveries` or more micro-batches.

    Files are read in place. A table with too few files is first split into more in a scratch copy.
    """
    df = read_table(spark, data_dir, table)
    path = get_table_path(data_dir, table)
    n_files = len(df.inputFiles())
    if n_files < deliveries:
        path = new_scratch_path(spark, f"{table}-deliveries")
        rows_per_file = math.ceil(df.count() / deliveries)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        n_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    elif glob_paths(spark, path, only_files=True):
        # The file source requires a folder or a glob, so convert a single-file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"

    files_per_trigger = min(
        max(1, math.ceil(n_files / deliveries)), MAX_FILES_PER_BATCH
    )
    stream = (
        _create_stream_reader(spark, files_per_trigger).schema(df.schema).parquet(path)
    )
    return repartition_if_small(stream, scan=df)


def replay_table_incrementally(
    spark: SparkSession, data_dir: str, table: str, deliveries: int
) -> Iterator[DataFrame]:
    """Yield a stream of a stored table `deliveries` times, adding one partition each time.

    The table is partitioned in a single pass. Each partition is then moved into the stream's
    source folder in turn.
    """
    df = read_table(spark, data_dir, table)
    scratch_path = new_scratch_path(spark, f"{table}-deliveries")
    batched_df = df.withColumn("delivery", assign_batch(df.columns[0], deliveries))
    batched_df.write.partitionBy("delivery").parquet(f"{scratch_path}/waiting")
    for delivery_id in range(deliveries):
        for partition_path in glob_paths(
            spark, f"{scratch_path}/waiting/delivery={delivery_id}"
        ):
            move_folder(spark, partition_path, f"{scratch_path}/inbox/{delivery_id}")
        yield read_parquet_stream(spark, f"{scratch_path}/inbox/*", table)


def _create_stream_reader(
    spark: SparkSession, max_files: int = MAX_FILES_PER_BATCH
) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=max_files, maxFileAge=_MAX_FILE_AGE
    )
