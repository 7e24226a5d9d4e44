"""Scratch directories on durable storage shared by all executors.

They are never deleted: results are read lazily from them after a job has returned, so cleanup
is left to the storage retention policy.
"""

import re
import tempfile
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Writes a DataFrame and returns the persisted rows. Jobs that log counts accept one so that they
# can observe metrics on the caller's own write.
Materializer = Callable[[DataFrame], DataFrame]

_SPARK_OUTPUT_PATTERN = re.compile(r"/\.?(part-\d|_SUCCESS|_temporary)[^/]*$")


def get_shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="moodwire-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/moodwire/{prefix}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so that every later action sees the same rows."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_root(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a scratch path as Parquet and read it back.

    Slower to write than `checkpointed`, but gives the planner accurate size statistics for joins.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that replaces the output at `path`, provided it holds only Spark output.

    The previous output is not deleted. It is moved to a ``_replaced`` directory next to `path`.
    """
    spark = df.sparkSession
    existing_paths = glob_paths(spark, f"{path}/*")
    non_spark_paths = [
        entry for entry in existing_paths if not _SPARK_OUTPUT_PATTERN.search(entry)
    ]
    non_spark_paths += glob_paths(spark, path, only_files=True)
    if non_spark_paths:
        raise FileExistsError(
            f"will not replace {path}: no job wrote {non_spark_paths[0]}"
        )
    if existing_paths:
        parent, name = qualify_path(spark, path).rsplit("/", 1)
        move_folder(spark, path, f"{parent}/_replaced/{name}-{uuid.uuid4().hex}")
    return df.write.mode("append")


def glob_paths(
    spark: SparkSession, pattern: str, only_files: bool = False
) -> list[str]:
    """List the paths matching a glob pattern on any Hadoop-compatible file system."""
    file_system, glob = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(glob) or []
    return [
        match.getPath().toString()
        for match in matches
        if not only_files or match.isFile()
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` fully qualified, with the scheme of the file system Spark resolves it to."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to `target`, which must not already exist."""
    (file_system, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if not (
        file_system.mkdirs(target_path.getParent())
        and file_system.rename(source_path, target_path)
    ):
        raise OSError(f"could not move {source} to {target}")


def delete_scratch_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller wrote during this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
