"""Run this package's Python functions on executors, one Arrow batch at a time."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodwire.workspace import new_scratch_path, qualify_path, write_new_file

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_ARCHIVE_NAME = "moodwire-sources.zip"
_BATCH_BYTES = 2 * 2**20
_ROW_CHUNK_SIZE = 256


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on all current and future executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    submitted_as_archive = not package_dir.is_dir()
    if submitted_as_archive or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = qualify_path(spark, f"{new_scratch_path(spark, 'code')}/{_ARCHIVE_NAME}")
    write_new_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Apply a function from this package with `mapInArrow`, shipping the package first.

    Spark's default batch of 10,000 rows is tens of megabytes of documents, and a task holds several
    copies off-heap, so a small byte limit is set unless the session already has one. The setting
    is not restored, because Spark only reads it at execution time.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)
    return df.mapInArrow(lambda batches: func(batches), schema)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `func` with each row's values and flatten the results.

    Intended for document-sized rows: only a small chunk is converted to Python objects at a time.
    """
    output_schema = arrow_schema(schema)

    def process_batches(batches: Batches) -> Batches:
        for rows in iter_row_chunks(batches):
            yield to_record_batch(
                [result for row in rows for result in func(*row)], output_schema
            )

    args_df = df.toDF(*(f"argument_{i}" for i in range(len(df.columns))))
    return map_batches(args_df, process_batches, schema)


def iter_row_chunks(batches: Batches) -> Iterator[list[tuple]]:
    """Yield the rows of `batches` as lists of at most `_ROW_CHUNK_SIZE` tuples."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROW_CHUNK_SIZE):
            columns = batch.slice(start, _ROW_CHUNK_SIZE).columns
            yield list(zip(*(column.to_pylist() for column in columns)))


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch."""
    columns = [
        pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Requires a session, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(schema))
