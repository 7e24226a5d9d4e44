"""Schemas and read/write helpers for the stored Parquet tables."""

import secrets
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodwire.workspace import glob_paths, create_overwrite_writer

# Timestamps are timezone-naive and represent UTC.
TABLE_SCHEMAS = {
    "statuses": """
        status_id BIGINT, created_at TIMESTAMP_NTZ, text STRING,
        extended_tweet STRUCT<full_text: STRING>, author_id BIGINT,
        author STRUCT<screen_name: STRING>, source STRING, lang STRING""",
    "status_lines": "line_id BIGINT, received_at TIMESTAMP_NTZ, payload STRING",
    "tweet_archive": """
        tweet_id BIGINT, tweet STRING, matched_keywords STRING, created_at TIMESTAMP_NTZ,
        screen_name STRING, source STRING, tweet_url STRING""",
    "training_posts": """
        post_id BIGINT, polarity INT, posted STRING, search_term STRING, screen_name STRING,
        text STRING""",
    "training_lines": "line_id BIGINT, payload STRING",
    "prediction_log": """
        post_id BIGINT, candidate INT, fold INT, label DOUBLE, score DOUBLE, prediction DOUBLE""",
    "feed_documents": "fetch_id BIGINT, feed STRING, fetched_at TIMESTAMP_NTZ, body STRING",
    "case_timeline": """
        fetch_id BIGINT, fetched_at TIMESTAMP_NTZ, country_code STRING, report_date STRING,
        cases STRING, deaths STRING, recovered STRING""",
    "state_reports": """
        fetch_id BIGINT, fetched_at TIMESTAMP_NTZ, province STRING, report_date STRING,
        confirmed BIGINT, deaths BIGINT""",
    "country_codes": "country STRING, code STRING",
    "state_codes": "state STRING, code STRING",
    "stop_words": "word STRING",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows, using Arrow so later actions need no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def store_table(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write `df` as Parquet and read it back. `path` must not exist unless `replace` is set."""
    (create_overwrite_writer(df, path) if replace else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_missing(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    write_options: Mapping[str, str] | None = None,
    read_options: Mapping[str, str] | None = None,
) -> None:
    """Append the rows of `df` that are not already stored at `path`.

    The call is idempotent, even after a partial write, and never overwrites data. Duplicates follow
    ``EXCEPT ALL`` semantics: a row that occurs three times in `df` and is stored once is appended
    twice.
    """
    spark = df.sparkSession
    reader = (
        spark.read.format(file_format).options(**(read_options or {})).schema(df.schema)
    )
    if glob_paths(spark, f"{path}/[^_.]*"):
        df = df.exceptAll(reader.load(path).select(df.columns))
    # Use a unique attempt id so the output committer ignores task files left by a crashed write.
    attempt_options = {
        "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
    }
    df.write.options(**(write_options or {}), **attempt_options).save(
        path, file_format, "append"
    )
