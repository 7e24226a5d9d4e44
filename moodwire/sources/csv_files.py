"""RFC 4180 CSV readers and writers that round-trip all string values.

Null is an empty field and the empty string is ``""``. Quotes inside a quoted field are doubled,
backslashes are literal characters, and whitespace is not trimmed.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.parsing import parse_integer
from moodwire.sources.tables import append_missing
from moodwire.workspace import create_overwrite_writer

_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

WRITE_OPTIONS = {
    **_QUOTE_OPTIONS,
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Multi-line CSV files are not splittable, so each must stay small enough for one task.
    "maxRecordsPerFile": "500000",
}

_READ_OPTIONS = {
    **_QUOTE_OPTIONS,
    # Empty fields are read as null regardless of this option. Spark also nulls any field that
    # matches it, even a quoted one, so use a sentinel that never appears in the data.
    "nullValue": uuid.uuid4().hex,
}

# Matches a comma and the next field. For quoted fields, the capture group includes the opening
# quote but not the closing one.
_FIELD_PATTERN = ',("(?:[^"]++|"")*+|[^,]*+)[^,]*+'

# Columns of the collected tweets CSV, as (table column name, CSV header, data type).
_TWEET_FIELDS = (
    ("tweet", "Tweet", "STRING"),
    ("matched_keywords", "Matched Keywords", "STRING"),
    ("created_at", "Date", "TIMESTAMP_NTZ"),
    ("screen_name", "User", "STRING"),
    ("source", "Source", "STRING"),
    ("tweet_id", "Tweet ID", "BIGINT"),
    ("tweet_url", "Tweet URL", "STRING"),
)
TWEET_COLUMNS = tuple(name for name, _, _ in _TWEET_FIELDS)
TWEET_SCHEMA = ", ".join(f"{name} {data_type}" for name, _, data_type in _TWEET_FIELDS)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder with `df`, writing a header in every file."""
    create_overwrite_writer(df, path).options(**WRITE_OPTIONS).csv(path)


def csv_header_scan(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read CSV with a header, preserving multi-line fields.

    Without a schema, all columns are strings. With one, a mismatched header raises an error.
    """
    reader = spark.read.options(**_READ_OPTIONS)
    return reader.csv(
        path, schema=schema, header=True, multiLine=True, enforceSchema=False
    )


def read_csv_with_header(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header and infer the schema, which takes an extra pass over the data."""
    reader = spark.read.options(**_READ_OPTIONS)
    return reader.csv(path, header=True, multiLine=True, inferSchema=True)


def read_headerless_csv(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read headerless CSV with one record per line, so that large files split across tasks.

    Without a schema the columns are named ``_c0``, ``_c1``, ... and their types are inferred.
    """
    return spark.read.options(**_QUOTE_OPTIONS).csv(
        path, schema=schema, inferSchema=schema is None
    )


def csv_fields(line: Column, names: Sequence[str]) -> Column:
    """Parse the leading fields of a CSV line into a struct of strings.

    Empty and missing fields are null, and an unclosed quote extends to the end of the line.
    Unlike with `from_csv`, no character truncates the line and the field count is unlimited.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(F.substr(field, F.lit(2)), F.lit('""'), F.lit('"'))
        value = F.when(field.startswith('"'), unescaped).otherwise(field)
        return F.when(~field.isin("", '"'), value)

    def to_struct(fields: Column) -> Column:
        return F.struct(
            *(unquote(F.get(fields, i)).alias(name) for i, name in enumerate(names))
        )

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    # Transform a single-element array so the regex is evaluated once per line, not per field.
    return F.transform(F.array(raw_fields), to_struct)[0]


def rename_to_csv_header(tweets: DataFrame) -> DataFrame:
    """Rename and reorder the tweet columns to match the CSV header."""
    return tweets.select(
        *(F.col(name).alias(header) for name, header, _ in _TWEET_FIELDS)
    )


def write_tweets(tweets: DataFrame, path: str) -> None:
    """Export collected tweets to a CSV folder, overwriting its contents."""
    write_csv(rename_to_csv_header(tweets), path)


def append_tweets(tweets: DataFrame, path: str) -> None:
    """Append collected tweets to a CSV folder, skipping rows that are already stored."""
    read_options = {**_READ_OPTIONS, "header": "true", "multiLine": "true"}
    append_missing(
        rename_to_csv_header(tweets), path, "csv", WRITE_OPTIONS, read_options
    )


def read_tweets(spark: SparkSession, path: str) -> DataFrame:
    """Read collected tweets from CSV with the table's column names and types."""
    schema = ", ".join(
        f"`{header}` {data_type}" for _, header, data_type in _TWEET_FIELDS
    )
    return _rename_to_table_columns(csv_header_scan(spark, path, schema))


def read_checked_tweets(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read and validate an external tweets CSV, returning (valid tweets, rejected records).

    Records with an invalid id or date are rejected and keep their string values. For example,
    spreadsheets reformat ids as ``1.25E+18`` and dates as ``4/30/2020 12:00``.
    """
    schema = ", ".join(f"`{header}` STRING" for _, header, _ in _TWEET_FIELDS)
    records = _rename_to_table_columns(csv_header_scan(spark, path, schema))
    tweet_id = parse_integer(F.col("tweet_id"), "bigint")
    created_at = F.col("created_at").try_cast("timestamp_ntz")
    is_valid = tweet_id.isNotNull() & (
        created_at.isNotNull() | (F.concat_ws("", "created_at") == "")
    )
    tweets = records.filter(is_valid).withColumns(
        {"tweet_id": tweet_id, "created_at": created_at}
    )
    return tweets, records.filter(~is_valid)


def _rename_to_table_columns(tweets: DataFrame) -> DataFrame:
    return tweets.select(
        *(F.col(header).alias(name) for name, header, _ in _TWEET_FIELDS)
    )
