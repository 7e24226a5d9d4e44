"""Normalize stored statuses and raw JSON lines to the flat schema that the collector expects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from moodwire.execution import with_column_no_pushdown
from moodwire.functions.json_values import convert_json_value
from moodwire.functions.parsing import parse_status_time
from moodwire.functions.text import full_text
from moodwire.sources.json_documents import document_root, with_parsed_document

STATUS_COLUMNS = (
    "status_id",
    "created_at",
    "full_text",
    "screen_name",
    "source",
    "lang",
)
FAILURE_REASONS = ("malformed", "no_id", "no_text", "no_user")

STATUS_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("created_at", StringType()),
        StructField("text", StringType()),
        StructField(
            "extended_tweet", StructType([StructField("full_text", StringType())])
        ),
        StructField("user", StructType([StructField("screen_name", StringType())])),
        StructField("source", StringType()),
        StructField("lang", StringType()),
    ]
)


def flatten_stored_statuses(statuses: DataFrame) -> DataFrame:
    """Flatten ``statuses`` rows so the full text and author name are top-level columns."""
    return statuses.select(
        "*",
        full_text(F.col("text"), F.col("extended_tweet")).alias("full_text"),
        F.col("author.screen_name"),
    ).drop("text", "extended_tweet", "author")


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines, adding `STATUS_COLUMNS` and a failure ``reason`` (null for valid lines).

    Keep-alives, whose ``payload`` is null or blank, are dropped.
    """
    parsed_df = with_parsed_document(
        lines.filter(F.col("payload").rlike(r"\S")), "payload"
    )
    extracted_df = with_column_no_pushdown(
        parsed_df, "status", document_root().extract(STATUS_SCHEMA)
    )
    status = F.col("status")
    typed_df = with_column_no_pushdown(
        extracted_df, "status", convert_json_value(status, STATUS_SCHEMA)
    )

    # Do not fall back to the truncated text when extended_tweet is present but malformed.
    is_extended = document_root().member("extended_tweet").is_present()
    text = F.when(is_extended, status["extended_tweet"]["full_text"]).otherwise(
        status["text"]
    )
    screen_name = status["user"]["screen_name"]
    reason = (
        F.when(status.isNull(), "malformed")
        .when(status["id"].isNull(), "no_id")
        .when(text.isNull(), "no_text")
        .when(screen_name.isNull(), "no_user")
    )
    return typed_df.select(
        *lines.columns,
        reason.alias("reason"),
        status["id"].alias("status_id"),
        parse_status_time(status["created_at"]).alias("created_at"),
        text.alias("full_text"),
        screen_name.alias("screen_name"),
        status["source"].alias("source"),
        status["lang"].alias("lang"),
    )


def get_keep_alive_lines(lines: DataFrame) -> DataFrame:
    """Return the keep-alive lines (null or blank ``payload``) that `decode_lines` drops."""
    return lines.filter(~F.col("payload").rlike(r"\S").eqNullSafe(True))


def good_records(decoded: DataFrame) -> DataFrame:
    """Return the valid statuses from decoded lines."""
    return decoded.filter(F.col("reason").isNull()).drop("reason", "payload")


def bad_records(decoded: DataFrame) -> DataFrame:
    """Return the invalid lines with their original columns and failure ``reason``."""
    return decoded.filter(F.col("reason").isNotNull()).drop(*STATUS_COLUMNS)
