"""Readers for the headerless CSV file of labelled training posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.execution import with_column_no_pushdown
from moodwire.functions.parsing import parse_integer
from moodwire.sources.csv_files import csv_fields

TRAINING_FILE_FIELDS = (
    "polarity",
    "post_id",
    "posted",
    "search_term",
    "screen_name",
    "text",
)


def read_training_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read training files with the ``training_lines`` schema, splitting on CR, LF or CRLF."""
    line_id = F.monotonically_increasing_id().alias("line_id")
    return spark.read.text(path).select(line_id, F.col("value").alias("payload"))


def parse_training_lines(lines: DataFrame) -> DataFrame:
    """Add the ``training_posts`` columns parsed from ``payload``. Invalid fields are null."""
    parsed_df = with_column_no_pushdown(
        lines, "fields", csv_fields(F.col("payload"), TRAINING_FILE_FIELDS)
    )
    numeric_columns = {
        "post_id": parse_integer(F.col("post_id"), "bigint"),
        "polarity": parse_integer(F.col("polarity")),
    }
    return parsed_df.select("*", "fields.*").drop("fields").withColumns(numeric_columns)


def read_training_file(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the parsed posts and the raw ``payload`` of non-empty lines without a valid id."""
    parsed_df = parse_training_lines(
        spark.read.text(path).toDF("payload").filter("payload != ''")
    )
    posts = parsed_df.select(
        "post_id", *(name for name in TRAINING_FILE_FIELDS if name != "post_id")
    )
    return posts.dropna(subset="post_id"), parsed_df.filter("post_id IS NULL").select(
        "payload"
    )
