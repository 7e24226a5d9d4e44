"""Parse JSON documents once on the executors and extract rows with an explicit schema.

The extraction functions expect one document per row in a ``body`` column and preserve the other
columns. Invalid documents and those with an unexpected structure produce no rows; missing or
mistyped fields are null. Spark's parser also rejects documents with more than 1,000 nesting
levels, a number of over 1,000 digits or a string of over 20 million characters.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from moodwire.execution import with_column_no_pushdown
from moodwire.functions.json_values import JsonValue, convert_json_fields

_END_SENTINEL = uuid.uuid4().hex


def file_modification_time() -> Column:
    """Return the modification time of each row's source file, in UTC."""
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return F.convert_timezone(None, F.lit("UTC"), modified_at)


def read_json_documents(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read landed responses, one per file, with the schema of the ``feed_documents`` table."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("fetch_id"),
        F.lit(feed).alias("feed"),
        file_modification_time().alias("fetched_at"),
        F.col("value").alias("body"),
    )


def with_parsed_document(df: DataFrame, column: str = "body") -> DataFrame:
    """Parse `column` into ``document``, which is null unless the input is exactly one JSON value.

    Access the result through `document_root`. JSON allows duplicate object keys, but Spark accepts
    them only with a session config. This function enables it so that such documents are not lost.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark ignores anything after the first JSON value. Wrap the input in an array ending with a
    # random sentinel, so trailing content either fails to parse or displaces the sentinel.
    wrapped_json = F.concat(F.lit("["), F.col(column), F.lit(f',"{_END_SENTINEL}"]'))
    parsed_df = with_column_no_pushdown(df, "document", F.try_parse_json(wrapped_json))
    is_single_value = F.try_variant_get("document", "$[1]", "string") == _END_SENTINEL
    return with_column_no_pushdown(
        parsed_df, "document", F.when(is_single_value, F.col("document"))
    )


def document_root() -> JsonValue:
    """Return the top-level JSON value of the column added by `with_parsed_document`."""
    return JsonValue(F.col("document"), "$[0]")


def extract_json_object(
    documents: DataFrame, key: str, schema: StructType
) -> DataFrame:
    """Return one row per document that contains an object under `key`."""
    record = document_root().member(key).extract(schema)
    return _convert_to_schema(
        with_column_no_pushdown(with_parsed_document(documents), "record", record),
        schema,
    )


def explode_json_records(
    documents: DataFrame, key: str | None, schema: StructType
) -> DataFrame:
    """Explode the array under `key` into one row per object, with its 1-based ``position``."""
    items = document_root().member(key).extract(ArrayType(schema))
    records = with_parsed_document(documents).select(
        "*", F.posexplode(items).alias("position", "record")
    )
    return _convert_to_schema(
        records.withColumn("position", F.col("position") + 1), schema
    )


def explode_json_array(documents: DataFrame, schema: StructType) -> DataFrame:
    """Explode top-level JSON arrays into one row per object."""
    return explode_json_records(documents, None, schema)


def _convert_to_schema(records: DataFrame, schema: StructType) -> DataFrame:
    record = F.col("record")
    passthrough_columns = [
        name for name in records.columns if name not in ("body", "document", "record")
    ]
    return records.filter(record.isNotNull()).select(
        *passthrough_columns, *convert_json_fields(record, schema)
    )
