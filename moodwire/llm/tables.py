"""Schemas and reader for the stored corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.sources.tables import get_table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "benchmark": "item_id BIGINT, text STRING",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema, ignoring any extra columns in its files."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )
