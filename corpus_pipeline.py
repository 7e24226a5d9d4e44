"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. The first four stages return exactly the columns of `documents`. Nulls, duplicate rows
and empty tables are handled as documented by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm.decontamination import drop_contaminated
from moodwire.llm.line_dedup import drop_frequent_lines
from moodwire.llm.packing import pack_documents
from moodwire.llm.quality import drop_low_quality
from moodwire.llm.simhash import drop_near_duplicates
from moodwire.llm.tables import read_corpus_table
from moodwire.llm.tokenization import DocumentEncoder
from moodwire.workspace import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, null and repetitive texts, and outliers for their language and source."""
    return drop_low_quality(docs.select(DOCUMENT_COLUMNS))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents. Rows are kept even if left empty."""
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        drop_frequent_lines(docs)
        .withColumn("n_chars", n_chars)
        .select(DOCUMENT_COLUMNS)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Null and empty texts never match."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(DOCUMENT_COLUMNS), benchmark)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    chunks = pack_documents(docs, DocumentEncoder.load(spark))
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontamination),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
