"""Jobs that run each corpus operator on its full input table and return an auditable result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm.chat_format import compute_conversation_digests
from moodwire.llm.decontamination import build_contamination_report
from moodwire.llm.documents import text_or_empty
from moodwire.llm.language_id import LanguageModel, identify_languages
from moodwire.llm.line_dedup import drop_frequent_lines
from moodwire.llm.main_text import extract_main_text
from moodwire.llm.packing import pack_documents
from moodwire.llm.quality import evaluate_quality
from moodwire.llm.sharding import assign_hilbert_shards
from moodwire.llm.simhash import find_near_duplicate_groups
from moodwire.llm.tables import read_corpus_table
from moodwire.llm.threads import format_threads
from moodwire.llm.token_files import read_token_files, write_token_files
from moodwire.llm.tokenization import DocumentEncoder
from moodwire.workspace import materialize, new_scratch_path

SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards with equal row counts, clustered by language, source and size."""
    text_bytes = text_or_empty().cast("binary")
    metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        *SHARD_DIMENSIONS,
    )
    return assign_hilbert_shards(
        materialize(metadata, "metadata"), SHARD_DIMENSIONS, shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        # Hilbert ranges are recomputed when the shard count changes, so no future shard is guaranteed.
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
        *SHARD_DIMENSIONS,
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every page, using a text model fitted on all labelled documents."""
    model = LanguageModel.fit(read_corpus_table(spark, data_dir, "documents"))
    return identify_languages(read_corpus_table(spark, data_dir, "pages"), model)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents and hash each document's remaining text."""
    return drop_frequent_lines(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the placement of each piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, DocumentEncoder.load(spark, tokenizer))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation for training, including its loss spans."""
    return format_threads(read_corpus_table(spark, data_dir, "conversations"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output."""
    digests = compute_conversation_digests(format_threads(conversations))
    return digests.withColumnRenamed("tree_id", "conv_id").drop("branch")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's quality signals against the thresholds for its language and source."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents")).select(
        F.col("document.id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_signals", ",").alias("failed_signals"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_blocks",
        "n_repeated_blocks",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return build_contamination_report(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        F.col("document.id").alias("doc_id"),
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("keeper.id").alias("component_id"),
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write the documents' token IDs to flat binary files, then read them back and summarize them."""
    path = path or new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, DocumentEncoder.load(spark, tokenizer), path)
    stored_tokens = read_token_files(spark, path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


JOBS = {
    job.__name__: job
    for job in (
        page_texts,
        page_languages,
        quality_verdicts,
        deduplicated_lines,
        near_duplicates,
        benchmark_contamination,
        formatted_conversations,
        packed_pieces,
        token_files,
        document_shards,
    )
}
