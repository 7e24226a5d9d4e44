import pyarrow as pa
from pyspark.sql import functions as F

from moodwire.llm.workers import map_batches


def get_batch_sizes(spark) -> list[int]:
    """Return the row count of each Arrow batch when one task reads 200 texts of 100 kB each."""

    def count_batch_rows(batches):
        return (pa.record_batch([[batch.num_rows]], ["n_rows"]) for batch in batches)

    texts_df = spark.range(200, numPartitions=1).select(
        F.lpad("id", 100_000, "x").alias("text")
    )
    return [
        row.n_rows
        for row in map_batches(texts_df, count_batch_rows, "n_rows BIGINT").collect()
    ]


def test_map_batches_limits_arrow_batch_bytes_by_default(spark):
    batch_sizes = get_batch_sizes(spark)
    assert sum(batch_sizes) == 200 and max(batch_sizes) <= 30


def test_map_batches_respects_session_batch_size_config(spark, settings):
    settings({"spark.sql.execution.arrow.maxBytesPerBatch": "64m"})
    assert get_batch_sizes(spark) == [200]
