"""Operators on whole feed responses. Each response is one row, so no shuffle is needed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from moodwire.execution import with_column_no_pushdown
from moodwire.sources import feeds
from moodwire.sources.json_documents import document_root, with_parsed_document

# Number of states and territories on the map, and of records in a complete day of the state feed.
NUM_MAPPED_STATES = 56


def validate_responses(documents: DataFrame) -> DataFrame:
    """Return each response's validation status (``verdict``) and, if ``ok``, its record count."""
    record_counts = [
        F.when(
            F.col("feed") == feed, F.array_size(_extract_records(feed, StructType()))
        )
        for feed in feeds.RECORDS_KEY_BY_FEED
    ]
    status = (
        F.when(F.col("body").isNull() | ~F.col("body").rlike(r"[^ \t\r\n]"), "empty")
        .when(F.col("document").isNull(), "invalid")
        .when(F.col("records").isNull(), "wrong_shape")
        .otherwise("ok")
    )
    parsed_df = with_parsed_document(documents).withColumn(
        "records", F.coalesce(*record_counts)
    )
    return parsed_df.select(
        "fetch_id", "feed", status.alias("verdict"), F.col("records").cast("bigint")
    )


def reconcile_totals(documents: DataFrame) -> DataFrame:
    """Compare each summary's global confirmed total with the sum of its country totals.

    A sum or difference that overflows 64 bits returns null instead of raising an error.
    """
    confirmed_schema = StructType([feeds.TOTALS_SCHEMA["TotalConfirmed"]])
    summaries = with_parsed_document(
        feeds.filter_by_feed(documents, feeds.SUMMARY_FEED)
    )
    country_totals_df = with_column_no_pushdown(
        summaries,
        "totals",
        _extract_records(feeds.SUMMARY_FEED, confirmed_schema)["TotalConfirmed"],
    )
    global_totals = document_root().member(feeds.TOTALS_KEY).read(confirmed_schema)
    comparison_df = country_totals_df.filter(F.col("totals").isNotNull()).select(
        "fetch_id",
        F.array_size("totals").cast("bigint").alias("countries"),
        _sum_non_null(F.col("totals")).alias("country_total"),
        global_totals["TotalConfirmed"].alias("global_total"),
    )
    return comparison_df.withColumn(
        "difference", F.try_subtract("global_total", "country_total")
    )


def get_latest_top_k(documents: DataFrame, k: int = NUM_MAPPED_STATES) -> DataFrame:
    """Return the top `k` records of each state response by date, name and count, all descending.

    This yields one record per state only if the latest day is complete.
    `cases.get_latest_state_reports` makes no such assumption.
    """
    sort_schema = StructType(
        [feeds.STATE_SCHEMA[f] for f in ("Date", "Province", "Confirmed")]
    )
    latest_records = F.slice(
        F.sort_array(_extract_records(feeds.STATES_FEED, sort_schema), asc=False), 1, k
    )
    return with_parsed_document(
        feeds.filter_by_feed(documents, feeds.STATES_FEED)
    ).select(
        "fetch_id",
        F.inline(latest_records).alias("report_date", "province", "confirmed"),
    )


def _extract_records(feed: str, schema: StructType) -> Column:
    """Return the objects in a response's record array, or null if it has no such array."""
    return F.array_compact(
        document_root().member(feeds.RECORDS_KEY_BY_FEED[feed]).read(ArrayType(schema))
    )


def _sum_non_null(values: Column) -> Column:
    """Sum an array's non-null elements, returning null if there are none."""
    initial_value = F.lit(None).cast("decimal(38, 0)")
    total = F.aggregate(
        values, initial_value, lambda acc, x: F.coalesce(acc + x, acc, x)
    )
    return total.try_cast("bigint")
