"""Case-count feed jobs: totals, chart and map data, data quality checks and current-state tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from moodwire.operators import cases, lookups, responses
from moodwire.operators.ranking import with_row_number_desc
from moodwire.operators.relational import (
    cast_int,
    split_into_batches,
    drop_nulls,
    filter_like,
)
from moodwire.plans.inputs import feed_documents, read_lookup_csv
from moodwire.sources import feeds
from moodwire.sources.keyed_table import KeyedTable
from moodwire.sources.tables import read_table, store_table
from moodwire.workspace import Materializer, checkpointed, new_scratch_path

log = logging.getLogger(__name__)

REPORT_DATE_PATTERN = "%2020%"
MERGE_BATCHES = 2

_CONFIRMED_COLUMNS = ("country", "total_confirmed", "report_date")
_TOTALS_COLUMNS = (
    "new_confirmed",
    "total_confirmed",
    "total_deaths",
    "total_recovered",
)


def global_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global totals from each summary response that includes them."""
    totals = feeds.parse_global_totals(feed_documents(spark, data_dir))
    return totals.select("fetch_id", "fetched_at", *_TOTALS_COLUMNS)


def summary_country_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all country records from the summary responses into a flat table."""
    records = feeds.country_records(feed_documents(spark, data_dir)).select(
        "fetch_id",
        "fetched_at",
        "country",
        "country_code",
        "report_date",
        *_TOTALS_COLUMNS,
    )
    return store_table(records, output or new_scratch_path(spark, "country-records"))


def state_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the state responses into records, each with its position in the response."""
    records = feeds.parse_state_records(feed_documents(spark, data_dir))
    return records.select(
        "fetch_id", "position", "province", "report_date", "confirmed", "deaths"
    )


def timeline_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timeline responses into records with the ``case_timeline`` table schema."""
    return feeds.parse_timeline_records(feed_documents(spark, data_dir)).drop(
        "position"
    )


def country_confirmed_report(
    spark: SparkSession,
    data_dir: str,
    dates_like: str = REPORT_DATE_PATTERN,
    store: Materializer = checkpointed,
) -> DataFrame:
    """Return confirmed totals per country and summary response, by default for dates in 2020.

    Logs the number of records loaded before the date filter.
    """
    load_metrics = Observation()
    records = (
        feeds.country_records(feed_documents(spark, data_dir), *_CONFIRMED_COLUMNS)
        .select("fetch_id", *_CONFIRMED_COLUMNS)
        .observe(load_metrics, F.count("*").alias("rows"))
    )
    report = store(filter_like(records, "report_date", dates_like).drop("report_date"))
    log.info("loaded %d country records", load_metrics.get["rows"])
    return report


def world_case_map(
    spark: SparkSession,
    data_dir: str,
    lookup_csv: str | None = None,
    dates_like: str = REPORT_DATE_PATTERN,
) -> DataFrame:
    """Return confirmed cases per country code and summary response, by default for dates in 2020."""
    records = feeds.country_records(
        feed_documents(spark, data_dir), *_CONFIRMED_COLUMNS
    )
    country_codes = read_lookup_csv(spark, data_dir, "country_codes", lookup_csv)
    return lookups.build_country_map(
        filter_like(records, "report_date", dates_like), country_codes
    )


def newest_state_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 56 records of each state response, before the state code lookup join."""
    latest = responses.get_latest_top_k(feed_documents(spark, data_dir))
    return latest.select("fetch_id", "province", "report_date", "confirmed")


def state_case_map(
    spark: SparkSession, data_dir: str, lookup_csv: str | None = None
) -> DataFrame:
    """Return state map data: state code and confirmed cases for each response's latest records."""
    state_codes = read_lookup_csv(spark, data_dir, "state_codes", lookup_csv)
    map_df = lookups.state_map(newest_state_records(spark, data_dir), state_codes)
    return map_df.select("fetch_id", "state", "value")


def cases_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases by date within each raw timeline response, for the bar chart."""
    records = feeds.parse_timeline_records(feed_documents(spark, data_dir))
    return cases.sum_counts_by_date(records, ["cases"])


def cases_vs_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases and recoveries by date within each timeline fetch, for the area chart."""
    return cases.sum_counts_by_date(
        read_table(spark, data_dir, "case_timeline"), cases.TIMELINE_COUNT_COLUMNS
    )


def timeline_typed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the timeline's string counts to integers; unparseable values become null."""
    typed_df = cast_int(
        read_table(spark, data_dir, "case_timeline"), cases.TIMELINE_COUNT_COLUMNS
    )
    return typed_df.select(
        "fetch_id", "country_code", "report_date", *cases.TIMELINE_COUNT_COLUMNS
    )


def current_cases_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum global cases and recoveries by day, using only each country's latest revision."""
    return cases.compute_latest_daily_totals(
        read_table(spark, data_dir, "case_timeline")
    )


def state_reports_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all state reports with a row number, starting from the latest."""
    reports = read_table(spark, data_dir, "state_reports")
    selected_df = reports.select("fetch_id", "province", "report_date", "confirmed")
    tiebreaker = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    return with_row_number_desc(
        selected_df, ["report_date", "province", "confirmed", "fetch_id"], tiebreaker
    )


def latest_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's latest report, including states with no report on the latest date."""
    latest = cases.get_latest_state_reports(
        read_table(spark, data_dir, "state_reports")
    )
    return latest.select(
        "province", "report_date", "confirmed", "deaths", "fetch_id", "fetched_at"
    )


def state_daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new cases per state and reported day from the cumulative totals."""
    return cases.compute_daily_new_cases(read_table(spark, data_dir, "state_reports"))


def feed_document_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and record count for each raw response."""
    return responses.validate_responses(feed_documents(spark, data_dir))


def summary_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each summary's global total against the sum of its country totals."""
    return responses.reconcile_totals(feed_documents(spark, data_dir))


def unmatched_region_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country and state names that the map lookup joins would silently drop or duplicate."""

    def find_unmatched(kind: str, names: DataFrame) -> DataFrame:
        lookup_names = read_table(spark, data_dir, f"{kind}_codes").select(kind)
        unmatched = lookups.find_unmatched_names(
            names.toDF("name"), lookup_names.toDF("name")
        )
        return unmatched.select(F.lit(kind).alias("kind"), "*")

    countries = feeds.country_records(feed_documents(spark, data_dir), "country")
    states = read_table(spark, data_dir, "state_reports").select("province")
    return find_unmatched("country", countries.select("country")).unionByName(
        find_unmatched("state", states)
    )


def country_latest_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = MERGE_BATCHES,
) -> DataFrame:
    """Upsert the summary responses in batches into a table of each country's latest total."""

    def parse_records(documents: DataFrame) -> DataFrame:
        valid_df = drop_nulls(
            feeds.country_records(documents, *_CONFIRMED_COLUMNS), ["country"]
        )
        return valid_df.select("country", *cases.COUNTRY_RECENCY_ORDER)

    batch_dfs = split_into_batches(feed_documents(spark, data_dir), "fetch_id", batches)
    path = output or new_scratch_path(spark, "country-latest")
    table = _upsert_batches(
        [parse_records(df) for df in batch_dfs],
        path,
        ["country"],
        cases.COUNTRY_RECENCY_ORDER,
    )
    return table.select("country", "report_date", "total_confirmed", "fetch_id")


def timeline_revision_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = MERGE_BATCHES,
) -> DataFrame:
    """Upsert the timeline fetches in batches into a table keyed by country and date."""
    revisions = cases.parse_timeline_revisions(
        read_table(spark, data_dir, "case_timeline")
    )
    batch_dfs = split_into_batches(revisions, "fetch_id", batches)
    path = output or new_scratch_path(spark, "timeline-current")
    return _upsert_batches(
        batch_dfs, path, cases.TIMELINE_KEY, cases.TIMELINE_RECENCY_ORDER
    )


def _upsert_batches(
    batches: Sequence[DataFrame],
    path: str,
    keys: Sequence[str],
    recency_columns: Sequence[str],
) -> DataFrame:
    """Upsert each batch into the table at `path` and return the table's contents.

    Each merge keeps the latest row per key, so upserts are idempotent and order-independent.
    """
    table = KeyedTable(
        batches[0].sparkSession, path, batches[0].schema, keys, recency_columns
    )
    for batch in batches:
        table.upsert(batch)
    return table.read()
