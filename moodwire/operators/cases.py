"""Case counts by date and by state, computed from flattened feed records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.execution import with_column_no_pushdown
from moodwire.functions.parsing import parse_day
from moodwire.operators.ranking import get_latest_per_key
from moodwire.operators.relational import cast_int, drop_nulls

TIMELINE_KEY = ("country_code", "report_date")
TIMELINE_COUNT_COLUMNS = ("cases", "recovered")

# Sort keys for selecting the latest record. Counts come last as deterministic tie-breakers.
TIMELINE_RECENCY_ORDER = ("fetched_at", "fetch_id", "cases", "recovered")
COUNTRY_RECENCY_ORDER = ("report_date", "fetched_at", "fetch_id", "total_confirmed")
STATE_RECENCY_ORDER = ("report_date", "fetched_at", "fetch_id", "confirmed")


def sum_counts_by_date(timeline: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Cast `count_cols` to integers and sum them across countries, per fetch and unparsed date."""
    sums = [F.sum(name).alias(name) for name in count_cols]
    return cast_int(timeline, count_cols).groupBy("fetch_id", "report_date").agg(*sums)


def parse_timeline_revisions(timeline: DataFrame) -> DataFrame:
    """Return timeline rows with a non-null country and date, integer counts and fetch metadata."""
    typed = cast_int(drop_nulls(timeline, TIMELINE_KEY), TIMELINE_COUNT_COLUMNS)
    return typed.select(
        *TIMELINE_KEY, *TIMELINE_COUNT_COLUMNS, "fetch_id", "fetched_at"
    )


def compute_latest_daily_totals(timeline: DataFrame) -> DataFrame:
    """Compute worldwide totals per calendar day from each country's latest revision of that day."""
    latest = get_latest_per_key(
        parse_timeline_revisions(timeline), TIMELINE_KEY, TIMELINE_RECENCY_ORDER
    )
    return (
        drop_nulls(
            with_column_no_pushdown(latest, "day", parse_day(F.col("report_date"))),
            ["day"],
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("countries"),
            *(F.sum(c).alias(c) for c in TIMELINE_COUNT_COLUMNS),
        )
    )


def get_latest_state_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report per non-null state, regardless of age. Supports streaming input."""
    return get_latest_per_key(
        drop_nulls(reports, ["province"]), ["province"], STATE_RECENCY_ORDER
    )


def compute_daily_new_cases(reports: DataFrame) -> DataFrame:
    """Compute the change in each state's cumulative total since its previous reported day.

    Reports are deduplicated first, so the window has one row per state and calendar day
    regardless of polling frequency.
    """
    with_day = with_column_no_pushdown(
        reports, "day", parse_day(F.substring("report_date", 1, 10))
    )
    keys = ["province", "day"]
    valid_reports = drop_nulls(with_day, [*keys, "confirmed"]).select(
        *keys, *STATE_RECENCY_ORDER
    )
    state_window = Window.partitionBy("province").orderBy("day")
    return get_latest_per_key(valid_reports, keys, STATE_RECENCY_ORDER).select(
        *keys,
        "confirmed",
        F.lag("day").over(state_window).alias("previous_day"),
        F.try_subtract("confirmed", F.lag("confirmed").over(state_window)).alias(
            "new_cases"
        ),
    )
