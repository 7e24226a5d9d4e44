"""Response schemas and parsers for the three case-count feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from moodwire.sources.json_documents import (
    explode_json_array,
    extract_json_object,
    explode_json_records,
)

SUMMARY_FEED = "summary"
TIMELINE_FEED = "timeline"
STATES_FEED = "states"

TOTALS_KEY = "Global"
# JSON key of each feed's record array. The states feed returns a top-level array, so it has none.
RECORDS_KEY_BY_FEED = {
    SUMMARY_FEED: "Countries",
    TIMELINE_FEED: "data",
    STATES_FEED: None,
}

TOTALS_SCHEMA = StructType(
    [
        StructField("NewConfirmed", LongType()),
        StructField("TotalConfirmed", LongType()),
        StructField("TotalDeaths", LongType()),
        StructField("TotalRecovered", LongType()),
    ]
)
COUNTRY_SCHEMA = StructType(
    [
        StructField("Country", StringType()),
        StructField("CountryCode", StringType()),
        StructField("Date", StringType()),
        *TOTALS_SCHEMA,
    ]
)
TIMELINE_SCHEMA = StructType(
    [
        StructField("countrycode", StringType()),
        StructField("date", StringType()),
        StructField("cases", StringType()),
        StructField("deaths", StringType()),
        StructField("recovered", StringType()),
    ]
)
STATE_SCHEMA = StructType(
    [
        StructField("Province", StringType()),
        StructField("Date", StringType()),
        StructField("Confirmed", LongType()),
        StructField("Deaths", LongType()),
    ]
)

# Maps JSON keys to output column names.
_COLUMN_NAMES = {
    "NewConfirmed": "new_confirmed",
    "TotalConfirmed": "total_confirmed",
    "TotalDeaths": "total_deaths",
    "TotalRecovered": "total_recovered",
    "Country": "country",
    "CountryCode": "country_code",
    "countrycode": "country_code",
    "Date": "report_date",
    "date": "report_date",
    "Province": "province",
    "Confirmed": "confirmed",
    "Deaths": "deaths",
}


def filter_by_feed(documents: DataFrame, feed: str) -> DataFrame:
    """Return the documents from `feed`, without the ``feed`` column."""
    return documents.filter(F.col("feed") == feed).drop("feed")


def parse_global_totals(documents: DataFrame) -> DataFrame:
    """Parse the global totals from each summary response that contains them."""
    totals = extract_json_object(
        filter_by_feed(documents, SUMMARY_FEED), TOTALS_KEY, TOTALS_SCHEMA
    )
    return totals.withColumnsRenamed(_COLUMN_NAMES)


def country_records(documents: DataFrame, *columns: str) -> DataFrame:
    """Parse the country records from summary responses. Pass `columns` to decode only those."""
    fields = [
        f for f in COUNTRY_SCHEMA if not columns or _COLUMN_NAMES[f.name] in columns
    ]
    summaries = filter_by_feed(documents, SUMMARY_FEED)
    records = explode_json_records(
        summaries, RECORDS_KEY_BY_FEED[SUMMARY_FEED], StructType(fields)
    )
    return records.withColumnsRenamed(_COLUMN_NAMES)


def parse_timeline_records(documents: DataFrame) -> DataFrame:
    """Parse the records from timeline responses. This feed sends its counts as strings."""
    timelines = filter_by_feed(documents, TIMELINE_FEED)
    records = explode_json_records(
        timelines, RECORDS_KEY_BY_FEED[TIMELINE_FEED], TIMELINE_SCHEMA
    )
    return records.withColumnsRenamed(_COLUMN_NAMES)


def parse_state_records(documents: DataFrame) -> DataFrame:
    """Parse the records from states feed responses."""
    records = explode_json_array(filter_by_feed(documents, STATES_FEED), STATE_SCHEMA)
    return records.withColumnsRenamed(_COLUMN_NAMES)
