"""Lookup joins from region names to the region codes used in maps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.operators.joins import skew_aware_join


def build_country_map(countries: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Return each country record's code and confirmed total for the world map.

    Names must match exactly. Unmatched records are dropped and duplicate lookup names produce
    duplicate rows; `find_unmatched_names` reports both cases.
    """
    return skew_aware_join(
        countries, country_codes, "country", countries.columns
    ).select(
        "fetch_id",
        F.col("code").alias("country"),
        F.col("total_confirmed").alias("value"),
    )


def state_map(reports: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Return state reports with the state code as ``state`` and the confirmed count as ``value``.

    Names are matched as in `build_country_map`.
    """
    codes = state_codes.select(
        F.col("state").alias("province"), F.col("code").alias("state")
    )
    joined_df = skew_aware_join(reports, codes, "province", reports.columns)
    return joined_df.withColumnRenamed("confirmed", "value")


def find_unmatched_names(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the ``name`` values in `records` that are missing from or duplicated in `lookup`.

    Both sides are aggregated by name first, so the join key is unique on each side.
    """
    record_counts = records.groupBy("name").agg(F.count("*").alias("records"))
    lookup_counts = lookup.groupBy("name").agg(F.count("*").alias("lookup_rows"))
    return (
        record_counts.join(lookup_counts, "name", "left")
        .fillna({"lookup_rows": 0})
        .filter(F.col("lookup_rows") != 1)
    )
