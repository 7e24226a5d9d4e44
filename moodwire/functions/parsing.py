"""Parse numbers, dates and timestamps from untrusted text, returning null for invalid input.

Results do not depend on the session time zone or ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = r"(?!0000)\d{4}"
_STATUS_TIME_PATTERN = rf"\A\p{{Alpha}}{{3}} [A-Z][a-z]{{2}} \d\d \d\d:\d\d:\d\d [+-]\d{{4}} {_YEAR_PATTERN}\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_count(text: Column) -> Column:
    """Parse a 32-bit count, trimming spaces and truncating decimals: ``' 12.7'`` gives 12."""
    is_number = text.rlike(r"\A *[+-]?\d+(\.\d*)? *\z")
    return F.when(is_number, F.substring_index(text, ".", 1).try_cast("int"))


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an integer that fits `data_type`, allowing only an optional sign and digits."""
    return F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast(data_type))


def parse_day(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(rf"\A{_YEAR_PATTERN}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_status_time(text: Column) -> Column:
    """The UTC time of a text like ``Fri May 01 18:03:11 +0200 2020``. The weekday is ignored."""
    timestamp = F.try_to_timestamp(
        F.substr(text, F.lit(5)), F.lit("MMM dd HH:mm:ss Z yyyy")
    )
    since_epoch = F.make_dt_interval(secs=F.unix_seconds(timestamp))
    return F.when(text.rlike(_STATUS_TIME_PATTERN), F.expr(_EPOCH) + since_epoch)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. `date_trunc` would apply the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to seconds since the Unix epoch, as an exact decimal."""
    return (timestamp - F.expr(_EPOCH)).cast("decimal(18, 6)")
