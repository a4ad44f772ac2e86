"""Times and dates as the UTC text that documents carry, such as ``2024-07-01T12:00:00Z``.

Nothing here depends on the session's time zone. Pattern formatting would: it reads a zone-less time
in the session's zone, which moves any time that falls in a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_date(date: Column) -> Column:
    """Format a date as an ISO 8601 timestamp at midnight UTC."""
    return F.concat(date.cast("string"), F.lit("T00:00:00Z"))


def iso_zoneless(time: Column) -> Column:
    """Format a ``timestamp_ntz`` as ISO 8601, treating it as UTC. Fractional seconds are truncated."""
    whole_seconds = F.substring_index(time.cast("string"), ".", 1)
    return F.concat(F.replace(whole_seconds, F.lit(" "), F.lit("T")), F.lit("Z"))


def iso_instant(instant: Column) -> Column:
    """Format a ``timestamp`` as ISO 8601 in UTC. Fractional seconds are truncated."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return iso_zoneless(F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch))


def date_from_iso(iso_string: Column) -> Column:
    """Extract the date from an ISO 8601 UTC string."""
    return F.substring_index(iso_string, "T", 1).cast("date")


def epoch_seconds_from_iso(iso_string: Column) -> Column:
    """Convert an ISO 8601 UTC string to whole seconds since the Unix epoch."""
    return F.unix_seconds(iso_string.cast("timestamp_ltz"))
