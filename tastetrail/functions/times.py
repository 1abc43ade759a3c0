"""Date and time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    datediff,
    floor,
    hour,
    lit,
    make_dt_interval,
    sequence,
    transform,
    when,
)

SECONDS_PER_DAY = 86_400
LAST_SECOND_OF_YEAR_9999 = 253_402_300_799


def ntz_to_epoch_seconds(ts: Column) -> Column:
    """Convert a ``timestamp_ntz`` to seconds since 1970-01-01."""
    return (ts - lit("1970-01-01").cast("timestamp_ntz")).cast("bigint")


def truncate_to_hour(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` would convert through the session time zone and shift times that fall in a DST gap.
    """
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, returning null outside the years 1970 to 9999."""
    epoch_days = floor(epoch_seconds / SECONDS_PER_DAY).try_cast("int")
    return when(
        epoch_seconds.between(0, LAST_SECOND_OF_YEAR_9999),
        date_from_unix_date(epoch_days),
    )


def iso_date_range(start: Column, end: Column) -> Column:
    """Return the inclusive date range between two ``timestamp_ntz`` values as an array of ISO strings."""
    start_date = start.cast("date")
    day_offsets = sequence(lit(0), datediff(end.cast("date"), start_date))
    return transform(
        day_offsets, lambda offset: date_add(start_date, offset).cast("string")
    )
