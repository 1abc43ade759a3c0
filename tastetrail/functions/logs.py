"""Field extraction for Common Log Format lines: ``host - - [time] "request" status bytes``.

Each field is extracted independently, searching from the end of the line, so malformed lines can still
be partially parsed. Missing strings are empty; missing numbers and timestamps are null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    get,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    sequence,
    substring_index,
    try_element_at,
    when,
)

from tastetrail.functions.text import after_last, before_last, byte_slice

# Month abbreviations used by the log format, in calendar order.
MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]

# Patterns for the timestamp prefix (dd/Mon/yyyy:HH:mm:ss) and daily file names. Both reject the invalid year 0000.
TIMESTAMP_PATTERN = (
    r"\A[0-9]{2}/[A-Za-z]{3}/(?!0000)[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}"
)
DAILY_FILE_PATTERN = r"\Aaccess-((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\.gz\z"


def host(line: Column) -> Column:
    return before_last(line, " - -")


def extract_timestamp_text(line: Column) -> Column:
    return after_last(before_last(line, "]"), " - - [")


def extract_request(line: Column) -> Column:
    """Return the text between the last two double quotes."""
    return after_last(before_last(line, '"'), '"')


def extract_status_token(line: Column) -> Column:
    """Return the second-to-last space-separated token."""
    return before_last(substring_index(line, " ", -2), " ")


def extract_bytes_token(line: Column) -> Column:
    """Return the last space-separated token."""
    return substring_index(line, " ", -1)


def extract_request_method(request_text: Column) -> Column:
    """Return the HTTP method (the request's first token), or an empty string if it is missing."""
    return regexp_extract(request_text, r"\A *+([^ ]++)", 1)


def extract_request_path(request_text: Column) -> Column:
    """Return the path (the request's second token) without its query string, or null if it is missing."""
    target = get(regexp_extract_all(request_text, lit(r"\A *+[^ ]++ ++([^ ]++)"), 1), 0)
    return substring_index(target, "?", 1)


def domain(host_name: Column, n_labels: Column) -> Column:
    """Return the last ``n_labels`` dot-separated labels of a hostname, or the full name if it has fewer."""
    return call_function("substring_index", host_name, lit("."), -n_labels)


def is_within_domain(host_name: Column, domain_name: Column) -> Column:
    """Check whether a host is the domain or one of its subdomains, matching whole labels only."""
    return (host_name == domain_name) | host_name.endswith(
        concat(lit("."), domain_name)
    )


def parse_month(ts_text: Column) -> Column:
    """Return a log timestamp's month number (1 to 12), or null for an unknown abbreviation."""
    month_numbers = map_from_arrays(lit(MONTHS), sequence(lit(1), lit(len(MONTHS))))
    return try_element_at(month_numbers, byte_slice(ts_text, 4, 3))


def parse_timestamp_ntz(ts_text: Column) -> Column:
    """Parse a log timestamp as server-local time, returning null if it is invalid.

    The UTC offset is ignored and the result is a ``timestamp_ntz``, which preserves times that fall in
    a DST gap in the session time zone.
    """
    day = byte_slice(ts_text, 1, 2)
    year = byte_slice(ts_text, 8, 4)
    time_of_day = byte_slice(ts_text, 13, 8)
    iso_text = concat(
        year,
        lit("-"),
        parse_month(ts_text).cast("string"),
        lit("-"),
        day,
        lit(" "),
        time_of_day,
    )
    return when(ts_text.rlike(TIMESTAMP_PATTERN), iso_text.try_cast("timestamp_ntz"))


def parse_file_date(file_name: Column) -> Column:
    """Parse the date from a daily log file name, returning null for any other name."""
    return regexp_extract(file_name, DAILY_FILE_PATTERN, 1).try_cast("date")
