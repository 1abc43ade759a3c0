"""Strict parsing of single-line CSV records.

Spark's CSV reader is lenient: it accepts unclosed quotes and padded numbers. These helpers leave
malformed input unrepaired so that loaders can detect and quarantine it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from tastetrail.functions.text import matches

# Matches a quoted field (inner quotes doubled), an unquoted field up to the next comma, or an empty field.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|'


def split_record(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        matches(terminated, f"(?:(?:{FIELD_PATTERN}),)++"),
        regexp_extract_all(terminated, lit(f"({FIELD_PATTERN}),"), 1),
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape a field. Return null for an empty field, whether quoted or not."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
