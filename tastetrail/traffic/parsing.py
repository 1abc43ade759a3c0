"""Parse raw log lines into typed requests.

The analyses in this package take *requests*: rows with a subset of ``host``, ``time``, ``request``,
``status`` and ``bytes``, parsed on the fly or read from a loaded table. Spark parses only the
fields that an analysis uses.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tastetrail.functions import logs
from tastetrail.functions.text import to_integer
from tastetrail.operators.frames import compute_once, filter_not_null

REQUEST_COLUMNS = ["host", "time", "request", "status", "bytes"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``host``, ``ts_text``, ``request``, ``status``, ``bytes`` and ``time``, keeping every line."""
    fields, time = _field_expressions()
    return lines.withColumns(fields).withColumn("time", time)


def filter_dated_requests(requests: DataFrame) -> DataFrame:
    """Keep requests with a non-null ``time`` and add its date as ``log_date``."""
    return filter_not_null(requests, "time").withColumn(
        "log_date", col("time").cast("date")
    )


def filter_valid_hosts(requests: DataFrame) -> DataFrame:
    """Keep requests with a non-empty ``host``."""
    return compute_once(requests, "host").where(col("host") != "")


def time_range_aggregates() -> list[Column]:
    """Return the ``first_time`` and ``last_time`` aggregate expressions for grouped requests."""
    return [F.min("time").alias("first_time"), F.max("time").alias("last_time")]


def request_count(requests: DataFrame) -> Column:
    """Return an expression that counts requests, summing the ``requests`` column if the input is pre-aggregated."""
    return (F.sum("requests") if "requests" in requests.columns else count("*")).alias(
        "requests"
    )


@cache
def _field_expressions() -> tuple[dict[str, Column], Column]:
    """Build the parsing expressions. Cached because this takes hundreds of JVM calls and streams parse every batch."""
    line = col("raw_line")
    fields = {
        "host": logs.host(line),
        "ts_text": logs.extract_timestamp_text(line),
        "request": logs.extract_request(line),
        "status": to_integer(logs.extract_status_token(line), "int"),
        "bytes": to_integer(logs.extract_bytes_token(line), "bigint"),
    }
    return fields, logs.parse_timestamp_ntz(col("ts_text"))
