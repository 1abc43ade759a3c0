"""Test log line and CSV record parsing. All input lines, including malformed ones, are synthetic."""

import re
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from tastetrail.functions.csv import field_value, split_record
from tastetrail.operators.frames import create_local_df
from tastetrail.traffic.parsing import parse_lines
from tests.made_up import MALFORMED_LOG_LINES, log_line

LINE_FRAGMENTS = [
    " ",
    "-",
    " - -",
    " - - [",
    "[",
    "]",
    '"',
    "7",
    "+",
    "2147483648",
    "é",
    "🙂",
    " ",
    "a.edu",
]
batch_hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def create_raw_lines_df(spark, lines, file_col="csv_file"):
    return create_local_df(
        spark, [(line, "f") for line in lines], f"raw_line string, {file_col} string"
    )


def parse(spark, lines, *columns):
    return (
        parse_lines(create_raw_lines_df(spark, lines, "log_file"))
        .select(*columns)
        .collect()
    )


def parse_in_python(line):
    def parse_int(token, bits):
        return (
            int(token)
            if re.fullmatch(r"[+-]?[0-9]+", token)
            and -(2**bits) <= int(token) < 2**bits
            else None
        )

    _, separator, ts_text = line.rpartition("]")[0].rpartition(" - - [")
    quote_parts = line.split('"')
    tokens = ["", *line.split(" ")]
    request = quote_parts[-2] if len(quote_parts) > 2 else ""
    return (
        line.rpartition(" - -")[0],
        separator and ts_text,
        request,
        parse_int(tokens[-2], 31),
        parse_int(tokens[-1], 63),
    )


def test_parses_all_fields_from_valid_line(spark):
    (row,) = parse(
        spark,
        [log_line("a.x.edu", reply="200 4294967296")],
        "host",
        "time",
        "request",
        "status",
        "bytes",
    )
    assert row == ("a.x.edu", datetime(2024, 3, 5, 10), "GET / HTTP/1.0", 200, 2**32)


def test_line_with_username_parses_response_but_not_host_or_time(spark):
    line = 'a.x.edu - ann [05/Mar/2024:10:00:00 -0400] "GET /" 404 -'
    assert parse(spark, [line], "host", "time", "request", "status", "bytes") == [
        ("", None, "GET /", 404, None)
    ]


@batch_hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from(LINE_FRAGMENTS), max_size=12).map("".join),
        min_size=150,
        max_size=150,
    )
)
def test_parsed_fields_match_python_reference(spark, lines):
    lines = lines + MALFORMED_LOG_LINES
    assert parse(spark, lines, "host", "ts_text", "request", "status", "bytes") == list(
        map(parse_in_python, lines)
    )


def test_parses_only_valid_timestamps_without_timezone_conversion(spark):
    expected_times = {
        "10/Mar/2024:02:30:00": datetime(2024, 3, 10, 2, 30),
        "29/Feb/2024:23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "31/Dec/9999:00:00:00 and more": datetime(9999, 12, 31),
        "29/Feb/2023:00:00:00": None,
        "10/MAR/2024:02:30:00": None,
        "10/Mar/2024:24:00:00": None,
        "10/Mar/2024:23:59:60": None,
        " 10/Mar/2024:02:30:00": None,
        "10/Mar/2024:02:30": None,
    }
    assert [
        row.time
        for row in parse(
            spark, [log_line("h", ts_text) for ts_text in expected_times], "time"
        )
    ] == [*expected_times.values()]


@batch_hypothesis_settings
@given(
    st.lists(
        st.lists(st.text('a,"é ', max_size=5), min_size=1, max_size=4),
        min_size=100,
        max_size=100,
    )
)
def test_quoted_csv_fields_round_trip(spark, records):
    def quote(text):
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or text.startswith('"')
            else text
        )

    lines_df = create_raw_lines_df(
        spark, [",".join(map(quote, record)) for record in records]
    )
    parsed_rows = lines_df.select(
        transform(split_record(col("raw_line")), field_value)
    ).collect()
    assert [row[0] for row in parsed_rows] == [
        [text or None for text in record] for record in records
    ]
