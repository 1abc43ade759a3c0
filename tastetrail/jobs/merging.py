"""Tables maintained by incremental, idempotent merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tastetrail.functions.ratings import has_ids, is_valid_rating
from tastetrail.operators.frames import compute_once
from tastetrail.operators.joins import lookup_join
from tastetrail.session import checkpoint
from tastetrail.sources.catalog import RATING_COLUMNS, SCHEMAS
from tastetrail.sources.csv import RATINGS_CSV, parse_records
from tastetrail.sources.tables import DatePartitionedTable, KeyedTable
from tastetrail.sources.text import create_log_source
from tastetrail.traffic.parsing import parse_lines, request_count, time_range_aggregates


class DailyHostRequests:
    """Daily request counts per host. Each file is applied once, and late-arriving lines update their event date."""

    SCHEMA = "host string, log_date date, requests bigint, first_time timestamp_ntz, last_time timestamp_ntz"

    def __init__(self, spark: SparkSession, path: str):
        self.table = DatePartitionedTable(
            spark, path, self.SCHEMA, "log_date", "host", _aggregate_daily_requests
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def applied_files(self) -> DataFrame:
        return self.table.inputs().toDF("log_file")

    def merge_inbox(self, input_dir: str) -> None:
        """Merge new files from ``input_dir`` without opening those already applied."""
        self.merge_lines(
            create_log_source(self.table.spark, input_dir).read_except(
                self.applied_files()
            )
        )

    def merge_lines(self, lines: DataFrame) -> None:
        """Merge the lines of complete log files, committing the counts and file names atomically."""
        new_requests_df = parse_lines(
            lookup_join(lines, self.applied_files(), "log_file", "left_anti")
        )
        grouped = new_requests_df.groupBy(
            "log_file", "host", col("time").cast("date").alias("log_date")
        )
        file_counts_df = checkpoint(
            grouped.agg(request_count(new_requests_df), *time_range_aggregates())
        )
        if not file_counts_df.isEmpty():
            valid_df = file_counts_df.where(
                (col("host") != "") & col("log_date").isNotNull()
            )
            self.table.merge(
                valid_df.drop("log_file"),
                inputs=file_counts_df.select("log_file").distinct(),
            )


class CurrentRatings:
    """The latest rating per user and movie, with its ``origin``: ``stored`` or ``delivered``.

    The record with the greatest ``ts`` is kept, treating null as oldest. Ties prefer delivered records, then
    the higher rating. Taking the maximum makes merges idempotent and independent of arrival order.
    """

    SCHEMA = f"{SCHEMAS['ratings']}, origin string"

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, self.SCHEMA, ["user_id", "item_id"], _get_latest_records
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def merge_history(self, ratings: DataFrame) -> None:
        """Upsert the valid rows of a historical ratings table."""
        self.table.merge(
            ratings.where(is_valid_rating()).select(
                *RATING_COLUMNS, lit("stored").alias("origin")
            )
        )

    def merge_deliveries(self, lines: DataFrame) -> None:
        """Parse CSV lines with ``parse_delivered_ratings`` and upsert the result."""
        self.table.merge(
            parse_delivered_ratings(lines).withColumn("origin", lit("delivered"))
        )


def parse_delivered_ratings(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into ratings, dropping malformed records and those missing an id or rating."""
    records = compute_once(
        parse_records(lines, RATINGS_CSV).select(RATING_COLUMNS), *RATING_COLUMNS
    )
    return records.where(has_ids() & col("rating").isNotNull())


def _aggregate_daily_requests(rows: DataFrame) -> DataFrame:
    return rows.groupBy("host", "log_date").agg(
        F.sum("requests").alias("requests"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def _get_latest_records(rows: DataFrame) -> DataFrame:
    precedence = struct(
        "ts", (col("origin") == "delivered").alias("is_delivered"), "rating"
    )
    latest_df = rows.groupBy("user_id", "item_id").agg(
        F.max(precedence).alias("winner")
    )
    origin = when(col("winner.is_delivered"), "delivered").otherwise("stored")
    return latest_df.select(
        "user_id", "item_id", "winner.rating", "winner.ts", origin.alias("origin")
    )
