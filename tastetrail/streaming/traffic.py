"""Streaming jobs over log lines with ``raw_line`` and ``log_file`` columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_set,
    count,
    explode,
    lit,
    make_dt_interval,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tastetrail.functions.measures import total
from tastetrail.functions.times import truncate_to_hour, iso_date_range
from tastetrail.operators.frames import create_local_df, union_all
from tastetrail.operators.ranking import OTHERS_LABEL
from tastetrail.operators.sessions import aggregate_event_intervals, merge_intervals
from tastetrail.session import cached
from tastetrail.sources.filesystem import HadoopDirectory
from tastetrail.sources.tables import DatePartitionedTable, KeyedTable, SnapshotTable
from tastetrail.streaming.job import MergingStreamJob, StreamJob
from tastetrail.traffic.activity import SESSION_GAP_SECONDS
from tastetrail.traffic.groups import (
    TOP_N,
    join_groups_by_count_suffix,
    host_counts,
    top_hosts,
)
from tastetrail.traffic.parsing import (
    REQUEST_COLUMNS,
    filter_dated_requests,
    parse_lines,
    time_range_aggregates,
    filter_valid_hosts,
)


class LogIngest(StreamJob):
    """Appends each line exactly once: parsed to the request table if valid, otherwise raw to the quarantine table.

    Both tables are partitions of one Spark file sink, so each line is read and parsed once and a
    batch is committed to both atomically.
    """

    SCHEMA = (
        "log_file string, host string, time timestamp_ntz, request string, status int, bytes bigint, "
        "reason string, raw_line string, table string"
    )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        reason = when(col("host") == "", "no_host").when(
            col("time").isNull(), "no_time"
        )
        is_rejected = col("reason").isNotNull()
        validated = parse_lines(stream).withColumn("reason", reason)
        routed = validated.select(
            "log_file",
            *[when(~is_rejected, col(name)).alias(name) for name in REQUEST_COLUMNS],
            "reason",
            when(is_rejected, col("raw_line")).alias("raw_line"),
            when(is_rejected, "quarantine").otherwise("requests").alias("table"),
        )
        return (
            routed.writeStream.format("parquet")
            .partitionBy("table")
            .option("path", f"{self.output}/lines")
        )

    def requests(self) -> DataFrame:
        return self._read("requests").select("log_file", *REQUEST_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self._read("quarantine").select("log_file", "reason", "raw_line")

    def result(self) -> DataFrame:
        """Return the line count and time range per file and ``outcome``, covering all ingested lines."""
        stored = self.requests().select(
            "log_file", lit("stored").alias("outcome"), "time"
        )
        quarantined = parse_lines(self.quarantine()).select(
            "log_file", col("reason").alias("outcome"), "time"
        )
        outcomes = stored.unionByName(quarantined).groupBy("log_file", "outcome")
        return outcomes.agg(count("*").alias("n_lines"), *time_range_aggregates())

    def _read(self, table: str) -> DataFrame:
        if not HadoopDirectory(self.spark, self.output).exists("lines"):
            return create_local_df(self.spark, [], self.SCHEMA)
        return (
            self.spark.read.schema(self.SCHEMA)
            .parquet(f"{self.output}/lines")
            .where(col("table") == table)
        )


class HourlyGroupRequests(MergingStreamJob):
    """Maintains hourly request counts for each group."""

    SCHEMA = "grp string, hour_start timestamp_ntz, requests bigint"

    def __init__(self, spark: SparkSession, output: str, groups: DataFrame):
        super().__init__(spark, output)
        self.groups = groups
        self.counts = KeyedTable(
            spark, f"{output}/counts", self.SCHEMA, ["grp", "hour_start"]
        )

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        requests = filter_dated_requests(
            join_groups_by_count_suffix(parse_lines(batch), self.groups)
        )
        increments = requests.select(
            "grp",
            truncate_to_hour(col("time")).alias("hour_start"),
            lit(1).alias("requests"),
        )
        self.counts.merge(increments, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class HostLeaderboard(MergingStreamJob):
    """Publishes each group's top hosts and an "others" row after every batch.

    Counts are stored for all hosts, so an unlisted host can enter the leaderboard later. Counts never
    decrease, so only the current top hosts and the hosts in the batch need to be ranked.
    """

    COUNTS_SCHEMA = "grp string, host string, domain string, requests bigint"
    KEYS = ["grp", "host", "domain"]
    BOARD_SCHEMA = "grp string, pos int, host string, domain string, requests bigint"

    def __init__(self, spark: SparkSession, output: str, groups: DataFrame):
        super().__init__(spark, output)
        self.groups = groups
        self.counts = KeyedTable(
            spark, f"{output}/counts", self.COUNTS_SCHEMA, self.KEYS
        )
        self.board = SnapshotTable(spark, f"{output}/leaderboard", self.BOARD_SCHEMA)

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(host_counts(parse_lines(batch), self.groups)) as batch_counts:
            self.counts.merge(batch_counts, batch_id)
            self.board.replace(self._next_board(batch_counts), batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.board.read()

    def _next_board(self, batch_counts: DataFrame) -> DataFrame:
        previous_board = self.board.read()
        candidates = union_all(
            [
                self.counts.read_keys(batch_counts.select(self.KEYS)),
                previous_board.where(col("pos") <= TOP_N),
            ]
        )
        top_counts = top_hosts(
            candidates.groupBy(self.KEYS).agg(F.max("requests").alias("requests"))
        )
        # A leaderboard sums to its group's total, so others = previous leaderboard + batch - top hosts.
        terms = [
            self.groups.select("grp"),
            previous_board,
            batch_counts,
            top_counts.withColumn("requests", -col("requests")),
        ]
        others = (
            union_all(terms).groupBy("grp").agg(total("requests").alias("requests"))
        )
        return union_all(
            [
                top_counts,
                others.withColumns(
                    {"pos": lit(TOP_N + 1), "domain": lit(OTHERS_LABEL)}
                ),
            ]
        )


class HostSessions(MergingStreamJob):
    """Maintains host sessions, partitioned by end date. A late event may extend a session or merge two."""

    SCHEMA = (
        "host string, start_time timestamp_ntz, end_time timestamp_ntz, requests bigint"
    )

    def __init__(
        self, spark: SparkSession, output: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, output)
        self.gap_seconds = gap_seconds
        self.sessions = DatePartitionedTable(
            spark, f"{output}/sessions", self.SCHEMA, "end_time", "host", self._join
        )

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        events = filter_dated_requests(
            filter_valid_hosts(parse_lines(batch))
        ).withColumn("requests", lit(1))
        with cached(
            aggregate_event_intervals(events, "host", self.gap_seconds, ["requests"])
        ) as intervals:
            self.sessions.merge(intervals, self._affected_dates(intervals), batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _join(self, intervals: DataFrame) -> DataFrame:
        return merge_intervals(intervals, "host", self.gap_seconds, ["requests"]).drop(
            "session_no"
        )

    def _affected_dates(self, intervals: DataFrame) -> set[str]:
        """Return dates within the session gap of new intervals, plus end dates of sessions overlapping those dates."""
        gap = make_dt_interval(secs=lit(self.gap_seconds))
        padded_range = iso_date_range(col("start_time") - gap, col("end_time") + gap)
        nearby_dates = (
            intervals.select(explode(padded_range).alias("date"))
            .agg(collect_set("date"))
            .first()[0]
        )
        if not nearby_dates:
            return set()
        has_overlap = arrays_overlap(
            iso_date_range(col("start_time"), col("end_time")), lit(nearby_dates)
        )
        other_sessions = self.sessions.read(
            since=min(nearby_dates), without=nearby_dates
        )
        return {
            *nearby_dates,
            *self.sessions.dates_of(other_sessions.where(has_overlap)),
        }
