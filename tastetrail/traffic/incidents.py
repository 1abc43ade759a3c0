"""Detection of server-wide outages and traffic surges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lead,
    lit,
    make_dt_interval,
    median,
    nullif,
    pmod,
    row_number,
)

from tastetrail.functions.measures import arg_max
from tastetrail.functions.times import ntz_to_epoch_seconds
from tastetrail.operators.frames import union_all
from tastetrail.operators.joins import lookup_join
from tastetrail.session import checkpoint
from tastetrail.traffic.parsing import filter_dated_requests, request_count

SURGE_FACTOR = 2


def find_incidents(
    requests: DataFrame, surge_factor: float = SURGE_FACTOR
) -> DataFrame:
    """Return each incident's ``kind``, ``start_time``, ``n_hours``, ``requests`` and ``top_host``.

    An incident is a run of consecutive clock hours. ``outage`` hours have no requests. ``surge`` hours
    exceed ``surge_factor`` times the median request count of non-empty hours at that time of day.
    The window functions process only one row per hour with traffic.
    """
    epoch_hour = col("slot")
    bucketed = filter_dated_requests(requests).withColumn(
        "slot", floor(ntz_to_epoch_seconds(col("time")) / 3600)
    )
    host_hours = checkpoint(
        bucketed.groupBy("slot", "host").agg(request_count(requests))
    )
    hourly_counts = checkpoint(
        host_hours.groupBy("slot").agg(request_count(host_hours))
    )
    hour_window = Window.orderBy("slot")

    gaps = hourly_counts.select(
        (epoch_hour + 1).alias("start"),
        (lead(epoch_hour).over(hour_window) - epoch_hour - 1).alias("n_hours"),
    )
    outages = gaps.where("n_hours > 0").withColumns(
        {"kind": lit("outage"), "requests": lit(0)}
    )

    baseline = median("requests").over(Window.partitionBy(pmod(epoch_hour, lit(24))))
    surge_hours = hourly_counts.withColumn("usual", baseline).where(
        col("requests") > surge_factor * col("usual")
    )
    # Gaps and islands: the hour minus its row number is constant within a run of consecutive hours.
    run_window = Window.partitionBy("run")
    with_run_id = surge_hours.withColumn(
        "run", epoch_hour - row_number().over(hour_window)
    )
    runs = with_run_id.select(
        epoch_hour,
        F.min(epoch_hour).over(run_window).alias("start"),
        count("*").over(run_window).alias("n_hours"),
    )
    by_host = lookup_join(host_hours, runs, "slot").groupBy(
        "start", "n_hours", nullif("host", lit("")).alias("host")
    )
    surges = (
        by_host.agg(request_count(host_hours))
        .groupBy("start", "n_hours")
        .agg(
            request_count(host_hours),
            arg_max("host", "requests").alias("top_host"),
            lit("surge").alias("kind"),
        )
    )
    start_time = lit("1970-01-01").cast("timestamp_ntz") + make_dt_interval(
        hours=col("start").cast("int")
    )
    incidents = union_all([outages, surges])
    return incidents.select(
        start_time.alias("start_time"), "kind", "n_hours", "requests", "top_host"
    )
