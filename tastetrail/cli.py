"""Access-log analytics and recommender evaluation on Apache Spark.

Every command prints the first rows of its result.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tastetrail.jobs.catalog_history import CatalogHistory
from tastetrail.jobs.loading import load_access_log, load_csv, load_csv_exports
from tastetrail.jobs.log_report import run_log_report
from tastetrail.jobs.merging import CurrentRatings, DailyHostRequests
from tastetrail.jobs.ratings_study import run_ratings_study
from tastetrail.models.factors import DEFAULT_SEED
from tastetrail.plans import all_queries
from tastetrail.plans.inputs import Inputs
from tastetrail.session import create_session
from tastetrail.sources.catalog import stream_table
from tastetrail.sources.csv import MOVIES_CSV, RATINGS_CSV
from tastetrail.sources.tables import publish
from tastetrail.sources.text import create_csv_source, create_log_source
from tastetrail.streaming.job import StreamJob
from tastetrail.streaming.ratings import (
    LatestRatings,
    MonthlyModelErrors,
    SegmentGenres,
    UserVectors,
)
from tastetrail.streaming.traffic import (
    HostLeaderboard,
    HostSessions,
    HourlyGroupRequests,
    LogIngest,
)
from tastetrail.traffic.activity import field_coverage_by_date
from tastetrail.traffic.groups import university_groups

CSV_LAYOUTS = {"ratings": RATINGS_CSV, "movies": MOVIES_CSV}

LOG_STREAMS = ["log-ingest", "group-hourly", "top-domains", "host-sessions"]
RATING_STREAMS = ["latest-ratings", "model-errors", "user-vectors", "segment-genres"]


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28}{inspect.getdoc(query)}")
        return
    args.run(create_session(), args).show(args.rows, truncate=False)


def _run_log_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute group totals, top-host shares and day-by-hour grids from log files."""
    groups = spark.read.parquet(args.groups) if args.groups else None
    return run_log_report(spark, args.inbox, args.output, groups).as_one_table()


def _run_ratings_study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute ALS error metrics, segment sizes and top genres from CSV files."""
    report = run_ratings_study(spark, args.ratings, args.movies, args.output, args.seed)
    return report.orderBy("train_pct", "section", "pos")


def _load_log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load log files into a typed requests table, partitioned by date."""
    return field_coverage_by_date(
        load_access_log(spark, args.inbox, args.output)
    ).orderBy("log_date")


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV deliveries into a typed table, quarantining malformed lines."""
    return load_csv(
        spark, args.inbox, args.output, CSV_LAYOUTS[args.kind]
    ).as_one_table()


def _load_exports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV exports, mapping columns by header name and rejecting files with missing columns."""
    return load_csv_exports(
        spark, args.inbox, args.output, CSV_LAYOUTS[args.kind]
    ).as_one_table()


def _merge_movies(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge CSV deliveries into the catalog, preserving each movie's version history."""
    history = CatalogHistory(spark, args.table)
    if args.catalog:
        history.apply_catalog(spark.read.parquet(args.catalog))
    history.apply_deliveries(create_csv_source(spark, args.inbox).read())
    return history.versions()


def _merge_log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge new log files into the table of daily requests per host."""
    table = DailyHostRequests(spark, args.table)
    table.merge_inbox(args.inbox)
    return table.read()


def _merge_ratings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert CSV deliveries into the current ratings table."""
    table = CurrentRatings(spark, args.table)
    if args.history:
        table.merge_history(spark.read.parquet(args.history))
    table.merge_deliveries(create_csv_source(spark, args.inbox).read())
    return table.read()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stream log files or Parquet ratings from an input directory and update the job's tables."""
    if args.job in LOG_STREAMS:
        stream_df = create_log_source(spark, args.inbox).stream(args.files_per_batch)
    else:
        stream_df = stream_table(spark, args.inbox, "ratings", args.files_per_batch)
    job = _build_stream_job(
        spark,
        args.job,
        args.output,
        Inputs(spark, args.data_dir) if args.data_dir else None,
    )
    job.start(stream_df, args.interval).awaitTermination()
    return job.result()


def _build_stream_job(
    spark: SparkSession, name: str, output: str, inputs: Inputs | None
) -> StreamJob:
    match name:
        case "log-ingest":
            return LogIngest(spark, output)
        case "host-sessions":
            return HostSessions(spark, output)
        case "latest-ratings":
            return LatestRatings(spark, output)
        case "group-hourly":
            return HourlyGroupRequests(
                spark, output, inputs.groups() if inputs else university_groups(spark)
            )
        case "top-domains":
            return HostLeaderboard(
                spark, output, inputs.groups() if inputs else university_groups(spark)
            )
        case "model-errors" if inputs:
            return MonthlyModelErrors(spark, output, inputs.stored_model())
        case "user-vectors" if inputs:
            return UserVectors(spark, output, inputs.table("movie_vectors"))
        case "segment-genres" if inputs:
            return SegmentGenres(
                spark, output, inputs.stored_segments(), inputs.movies()
            )
    raise SystemExit(
        f"The {name} stream needs the stored model: give its folder with --data-dir."
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query against a directory of tables."""
    query = all_queries()[args.name]
    options = {}
    for flag, parameter, value in (
        ("--save", "output", args.save),
        ("--seed", "seed", args.seed),
    ):
        if value is not None:
            if parameter not in inspect.signature(query).parameters:
                raise SystemExit(f"{args.name} does not take {flag}.")
            options[parameter] = value
    result_df = query(spark, args.data_dir, **options)
    return publish(result_df, args.output) if args.output else result_df


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tastetrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        command: str, handler: Callable, *path_args: str, **choice_args: Sequence[str]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            command, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name, choices in choice_args.items():
            subparser.add_argument(
                arg_name, choices=choices, metavar=arg_name, help="one of: %(choices)s"
            )
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        subparser.add_argument(
            "--rows", type=int, default=40, help="how many rows to print"
        )
        subparser.set_defaults(run=handler)
        return subparser

    report_parser = add_command("log-report", _run_log_report, "inbox", "output")
    report_parser.add_argument(
        "--groups",
        help="a Parquet table of host groups, in place of the three default ones",
    )
    study_parser = add_command(
        "ratings-study", _run_ratings_study, "ratings", "movies", "output"
    )
    study_parser.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="the seed of all random starts"
    )
    add_command("load-log", _load_log, "inbox", "output")
    add_command("load-csv", _load_csv, "inbox", "output", kind=list(CSV_LAYOUTS))
    add_command(
        "load-exports", _load_exports, "inbox", "output", kind=list(CSV_LAYOUTS)
    )
    movies_parser = add_command("merge-movies", _merge_movies, "inbox", "table")
    movies_parser.add_argument(
        "--catalog", help="a Parquet table of the movies before all deliveries"
    )
    add_command("merge-log", _merge_log, "inbox", "table")
    ratings_parser = add_command("merge-ratings", _merge_ratings, "inbox", "table")
    ratings_parser.add_argument(
        "--history", help="a Parquet table of ratings to merge first"
    )
    stream_parser = add_command(
        "stream", _run_stream, "inbox", "output", job=LOG_STREAMS + RATING_STREAMS
    )
    stream_parser.add_argument(
        "--data-dir",
        help="the folder of the stored model, or of other host groups than the default",
    )
    stream_parser.add_argument(
        "--interval",
        help="keep running and look for input this often, such as '1 minute'",
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files to take in one batch"
    )
    query_parser = add_command(
        "query", _run_query, "data_dir", name=list(all_queries())
    )
    query_parser.add_argument("--output", help="publish the result as a table here")
    query_parser.add_argument(
        "--save",
        help="keep the model, centers, splits or sketches that the query stores here",
    )
    query_parser.add_argument(
        "--seed", type=int, help="the seed of a query that fits a model"
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser
