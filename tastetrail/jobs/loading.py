"""Jobs that load input files into typed tables. Reruns overwrite the previous output."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastetrail.operators.frames import create_local_df, union_all
from tastetrail.session import cached
from tastetrail.sources.csv import CsvExports, CsvLayout, parse_records
from tastetrail.sources.tables import publish
from tastetrail.sources.text import create_csv_source, create_log_source
from tastetrail.sources.writing import unsorted_writes
from tastetrail.traffic.parsing import REQUEST_COLUMNS, parse_lines


class CsvLoadResult(NamedTuple):
    """The loaded and quarantined records of a CSV load."""

    table: DataFrame
    quarantine: DataFrame

    def as_one_table(self) -> DataFrame:
        """Return the union of the loaded and quarantined records."""
        return union_all(self)


def load_access_log(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Load all log lines into a typed table partitioned by ``log_date``, which is null if the timestamp is.

    Rebalancing by date avoids each task writing a small file for every date with late-arriving records.
    Unlike a repartition, it also splits skewed dates. It cannot split one gzip file's rows for a single
    date, so rows are written unsorted.
    """
    requests_df = parse_lines(create_log_source(spark, input_dir).read()).select(
        REQUEST_COLUMNS
    )
    rebalanced_df = requests_df.withColumn("log_date", col("time").cast("date")).hint(
        "rebalance", "log_date"
    )
    with unsorted_writes(spark):
        return publish(rebalanced_df, output, ["log_date"])


def load_csv(
    spark: SparkSession, input_dir: str, output: str, layout: CsvLayout
) -> CsvLoadResult:
    """Write valid CSV records to ``<output>/table`` and malformed lines to ``<output>/quarantine``."""
    is_valid = col("rejected_line").isNull()
    with cached(
        parse_records(create_csv_source(spark, input_dir).read(), layout)
    ) as records:
        return CsvLoadResult(
            publish(records.where(is_valid).drop("rejected_line"), f"{output}/table"),
            publish(
                records.where(~is_valid).select("csv_file", "rejected_line"),
                f"{output}/quarantine",
            ),
        )


def load_csv_exports(
    spark: SparkSession, input_dir: str, output: str, layout: CsvLayout
) -> CsvLoadResult:
    """Load exports with varying column order and count into ``<output>/table``, mapping columns by header name.

    A file missing a required column is rejected entirely: ``<output>/rejected_files`` lists the file and the
    missing column, and ``<output>/quarantine`` gets one row for each of its records.
    """
    exports = CsvExports(spark, input_dir, layout)
    is_valid = col("missing_column").isNull()
    rejected_df = create_local_df(
        spark,
        exports.rejected_files(),
        "csv_file string, header string, missing_column string",
    )
    result = CsvLoadResult(
        publish(
            exports.records().where(is_valid).drop("missing_column"), f"{output}/table"
        ),
        publish(
            exports.records().where(~is_valid).select("header", "missing_column"),
            f"{output}/quarantine",
        ),
    )
    publish(rejected_df, f"{output}/rejected_files")
    return result
