"""Read plain or compressed text files as one row per line, tagged with the input name.

An input is one file in the landing directory. A large input can instead be a Hive-style partition
directory of part files, such as ``log_file=access-2024-03-05.gz/``. A landing directory must use one
layout throughout; an empty one is assumed to use the single-file layout.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from tastetrail.sources.catalog import batch_limit_options
from tastetrail.sources.filesystem import HadoopDirectory

FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class TextFileSource:
    """Reads a directory, file or glob pattern into ``raw_line`` and a column holding the input name."""

    def __init__(self, spark: SparkSession, path: str, name_column: str):
        self.spark = spark
        self.path = str(path)
        self.name_column = name_column
        self._in_folders = HadoopDirectory(spark, self.path).has_match(
            f"{name_column}=*"
        )

    def read(self) -> DataFrame:
        """Read all lines, including empty ones."""
        return self._spread(self._lines(self.spark.read, self.path))

    def read_except(self, excluded_inputs: DataFrame) -> DataFrame:
        """Read lines from inputs not listed in ``excluded_inputs``. Excluded files are never opened."""
        listing = self.spark.read.load(
            self.path, "binaryFile", self._schema(FILE_LISTING_SCHEMA)
        )
        new_files = listing.select("path", self._delivery_name()).join(
            excluded_inputs, self.name_column, "left_anti"
        )
        # Collects one path per new file, which is no more than the driver needs to plan the scan.
        paths = [
            row[0]
            for row in new_files.select(
                regexp_replace("path", r"[\\*?\[\]{}]", r"\\$0")
            ).collect()
        ]
        reader = (
            self.spark.read.option("basePath", self.path)
            if self._in_folders
            else self.spark.read
        )
        return (
            self._spread(self._lines(reader, paths))
            if paths
            else self.read().where(lit(False))
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of lines that picks up new files as they arrive."""
        return self._lines(
            self.spark.readStream.options(**batch_limit_options(files_per_batch)),
            self.path,
        )

    def _lines(
        self, reader: DataFrameReader | DataStreamReader, paths: str | Sequence[str]
    ) -> DataFrame:
        lines = reader.schema(self._schema("value string")).text(paths)
        return lines.select(col("value").alias("raw_line"), self._delivery_name())

    def _schema(self, base_schema: str) -> str:
        """Declare the partition column, if any, so Spark does not infer a name such as ``007`` as a number."""
        return (
            f"{base_schema}, {self.name_column} string"
            if self._in_folders
            else base_schema
        )

    def _delivery_name(self) -> Column:
        if self._in_folders:
            return coalesce(col(self.name_column).cast("string"), lit("")).alias(
                self.name_column
            )
        # Spark reports a URI-encoded name with literal plus signs, which url_decode would turn into spaces.
        escaped_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
        return url_decode(escaped_name).alias(self.name_column)

    def _spread(self, lines: DataFrame) -> DataFrame:
        """Repartition to parse on all cores when there are few input partitions, as gzip is not splittable."""
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            lines.repartition(parallelism)
            if 0 < 2 * lines.rdd.getNumPartitions() < parallelism
            else lines
        )


def create_log_source(spark: SparkSession, path: str) -> TextFileSource:
    return TextFileSource(spark, path, "log_file")


def create_csv_source(spark: SparkSession, path: str) -> TextFileSource:
    return TextFileSource(spark, path, "csv_file")
