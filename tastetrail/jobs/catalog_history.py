"""Version history (SCD Type 2) of the movie catalog's titles and genres."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, row_number, struct

from tastetrail.operators.frames import filter_not_null
from tastetrail.sources.catalog import SCHEMAS
from tastetrail.sources.csv import MOVIES_CSV, parse_records
from tastetrail.sources.tables import KeyedTable, publish, read_published


class CatalogHistory:
    """Movie version history, built from the initial catalog and CSV deliveries in file name order.

    Each delivery's record is retained under ``records`` even if unchanged, because a late-arriving file can
    turn it into a change. This makes merges idempotent and independent of arrival order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = f"{path}/versions"
        # Use item_id alone as the merge key so that csv_file can be null for the initial catalog.
        schema = f"{SCHEMAS['movies']}, csv_file string"
        self._records = KeyedTable(
            spark, f"{path}/records", schema, ["item_id"], _deduplicate_per_delivery
        )

    def apply_catalog(self, movies: DataFrame) -> None:
        """Merge the initial catalog snapshot, which precedes all deliveries."""
        self._apply(movies.withColumn("csv_file", lit(None).cast("string")))

    def apply_deliveries(self, lines: DataFrame) -> None:
        """Merge the well-formed CSV records that have a non-null ``item_id``."""
        self._apply(filter_not_null(parse_records(lines, MOVIES_CSV), "item_id"))

    def versions(self) -> DataFrame:
        """Return all movie versions, each valid from ``from_file`` until ``to_file``. Null bounds are open-ended."""
        return read_published(self._spark, self._versions)

    def as_of(self, csv_file: str) -> DataFrame:
        """Return the catalog snapshot as of ``csv_file``, including that file's changes."""
        has_started = col("from_file").isNull() | (col("from_file") <= csv_file)
        not_expired = col("to_file").isNull() | (col("to_file") > csv_file)
        return (
            self.versions()
            .where(has_started & not_expired)
            .select("item_id", "title", "genres")
        )

    def _apply(self, records: DataFrame) -> None:
        self._records.merge(records)
        item_window = Window.partitionBy("item_id").orderBy("csv_file")
        attributes = struct("title", "genres")
        flagged_df = self._records.read().withColumn(
            "is_same", attributes.eqNullSafe(lag(attributes).over(item_window))
        )
        versions_df = flagged_df.where(~col("is_same")).select(
            "item_id",
            row_number().over(item_window).alias("version"),
            "title",
            "genres",
            col("csv_file").alias("from_file"),
            lead("csv_file").over(item_window).alias("to_file"),
        )
        publish(versions_df, self._versions)


def _deduplicate_per_delivery(records: DataFrame) -> DataFrame:
    deduped_df = records.groupBy("item_id", "csv_file").agg(
        F.max(struct("title", "genres")).alias("entry")
    )
    return deduped_df.select("item_id", "entry.*", "csv_file")
