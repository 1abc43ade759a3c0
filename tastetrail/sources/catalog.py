"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "access_log": "raw_line string, log_file string",
    "host_groups": "grp string, count_suffix string, rank_suffix string, n_labels int",
    "ratings": "user_id bigint, item_id bigint, rating double, ts bigint",
    "movies": "item_id bigint, title string, genres string",
    "rating_lines": "raw_line string, csv_file string",
    "movie_lines": "raw_line string, csv_file string",
    "user_vectors": "user_id bigint, features array<float>",
    "movie_vectors": "item_id bigint, features array<float>",
    "segment_centers": "cluster_id bigint, center array<float>",
}

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the named table's schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**batch_limit_options(files_per_batch))
        .parquet(input_dir)
    )


def batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    """Return the file source options that limit the number of files per micro-batch."""
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
