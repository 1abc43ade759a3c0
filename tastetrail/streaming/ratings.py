"""Streaming jobs over rating events (``user_id``, ``item_id``, ``rating``, ``ts``), which may arrive out of order."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, sqrt, struct, trunc, try_divide

from tastetrail.functions.ratings import is_valid_rating, prediction_error
from tastetrail.functions.times import utc_date
from tastetrail.models.als import BASE_CONFIG
from tastetrail.models.factors import FactorModel, vector_length
from tastetrail.models.least_squares import sum_equations, solve, build_user_equations
from tastetrail.models.segments import liked_genre_counts
from tastetrail.operators.ranking import top_k
from tastetrail.ratings.genres import top_genres
from tastetrail.session import cached
from tastetrail.sources.catalog import RATING_COLUMNS, SCHEMAS
from tastetrail.sources.tables import KeyedTable, SnapshotTable
from tastetrail.streaming.job import MergingStreamJob, StaticTable


class LatestRatings(MergingStreamJob):
    """Maintains the latest rating and the event count (``n_events``) for each user and movie.

    Keeps the row with the greatest ``ts``, treating null as oldest and breaking ties by the higher rating.
    """

    SCHEMA = f"{SCHEMAS['ratings']}, n_events bigint"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.ratings = KeyedTable(
            spark,
            f"{output}/ratings",
            self.SCHEMA,
            ["user_id", "item_id"],
            _latest_events,
        )

    def merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ratings.merge(
            batch_df.where(is_valid_rating()).select(
                *RATING_COLUMNS, lit(1).alias("n_events")
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.ratings.read()


class MonthlyModelErrors(MergingStreamJob):
    """Tracks a model's RMSE, MAE and number of scored ratings per UTC month.

    The table stores error sums so that late-arriving rows can be added incrementally.
    """

    SCHEMA = "month_start date, n_rows bigint, n_scored bigint, squared_error double, absolute_error double"

    def __init__(self, spark: SparkSession, output: str, model: FactorModel):
        super().__init__(spark, output)
        self.model = model
        self.users = StaticTable(model.users, "user_id")
        self.movies = StaticTable(model.movies, "item_id")
        self.months = KeyedTable(
            spark, f"{output}/months", self.SCHEMA, ["month_start"]
        )

    def merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        ratings = batch_df.where(is_valid_rating()).withColumn(
            "month_start", trunc(utc_date(col("ts")), "month")
        )
        model = replace(
            self.model,
            users=self.users.rows_for(ratings),
            movies=self.movies.rows_for(ratings),
        )
        predictions = model.predict(
            ratings.where(col("month_start").isNotNull()), keep_unknown=True
        )
        error = prediction_error()
        error_terms = predictions.select(
            "month_start",
            lit(1).alias("n_rows"),
            error.isNotNull().cast("int").alias("n_scored"),
            (error * error).alias("squared_error"),
            F.abs(error).alias("absolute_error"),
        )
        self.months.merge(error_terms, batch_id)

    def result(self) -> DataFrame:
        return self.months.read().select(
            "month_start",
            "n_rows",
            "n_scored",
            sqrt(try_divide("squared_error", "n_scored")).alias("rmse"),
            try_divide("absolute_error", "n_scored").alias("mae"),
        )


class UserVectors(MergingStreamJob):
    """Maintains each user's least-squares vector over all their ratings so far, with movie vectors held fixed.

    Each user's normal equations are stored with the vector, so a batch does not need to reread earlier ratings.
    """

    SCHEMA = "user_id bigint, n_ratings bigint, gram array<double>, moment array<double>, features array<double>"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        movie_vectors: DataFrame,
        reg: float = BASE_CONFIG.reg,
    ):
        super().__init__(spark, output)
        self.movie_vectors, self.reg = movie_vectors, reg
        self.rank = vector_length(movie_vectors)
        self.vectors = KeyedTable(
            spark, f"{output}/vectors", self.SCHEMA, ["user_id"], _latest_user_vectors
        )

    def merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            build_user_equations(batch_df, self.movie_vectors, self.rank)
        ) as batch_equations:
            stored_equations = self.vectors.read_keys(
                batch_equations.select("user_id")
            ).drop("features")
            equations = sum_equations(
                stored_equations.unionByName(batch_equations), "user_id", self.rank
            )
            self.vectors.merge(solve(equations, self.reg), batch_id)

    def result(self) -> DataFrame:
        return self.vectors.read().select("user_id", "n_ratings", "features")


class SegmentGenres(MergingStreamJob):
    """Maintains the top genres for each user segment in ``assignments``, refreshed after every micro-batch."""

    COUNTS_SCHEMA = "cluster_id bigint, genre string, n_ratings bigint"
    LISTS_SCHEMA = "cluster_id bigint, pos int, genre string, n_ratings bigint"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        assignments: DataFrame,
        movies: DataFrame,
    ):
        super().__init__(spark, output)
        self.assigned = StaticTable(
            assignments.select("user_id", col("cluster_id").cast("bigint")), "user_id"
        )
        self.movies = movies
        self.counts = KeyedTable(
            spark, f"{output}/counts", self.COUNTS_SCHEMA, ["cluster_id", "genre"]
        )
        self.lists = SnapshotTable(spark, f"{output}/lists", self.LISTS_SCHEMA)

    def merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.merge(
            liked_genre_counts(self.assigned.rows_for(batch_df), batch_df, self.movies),
            batch_id,
        )
        self.lists.replace(top_genres(self.counts.read(), ["cluster_id"]))

    def result(self) -> DataFrame:
        return self.lists.read()


def _latest_events(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("user_id", "item_id")
    latest_df = grouped.agg(
        F.max(struct("ts", "rating")).alias("latest"),
        F.sum("n_events").alias("n_events"),
    )
    return latest_df.select(
        "user_id", "item_id", "latest.rating", "latest.ts", "n_events"
    )


def _latest_user_vectors(rows: DataFrame) -> DataFrame:
    """Return the latest row for each user, identified by the highest ``n_ratings``."""
    return top_k(rows, 1, [desc("n_ratings")], ["user_id"]).drop("pos")
