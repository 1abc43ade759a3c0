"""Latent factor model that predicts ratings as dot products of user and movie vectors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, least, lit, when

from tastetrail.functions.vectors import dot
from tastetrail.operators.joins import lookup_join_all
from tastetrail.sources.tables import publish, read_published

DEFAULT_SEED = 7

_ID_COLUMNS = {"user": "user_id", "movie": "item_id"}


@dataclass(frozen=True)
class FactorModel:
    """Factor tables ``users`` and ``movies``, each with an id and ``features`` of length ``rank``.

    Models fitted by this package also include ``n_ratings``, the number of ratings used to fit each vector.
    """

    users: DataFrame
    movies: DataFrame
    rank: int

    @classmethod
    def of(cls, users: DataFrame, movies: DataFrame) -> "FactorModel":
        return cls(users, movies, vector_length(movies))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        vectors = read_published(spark, path)
        users, movies = (
            vectors.where(col("kind") == kind).drop("kind").withColumnRenamed("id", key)
            for kind, key in _ID_COLUMNS.items()
        )
        return cls.of(users, movies)

    def save(self, path: str) -> DataFrame:
        """Publish the user and movie factors in a single commit, and return the stored table."""
        return publish(union_users_and_movies(self.users, self.movies), path, ["kind"])

    def predict(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add an unclipped ``prediction``.

        Rows with an unknown user or movie are dropped, or get a null prediction if ``keep_unknown`` is set.
        """
        return self._with_vectors(pairs, keep_unknown).select(
            *pairs.columns, "prediction"
        )

    def predict_with_support(
        self, pairs: DataFrame, keep_unknown: bool = False
    ) -> DataFrame:
        """Like ``predict``, but also add ``support``: the smaller of the user's and the movie's ``n_ratings``."""
        support = when(
            col("prediction").isNotNull(), least("user_n_ratings", "movie_n_ratings")
        )
        return self._with_vectors(pairs, keep_unknown).select(
            *pairs.columns, "prediction", support.alias("support")
        )

    def _with_vectors(self, pairs: DataFrame, keep_unknown: bool) -> DataFrame:
        # Join users first, while rows are still narrow, because that join may require a shuffle.
        lookup_tables = {
            key: vectors.withColumnsRenamed(
                {name: f"{kind}_{name}" for name in ("features", "n_ratings")}
            )
            for vectors, (kind, key) in zip(
                (self.users, self.movies), _ID_COLUMNS.items(), strict=True
            )
        }
        joined = lookup_join_all(
            pairs, lookup_tables, "left" if keep_unknown else "inner"
        )
        return joined.withColumn(
            "prediction", dot("user_features", "movie_features", self.rank)
        )


def vector_length(vectors: DataFrame) -> int:
    """Return the dimension shared by all ``features`` vectors, or 0 for an empty table."""
    first_row = vectors.select(array_size("features")).first()
    return first_row[0] if first_row else 0


def union_users_and_movies(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union user and movie rows into one table keyed by ``kind`` and ``id``."""
    user_rows, movie_rows = (
        df.select(lit(kind).alias("kind"), col(key).alias("id"), *df.drop(key).columns)
        for df, (kind, key) in zip((users, movies), _ID_COLUMNS.items(), strict=True)
    )
    return user_rows.unionByName(movie_rows)
