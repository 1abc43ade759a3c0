"""Ratings queries: data quality checks, temporal splits and genre statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from tastetrail.functions.ratings import split_genres, is_liked, is_valid_rating
from tastetrail.jobs.splitting import write_splits
from tastetrail.operators.order_stats import with_percent_rank
from tastetrail.operators.ranking import top_k
from tastetrail.plans.inputs import Inputs
from tastetrail.plans.sql_views import (
    CSV_FIELD,
    GENRES,
    IS_VALID_TIMESTAMP,
    IS_LIKED,
    SPLITS,
    IS_VALID_RATING,
    UTC_DATE,
)
from tastetrail.ratings import audits, baselines, genres, splits
from tastetrail.session import checkpoint, get_default_output_path
from tastetrail.sources.csv import RATINGS_CSV, infer_types

MOST_RATED_MOVIES = 10


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each incoming ratings CSV file to detect schema mismatches."""
    return infer_types(Inputs(spark, data_dir).table("rating_lines"), RATINGS_CSV)


INFER_CSV_TYPES_SQL = rf"""
WITH columns AS (SELECT unnest([1, 2, 3, 4]) AS pos, unnest({RATINGS_CSV.header_names}) AS column_name),
records AS (
    SELECT csv_file, regexp_extract(raw_line, '^{",".join([CSV_FIELD] * 4)}$', ['a', 'b', 'c', 'd']) AS f
    FROM rating_lines WHERE raw_line <> '{RATINGS_CSV.header}'
),
texts AS (
    SELECT csv_file, pos, nullif(regexp_replace([f.a, f.b, f.c, f.d][pos], '(?s)^"(.*)"$', '\1'), '') AS text
    FROM records, columns
)
SELECT csv_file, pos, column_name,
       CASE WHEN count(text) = 0 THEN 'string'
            WHEN NOT bool_and(regexp_full_match(text, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')) THEN 'string'
            WHEN NOT bool_and(regexp_full_match(text, '[+-]?\d+')) THEN 'double'
            WHEN count(TRY_CAST(text AS INT)) = count(text) THEN 'int'
            WHEN count(TRY_CAST(text AS BIGINT)) = count(text) THEN 'bigint'
            ELSE 'double' END AS data_type,
       count(text) AS n_values
FROM (SELECT DISTINCT csv_file, pos, column_name FROM rating_lines, columns) LEFT JOIN texts USING (csv_file, pos)
GROUP BY csv_file, pos, column_name
"""


def ratings_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings with a null in any of their four columns."""
    return audits.find_incomplete_ratings(Inputs(spark, data_dir).ratings())


RATINGS_NULL_AUDIT_SQL = """
SELECT *, [name FOR name IN [if(user_id IS NULL, 'user_id', NULL), if(item_id IS NULL, 'item_id', NULL),
                             if(rating IS NULL, 'rating', NULL), if(ts IS NULL, 'ts', NULL)] IF name IS NOT NULL]
          AS missing
FROM ratings WHERE user_id IS NULL OR item_id IS NULL OR rating IS NULL OR ts IS NULL
"""


def ratings_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings that are incomplete, off the rating scale, duplicated or for unknown movies."""
    data = Inputs(spark, data_dir)
    return audits.integrity_report(data.ratings(), data.movies())


RATINGS_INTEGRITY_REPORT_SQL = """
WITH problems AS (
    SELECT 'null_field' AS problem, count(*) AS n_rows
    FROM ratings WHERE user_id IS NULL OR item_id IS NULL OR rating IS NULL OR ts IS NULL
    UNION ALL
    SELECT 'off_scale', count(*) FROM ratings WHERE rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
    UNION ALL
    SELECT 'unknown_movie', count(item_id) FROM ratings ANTI JOIN movies USING (item_id)
    UNION ALL
    SELECT 'repeated_row', count(*) - count(DISTINCT (user_id, item_id, rating, ts)) FROM ratings
    UNION ALL
    SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, item_id))
    FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT *, 100 * n_rows / (SELECT nullif(count(*), 0) FROM ratings) AS pct FROM problems
"""


def ratings_for_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings with columns renamed to match the CSV header."""
    return RATINGS_CSV.with_header_names(Inputs(spark, data_dir).ratings())


RATINGS_FOR_EXPORT_SQL = (
    "SELECT user_id AS userId, item_id AS movieId, rating, ts AS timestamp FROM ratings"
)


def liked_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings of 4 or more, which are used to compute favourite genres."""
    return Inputs(spark, data_dir).ratings().where(is_liked())


LIKED_RATINGS_SQL = f"SELECT * FROM ratings WHERE {IS_LIKED}"


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies with the most valid ratings."""
    data = Inputs(spark, data_dir)
    counts = (
        data.ratings()
        .where(is_valid_rating())
        .groupBy("item_id")
        .agg(count("*").alias("n_ratings"))
    )
    top_movies = top_k(counts, MOST_RATED_MOVIES, [desc("n_ratings"), "item_id"])
    return top_movies.join(data.movies(), "item_id", "left").select(
        "pos", "item_id", "title", "n_ratings"
    )


MOST_RATED_MOVIES_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, item_id)::INT AS pos, item_id, title, count(*) AS n_ratings
FROM ratings LEFT JOIN movies USING (item_id) WHERE {IS_VALID_RATING}
GROUP BY item_id, title QUALIFY pos <= {MOST_RATED_MOVIES}
"""


def ratings_time_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's exact percent rank by timestamp over the whole table."""
    return with_percent_rank(Inputs(spark, data_dir).ratings(), "ts")


RATINGS_TIME_RANK_SQL = (
    "SELECT *, percent_rank() OVER (ORDER BY ts NULLS FIRST) AS pct_rank FROM ratings"
)


def temporal_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the train and test sets for the 50%, 65% and 80% splits, and return a summary of all six."""
    output = output or get_default_output_path(spark, "temporal_split")
    return checkpoint(write_splits(Inputs(spark, data_dir).ratings(), output))


TEMPORAL_SPLIT_SQL = f"""
WITH {SPLITS}, sets AS (SELECT train_pct, unnest(['train', 'test']) AS side FROM percents)
SELECT train_pct, side, count(sides.side) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_movies, min(ts) AS first_ts, max(ts) AS last_ts
FROM sets LEFT JOIN sides USING (train_pct, side) GROUP BY train_pct, side
"""


def split_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five ratings of each train and test set to show the split boundaries."""
    data = Inputs(spark, data_dir)
    return splits.preview_splits(data.ratings(), data.splits())


SPLIT_PREVIEW_SQL = f"""
WITH {SPLITS}
SELECT train_pct, side,
       row_number() OVER (
           PARTITION BY train_pct, side
           ORDER BY ts NULLS FIRST, user_id NULLS FIRST, item_id NULLS FIRST, rating NULLS FIRST
       )::INT AS pos,
       user_id, item_id, rating, ts
FROM sides QUALIFY pos <= 5
"""


def approx_split_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the three cutoff timestamps in a single pass and report the exact resulting split sizes."""
    ratings = Inputs(spark, data_dir).ratings()
    return splits.describe_cutoffs(ratings, splits.TimeSplits.estimate(ratings))


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each test set that cannot be scored because the user or movie is unseen in training."""
    data = Inputs(spark, data_dir)
    return baselines.cold_start_coverage(data.ratings(), data.splits())


COLD_START_COVERAGE_SQL = f"""
WITH {SPLITS},
known AS (
    SELECT *, bool_or(side = 'train') OVER (PARTITION BY train_pct, user_id) AS user_known,
              bool_or(side = 'train') OVER (PARTITION BY train_pct, item_id) AS movie_known
    FROM sides WHERE {IS_VALID_RATING}
),
tested AS (
    SELECT train_pct, user_id,
           if(user_known, if(movie_known, 'scored', 'new_movie'), if(movie_known, 'new_user', 'both_new')) AS outcome
    FROM known WHERE side = 'test'
),
outcomes AS (SELECT train_pct, unnest(['scored', 'new_user', 'new_movie', 'both_new']) AS outcome FROM percents)
SELECT train_pct, outcome, count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users,
       100 * count(user_id) / nullif(sum(count(user_id)) OVER (PARTITION BY train_pct), 0) AS pct
FROM outcomes LEFT JOIN tested USING (train_pct, outcome) GROUP BY train_pct, outcome
"""


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the global, user and movie mean baselines on the rows that ALS scores."""
    data = Inputs(spark, data_dir)
    return baselines.evaluate_mean_baselines(data.ratings(), data.splits())


BASELINE_METRICS_SQL = f"""
WITH {SPLITS},
means AS (
    SELECT train_pct, side, rating,
           avg(rating) FILTER (side = 'train') OVER (PARTITION BY train_pct) AS global_mean,
           avg(rating) FILTER (side = 'train') OVER (PARTITION BY train_pct, user_id) AS user_mean,
           avg(rating) FILTER (side = 'train') OVER (PARTITION BY train_pct, item_id) AS movie_mean
    FROM sides WHERE {IS_VALID_RATING}
),
errors AS (
    SELECT train_pct, unnest(['global_mean', 'user_mean', 'movie_mean']) AS predictor,
           rating - unnest([global_mean, user_mean, movie_mean]) AS e
    FROM means WHERE side = 'test' AND user_mean IS NOT NULL AND movie_mean IS NOT NULL
),
predictors AS (SELECT train_pct, unnest(['global_mean', 'user_mean', 'movie_mean']) AS predictor FROM percents)
SELECT train_pct, predictor, count(e) AS n_scored, sqrt(avg(e * e)) AS rmse, avg(e * e) AS mse, avg(abs(e)) AS mae
FROM predictors LEFT JOIN errors USING (train_pct, predictor) GROUP BY train_pct, predictor
"""


def movie_genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each movie's genres into an array."""
    return Inputs(spark, data_dir).movies().withColumn("genres", split_genres())


MOVIE_GENRE_LISTS_SQL = (
    "SELECT item_id, title, string_split(genres, '|') AS genres FROM movies"
)


def movie_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each movie's genres into one row per genre."""
    return genres.explode_genres(Inputs(spark, data_dir).movies())


MOVIE_GENRE_ROWS_SQL = f"""
SELECT item_id, generate_subscripts(genres, 1)::INT AS pos, title, unnest(genres) AS genre
FROM ({MOVIE_GENRE_LISTS_SQL})
"""


def ratings_with_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings to movie genres, returning one row per rating and genre."""
    data = Inputs(spark, data_dir)
    return genres.with_genres(data.ratings(), data.movies()).select(
        *data.ratings().columns, "genre"
    )


RATINGS_WITH_GENRES_SQL = (
    f"WITH {GENRES} SELECT ratings.*, genre FROM ratings JOIN genres USING (item_id)"
)


def genres_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genres in descending order of rating count."""
    data = Inputs(spark, data_dir)
    counts = genres.genre_counts(data.ratings().where(is_valid_rating()), data.movies())
    return counts.orderBy(desc("n_ratings"), "genre")


GENRES_BY_POPULARITY_SQL = f"""
SELECT genre, count(*) AS n_ratings FROM ({RATINGS_WITH_GENRES_SQL}) WHERE {IS_VALID_RATING}
GROUP BY genre ORDER BY n_ratings DESC, genre
"""


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's mean rating and its counts of ratings, likes, distinct users and distinct movies."""
    data = Inputs(spark, data_dir)
    return genres.genre_stats(data.ratings(), data.movies())


GENRE_RATING_STATS_SQL = f"""
SELECT genre, count(*) AS n_ratings, count(*) FILTER (rating >= 4) AS n_liked, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_movies, avg(rating) AS mean_rating
FROM ({RATINGS_WITH_GENRES_SQL}) WHERE {IS_VALID_RATING} GROUP BY genre
"""


def genre_shares_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of likes for each year's top five genres, plus an "Others" row for the rest."""
    data = Inputs(spark, data_dir)
    return genres.yearly_genre_shares(data.ratings(), data.movies())


GENRE_SHARES_BY_YEAR_SQL = f"""
WITH counts AS (
    SELECT year({UTC_DATE})::INT AS rating_year, genre, count(*) AS n_ratings
    FROM ({RATINGS_WITH_GENRES_SQL}) WHERE {IS_LIKED} AND {IS_VALID_TIMESTAMP} GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY rating_year ORDER BY n_ratings DESC, genre) AS pos FROM counts),
slices AS (
    SELECT rating_year, pos::INT AS pos, genre, n_ratings FROM ranked WHERE pos <= 5
    UNION ALL
    SELECT rating_year, 6, 'Others', coalesce(sum(n_ratings) FILTER (pos > 5), 0)::BIGINT
    FROM ranked GROUP BY rating_year
)
SELECT *, 100 * n_ratings / sum(n_ratings) OVER (PARTITION BY rating_year) AS pct FROM slices
"""


def user_favourite_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre that each user most often rates 4 or more."""
    data = Inputs(spark, data_dir)
    return genres.favourite_genre_per_user(data.ratings(), data.movies())


USER_FAVOURITE_GENRE_SQL = f"""
SELECT user_id, genre, count(*) AS n_ratings, 100 * count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS pct
FROM ({RATINGS_WITH_GENRES_SQL}) WHERE {IS_VALID_RATING} AND {IS_LIKED} GROUP BY user_id, genre
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
"""


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who liked each genre in each year."""
    data = Inputs(spark, data_dir)
    return genres.yearly_genre_audience(data.ratings(), data.movies())
