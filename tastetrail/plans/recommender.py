"""Queries that train ALS recommenders, or apply and evaluate the stored model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastetrail.functions.ratings import is_valid_rating
from tastetrail.jobs import promotion
from tastetrail.jobs.merging import parse_delivered_ratings
from tastetrail.models import als, evaluation, least_squares, recommend, related, tuning
from tastetrail.models.biases import fit_biases
from tastetrail.models.factors import DEFAULT_SEED
from tastetrail.models.shortlists import approximate_top_movies
from tastetrail.models.study import Study
from tastetrail.plans.inputs import Inputs
from tastetrail.plans.sql_views import (
    GENRES,
    IS_LIKED,
    SPLITS,
    STORED_MODEL,
    IS_VALID_RATING,
)
from tastetrail.ratings.splits import train_test_split
from tastetrail.session import checkpoint, get_default_output_path


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a prediction for every rating whose user and movie are in the stored model."""
    data = Inputs(spark, data_dir)
    return data.stored_model().predict(data.ratings())


PREDICT_RATINGS_SQL = f"""
WITH {STORED_MODEL}
SELECT ratings.*, list_dot_product(u, v) AS prediction
FROM ratings JOIN users USING (user_id) JOIN items USING (item_id)
"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's RMSE, MSE and MAE on the test set of each temporal split."""
    data = Inputs(spark, data_dir)
    return evaluation.errors_by_split(
        data.stored_model(), data.ratings(), data.splits()
    )


REGRESSION_METRICS_SQL = f"""
WITH {SPLITS}, {STORED_MODEL},
errors AS (
    SELECT train_pct, side, rating - list_dot_product(u, v) AS e
    FROM sides LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id) WHERE side = 'test' AND {IS_VALID_RATING}
)
SELECT train_pct, count(side) AS n_test, count(e) AS n_scored,
       sqrt(avg(e * e)) AS rmse, avg(e * e) AS mse, avg(abs(e)) AS mae
FROM percents LEFT JOIN errors USING (train_pct) GROUP BY train_pct
"""


def errors_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's error metrics by genre, with mean actual and predicted ratings to show bias."""
    data = Inputs(spark, data_dir)
    return evaluation.errors_by_genre(
        data.stored_model(), data.ratings(), data.movies()
    )


ERRORS_BY_GENRE_SQL = f"""
WITH {GENRES}
SELECT genre, count(*) AS n_scored, avg(rating) AS mean_rating, avg(prediction) AS mean_prediction,
       sqrt(avg((rating - prediction) ** 2)) AS rmse, avg(abs(rating - prediction)) AS mae
FROM ({PREDICT_RATINGS_SQL}) JOIN genres USING (item_id) WHERE isfinite(rating) GROUP BY genre
"""


def recommend_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring unrated movies for each user in the stored model."""
    data = Inputs(spark, data_dir)
    return recommend.top_movies(data.stored_model(), data.ratings())


RECOMMEND_TOP_MOVIES_SQL = f"""
WITH {STORED_MODEL}, scores AS (SELECT user_id, item_id, list_dot_product(u, v) AS score FROM users, items)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS pos, item_id, score
FROM scores ANTI JOIN ratings USING (user_id, item_id) QUALIFY pos <= 10
"""


def approx_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top ten unrated movies by scoring only a candidate set."""
    data = Inputs(spark, data_dir)
    return approximate_top_movies(data.stored_model(), data.ratings())


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored model's top-ten recommendations against liked movies in the 80% split's test set."""
    data = Inputs(spark, data_dir)
    return recommend.evaluate_ranking(
        data.stored_model(), *train_test_split(data.ratings())
    )


RANKING_METRICS_SQL = f"""
WITH {SPLITS}, {STORED_MODEL},
train AS (SELECT user_id, item_id FROM sides WHERE train_pct = 80 AND side = 'train'),
likes AS (SELECT DISTINCT user_id, item_id FROM sides WHERE train_pct = 80 AND side = 'test' AND {IS_LIKED}),
scores AS (
    SELECT user_id, item_id, list_dot_product(u, v) AS score
    FROM users, items WHERE user_id IN (SELECT user_id FROM likes)
),
candidates AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS pos
    FROM scores ANTI JOIN train USING (user_id, item_id)
),
outcomes AS (
    SELECT count(*) AS liked, count(*) FILTER (pos <= 10) AS hits,
           coalesce(sum(1 / log2(pos + 1)) FILTER (pos <= 10), 0) AS gain
    FROM candidates JOIN likes USING (user_id, item_id) GROUP BY user_id
)
SELECT count(*) AS n_users, avg(hits / 10) AS precision_at_10, avg(hits / liked) AS recall_at_10,
       avg(gain / list_sum([1 / log2(i + 2) FOR i IN range(least(10, liked))])) AS ndcg_at_10
FROM outcomes
"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten nearest neighbours by cosine similarity of the stored movie vectors."""
    return related.similar_movies(Inputs(spark, data_dir).table("movie_vectors"))


SIMILAR_MOVIES_SQL = f"""
WITH {STORED_MODEL},
measured AS (SELECT *, sqrt(list_dot_product(v, v)) AS length FROM items WHERE length > 0),
pairs AS (
    SELECT a.item_id, b.item_id AS similar_id, list_dot_product(a.v, b.v) / (a.length * b.length) AS similarity
    FROM measured a JOIN measured b ON a.item_id <> b.item_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_id) AS pos FROM pairs)
SELECT item_id, pos::INT AS pos, similar_id, similarity FROM ranked WHERE ranked.pos <= 10
"""


def co_liked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top ten matches by Jaccard similarity of the users who liked them. No model is needed."""
    return related.co_liked_movies(Inputs(spark, data_dir).ratings())


CO_LIKED_MOVIES_SQL = f"""
WITH fans AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n
    FROM (SELECT DISTINCT user_id, item_id FROM ratings WHERE {IS_VALID_RATING} AND {IS_LIKED})
),
pairs AS (
    SELECT a.item_id, b.item_id AS other_id, count(*) AS n_both, n_both / (min(a.n + b.n) - n_both) AS overlap
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY a.item_id, b.item_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY overlap DESC, other_id)::INT AS pos,
       other_id, n_both, overlap
FROM pairs QUALIFY pos <= 10
"""


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factor vectors for users missing from the stored model, without retraining it."""
    data = Inputs(spark, data_dir)
    return least_squares.fold_in_users(data.ratings(), data.stored_model())


def als_warm_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain ALS on all ratings, warm-starting from the stored movie vectors, and save the model."""
    data = Inputs(spark, data_dir)
    model = least_squares.continue_als(data.ratings(), data.table("movie_vectors"))
    return checkpoint(
        model.save(output or get_default_output_path(spark, "als_warm_start"))
    )


def rating_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit additive user and movie biases on the 80% train set, the standard baseline for ALS."""
    train, _ = train_test_split(Inputs(spark, data_dir).ratings())
    return fit_biases(train)


def fit_als(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the base model on the 80% train set, save it, and return its user and movie vectors."""
    train, _ = train_test_split(Inputs(spark, data_dir).ratings())
    return checkpoint(
        als.fit_als(train, seed=seed).save(
            output or get_default_output_path(spark, "fit_als")
        )
    )


def user_factors(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train the base model on the 80% train set and return each user's latent factor vector."""
    train, _ = train_test_split(Inputs(spark, data_dir).ratings())
    return als.fit_als(train, seed=seed).users.select("user_id", "features")


def als_test_predictions(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train on the earliest 80% of ratings and predict the held-out ratings for known users and movies."""
    train, test = train_test_split(Inputs(spark, data_dir).ratings())
    return als.fit_als(train, seed=seed).predict(test.where(is_valid_rating()))


def als_recommendations(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train on the earliest 80% of ratings and recommend ten unseen movies to each user in the model."""
    train, _ = train_test_split(Inputs(spark, data_dir).ratings())
    return recommend.top_movies(
        als.fit_als(train, seed=seed), train.where(is_valid_rating())
    )


def als_errors_by_activity(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Break down the held-out error by the number of training ratings per user and movie."""
    train, test = train_test_split(Inputs(spark, data_dir).ratings())
    training_set = als.TrainingSet(train)
    return evaluation.errors_by_support(
        training_set.fit(seed=seed), test, training_set.mean_rating
    )


def evaluate_als_grid(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare the held-out errors of three ALS configurations on three temporal splits."""
    return Study(Inputs(spark, data_dir).ratings(), seed=seed).errors()


def tune_als(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grid: Sequence[als.AlsConfig] = tuning.DEFAULT_GRID,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cross-validate a hyperparameter grid on the 80% train set, then refit and save the best model."""
    train, _ = train_test_split(Inputs(spark, data_dir).ratings())
    tuning_result = tuning.tune_als(train, grid, seed=seed)
    tuning_result.model.save(output or get_default_output_path(spark, "tune_als"))
    return tuning_result.scores


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Retrain on the full history, compare with the stored model on incoming ratings, and promote the better one."""
    data = Inputs(spark, data_dir)
    output = output or get_default_output_path(spark, "retrain_and_promote")
    new_ratings = parse_delivered_ratings(data.table("rating_lines"))
    return checkpoint(
        promotion.retrain_and_promote(
            data.ratings(), new_ratings, data.stored_model(), output, seed
        )
    )
