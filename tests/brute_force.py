"""Reference implementations in plain Python and NumPy for verifying the Spark code on small datasets."""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np

from tests.compare import run_sql

Vectors = dict[int, np.ndarray]
USER, MOVIE, RATING, TS = range(4)


def read_rows(data_dir: str, table: str) -> list[tuple]:
    return run_sql(data_dir, f"SELECT * FROM {table}")


def read_vectors(data_dir: str, table: str) -> Vectors:
    return {key: np.array(vector) for key, vector in sorted(read_rows(data_dir, table))}


def vectors_of_kind(rows: Iterable, kind: str) -> Vectors:
    return {row.id: np.array(row.features) for row in rows if row.kind == kind}


def filter_valid_ratings(ratings: Iterable[tuple]) -> list[tuple]:
    return [
        row for row in ratings if None not in row[:TS] and math.isfinite(row[RATING])
    ]


def read_ratings_and_movie_vectors(data_dir: str) -> tuple[list[tuple], Vectors]:
    """Return the valid ratings whose movie has a stored vector, along with the movie vectors."""
    movies = read_vectors(data_dir, "movie_vectors")
    return [
        row
        for row in filter_valid_ratings(read_rows(data_dir, "ratings"))
        if row[MOVIE] in movies
    ], movies


def split(ratings: Sequence[tuple], train_pct: int) -> tuple[list[tuple], list[tuple]]:
    """Split ratings by timestamp percent rank and return the valid train and test rows."""
    times = [-math.inf if row[TS] is None else row[TS] for row in ratings]
    sorted_times, train, test = sorted(times), [], []
    for row, time in zip(ratings, times, strict=True):
        is_train = (
            100 * bisect_left(sorted_times, time) / max(1, len(times) - 1) <= train_pct
        )
        (train if is_train else test).append(row)
    return filter_valid_ratings(train), filter_valid_ratings(test)


def min_train_support(train: Sequence[tuple], test: Sequence[tuple]) -> list[int]:
    """Return the smaller of the user's and the movie's training row counts for each test row."""
    user_counts = Counter(row[USER] for row in train)
    movie_counts = Counter(row[MOVIE] for row in train)
    return [min(user_counts[row[USER]], movie_counts[row[MOVIE]]) for row in test]


def rmse(errors: Iterable[float]) -> float:
    return float(np.sqrt(np.mean(np.square(list(errors)))))


def solve_ridge(
    ratings: Iterable[tuple], side: int, fixed_vectors: Vectors, reg: float = 0.1
) -> Vectors:
    """Solve for user or movie vectors by ridge regression, holding the other side's vectors fixed."""
    vectors = {}
    for key, rows in _group_ratings(
        (row for row in ratings if row[1 - side] in fixed_vectors), side
    ).items():
        design = np.array([fixed_vectors[row[1 - side]] for row in rows])
        penalty = math.sqrt(reg * len(rows)) * np.eye(design.shape[1])
        targets = [row[RATING] for row in rows] + [0.0] * design.shape[1]
        vectors[key] = np.linalg.lstsq(np.vstack([design, penalty]), targets)[0]
    return vectors


def vector_rows(ratings: Iterable[tuple], side: int, vectors: Vectors) -> list[tuple]:
    counts = Counter(row[side] for row in ratings)
    return [(key, counts[key], vector.tolist()) for key, vector in vectors.items()]


def offsets(
    ratings: Iterable[tuple], side: int, fixed_biases: Mapping[int, float], mean: float
) -> dict[int, float]:
    return {
        key: sum(
            row[RATING] - mean - fixed_biases.get(row[1 - side], 0.0) for row in rows
        )
        / (1.1 * len(rows))
        for key, rows in _group_ratings(ratings, side).items()
    }


def top_n_recommendations(
    users: Vectors, movies: Vectors, ratings: Iterable[tuple], n: int = 10
) -> list[tuple]:
    rated_pairs = {row[:RATING] for row in ratings}
    rows = []
    movie_matrix = np.array(list(movies.values()))
    for user, user_vector in users.items():
        scored = zip(
            (-(movie_matrix * user_vector).sum(axis=1)).tolist(), movies, strict=True
        )
        top_n = sorted(
            entry for entry in scored if (user, entry[1]) not in rated_pairs
        )[:n]
        rows += [
            (user, pos, movie, -neg_score)
            for pos, (neg_score, movie) in enumerate(top_n, 1)
        ]
    return rows


def sq_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.square(points[:, None, :] - centers[None, :, :]).sum(axis=2)


def lloyd_kmeans(
    points: np.ndarray, centers: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, int]:
    for iteration in range(1, max_iterations + 1):
        labels = sq_distances(points, centers).argmin(axis=1)
        new_centers = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(centers)
            ]
        )
        converged, centers = (
            np.linalg.norm(new_centers - centers, axis=1).max() <= 1e-4,
            new_centers,
        )
        if converged:
            return centers, iteration
    return centers, max_iterations


def converged_kmeans_cost(points: np.ndarray, k: int) -> float:
    rng = np.random.default_rng(0)
    centers = points[[0]]
    while len(centers) < k:
        weights = sq_distances(points, centers).min(axis=1)
        centers = np.vstack([centers, rng.choice(points, p=weights / weights.sum())])
    return sq_distances(points, lloyd_kmeans(points, centers, 300)[0]).min(axis=1).sum()


def top_genres(
    ratings: Iterable[tuple], user_ids: set[int], movies: Iterable[tuple]
) -> list[tuple[str, int]]:
    genres = {
        movie_id: text.split("|") for movie_id, _, text in movies if text is not None
    }
    high_ratings = [
        row for row in ratings if row[USER] in user_ids and row[RATING] >= 4
    ]
    counts = Counter(
        genre for row in high_ratings for genre in genres.get(row[MOVIE], [])
    )
    return sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:5]


def _group_ratings(ratings: Iterable[tuple], side: int) -> dict[int, list[tuple]]:
    groups = defaultdict(list)
    for row in ratings:
        groups[row[side]].append(row)
    return groups
