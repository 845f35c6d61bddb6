"""Factors of a fully observed user-by-movie matrix, by alternating ridge solves.

Every user of a test panel rates every movie of it.  The table of users may be
of any size; the movies and their factors fit into the driver.  With the movies'
factors fixed each user's are a small linear solve, and the sums that the movies'
solve needs come out of the same pass over the users.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import checkpoint, output_dir
from cartwheel.sources.tables import read_table


def rating_rows(ratings: DataFrame) -> tuple[DataFrame, list[int]]:
    """One row per user with the ratings of all movies, in the order of the returned movie ids.

    Repeated ratings of a pair count as their mean; a missing one counts as the movie's mean.
    """
    pairs = ratings.groupBy("user_id", "movie_id").agg(F.avg("rating").alias("rating"))
    means = {r["movie_id"]: r["m"] for r in pairs.groupBy("movie_id").agg(F.avg("rating").alias("m")).where("m is not null").orderBy("movie_id").collect()}
    if not means:
        return pairs.limit(0).select("user_id", F.array(F.lit(0.0)).alias("ratings")), []
    movies = F.array(*[F.struct(F.lit(m).alias("id"), F.lit(mean).alias("mean")) for m, mean in means.items()])
    users = pairs.where("rating is not null").groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("movie_id", "rating"))).alias("r"))
    return users.select("user_id", F.transform(movies, lambda m: F.coalesce(F.col("r")[m["id"]], m["mean"])).alias("ratings")), list(means)


def _ratings(batch: pa.RecordBatch) -> np.ndarray:
    return batch["ratings"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _solved(ratings: np.ndarray, movies: np.ndarray, penalty: float) -> np.ndarray:
    """The factors of users that fit their ratings best, given those of the movies."""
    return np.linalg.solve(movies.T @ movies + penalty * np.eye(movies.shape[1]), movies.T @ ratings.T).T


def _sums(users: DataFrame, movies: np.ndarray, penalty: float) -> np.ndarray:
    """[U | R]^T U over all users, where U are their factors for these ``movies`` and R their ratings."""
    rank, n = movies.shape[1], len(movies)

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rank + n, rank))
        for batch in batches:
            if batch.num_rows:
                ratings = _ratings(batch)
                factors = _solved(ratings, movies, penalty)
                total += np.hstack((factors, ratings)).T @ factors
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.record_batch([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "value"])

    parts = users.select("ratings").mapInArrow(part, "i bigint, j bigint, value double")
    total = np.zeros((rank + n, rank))
    for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        total[r["i"], r["j"]] = r["value"]
    return total


def factorize(users: DataFrame, n_movies: int, rank: int = 10, rounds: int = 10, penalty: float = 1.0, seed: int = 42) -> tuple[DataFrame, np.ndarray, list[tuple[float, float]]]:
    """Factorize the rows of ``rating_rows``: factors of the users, those of the movies, and RMSE and penalised loss per round.

    Each round solves for the users and then for the movies, so the loss, squared
    errors plus ``penalty`` times squared factors, never rises.
    """
    squares, n_users = users.agg(F.sum(F.aggregate("ratings", F.lit(0.0), lambda s, x: s + x * x)), F.count(F.lit(1))).first()
    movies, before, report = np.random.default_rng(seed).uniform(0, 1, (n_movies, rank)), None, []
    for _ in range(rounds):
        before, total = movies, _sums(users, movies, penalty)
        gram, cross = total[:rank], total[rank:]
        movies = np.linalg.solve(gram + penalty * np.eye(rank), cross.T).T
        errors = max(squares - 2 * (cross * movies).sum() + (gram * (movies.T @ movies)).sum(), 0.0)
        report.append((float(np.sqrt(errors / (n_users * n_movies))), float(errors + penalty * (np.trace(gram) + (movies**2).sum()))))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                factors = pa.array(list(_solved(_ratings(batch), before, penalty)), pa.list_(pa.float64()))
                yield pa.record_batch([batch["user_id"], factors], ["user_id", "factors"])

    return users.mapInArrow(solve, "user_id bigint, factors array<double>"), movies, report


def factorize_dense(spark: SparkSession, data_dir: str, rank: int = 10, rounds: int = 10, penalty: float = 1.0, out: str | None = None) -> DataFrame:
    """Factorize the ratings of the panel and report RMSE and penalised loss of each round.

    The factors are written to ``out``/users and ``out``/movies.
    """
    out = out or output_dir(spark, "factorize_dense")
    users, movie_ids = rating_rows(read_table(spark, data_dir, "panel_ratings"))
    schema = "round int, rmse double, loss double"
    if not movie_ids:
        return spark.createDataFrame([], schema)
    of_users, of_movies, report = factorize(checkpoint(users), len(movie_ids), rank, rounds, penalty)
    of_users.write.parquet(f"{out}/users")
    spark.createDataFrame(list(zip(movie_ids, of_movies.tolist())), "movie_id bigint, factors array<double>").write.parquet(f"{out}/movies")
    return spark.createDataFrame([(i, *figures) for i, figures in enumerate(report, 1)], schema)
