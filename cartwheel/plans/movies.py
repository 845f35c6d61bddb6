"""Movie ratings: profiles, splits, factor models and recommendations.

Factor models are ``pyspark.ml`` ALS, which blocks users and items and
exchanges factor blocks between rounds; only scalar metrics reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.ranking import dense_ids, top_k, with_ids, with_numbers
from cartwheel.session import checkpoint, output_dir
from cartwheel.sources.tables import read_table
from cartwheel.sources.text_files import read_delimited

GRID_RANKS = (8, 12)
GRID_REGS = (0.1, 10.0)
GRID_ITERS = (10, 20)

#: Models of a grid that are fitted at the same time; the short tasks of one leave most of a cluster idle.
FITS_AT_ONCE = 4


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "movie_ratings")
    return r.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
    )


def popular_movies(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The n most-rated movies with their stored titles."""
    counts = read_table(spark, data_dir, "movie_ratings").groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    top = top_k(counts, n, [F.col("n_ratings").desc(), F.col("movie_id").asc()])
    titles = read_table(spark, data_dir, "movies").select("movie_id", "title")
    return top.join(titles, "movie_id", "left").select("rank", "movie_id", "title", "n_ratings")


def import_movie_files(spark: SparkSession, ratings_path: str, titles_path: str, out: str | None = None) -> DataFrame:
    """Load rating and title files with '::' between fields into one typed table of titled ratings.

    A rating line has the fields user_id, movie_id, rating and rated_at.  Lines
    that are damaged go unchanged to ``out``/quarantine.  In a line of the title
    file the title is all that stands between the first and the last '::', so it
    may hold '::' itself; it is null for movies without such a line.
    """
    out = out or output_dir(spark, "import_movie_files")
    valid, damaged = read_delimited(spark, ratings_path, {"user_id": "bigint", "movie_id": "bigint", "rating": "double", "rated_at": "bigint"})
    form = r"(?s)^([+-]?\d+)::(.*)::(.*)$"
    lines = spark.read.text(titles_path).where(F.col("value").rlike(form))
    titles = lines.select(F.regexp_extract("value", form, 1).try_cast("bigint").alias("movie_id"), F.regexp_extract("value", form, 2).alias("title"))
    damaged.write.text(f"{out}/quarantine")
    # of lines that repeat a movie, the smallest title counts
    valid.join(titles.groupBy("movie_id").agg(F.min("title").alias("title")), "movie_id", "left").select(
        "user_id", "movie_id", "rating", "rated_at", "title"
    ).write.parquet(f"{out}/ratings")
    return spark.read.parquet(f"{out}/ratings")


def split_by_time_digit(ratings: DataFrame, my_ratings: Sequence[tuple] = ()) -> DataFrame:
    """Train for rated_at mod 10 in 0-5, validation 6-7, test 8-9; a new user's ratings join training."""
    d = F.pmod(F.col("rated_at"), F.lit(10))
    parts = ratings.withColumn(
        "part", F.when(d < 6, "train").when(d < 8, "validation").otherwise("test")
    ).select("user_id", "movie_id", "rating", "rated_at", "part")
    if my_ratings:
        spark = ratings.sparkSession
        mine = spark.createDataFrame(
            [(int(u), int(m), float(r)) for u, m, r in my_ratings], "user_id bigint, movie_id bigint, rating double"
        ).select("user_id", "movie_id", "rating", F.lit(None).cast("bigint").alias("rated_at"), F.lit("train").alias("part"))
        parts = parts.unionByName(mine)
    return parts


def split_ratings(spark: SparkSession, data_dir: str, my_ratings: Sequence[tuple] = ()) -> DataFrame:
    return split_by_time_digit(read_table(spark, data_dir, "movie_ratings"), my_ratings)


def split_ratings_random(spark: SparkSession, data_dir: str, weights=(0.8, 0.2), seed: int = 42) -> DataFrame:
    """Each rating once, in 'train' or 'test', from one uniform draw per row."""
    r = read_table(spark, data_dir, "movie_ratings")
    share = weights[0] / float(sum(weights))
    return r.withColumn("part", F.when(F.rand(seed) < share, "train").otherwise("test"))


def _als(rank: int, reg: float, iters: int, implicit: bool = False, seed: int = 7) -> ALS:
    return ALS(
        rank=rank, regParam=reg, maxIter=iters, implicitPrefs=implicit, userCol="user_id", itemCol="movie_id",
        ratingCol="rating", coldStartStrategy="drop", seed=seed, nonnegative=False,
        checkpointInterval=2,  # the factors that every round exchanges stay on disk until the next checkpoint
    )


def _rmse(pred: DataFrame, label: str = "rating", prediction: str = "prediction") -> float | None:
    row = pred.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("r")).first()
    return row["r"]


def fit_grid(train: DataFrame, validation: DataFrame, ranks=GRID_RANKS, regs=GRID_REGS, iters=GRID_ITERS,
             item_col: str = "movie_id"):
    """Fit every grid point on ``train``; validation RMSE over the rows it can score.

    Returns (rows, best_model): rows are (rank, reg, iters, rmse) in grid
    order; the lowest RMSE wins, the earlier point on a tie.
    """
    train = train.persist()

    def fitted(point: tuple[int, float, int]) -> tuple[ALSModel, float | None]:
        model = _als(*point).setItemCol(item_col).fit(train)
        return model, _rmse(model.transform(validation))

    grid = [(rank, float(reg), it) for rank in ranks for reg in regs for it in iters]
    rows, best, lowest = [], None, math.inf
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        # models that lose are let go at once, so that Spark can drop their factors
        for point, (model, rmse) in zip(grid, pool.map(inheritable_thread_target(train.sparkSession)(fitted), grid)):
            rows.append((*point, rmse))
            if rmse is not None and rmse < lowest:
                best, lowest = model, rmse
    train.unpersist()
    return rows, best


def _grid_frame(spark: SparkSession, rows) -> DataFrame:
    best = min((r for r in rows if r[3] is not None), key=lambda r: r[3], default=None)
    data = [(r[0], r[1], r[2], r[3], r is best) for r in rows]
    return spark.createDataFrame(data, "rank int, reg_param double, max_iter int, validation_rmse double, chosen boolean")


def als_grid_search(spark: SparkSession, data_dir: str, report: dict | None = None) -> DataFrame:
    """Validation RMSE of every grid point, the chosen one marked."""
    parts, _ = dense_ids(split_ratings(spark, data_dir), "user_id", "movie_id")
    parts = checkpoint(parts)
    rows, _ = fit_grid(parts.where("part = 'train'"), parts.where("part = 'validation'"))
    if report is not None:
        report["grid"] = rows
    return _grid_frame(spark, rows)


def _chosen(spark: SparkSession, data_dir: str, my_ratings: Sequence[tuple] = ()):
    """The split ratings by numbers of users and movies, the grid, its best model, and the tables of these numbers."""
    parts, numbers = dense_ids(split_by_time_digit(read_table(spark, data_dir, "movie_ratings"), my_ratings), "user_id", "movie_id")
    parts = checkpoint(parts)
    rows, model = fit_grid(parts.where("part = 'train'"), parts.where("part = 'validation'"))
    return parts, rows, model, numbers


def baseline_comparison(parts: DataFrame, model: ALSModel) -> DataFrame:
    """Test RMSE of the model against always predicting the mean of train and validation."""
    test = parts.where("part = 'test'")
    mean = parts.where("part IN ('train', 'validation')").agg(F.avg("rating").alias("_mean"))
    scored = model.transform(test)
    model_side = scored.agg(
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("test_rmse"),
        F.count(F.lit(1)).alias("_scored"),
    )
    base_side = test.crossJoin(F.broadcast(mean)).agg(
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("_mean"), 2))).alias("baseline_rmse"),
        F.count(F.lit(1)).alias("_all"),
    )
    return model_side.crossJoin(base_side).select(
        "test_rmse", "baseline_rmse",
        ((F.col("baseline_rmse") - F.col("test_rmse")) / F.col("baseline_rmse") * 100.0).alias("gain_pct"),
        (F.col("_scored") / F.col("_all")).alias("coverage"),
    )


def rmse_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    parts, _, model, _ = _chosen(spark, data_dir)
    return baseline_comparison(parts, model)


def recommend_for_user(model: ALSModel, ratings: DataFrame, movies: DataFrame, user_id: int, n: int = 50) -> DataFrame:
    """The n best-scored movies the user has not rated, among movies the model can score.

    Scores come from the user's factor row against every item factor, a
    distributed product of one row with the item table; rated movies are
    removed by an anti-join before the top-n.
    """
    uf = model.userFactors.where(F.col("id") == F.lit(user_id)).select(F.col("features").alias("_u"))
    items = model.itemFactors.select(F.col("id").cast("bigint").alias("movie_id"), F.col("features").alias("_i"))
    scored = items.crossJoin(F.broadcast(uf)).select(
        "movie_id",
        F.aggregate(F.zip_with("_u", "_i", lambda a, b: a * b), F.lit(0.0).cast("double"), lambda acc, x: acc + x)
        .alias("score"),
    )
    seen = ratings.where(F.col("user_id") == F.lit(user_id)).select("movie_id")
    cands = scored.join(seen, "movie_id", "left_anti").join(movies.select("movie_id", "title"), "movie_id")
    return top_k(cands, n, [F.col("score").desc(), F.col("movie_id").asc()]).select("rank", "movie_id", "title", "score")


def _recommended(model: ALSModel, parts: DataFrame, movies: DataFrame, numbers: dict[str, DataFrame], user_id: int | None, n: int = 50) -> DataFrame:
    """``recommend_for_user`` by the user's own id and with the movies' own ids."""
    user = numbers["user_id"].where(F.col("id") == F.lit(user_id)).first()
    top = recommend_for_user(model, parts, with_numbers(movies, "movie_id", numbers["movie_id"]), user["number"] if user else -1, n)
    return with_ids(top, "movie_id", numbers["movie_id"]).orderBy("rank")


def quietest_user(ratings: DataFrame) -> int | None:
    """Of the users with training ratings, the one who rated the fewest different movies; the smallest id on a tie."""
    users = ratings.groupBy("user_id").agg(F.count_distinct("movie_id").alias("n"), F.bool_or(F.pmod(F.col("rated_at"), F.lit(10)) < 6).alias("trained"))
    first = users.where("trained").orderBy("n", "user_id").first()
    return first["user_id"] if first else None


def recommend_unseen_movies(spark: SparkSession, data_dir: str, user_id: int | None = None, n: int = 50) -> DataFrame:
    ratings = read_table(spark, data_dir, "movie_ratings")
    if user_id is None:
        user_id = quietest_user(ratings)
    parts, _, model, numbers = _chosen(spark, data_dir)
    return _recommended(model, parts, read_table(spark, data_dir, "movies"), numbers, user_id, n)


def movie_recommender(
    spark: SparkSession, data_dir: str, user_id: int | None = None, my_ratings: Sequence[tuple] = (),
    report: dict | None = None,
) -> DataFrame:
    """The whole job: profile, split, grid search, compare with the mean, recommend."""
    report = {} if report is None else report
    ratings = read_table(spark, data_dir, "movie_ratings")
    movies = read_table(spark, data_dir, "movies")
    report["counts"] = rating_counts(spark, data_dir).first().asDict()
    if user_id is None:
        user_id = quietest_user(ratings)
    parts, report["grid"], model, numbers = _chosen(spark, data_dir, my_ratings)
    report["baseline"] = baseline_comparison(parts, model).first().asDict()
    return _recommended(model, parts, movies, numbers, user_id)


def random_split(r: DataFrame, share: float = 0.8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Two parts, of about ``share`` of the rows and the rest; the draws are written, so both parts see the same ones."""
    flagged = checkpoint(r.withColumn("_u", F.rand(seed)))
    return flagged.where(F.col("_u") < share).drop("_u"), flagged.where(F.col("_u") >= share).drop("_u")


def with_offsets(rows: DataFrame, train: DataFrame, damping: float = 5.0) -> DataFrame:
    """Add ``offset``, what user and movie alone say about a rating, to rows whose user and movie occur in ``train``.

    It is the mean rating, plus how far the movie's ratings lie from it, plus how
    far the user's lie from both.  ``damping`` more ratings without any distance
    keep the offsets of rarely seen users and movies small.
    """
    mean = train.agg(F.avg("rating")).first()[0] or 0.0
    movies = train.groupBy("movie_id").agg((F.sum(F.col("rating") - mean) / (F.count("rating") + damping)).alias("_movie"))
    left = train.join(movies, "movie_id").groupBy("user_id")
    users = left.agg((F.sum(F.col("rating") - mean - F.col("_movie")) / (F.count("rating") + damping)).alias("_user"))
    both = rows.join(movies, "movie_id").join(users, "user_id")
    return both.withColumn("offset", F.lit(mean) + F.col("_movie") + F.col("_user")).drop("_movie", "_user")


def _numbered_split(ratings: DataFrame) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """A random split by numbers of users and movies, and the tables of these numbers."""
    _, numbers = dense_ids(ratings, "user_id", "movie_id")
    train, test = (with_numbers(with_numbers(part, "user_id", numbers["user_id"]), "movie_id", numbers["movie_id"]) for part in random_split(ratings))
    return checkpoint(train), test, numbers


def _with_own_ids(rows: DataFrame, numbers: dict[str, DataFrame]) -> DataFrame:
    return with_ids(with_ids(rows, "user_id", numbers["user_id"]), "movie_id", numbers["movie_id"])


def als_explicit(spark: SparkSession, data_dir: str, report: dict | None = None) -> DataFrame:
    """Rank-10 explicit ALS (20 rounds, regularization 1.0) on a seeded 80/20 split; test predictions.

    The factors explain what the offsets of user and movie leave of a rating.
    """
    train, test, numbers = _numbered_split(read_table(spark, data_dir, "movie_ratings"))
    rest = checkpoint(with_offsets(train, train).withColumn("rating", F.col("rating") - F.col("offset")).drop("offset"))
    scored = _als(10, 1.0, 20).fit(rest).transform(with_offsets(test, train))
    pred = _with_own_ids(scored.select("user_id", "movie_id", "rating", (F.col("offset") + F.col("prediction")).alias("prediction")), numbers)
    if report is not None:
        report["test_rmse"] = _rmse(pred)
        report["scored_share"] = pred.count() / max(test.count(), 1)
    return pred


def fit_and_score_implicit(train: DataFrame, test: DataFrame) -> DataFrame:
    """Add ``prediction``, the preference by an implicit factor model, to the test rows whose user and movie occur in ``train``.

    A rating above 0 says that the user likes the movie.  Users who like nothing
    and movies that nobody likes have factors of zero in this model.  Spark puts
    no penalty on these, so that it may find no solution for them; they stay out
    of the fit, and their rows get 0.
    """
    known, liked = test, train.where("rating > 0")
    fitted = train
    for column in ("user_id", "movie_id"):
        known = known.join(train.select(column).distinct(), column, "left_semi")
        fitted = fitted.join(liked.select(column).distinct(), column, "left_semi")
    if liked.isEmpty():
        return known.withColumn("prediction", F.lit(0.0))
    scored = _als(10, 1.0, 20, implicit=True).setColdStartStrategy("nan").fit(fitted).transform(known)
    return scored.withColumn("prediction", F.nanvl(F.col("prediction").cast("double"), F.lit(0.0)))


def als_implicit(spark: SparkSession, data_dir: str, report: dict | None = None) -> DataFrame:
    """Implicit-preference ALS on rating - 2.5; test labels 1 when the rating is above 2.5."""
    train, test, numbers = _numbered_split(read_table(spark, data_dir, "movie_ratings"))
    pred = fit_and_score_implicit(train.withColumn("rating", F.col("rating") - 2.5), test).select(
        "user_id", "movie_id",
        F.when(F.col("rating") > 2.5, 1.0).otherwise(0.0).alias("label"),
        F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("prediction"),
    )
    pred = _with_own_ids(pred, numbers)
    if report is not None:
        report["rmse"] = _rmse(pred, "label")
    return pred


RATING_COUNTS_SQL = """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies FROM movie_ratings"""

POPULAR_MOVIES_SQL = """
WITH c AS (SELECT movie_id, count(*) AS n_ratings FROM movie_ratings GROUP BY movie_id
           ORDER BY n_ratings DESC, movie_id LIMIT 50)
SELECT row_number() OVER (ORDER BY n_ratings DESC, c.movie_id) AS rank, c.movie_id, m.title, n_ratings
FROM c LEFT JOIN movies m ON m.movie_id = c.movie_id"""

SPLIT_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN rated_at % 10 < 6 THEN 'train' WHEN rated_at % 10 < 8 THEN 'validation' ELSE 'test' END AS part
FROM movie_ratings"""
