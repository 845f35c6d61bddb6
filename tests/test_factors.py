"""Factors of a full rating matrix against plain NumPy over the whole matrix."""

from __future__ import annotations

import numpy as np
import pytest

from cartwheel.plans import factors
from tables import write_tables


def test_rounds_equal_numpy_and_never_get_worse(spark):
    draw = np.random.default_rng(9)
    matrix = np.clip(np.round(2 * (draw.random((80, 3)) @ draw.random((3, 12)) + draw.normal(scale=0.2, size=(80, 12)) + 2)) / 2, 0.5, 5)
    rows = [(u, 10 * m, float(x)) for (u, m), x in np.ndenumerate(matrix)]
    users, movies = factors.rating_rows(spark.createDataFrame(rows + rows[:9], "user_id bigint, movie_id bigint, rating double"))
    of_users, of_movies, report = factors.factorize(users, len(movies), rank=4, rounds=6, penalty=0.5)
    assert movies == [10 * m for m in range(12)]
    v, ridge, losses = np.random.default_rng(42).uniform(0, 1, (12, 4)), 0.5 * np.eye(4), []
    for rmse, loss in report:
        u = matrix @ v @ np.linalg.inv(v.T @ v + ridge)
        v = matrix.T @ u @ np.linalg.inv(u.T @ u + ridge)
        errors = ((matrix - u @ v.T) ** 2).sum()
        assert (rmse, loss) == pytest.approx((np.sqrt(errors / matrix.size), errors + 0.5 * ((u**2).sum() + (v**2).sum())))
        losses.append(loss)
    assert losses == sorted(losses, reverse=True)
    assert np.allclose(of_movies, v)
    assert np.allclose([r["factors"] for r in of_users.orderBy("user_id").collect()], u)


def test_missing_repeated_and_null_ratings(spark, tmp_path):
    rows = [(1, 1, 4.0), (1, 1, 2.0), (1, 2, 5.0), (2, 2, 1.0), (2, 1, None), (3, 1, 1.0)]
    users, movies = factors.rating_rows(spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double"))
    assert movies == [1, 2] and {r["user_id"]: r["ratings"] for r in users.collect()} == {1: [3.0, 5.0], 2: [2.0, 1.0], 3: [1.0, 3.0]}
    assert factors.factorize_dense(spark, write_tables(spark, str(tmp_path / "none"), panel_ratings=[])).count() == 0


def test_the_panel(spark, sf0001, tmp_path):
    rounds = factors.factorize_dense(spark, sf0001, out=str(tmp_path / "out")).orderBy("round").collect()
    assert [r["round"] for r in rounds] == list(range(1, 11)) and rounds[-1]["rmse"] < 0.7
    assert all(a["loss"] >= b["loss"] for a, b in zip(rounds, rounds[1:]))
    panel = spark.read.parquet(f"{sf0001}/panel_ratings.parquet")
    for name in ("user", "movie"):
        assert spark.read.parquet(f"{tmp_path}/out/{name}s").count() == panel.select(f"{name}_id").distinct().count()
