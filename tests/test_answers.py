"""Answers of model, movie and sampling jobs against plain versions and the rules they promise."""

from __future__ import annotations

import math
import threading
from collections import Counter
from types import SimpleNamespace
from uuid import uuid4

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.operators.ranking import dense_ids, with_ids
from cartwheel.plans import actions, models, movies
from tables import write_tables


def test_the_default_user_has_training_ratings_and_the_fewest_movies(spark):
    rows = [(1, 1, 3.0, 10), (1, 2, 3.0, 20), (2, 1, 4.0, 7), (4, 5, 1.0, 1), (4, 5, 2.0, 8), (3, 9, 1.0, 5)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, rated_at bigint")
    assert movies.quietest_user(ratings) == 3  # user 2 has no rating in the training part; 3 and 4 rated one movie each
    assert movies.quietest_user(ratings.limit(0)) is None


def test_explicit_factors_beat_the_mean(spark, sf0001):
    report = {}
    predicted = movies.als_explicit(spark, sf0001, report=report).collect()
    train, _ = movies.random_split(spark.read.parquet(f"{sf0001}/movie_ratings.parquet"))
    mean = train.agg({"rating": "avg"}).first()[0]
    assert predicted and all(math.isfinite(r["prediction"]) for r in predicted)
    assert report["test_rmse"] < 0.95 * math.sqrt(sum((r["rating"] - mean) ** 2 for r in predicted) / len(predicted))


def test_factor_models_take_ids_of_any_size(spark, tmp_path):
    big = 2**40
    rows = [(u * big - 5, m * big, float(1 + (u + m) % 4), 17 * u + m) for u in range(12) for m in range(8)]
    folder = write_tables(spark, str(tmp_path), movie_ratings=rows, movies=[(m * big, f"film {m}", "") for m in range(9)])
    numbered, numbers = dense_ids(spark.read.parquet(f"{folder}/movie_ratings.parquet"), "user_id", "movie_id")
    assert sorted(map(tuple, numbered.collect())) == sorted((u, m, *rows[u * 8 + m][2:]) for u in range(12) for m in range(8))
    assert sorted(map(tuple, with_ids(with_ids(numbered, "user_id", numbers["user_id"]), "movie_id", numbers["movie_id"]).collect())) == sorted(rows)
    given = {r[:3] for r in rows}
    predicted = movies.als_explicit(spark, folder).collect()
    assert predicted and {(r["user_id"], r["movie_id"], r["rating"]) for r in predicted} <= given


def test_models_of_a_grid_are_fitted_side_by_side(spark, monkeypatch):
    together = threading.Barrier(2, timeout=60)

    class Guess:
        def __init__(self, rank, reg, iters):
            self.guess = abs(rank - 2) + reg

        def setItemCol(self, _name):
            return self

        def fit(self, _train):
            together.wait()
            return self

        def transform(self, rows):
            return rows.withColumn("prediction", F.col("rating") + self.guess)

    monkeypatch.setattr(movies, "_als", Guess)
    ratings = spark.createDataFrame([(1, 1, 3.0)], "user_id int, movie_id int, rating double")
    rows, best = movies.fit_grid(ratings, ratings, ranks=(1, 3), regs=(2, 1), iters=(5,))
    assert rows == [(1, 2.0, 5, 3.0), (1, 1.0, 5, 2.0), (3, 2.0, 5, 3.0), (3, 1.0, 5, 2.0)]
    assert best.guess == 2.0


def test_best_unrated_item_is_exact_without_scoring_most_items(spark, tmp_path, monkeypatch):
    draw = np.random.default_rng(3)
    users = draw.normal(1, 0.4, (40, 4)).astype(np.float32)
    items = (draw.normal(1, 0.4, (600, 4)) * draw.uniform(0.01, 1, (600, 1)) ** 2).astype(np.float32)
    items[500] = items[7] = 2  # equal scores: the larger id wins
    scores = (users.astype(float) @ items.T.astype(float)).astype(np.float32)
    rated = [(u, i) for u in range(40) for i in np.argsort(-scores[u])[:u % 4].tolist()]
    rated += [(0, i) for i in range(600) if i != 11] + [(1, i) for i in range(600)]  # user 0 left one item, user 1 none
    for u, i in rated:
        scores[u, i] = -np.inf
    expected = {u: max((s, i) for i, s in enumerate(row)) for u, row in enumerate(scores.tolist()) if u != 1}

    search = models.best_unseen

    def counted(some, facing):
        (tmp_path / uuid4().hex).write_text(str(len(some) * len(facing)))
        return search(some, facing)

    monkeypatch.setattr(models, "best_unseen", counted)
    monkeypatch.setattr(models, "ITEMS_TOGETHER", 20)
    monkeypatch.setattr(models, "USERS_TOGETHER", 15)
    factors = lambda rows: spark.createDataFrame(list(enumerate(rows.tolist())), "id int, features array<float>")
    model = SimpleNamespace(userFactors=factors(users), itemFactors=factors(items))
    found = models.best_unrated(model, spark.createDataFrame(rated, "user_id int, item_id int")).collect()
    assert {r["user_id"]: (r["score"], r["item_id"]) for r in found} == expected and len(found) == 39
    assert sum(int(f.read_text()) for f in tmp_path.iterdir()) < 0.4 * scores.size


def test_implicit_factors_with_users_and_movies_that_nobody_likes(spark):
    train = [(u, m, -1.5 if u == 11 or m == 9 else 1.5) for u in range(12) for m in range(10)]
    test = [(0, 0, 1.5), (0, 9, -1.5), (11, 0, -1.5), (12, 0, 1.5), (0, 10, 1.5)]
    schema = "user_id int, movie_id int, rating double"
    ratings, asked = spark.createDataFrame(train, schema), spark.createDataFrame(test, schema)
    scores = {(r["user_id"], r["movie_id"]): r["prediction"] for r in movies.fit_and_score_implicit(ratings, asked).collect()}
    assert scores.pop((0, 0)) > 0.3 and scores == {(0, 9): 0.0, (11, 0): 0.0}
    unliked = movies.fit_and_score_implicit(ratings.where("rating < 0"), asked).collect()
    assert {(r["user_id"], r["movie_id"], r["prediction"]) for r in unliked} == {(0, 0, 0.0), (0, 9, 0.0), (11, 0, 0.0)}


def test_naive_bayes_counts_real_words(spark):
    draw = np.random.default_rng(5)
    vocabulary = {"aa": [f"w{i}" for i in range(30)], "bb": [f"w{i}" for i in range(20, 60)], "cc": ["w1", "W25", "w59"]}
    made = [(i, lang, " ".join(draw.choice(vocabulary[lang], draw.integers(0, 9)))) for i, lang in enumerate(draw.choice(["aa", "bb", "cc"], 200, p=[0.5, 0.3, 0.2]).tolist())]
    train, test = made[:120], [*made[120:], (500, "aa", "never seen"), (501, "bb", " \t ")]
    counts = {lang: Counter(w for _, x, t in train if x == lang for w in t.lower().split()) for lang in vocabulary}
    known = set().union(*counts.values())
    prior = Counter(lang for _, lang, _ in train)

    def likelihood(lang, text):
        words = [w for w in text.lower().split() if w in known]
        return math.log(prior[lang]) + sum(math.log((counts[lang][w] + 1) / (counts[lang].total() + len(known))) for w in words)

    schema = "doc_id bigint, lang string, text string"
    found = models.naive_bayes_languages(spark.createDataFrame(train, schema), spark.createDataFrame(test, schema)).collect()
    assert {r["doc_id"]: r["predicted_lang"] for r in found} == {i: max(sorted(vocabulary), key=lambda k: likelihood(k, text)) for i, _, text in test}


def test_scored_documents_keep_their_texts(spark, tmp_path):
    docs = [(i, "good text here" if i % 2 else "bad bad", "en", "s", 1) for i in range(20)] + [(50, None, "en", "s", 0), (51, "", "en", "s", 0)]
    folder = write_tables(spark, str(tmp_path), documents=docs, labels=[(i, i % 2, 0) for i in range(20)])
    found = {r["doc_id"]: r for r in models.text_quality_classifier(spark, folder).collect()}
    assert {i: r["text"] for i, r in found.items()} == {d[0]: d[1] for d in docs}
    assert found[1]["prediction"] == 1 and found[0]["prediction"] == 0


def test_every_action_code_has_its_share(spark, sf0001):
    rows = {r["behavior_type"]: r for r in actions.stratified_sample_exact(spark, sf0001, {1: 0.01, 4: 0.5}).collect()}
    assert set(rows) == {1, 2, 3, 4} and sum(r["share_input"] for r in rows.values()) == pytest.approx(1)
    assert [rows[c]["n_sample"] for c in (1, 2, 3, 4)] == [math.ceil(0.01 * rows[1]["n_input"]), 0, 0, math.ceil(0.5 * rows[4]["n_input"])]
