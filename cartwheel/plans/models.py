"""Supervised models with ``pyspark.ml``: embeddings, documents and purchase pairs.

Train/test splits are drawn from a hash of the row key and a seed, so a
row lands in the same part whatever the partitioning.  Models are fitted by
Spark's distributed solvers; every output row is scored on the cluster.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.text import lower_words
from cartwheel.functions.vectors import best_unseen
from cartwheel.operators.ranking import dense_ids, row_index, with_ids
from cartwheel.plans.behavior import behavior_ratings_of, labelled_pairs, ranking_areas, valid_actions
from cartwheel.plans.movies import FITS_AT_ONCE, fit_grid
from cartwheel.plans.stats import filled, longest_length
from cartwheel.session import checkpoint, ship_package, use_utc
from cartwheel.sources.tables import read_table

PAIR_FEATURES = ["n_view", "n_fav", "n_cart", "n_buy"]
# one task scores this many users on one block of items; many items make longer blocks, so no user is sent to more than MOST_BLOCKS
USERS_TOGETHER = 8192
ITEMS_TOGETHER = 8192
MOST_BLOCKS = 256


def hash_split(keys: list[str], share: float, seed: int) -> Column:
    """'train' for about ``share`` of rows, else 'test', from a hash of the key columns and the seed."""
    u = (F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit(seed)), F.lit(1_000_003)) / 1_000_003.0)
    return F.when(u < share, "train").otherwise("test")


# ---------------------------------------------------------------- embeddings

def _embedding_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    e = read_table(spark, data_dir, "embeddings").where(F.col("embedding").isNotNull() & F.col("label").isNotNull())
    return e.select("vec_id", "label", array_to_vector(filled(longest_length(e))).alias("features"))


def linear_svm(spark: SparkSession, data_dir: str, seed: int = 42, report: dict | None = None) -> DataFrame:
    """Hinge-loss classifier of label < 5 (100 rounds, L2 0.01, intercept); margins of held-out rows."""
    rows = _embedding_rows(spark, data_dir).withColumn("label01", F.when(F.col("label") < 5, 1).otherwise(0)).withColumn(
        "split", hash_split(["vec_id"], 0.8, seed)
    )
    rows = checkpoint(rows)
    model = LinearSVC(maxIter=100, regParam=0.01, fitIntercept=True, labelCol="label01").fit(
        rows.where("split = 'train'").withColumn("label01", F.col("label01").cast("double"))
    )
    test = model.transform(rows.where("split = 'test'"))
    out = test.select(
        "vec_id", F.col("label01").cast("int"), vector_to_array("rawPrediction")[1].alias("margin"),
    ).withColumn("prediction", F.when(F.col("margin") > 0, 1).otherwise(0))
    if report is not None:
        report.update(ranking_areas(out.select(F.col("margin").alias("score"), F.col("label01").alias("label"))).first().asDict())
    return out


def linear_regression(spark: SparkSession, data_dir: str, seed: int = 42, reg: float = 0.0, l1: bool = False,
                      report: dict | None = None) -> DataFrame:
    """Least squares of the label on the embedding, with intercept; test predictions."""
    rows = checkpoint(
        _embedding_rows(spark, data_dir).withColumn("target", F.col("label").cast("double"))
        .withColumn("split", hash_split(["vec_id"], 0.8, seed))
    )
    model = LinearRegression(
        maxIter=100, regParam=reg, elasticNetParam=1.0 if l1 else 0.0, fitIntercept=True, labelCol="target",
        solver="l-bfgs" if l1 else "auto",
    ).fit(rows.where("split = 'train'"))
    out = model.transform(rows.where("split = 'test'")).select("vec_id", "target", "prediction")
    if report is not None:
        report["test_rmse"] = out.agg(F.sqrt(F.avg(F.pow(F.col("target") - F.col("prediction"), 2)))).first()[0]
    return out


# ---------------------------------------------------------------- documents

def naive_bayes_languages(train: DataFrame, test: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """The likeliest ``lang`` of each test text by multinomial naive Bayes on counts of lower-cased words.

    Counts stay in a table that is joined with the words of the test texts, so
    any number of words may be known.  Words that training never saw say
    nothing; on a tie the first language in order wins.
    """
    words = lambda docs: docs.select("*", F.explode(lower_words(F.col("text"))).alias("word"))
    uses = checkpoint(words(train.select("lang", "text")).groupBy("word", "lang").agg(F.count(F.lit(1)).alias("n")))
    size = uses.select("word").distinct().count()
    totals = {r["lang"]: r["n"] for r in uses.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    langs = sorted(map(tuple, train.groupBy("lang").count().collect()))  # one row per language
    if not langs:
        return test.select("doc_id", "lang", F.lit(None).cast("string").alias("predicted_lang"))
    # beyond what every known word has in a language, a word adds this for each time it occurs
    known = uses.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("lang", F.log(F.col("n") / smoothing + 1)))).alias("gain"))
    found = words(test.select("doc_id", "text")).groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("n")).join(known, "word")
    gains = [F.sum(F.col("n") * F.coalesce(F.col("gain")[lang], F.lit(0.0))).alias(f"g{i}") for i, (lang, _) in enumerate(langs)]
    scores = test.select("doc_id", "lang").join(found.groupBy("doc_id").agg(F.sum("n").alias("n"), *gains), "doc_id", "left")
    best = [
        F.struct(
            (math.log(docs) + F.coalesce(F.col(f"g{i}") - F.col("n") * math.log(totals.get(lang, 0) / smoothing + size), F.lit(0.0))).alias("score"),
            F.lit(-i).alias("order"), F.lit(lang).alias("lang"),
        )
        for i, (lang, docs) in enumerate(langs)
    ]
    return scores.select("doc_id", "lang", F.array_max(F.array(*best))["lang"].alias("predicted_lang"))


def naive_bayes_language(spark: SparkSession, data_dir: str, seed: int = 42, report: dict | None = None) -> DataFrame:
    """Learn the languages of 60 % of the documents and predict those of the rest."""
    docs = read_table(spark, data_dir, "documents").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    docs = docs.select("doc_id", "text", "lang", hash_split(["doc_id"], 0.6, seed).alias("split"))
    out = naive_bayes_languages(docs.where("split = 'train'"), docs.where("split = 'test'"))
    if report is not None:
        report["test_accuracy"] = out.agg(F.avg((F.col("lang") == F.col("predicted_lang")).cast("double"))).first()[0]
    return out


def _words() -> RegexTokenizer:
    return RegexTokenizer(inputCol="filled", outputCol="words", pattern=r"\s+", toLowercase=True, minTokenLength=1)


def _text_pipeline(num_features: int = 1000, reg: float = 0.01, iters: int = 10) -> Pipeline:
    return Pipeline(stages=[
        _words(), HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
        LogisticRegression(maxIter=iters, regParam=reg),
    ])


def _labelled_docs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce("text", F.lit("")).alias("filled"))
    labels = read_table(spark, data_dir, "labels").where(F.col("quality").isNotNull())
    train = docs.join(labels.select("doc_id", F.col("quality").cast("double").alias("label")), "doc_id")
    return docs, train


def text_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed words (1,000 features) and logistic regression; the quality score of every document."""
    docs, train = _labelled_docs(spark, data_dir)
    model = _text_pipeline().fit(train)
    return model.transform(docs).select(
        "doc_id", "text", vector_to_array("probability")[1].alias("score"),
        F.when(vector_to_array("probability")[1] > 0.5, 1.0).otherwise(0.0).alias("prediction"),
    )


def cross_validate_text_model(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Two-fold cross-validation over hashing size {10, 100, 1000} x regularization {0.1, 0.01}.

    One row per grid point with its mean area under ROC; the best is marked.
    """
    _, train = _labelled_docs(spark, data_dir)
    train = checkpoint(train.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2)).cast("int")))
    pipe = _text_pipeline()
    tf, lr = pipe.getStages()[1], pipe.getStages()[2]
    grid = ParamGridBuilder().addGrid(tf.numFeatures, [10, 100, 1000]).addGrid(lr.regParam, [0.1, 0.01]).build()
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=BinaryClassificationEvaluator(),
                        numFolds=2, foldCol="fold", seed=seed, parallelism=FITS_AT_ONCE)
    model = cv.fit(train)
    best = max(range(len(grid)), key=lambda i: model.avgMetrics[i])
    rows = [(int(p[tf.numFeatures]), float(p[lr.regParam]), float(model.avgMetrics[i]), i == best)
            for i, p in enumerate(grid)]
    return spark.createDataFrame(rows, "num_features int, reg_param double, area_under_roc double, chosen boolean")


# ---------------------------------------------------------------- purchase pairs

def _purchase_rows(spark: SparkSession, data_dir: str, target_day, share: float, seed: int) -> DataFrame:
    use_utc(spark)
    pairs = labelled_pairs(valid_actions(spark, data_dir), target_day)
    feats = VectorAssembler(inputCols=PAIR_FEATURES, outputCol="features").transform(
        pairs.select("user_id", "item_id", *[F.col(c).cast("double") for c in PAIR_FEATURES], "label")
    )
    return checkpoint(feats.withColumn("split", hash_split(["user_id", "item_id"], share, seed))
                      .withColumn("label", F.col("label").cast("double")))


def _test_error(out: DataFrame) -> float | None:
    return out.where("split = 'test'").agg(F.avg((F.col("prediction") != F.col("label")).cast("double"))).first()[0]


def purchase_logistic_regression(spark: SparkSession, data_dir: str, target_day="2014-12-17", seed: int = 42,
                                 report: dict | None = None) -> DataFrame:
    """Logistic regression (100 rounds, L2 0.01) on the four pair counts; every pair scored."""
    rows = _purchase_rows(spark, data_dir, target_day, 0.8, seed)
    model = LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0, fitIntercept=True).fit(
        rows.where("split = 'train'")
    )
    p1 = vector_to_array("probability")[1]
    out = model.transform(rows).select(
        "user_id", "item_id", "split", F.col("label").cast("int").alias("label"), p1.alias("score"),
        F.when(p1 >= 0.5, 1).otherwise(0).alias("prediction"),
    )
    if report is not None:
        report.update(ranking_areas(out.where("split = 'test'")).first().asDict())
    return out


def _tree_job(spark, data_dir, target_day, seed, estimator, with_score: bool, report):
    rows = _purchase_rows(spark, data_dir, target_day, 0.7, seed)
    model = estimator.fit(rows.where("split = 'train'"))
    scored = model.transform(rows)
    cols = ["user_id", "item_id", "split", F.col("label").cast("int").alias("label"),
            F.col("prediction").cast("int").alias("prediction")]
    if with_score:
        cols.append(vector_to_array("probability")[1].alias("score"))
    out = scored.select(*cols)
    if report is not None:
        report["test_error"] = _test_error(out)
    return out


def purchase_decision_tree(spark: SparkSession, data_dir: str, target_day="2014-12-17", seed: int = 42,
                           report: dict | None = None) -> DataFrame:
    est = DecisionTreeClassifier(maxDepth=5, maxBins=32, impurity="gini", seed=seed)
    return _tree_job(spark, data_dir, target_day, seed, est, False, report)


def purchase_random_forest(spark: SparkSession, data_dir: str, target_day="2014-12-17", seed: int = 42,
                           report: dict | None = None) -> DataFrame:
    est = RandomForestClassifier(numTrees=10, maxDepth=5, featureSubsetStrategy="auto", seed=seed)
    out = _tree_job(spark, data_dir, target_day, seed, est, True, report)
    # the forest predicts class 1 exactly when its probability of class 1 is above one half
    return out.withColumn("prediction", F.when(F.col("score") > 0.5, 1).otherwise(0))


def purchase_boosted_trees(spark: SparkSession, data_dir: str, target_day="2014-12-17", seed: int = 42,
                           report: dict | None = None) -> DataFrame:
    est = GBTClassifier(maxIter=10, maxDepth=5, seed=seed)
    return _tree_job(spark, data_dir, target_day, seed, est, False, report)


# ---------------------------------------------------------------- behaviour recommendations

def best_unrated(model, rated: DataFrame, user_col: str = "user_id", item_col: str = "item_id") -> DataFrame:
    """Per user, the highest-scored item the user has not rated, exactly; the largest item id on a tie.

    No score exceeds the length of the user's factors times that of the
    item's.  Items lie in blocks by falling length: every user is scored on the
    first block, and on a later one only if its longest item could still beat
    the user's best score so far.  Tasks take one block of items and one part of
    the users each, whatever the number of either.
    """
    ship_package(rated.sparkSession)
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    users = checkpoint(model.userFactors.select(F.col("id").alias("user"), "features", length.alias("length")))
    items = row_index(
        model.itemFactors.select(F.col("id").alias("item"), "features", length.alias("length")),
        [F.desc("length"), F.asc("item")], "place",
    )
    size = max(ITEMS_TOGETHER, math.ceil(model.itemFactors.count() / MOST_BLOCKS))
    items = checkpoint(items.withColumn("block", F.floor((F.col("place") - 1) / size).cast("int")))
    seen = checkpoint(
        rated.select(F.col(user_col).alias("user"), F.col(item_col).alias("item")).join(items.select("item", "block"), "item")
        .groupBy("user", "block").agg(F.collect_list("item").alias("seen"))
    )

    def best_of_blocks(asked: DataFrame) -> DataFrame:
        asked = asked.select("user", "features", "block", F.floor(F.col("user") / USERS_TOGETHER).alias("part"))
        facing = items.join(asked.select("block", "part").distinct(), "block").select(
            F.col("block").alias("of_block"), F.col("part").alias("for_part"), "item", "features"
        )
        asked = asked.join(seen, ["user", "block"], "left")
        return asked.groupBy("block", "part").cogroup(facing.groupBy("of_block", "for_part")).applyInPandas(
            best_unseen, "user int, item int, score float"
        )

    first = checkpoint(best_of_blocks(users.withColumn("block", F.lit(0))))
    later = items.where("block > 0").groupBy("block").agg(F.max("length").alias("longest"))
    # the margin covers the rounding of lengths and scores
    could_win = F.col("score").isNull() | (F.col("length") * F.col("longest") * (1 + 1e-6) >= F.col("score"))
    open_blocks = users.join(first.select("user", "score"), "user", "left").join(F.broadcast(later), could_win)
    found = first.unionByName(best_of_blocks(open_blocks))
    best = found.groupBy("user").agg(F.max(F.struct("score", "item")).alias("best"))
    return best.select(
        F.col("user").cast("long").alias(user_col), F.col("best.item").cast("long").alias(item_col),
        F.col("best.score").cast("double").alias("score"),
    )


def behavior_als_recommend(spark: SparkSession, data_dir: str, report: dict | None = None) -> DataFrame:
    """Grid-searched ALS on behaviour ratings; per user the best item the user has not touched."""
    report = {} if report is None else report
    use_utc(spark)
    ratings = behavior_ratings_of(valid_actions(spark, data_dir))
    ratings, numbers = dense_ids(ratings, "user_id", "item_id")
    d = F.pmod(F.col("split_key"), F.lit(10))
    parts = checkpoint(ratings.withColumn("part", F.when(d < 6, "train").when(d < 8, "validation").otherwise("test")))
    report["validation_rmse"], model = fit_grid(
        parts.where("part = 'train'"), parts.where("part = 'validation'"), ranks=(8, 12), regs=(0.1, 10.0), iters=(10, 20),
        item_col="item_id",
    )
    report["test_rmse"] = model.transform(parts.where("part = 'test'")).agg(
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)))
    ).first()[0]
    best = model.transform(best_unrated(model, parts.select("user_id", "item_id"))).select(
        "user_id", "item_id", F.col("prediction").cast("double").alias("score")
    )
    return with_ids(with_ids(best, "user_id", numbers["user_id"]), "item_id", numbers["item_id"])
