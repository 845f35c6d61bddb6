"""Building blocks: ranking, cogroup, samplers, sketches, pipes and layout independence."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.ranking import row_index, top_k
from cartwheel.operators.relational import cogroup, salted_count, zip_rows
from cartwheel.operators.sampling import draw_with_replacement, poisson_draws, sample_by_key_with_replacement, take_sample
from cartwheel.plans.logs import pipe_through
from cartwheel.plans.products import bytes_to_long, long_to_bytes


def test_row_index_numbers_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") * 7919 % 1000).alias("v"))
    ranked = row_index(df, [F.col("v").desc()], "rank").collect()
    assert sorted((r.rank, r.v) for r in ranked) == [(i + 1, 999 - i) for i in range(1000)]


def test_top_k_same_at_one_and_seven_partitions(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("k"), F.col("id"))
    one = top_k(df.coalesce(1), 20, [F.col("k").desc(), F.col("id")]).collect()
    seven = top_k(df.repartition(7), 20, [F.col("k").desc(), F.col("id")]).collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in seven]


def test_cogroup_keeps_empty_sides_and_null_values(spark):
    a = spark.createDataFrame([(k, "a") for k in [1, 2, 3, 3, 4, 5]] + [(6, None)], "k int, v string")
    b = spark.createDataFrame([(k, "b") for k in [1, 2, 5, 6]], "k int, v string")
    got = {r.k: (r.left, r.right) for r in cogroup(a, b, "k", "v", "v").collect()}
    assert got[3] == (["a", "a"], []) and got[4] == (["a"], []) and got[1] == (["a"], ["b"])
    assert got[6] == ([None], ["b"])


def test_salted_count_equals_plain_count(spark):
    df = spark.range(0, 5000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50).alias("k"))
    want = {r.k: r["count"] for r in df.groupBy("k").count().collect()}
    assert {r.k: r.n for r in salted_count(df, "k", 8).collect()} == want


def test_exact_samples(spark):
    df = spark.range(0, 2000, numPartitions=5)
    s = take_sample(df, 100, seed=3).collect()
    assert len(s) == 100 and len({r.id for r in s}) == 100
    w = draw_with_replacement(df, 300, None, seed=3).collect()
    assert len(w) == 300 and all(0 <= r.id < 2000 for r in w)


def test_stratified_draws_are_exact_per_key(spark):
    df = spark.range(0, 3000, numPartitions=4).select("id", (F.col("id") % 3).alias("g"))
    sizes = {0: 10, 1: 250, 2: 1}
    got = draw_with_replacement(df, sizes, "g", seed=9).groupBy("g").count().collect()
    assert {r.g: r["count"] for r in got} == sizes


@pytest.mark.parametrize("mean", [0.5, 5.0, 900.0])
def test_poisson_counts_have_equal_mean_and_variance(spark, mean):
    k = poisson_draws(mean, seed=3).alias("k")
    found = spark.range(20_000).select(k).agg(F.avg("k").alias("mean"), F.var_samp("k").alias("variance")).first()
    assert found["mean"] == pytest.approx(mean, rel=0.05) and found["variance"] == pytest.approx(mean, rel=0.08)


def test_poisson_sample_rates(spark):
    df = spark.range(0, 20000).select("id", (F.col("id") % 2).alias("g"))
    got = {r.g: r["count"] for r in sample_by_key_with_replacement(df, "g", {0: 0.1, 1: 1.5}, 5).groupBy("g").count().collect()}
    for g, f in [(0, 0.1), (1, 1.5)]:
        mean = f * 10000
        assert abs(got[g] - mean) <= 4 * math.sqrt(mean) + 1


def test_pipe_runs_once_per_partition(spark):
    lines = spark.createDataFrame([(str(i),) for i in range(1, 10)], "line string").repartition(3)
    out = pipe_through(lines, ["head", "-n", "2"]).collect()
    assert len(out) == 6
    assert sorted(r.line for r in pipe_through(lines, ["cat"]).collect()) == [str(i) for i in range(1, 10)]
    assert pipe_through(lines, ["grep", "nothing-matches"]).count() == 0


def test_cell_values_round_trip(spark):
    df = spark.createDataFrame([(0,), (1,), (-1,), (2**63 - 1,), (-(2**63),), (None,)], "q bigint")
    back = df.select("q", bytes_to_long(long_to_bytes(F.col("q"))).alias("b")).collect()
    assert all(r.q == r.b for r in back)
    assert df.select(F.hex(long_to_bytes(F.lit(-2)))).first()[0] == "FFFFFFFFFFFFFFFE"


def test_rows_pair_up_by_position_across_partitionings(spark):
    left = spark.range(100, numPartitions=7).selectExpr("id AS a")
    right = spark.range(100, 200, numPartitions=3).selectExpr("id AS b")
    assert sorted(map(tuple, zip_rows(left, right).collect())) == [(i, 100 + i) for i in range(100)]
    assert zip_rows(left.limit(0), right.limit(0)).count() == 0
    with pytest.raises(ValueError, match="100 and 99"):
        zip_rows(left, right.where("b < 199"))


def test_commands_read_and_write_more_than_a_pipe_holds(spark):
    lines = spark.range(0, 60000, 1, 2).selectExpr("repeat(cast(id AS string), 9) AS line")
    assert pipe_through(lines, ["cat"]).exceptAll(lines).count() == 0 and pipe_through(lines, ["cat"]).count() == 60000
    assert pipe_through(lines, ["head", "-n", "3"]).count() == 6  # stops reading early in both slices
