"""Random samples and splits that stay distributed.

Fractional samples draw per row.  Exact-size samples either keep the k rows
with the smallest random keys (a per-partition top-k, then a merge), or,
with replacement, draw positions and join them back to a positional index
built without moving rows through one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.session import checkpoint

_POS_BITS = 33


def _poisson_cdf(mean: float, tail: float = 1e-15) -> list[float]:
    """Cumulative Poisson probabilities P(K <= k) for k = 0, 1, ... until the tail is negligible."""
    p = math.exp(-mean)
    cdf, total, k = [], p, 0
    while True:
        cdf.append(min(total, 1.0))
        if k > mean and (1.0 - total < tail or p < tail):
            return cdf
        k += 1
        p *= mean / k
        total += p


def _poisson(mean: float, seed: int) -> Column:
    """A Poisson count per row: the place of one uniform draw among the cumulative probabilities.

    A large mean, whose probabilities would vanish in floating point, is the sum
    of several draws with a smaller one.
    """
    parts = max(1, math.ceil(mean / 200))
    cdf = F.array(*[F.lit(x) for x in _poisson_cdf(mean / parts)])
    # the draws are array elements, so that each is made once and not anew for every comparison
    draws = F.array(*[F.rand(seed + 7907 * i) for i in range(parts)])
    counts = F.transform(draws, lambda u: F.size(F.filter(cdf, lambda c: c < u)))
    return F.aggregate(counts, F.lit(0), lambda total, n: total + n)


def poisson_draws(rate: Column | float, rates: Mapping | None = None, key: Column | None = None, seed: int = 0) -> Column:
    """A Poisson(rate) count per row.

    With ``rates`` the rate depends on ``key``; a key without a rate is never drawn.
    """
    if rates is None:
        return _poisson(float(rate), seed)
    drawn = F.lit(0)
    for k, r in rates.items():
        drawn = F.when(key == F.lit(k), _poisson(float(r), seed)).otherwise(drawn)
    return drawn


def sample_fraction(df: DataFrame, fraction: float, with_replacement: bool = False, seed: int = 0) -> DataFrame:
    """About ``fraction`` of the rows; Bernoulli without replacement, Poisson counts with it."""
    return df.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)


def sample_by_key_with_replacement(df: DataFrame, key: str, fractions: Mapping, seed: int = 0) -> DataFrame:
    """Each row drawn a Poisson number of times with mean equal to its key's fraction."""
    k = poisson_draws(0.0, rates=fractions, key=F.col(key), seed=seed)
    return (
        df.where(F.col(key).isin(*fractions.keys()))
        .withColumn("_k", k)
        .where(F.col("_k") > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_k"))))
        .drop("_k", "_copy")
    )


def take_sample(df: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """Exactly min(n, rows) distinct rows, uniformly: the n smallest random keys."""
    return df.withColumn("_u", F.rand(seed)).orderBy("_u").limit(n).drop("_u")


def positional_index(df: DataFrame, stratum: str | None = None) -> DataFrame:
    """Number rows 0.. within each stratum (or overall) in storage order.

    Rows are sorted by stratum inside their own partition (no shuffle) and
    tagged with their partition and position; a small table of counts per
    (partition, stratum) gives offsets.  The tagged table is checkpointed so
    positions and counts agree.  Adds ``_idx`` and, per stratum, ``_n``.
    """
    s = F.col(stratum) if stratum else F.lit(0)
    local = df.withColumn("_s", s)
    if stratum:
        local = local.sortWithinPartitions("_s")
    tagged = checkpoint(local.withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _POS_BITS)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    blocks = tagged.groupBy(part.alias("_p"), F.col("_s")).agg(F.min(pos).alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    from pyspark.sql import Window

    w = Window.partitionBy("_s").orderBy("_p")
    # one row per (partition, stratum): small by construction
    blocks = blocks.select(
        "_p", "_s", "_first",
        F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy("_s")).alias("_n"),
    )
    return (
        tagged.withColumn("_p", part)
        .join(F.broadcast(blocks), ["_p", "_s"])
        .withColumn("_idx", F.col("_off") + pos - F.col("_first"))
        .drop("_p", "_first", "_off", "_mid")
    )


def draw_with_replacement(df: DataFrame, sizes: Mapping | int, stratum: str | None = None, seed: int = 0) -> DataFrame:
    """Exactly ``sizes[s]`` rows per stratum (or ``sizes`` overall), drawn uniformly with replacement.

    Draws are generated on the cluster (``spark.range``), each a uniform
    position in its stratum, and equi-joined to the positional index.
    """
    spark = df.sparkSession
    indexed = positional_index(df, stratum)
    counts = indexed.select("_s", "_n").distinct()
    if not isinstance(sizes, Mapping):
        sizes = {0: sizes}
    draws = None
    for i, (s, n) in enumerate(sizes.items()):
        if n <= 0:
            continue
        d = spark.range(int(n)).select(F.lit(s).alias("_s"), F.rand(seed + 7919 * i).alias("_u"))
        draws = d if draws is None else draws.unionByName(d)
    if draws is None:
        return df.limit(0)
    draws = draws.join(counts, "_s").select("_s", F.floor(F.col("_u") * F.col("_n")).cast("bigint").alias("_idx"))
    return indexed.join(draws, ["_s", "_idx"]).drop("_s", "_idx", "_n")
