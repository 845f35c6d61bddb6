"""Article link extraction, the link audit and the two article PageRank forms.

An article dump row is a title and an XML body whose ``<link><target>``
elements name other articles.  Ranks live in a per-title table; each round
is one join of the exploded link table with it and one grouped sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.xml import extract_targets
from cartwheel.operators.iterate import iterate
from cartwheel.operators.partitioning import bucketed
from cartwheel.session import checkpoint, output_dir
from cartwheel.sources.tables import read_table


def article_links(dump: DataFrame) -> DataFrame:
    """One row per dump row: its title, link targets in document order, and their number."""
    return dump.select("title", extract_targets(F.col("body")).alias("targets")).withColumn(
        "n_links", F.size("targets").cast("int")
    )


def extract_article_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return article_links(read_table(spark, data_dir, "article_dump"))


def _link_rows(links: DataFrame) -> DataFrame:
    """One row per (dump row, target) with the row's share 1 / n_links; repeats kept."""
    return links.where(F.col("n_links") > 0).select(
        "title", F.explode("targets").alias("target"), (F.lit(1.0) / F.col("n_links")).alias("share")
    )


def article_ranks(links: DataFrame, n: int, rounds: int = 10, a: float = 0.15) -> DataFrame:
    """Rank titles: a row sends its title's rank, or 1/n if the title is unranked, over its links.

    Only titles that receive something hold a rank after a round:
    a/n + (1 - a) * received.
    """
    edges = bucketed(_link_rows(links), "title")
    start = links.select("title").distinct().withColumn("rank", F.lit(1.0 / n))

    def step(ranks: DataFrame, _i: int) -> DataFrame:
        sent = edges.join(ranks, "title", "left").select(
            "target", (F.coalesce(F.col("rank"), F.lit(1.0 / n)) * F.col("share")).alias("x")
        )
        return sent.groupBy(F.col("target").alias("title")).agg(
            (F.lit(a / n) + F.lit(1 - a) * F.sum("x")).alias("rank")
        )

    ranks, _ = iterate(start, step, rounds)
    return ranks


def article_pagerank(
    spark: SparkSession, data_dir: str, rounds: int = 10, threshold: float = 0.0, a: float = 0.15
) -> DataFrame:
    dump = read_table(spark, data_dir, "article_dump")
    links = checkpoint(article_links(dump))
    n = links.count()
    return article_ranks(links, n, rounds, a).where(F.col("rank") >= threshold)


def superstep_ranks(links: DataFrame, supersteps: int = 10) -> DataFrame:
    """Vertex-program PageRank: one vertex per title; a vertex without messages keeps its rank."""
    verts = checkpoint(links.select("title").distinct())
    n = verts.count()
    outdeg = links.groupBy("title").agg(F.sum("n_links").alias("_out"))
    edges = bucketed(
        links.where(F.col("n_links") > 0)
        .select("title", F.explode("targets").alias("target"))
        .join(outdeg, "title")
        .join(verts.select(F.col("title").alias("target")), "target", "left_semi"),
        "title",
    )

    def step(ranks: DataFrame, _i: int) -> DataFrame:
        msgs = edges.join(ranks, "title").groupBy(F.col("target").alias("title")).agg(
            F.sum(F.col("rank") / F.col("_out")).alias("_in")
        )
        return ranks.join(msgs, "title", "left").select(
            "title",
            F.when(F.col("_in").isNull(), F.col("rank"))
            .otherwise(F.lit(0.15 / n) + F.lit(0.85) * F.col("_in")).alias("rank"),
        )

    ranks, _ = iterate(verts.withColumn("rank", F.lit(1.0 / n)), step, supersteps)
    return ranks


def article_pagerank_supersteps(spark: SparkSession, data_dir: str, supersteps: int = 10) -> DataFrame:
    links = checkpoint(article_links(read_table(spark, data_dir, "article_dump")))
    return superstep_ranks(links, supersteps)


# ---------------------------------------------------------------- link audit

def click_depths(edges: DataFrame, start: DataFrame) -> DataFrame:
    """Fewest links from any title of ``start`` to each title that can be reached: title, depth.

    Each round follows only the links of the titles found in the round before.
    """
    edges = bucketed(edges, "title")
    found = newest = checkpoint(start.select("title", F.lit(0).alias("depth")))
    depth = 0
    while not newest.isEmpty():
        depth += 1
        targets = edges.join(newest, "title", "left_semi").select(F.col("target").alias("title")).distinct()
        newest = checkpoint(targets.join(found, "title", "left_anti").withColumn("depth", F.lit(depth)))
        found = found.unionByName(newest)
        if depth % 10 == 0:  # one table instead of a union that grows with the depth
            found = checkpoint(found)
    return found


def link_audit(dump: DataFrame, out: str, start: Sequence[str] | None = None, hubs: int = 10) -> DataFrame:
    """One row per title: its distinct targets, how many are dead, how many articles link to it, and its depth.

    A target is dead if no article has its title.  Depth counts the links to
    follow from the titles ``start``, by default the ``hubs`` titles that most
    other articles link to; it is null where no path leads.  Writes each dead
    link once to ``out``/dead_links (title, target), and the numbers of dead
    links, of articles without links to them and of unreachable ones to
    ``out``/report.  Rows without a title are no article.
    """
    spark = dump.sparkSession
    links = checkpoint(article_links(dump.where(F.col("title").isNotNull())).select("title", "targets"))
    titles = checkpoint(links.select("title").distinct())
    edges = checkpoint(links.select("title", F.explode("targets").alias("target")).distinct())
    known = titles.withColumnRenamed("title", "target")
    edges.join(known, "target", "left_anti").select("title", "target").write.parquet(f"{out}/dead_links")
    dead = spark.read.schema(edges.schema).parquet(f"{out}/dead_links")
    live = edges.join(known, "target", "left_semi").select("title", "target")

    sent = edges.groupBy("title").agg(F.count(F.lit(1)).alias("n_targets"))
    lost = dead.groupBy("title").agg(F.count(F.lit(1)).alias("n_dead"))
    received = edges.where("title <> target").groupBy(F.col("target").alias("title")).agg(F.count(F.lit(1)).alias("n_linked_from"))
    counts = checkpoint(titles.join(sent, "title", "left").join(lost, "title", "left").join(received, "title", "left").fillna(0))
    if start is None:
        first = counts.orderBy(F.desc("n_linked_from"), F.asc("title")).limit(hubs)
    else:
        first = titles.where(F.col("title").isin(*start))
    audit = checkpoint(counts.join(click_depths(live, first), "title", "left"))
    audit.agg(
        F.coalesce(F.sum("n_dead"), F.lit(0)).alias("dead_links"),
        F.count_if(F.col("n_linked_from") == 0).alias("never_linked"),
        F.count_if(F.col("depth").isNull()).alias("unreachable"),
    ).write.json(f"{out}/report")
    return audit


def audit_article_links(spark: SparkSession, data_dir: str, start: Sequence[str] | None = None, out: str | None = None) -> DataFrame:
    return link_audit(read_table(spark, data_dir, "article_dump"), out or output_dir(spark, "audit_article_links"), start)
