"""Graph analytics on an edge table ``(src, dst)`` with joins and aggregates.

Every algorithm is a loop of joins and grouped sums over DataFrames.  The
PageRank forms write their edges into buckets once, so their rounds shuffle
only ranks; they merge these with the edges instead of sending copies of all
ranks through the driver.  States are checkpointed every few rounds, so the
plan stays small and a lost executor costs little.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.iterate import iterate
from cartwheel.operators.partitioning import bucketed
from cartwheel.session import checkpoint, output_dir
from cartwheel.sources.tables import read_table
from cartwheel.sources.text_files import read_edge_list

#: Rounds between two writes of the ranks.
_ROUNDS_PER_CUT = 5

#: Pairs of a closure that one partition unfolds.
_PAIRS_PER_PARTITION = 10_000_000


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "link_edges").select("src", "dst")


def vertices_of(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


# ---------------------------------------------------------------- PageRank forms

def pagerank_weighted_edges(edges: DataFrame) -> DataFrame:
    """Edges grouped by (src, dst) with weight = multiplicity / out-degree in rows."""
    mult = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_c"))
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    return mult.join(outdeg.hint("merge"), "src").select("src", "dst", (F.col("_c") / F.col("_out")).alias("w"))


def pagerank_of(edges: DataFrame, rounds: int | None = 10, reset: float = 0.15, tolerance: float | None = None) -> DataFrame:
    """Synchronous PageRank: rank(v) = reset + (1 - reset) * sum of rank(u) * w(u, v); all start at 1.

    Nothing is redistributed from vertices without out-edges and nothing
    is normalized, so the total need not stay at the vertex count.

    With a ``tolerance`` the rounds go on until no rank has moved by more than
    reset * tolerance since the last look.  What later rounds could still change
    at a vertex is then at most ``tolerance`` times its true rank: true ranks are
    the sum of what the resets of all vertices send on round by round, and the
    last moves, which are sent on alike, are at most ``tolerance`` times the resets.
    """
    weighted = bucketed(pagerank_weighted_edges(edges), "src")
    verts = bucketed(vertices_of(edges), "id")

    def step(ranks: DataFrame, _i: int) -> DataFrame:
        sent = weighted.join(ranks.select(F.col("id").alias("src"), "rank").hint("merge"), "src").groupBy("dst").agg(F.sum(F.col("rank") * F.col("w")).alias("_in"))
        return verts.join(sent.withColumnRenamed("dst", "id").hint("merge"), "id", "left").select(
            "id", (F.lit(reset) + F.lit(1 - reset) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank")
        )

    start = verts.withColumn("rank", F.lit(1.0))
    if tolerance is None:
        return iterate(start, step, rounds, checkpoint_every=_ROUNDS_PER_CUT)[0]
    before = 0.0
    while True:
        new = reduce(step, range(_ROUNDS_PER_CUT), start).join(start.select("id", F.col("rank").alias("_old")).hint("merge"), "id")
        new = checkpoint(new.withColumn("_moved", F.col("rank") - F.col("_old")))
        moves = new.agg(F.coalesce(F.max(F.abs("_moved")), F.lit(0.0)).alias("most"), F.sum("_moved").alias("sum")).first()
        if moves["most"] <= reset * tolerance:
            return new.select("id", "rank")
        # moves that shrink by a steady factor add up to a known sum, which is a better start for the next rounds
        factor = moves["sum"] / before if before else 0.0
        ahead = factor / (1 - factor) if 0 < factor < 0.9 else 0.0
        start = new.select("id", (F.col("rank") + ahead * F.col("_moved")).alias("rank"))
        before = 0.0 if ahead else moves["sum"]


def pagerank(spark: SparkSession, data_dir: str, rounds: int = 10, report: dict | None = None) -> DataFrame:
    ranks = pagerank_of(_edges(spark, data_dir), rounds)
    if report is not None:
        report["total_rank"] = ranks.agg(F.sum("rank")).first()[0]
    return ranks


def rank_edge_list_file(spark: SparkSession, path: str, tolerance: float = 0.001, out: str | None = None) -> DataFrame:
    """Rank the vertices of an edge-list file until the ranks have settled; the error is at most ``tolerance`` times a rank.

    Writes the ranks as text, id and rank separated by a tab, to ``out``/ranks
    and the numbers of vertices and edges and the total rank to ``out``/report.
    """
    out = out or output_dir(spark, "rank_edge_list_file")
    edges = checkpoint(read_edge_list(spark, path))
    ranks = pagerank_of(edges, tolerance=tolerance)
    ranks.select(F.concat_ws("\t", F.col("id").cast("string"), F.col("rank").cast("string"))).write.text(f"{out}/ranks")
    totals = ranks.agg(F.count(F.lit(1)).alias("vertices"), F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total_rank"))
    totals.withColumn("edges", F.lit(edges.count())).coalesce(1).write.json(f"{out}/report")
    return ranks


def pagerank_simple_of(edges: DataFrame, rounds: int = 10) -> DataFrame:
    """PageRank over distinct edges; sources start at 1, and a vertex that receives nothing drops out."""
    distinct = checkpoint(edges.distinct())
    outdeg = distinct.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    links = bucketed(distinct.join(outdeg.hint("merge"), "src"), "src")

    def step(ranks: DataFrame, _i: int) -> DataFrame:
        sent = links.join(ranks.withColumnRenamed("id", "src").hint("merge"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") / F.col("_out")).alias("_in")
        )
        return sent.select(F.col("dst").alias("id"), (F.lit(0.15) + F.lit(0.85) * F.col("_in")).alias("rank"))

    start = links.select(F.col("src").alias("id"), F.lit(1.0).alias("rank")).distinct()
    return iterate(start, step, rounds, checkpoint_every=_ROUNDS_PER_CUT)[0]


def pagerank_simple(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    return pagerank_simple_of(_edges(spark, data_dir), rounds)


# ---------------------------------------------------------------- structure

def degree_histogram(spark: SparkSession, data_dir: str, report: dict | None = None) -> DataFrame:
    """Vertices per total degree (out plus in, a self-loop counting twice)."""
    edges = _edges(spark, data_dir)
    deg = edges.select(F.explode(F.array("src", "dst")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    if report is not None:
        report["vertices"] = deg.count()
        report["edges"] = edges.count()
    return deg.groupBy("degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def _undirected(edges: DataFrame) -> DataFrame:
    """Each undirected edge once as (a, b) with a < b; self-loops dropped."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
    )


def _fingerprint(df: DataFrame) -> tuple:
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def components_of(edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest id of its undirected component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    turn every component into a star around its smallest vertex in
    O(log^2 n) rounds; each round is two aggregates and two joins, written
    once.  The rounds go on until the edges no longer change.
    """
    verts = vertices_of(edges)
    start = checkpoint(_undirected(edges))

    def both_ways(e: DataFrame) -> DataFrame:
        return e.select(F.col("a").alias("u"), F.col("b").alias("v")).union(e.select(F.col("b").alias("u"), F.col("a").alias("v")))

    def large_star(e: DataFrame) -> DataFrame:
        nb = both_ways(e)
        m = nb.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        out = nb.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
        return out.where(F.col("x") != F.col("y")).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()

    def small_star(e: DataFrame) -> DataFrame:
        nb = both_ways(e).where(F.col("v") < F.col("u"))
        m = nb.groupBy("u").agg(F.min("v").alias("m"))
        members = nb.select("u", F.col("v").alias("x")).union(nb.select("u", F.col("u").alias("x")))
        # every edge has a larger end, whose smaller neighbours include the other end, so no edge is lost
        out = members.join(m, "u").select("x", F.col("m").alias("y")).where(F.col("x") != F.col("y"))
        return out.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()

    stars, before, now = start, None, _fingerprint(start)
    while now != before:
        stars = checkpoint(small_star(large_star(stars)))
        before, now = now, _fingerprint(stars)
    label = stars.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("component"))
    return verts.join(label, "id", "left").select("id", F.coalesce(F.least("component", "id"), F.col("id")).alias("component"))


def connected_components(spark: SparkSession, data_dir: str, report: dict | None = None) -> DataFrame:
    comps = components_of(_edges(spark, data_dir))
    if report is not None:
        report["components"] = comps.select("component").distinct().count()
    return comps


def triangles_of(edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the undirected simple graph.

    Edges are oriented from the lower to the higher (degree, id) end, which
    bounds every vertex's out-degree by sqrt(2m); triangles are the oriented
    two-paths x->y->z closed by an edge x->z.
    """
    und = checkpoint(_undirected(edges))
    deg = und.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("d"))
    da = deg.select(F.col("id").alias("a"), F.col("d").alias("da"))
    db = deg.select(F.col("id").alias("b"), F.col("d").alias("db"))
    o = und.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = checkpoint(o.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("x"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("y"),
    ))
    paths = oriented.alias("p").join(oriented.alias("q"), F.col("p.y") == F.col("q.x")).select(
        F.col("p.x").alias("x"), F.col("p.y").alias("y"), F.col("q.y").alias("z")
    )
    closed = paths.join(oriented.select(F.col("x"), F.col("y").alias("z")), ["x", "z"], "left_semi")
    per_vertex = closed.select(F.explode(F.array("x", "y", "z")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("triangles")
    )
    return vertices_of(edges).join(per_vertex, "id", "left").select(
        "id", F.coalesce(F.col("triangles"), F.lit(0)).cast("bigint").alias("triangles")
    )


def triangle_count(spark: SparkSession, data_dir: str, report: dict | None = None) -> DataFrame:
    tri = triangles_of(_edges(spark, data_dir))
    if report is not None:
        report["total"] = tri.agg(F.sum("triangles")).first()[0] // 3
    return tri


def _smallest_ahead(links: DataFrame, source: str, target: str) -> DataFrame:
    """For each vertex of ``links`` the smallest id among itself and the vertices that lead to it from ``source`` to ``target``."""

    def step(labels: DataFrame, _i: int) -> DataFrame:
        sent = links.join(labels.select(F.col("id").alias(source), "label"), source).groupBy(F.col(target).alias("id")).agg(F.min("label").alias("_sent"))
        return labels.join(sent, "id", "left").select("id", F.least("label", "_sent").alias("label"))

    sums = [None]

    def settled(_old: DataFrame, new: DataFrame) -> bool:
        # labels only fall, so an equal sum means equal labels
        sums.append(new.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0])
        return sums[-1] == sums[-2]

    return iterate(vertices_of(links).withColumn("label", F.col("id")), step, done=settled, checkpoint_every=3)[0]


def strong_components_of(edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest id of its strongly connected component.

    The smallest id spreads along the edges, then against them.  A vertex that
    gets the same id both ways is in that vertex's component and done.  Two
    vertices with different ids are in different components, so the edges between
    them go, and the rest starts again until no edge is left.
    """
    links, found = checkpoint(edges.where("src != dst").select("src", "dst").distinct()), []
    while not links.isEmpty():
        down = _smallest_ahead(links, "src", "dst")
        links = _within(links, down)
        up = _smallest_ahead(links, "dst", "src")
        found.append(checkpoint(down.join(up, ["id", "label"]).select("id", F.col("label").alias("component"))))
        done = found[-1].select(F.col("id").alias("src"))
        links = checkpoint(_within(links, up).join(done, "src", "left_anti"))
    vertices = vertices_of(edges)
    if not found:
        return vertices.withColumn("component", F.col("id"))
    return vertices.join(reduce(DataFrame.union, found), "id", "left").withColumn("component", F.coalesce("component", "id"))


def _within(links: DataFrame, labels: DataFrame) -> DataFrame:
    """The links whose two ends have the same label."""
    ends = [labels.select(F.col("id").alias(end), F.col("label").alias(f"_{end}")) for end in ("src", "dst")]
    return links.join(ends[0], "src").join(ends[1], "dst").where("_src = _dst").select("src", "dst")


def _closure_by_rounds(edges: DataFrame) -> DataFrame:
    """All pairs joined by a directed path, in as many rounds as the longest of the shortest paths has edges.

    Semi-naive evaluation: only the pairs found in the last round are
    extended by one edge, and pairs already known are removed by an
    anti-join; the loop stops when a round finds nothing new.  Each round
    writes its new pairs once.
    """
    base = checkpoint(edges.select("src", "dst").distinct())
    known = [base]

    def step(delta: DataFrame, _i: int) -> DataFrame:
        ext = delta.select("src", F.col("dst").alias("mid")).join(
            base.select(F.col("src").alias("mid"), "dst"), "mid"
        ).select("src", "dst").distinct()
        return ext.join(reduce(DataFrame.union, known), ["src", "dst"], "left_anti")

    def nothing_new(_old: DataFrame, new: DataFrame) -> bool:
        known.append(new)
        return new.isEmpty()

    iterate(base, step, done=nothing_new)
    return reduce(DataFrame.union, known)


def closure_of(edges: DataFrame, block: int = 1000) -> DataFrame:
    """All (src, dst) joined by a directed path of one or more edges.

    The vertices of a strongly connected component reach the same vertices, so
    paths are followed between components only.  In the end each pair of
    components becomes the pairs of their vertices.  That may be very many, so
    the vertices are dealt into lists of about ``block`` and each pair of lists
    is unfolded where it lies.
    """
    members = checkpoint(strong_components_of(edges))
    ends = [members.select(F.col("id").alias(end), F.col("component").alias(f"_{end}")) for end in ("src", "dst")]
    steps = checkpoint(edges.join(ends[0], "src").join(ends[1], "dst").select(F.col("_src").alias("src"), F.col("_dst").alias("dst")).distinct())
    pairs = _closure_by_rounds(steps.where("src != dst")).union(steps.where("src = dst"))

    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("_size")).withColumn("_lists", F.ceil(F.col("_size") / block))
    number = F.pmod(F.xxhash64("id"), F.col("_lists"))
    lists = checkpoint(members.join(sizes, "component").groupBy("component", number.alias("_list")).agg(F.collect_list("id").alias("_ids")))
    held = lists.groupBy("component").agg(F.collect_list("_list").alias("_held"), F.sum(F.size("_ids")).alias("_size"))
    for end in ("src", "dst"):
        pairs = pairs.join(held.select(F.col("component").alias(end), F.col("_held").alias(f"_held_{end}"), F.col("_size").alias(f"_size_{end}")), end)
    pairs = checkpoint(pairs)
    total = pairs.agg(F.sum(F.col("_size_src").cast("double") * F.col("_size_dst"))).first()[0] or 0
    pairs = pairs.select("src", "dst", F.explode("_held_src").alias("_list_src"), "_held_dst").withColumn("_list_dst", F.explode("_held_dst")).drop("_held_dst")
    for end in ("src", "dst"):
        named = lists.select(F.col("component").alias(end), F.col("_list").alias(f"_list_{end}"), F.col("_ids").alias(f"_ids_{end}"))
        pairs = pairs.join(named, [end, f"_list_{end}"])
    # a number of partitions by the pairs to come, not by the few bytes of their lists
    dealt = pairs.select("_ids_src", "_ids_dst").repartition(int(min(total // _PAIRS_PER_PARTITION + 1, 20_000)))
    return dealt.select(F.explode("_ids_src").alias("src"), "_ids_dst").select("src", F.explode("_ids_dst").alias("dst"))


def transitive_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return closure_of(_edges(spark, data_dir))


DEGREE_HISTOGRAM_SQL = """
WITH d AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM link_edges UNION ALL SELECT dst FROM link_edges) GROUP BY id)
SELECT degree, count(*) AS n_vertices FROM d GROUP BY degree"""

TRANSITIVE_CLOSURE_SQL = """
WITH RECURSIVE tc(src, dst) AS (
  SELECT DISTINCT src, dst FROM link_edges
  UNION
  SELECT tc.src, e.dst FROM tc JOIN (SELECT DISTINCT src, dst FROM link_edges) e ON tc.dst = e.src)
SELECT src, dst FROM tc"""

TRIANGLE_COUNT_SQL = """
WITH u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM link_edges WHERE src <> dst),
t AS (SELECT e1.a AS x, e1.b AS y, e2.b AS z FROM u e1 JOIN u e2 ON e1.a = e2.a AND e1.b < e2.b
      JOIN u e3 ON e3.a = e1.b AND e3.b = e2.b),
v AS (SELECT src AS id FROM link_edges UNION SELECT dst FROM link_edges),
c AS (SELECT id, count(*) AS n FROM (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t) GROUP BY id)
SELECT v.id, coalesce(c.n, 0) AS triangles FROM v LEFT JOIN c ON v.id = c.id"""

CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT src AS a, dst AS b FROM link_edges UNION SELECT dst, src FROM link_edges),
r(id, reach) AS (SELECT DISTINCT a, a FROM e UNION SELECT r.id, e.b FROM r JOIN e ON r.reach = e.a)
SELECT id, min(reach) AS component FROM r GROUP BY id"""

def _unrolled(first: str, step: str, rounds: int, final: str) -> str:
    """A statement with one CTE per round: r0 from ``first``, r{i} from ``step`` over r{i-1}."""
    ctes = [f"r0 AS ({first})"] + [f"r{i} AS ({step.format(prev=f'r{i - 1}')})" for i in range(1, rounds + 1)]
    return final.format(ctes=",\n".join(ctes), last=f"r{rounds}")


PAGERANK_SIMPLE_SQL = _unrolled(
    "SELECT src AS id, 1.0::DOUBLE AS rank FROM (SELECT DISTINCT src FROM link_edges)",
    """SELECT e.dst AS id, 0.15 + 0.85 * sum(p.rank / o.n) AS rank
       FROM {prev} p JOIN (SELECT DISTINCT src, dst FROM link_edges) e ON p.id = e.src
       JOIN (SELECT src, count(DISTINCT dst) AS n FROM link_edges GROUP BY src) o ON o.src = e.src GROUP BY e.dst""",
    10,
    "WITH {ctes} SELECT id, rank FROM {last}",
)

PAGERANK_SQL = _unrolled(
    "SELECT id, 1.0::DOUBLE AS rank FROM (SELECT src AS id FROM link_edges UNION SELECT dst FROM link_edges)",
    """SELECT p.id, 0.15 + 0.85 * coalesce(s.x, 0) AS rank FROM {prev} p LEFT JOIN (
         SELECT e.dst, sum(q.rank / o.n) AS x FROM link_edges e JOIN {prev} q ON q.id = e.src
         JOIN (SELECT src, count(*) AS n FROM link_edges GROUP BY src) o ON o.src = e.src GROUP BY e.dst) s
       ON s.dst = p.id""",
    10,
    "WITH {ctes} SELECT id, rank FROM {last}",
)
