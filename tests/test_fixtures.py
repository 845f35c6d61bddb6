"""Small hand-made cases that pin down each decision of the behaviour and graph jobs."""

from __future__ import annotations

import datetime as dt

import pytest

from cartwheel.plans import articles, behavior, graph
from tables import write_tables

# (event_id, user, item, action, category, hour) of a made-up behaviour log
EVENTS = [
    (1, 1, 10, 3, 100, 1), (2, 1, 10, 4, 100, 1), (3, 1, 11, 4, 100, 2), (4, 1, 11, 3, 100, 3),
    (5, 1, 12, 3, 200, 4), (6, 1, 12, 3, 200, 5), (7, 2, 10, 1, 100, 1), (8, 2, 11, 1, 100, 1),
    (9, 2, 11, 1, 100, 2), (10, 2, 99, 3, 200, 3), (11, 3, 13, 4, 300, 1), (12, 3, 10, 2, 100, 2),
]
CATALOG = [(10, None, 100), (10, "g", 100), (11, None, 100), (12, None, 200), (13, None, 300)]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    rows = [
        (u, i, a, None, c, f"2014-12-01 {h}", dt.datetime(2014, 12, 1, h, 0, e))
        for e, u, i, a, c, h in EVENTS
    ]
    return write_tables(spark, folder, user_actions=rows, catalog_items=CATALOG)


def test_pair_counts_drop_single_views(spark, shop):
    pairs = {(r.user_id, r.item_id) for r in behavior.user_item_behavior_set(spark, shop).collect()}
    assert len(pairs) == 7 and (2, 10) not in pairs


def test_top_candidates_rank_numerically_and_ignore_repeated_listings(spark, shop):
    got = [(r.user_id, r.item_id, r.score_tenths) for r in behavior.top_candidates(spark, shop).orderBy("rank").collect()]
    assert got == [(1, 12, 10), (2, 11, 2), (3, 10, 2), (1, 10, -45), (1, 11, -45), (3, 13, -50)]


def test_abandoned_carts_same_hour_buy_cancels_earlier_does_not(spark, shop):
    got = sorted((r.user_id, r.item_id) for r in behavior.abandoned_carts(spark, shop).collect())
    assert got == [(1, 11), (1, 12), (1, 12)]


def test_first_unbought_cart(spark, shop):
    assert [(r.user_id, r.item_id) for r in behavior.first_unbought_cart(spark, shop).collect()] == [(1, 12)]


def test_conversion_ratios(spark, shop):
    users = {r.user_id: r.ratio for r in behavior.user_conversion(spark, shop).collect()}
    assert users == {1: 0.5, 2: 0.0, 3: 0.0}
    cats = {r.item_category: r.ratio for r in behavior.category_conversion(spark, shop).collect()}
    assert cats == {100: 1.0, 200: 0.0, 300: None}


def test_invalid_rows_are_quarantined(spark, tmp_path):
    # made-up raw rows: one valid, the rest with bad codes or bad time text
    t = dt.datetime(2014, 12, 1)
    rows = [
        (1, 1, 1, None, 1, " 2014-12-01 7 ", t), (1, 1, 5, None, 1, "2014-12-01 07", t),
        (1, 1, None, None, 1, "2014-12-01 07", t), (1, 1, 1, None, 1, "2014-02-30 07", t),
        (1, 1, 1, None, 1, "2014-12-01 24", t), (1, 1, 1, None, 1, "\\N", t), (1, 1, 1, None, 1, None, t),
        (1, 1, 1, None, 1, "2014/12/01 07", t),
    ]
    folder = write_tables(spark, str(tmp_path), user_actions=rows)
    report = {}
    valid = behavior.clean_user_actions(spark, folder, out=str(tmp_path / "out"), report=report)
    assert [r.event_hour for r in valid.collect()] == [dt.datetime(2014, 12, 1, 7)]
    assert report == {"valid": 1, "quarantined": 7}


def test_ranking_areas_count_ties_as_half(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (0, 0), (0, 0)], "score int, label int")
    r = behavior.ranking_areas(df).first()
    # positives at 2 and 1; negatives at 1, 0, 0: pairs won 1 + 1 + 1 + 0.5 + 1 + 1 = 5.5 of 6
    assert r.area_under_roc == pytest.approx(5.5 / 6)
    assert (r.n_pos, r.n_neg) == (2, 3)
    # thresholds 2, 1, 0: (recall, precision) = (0.5, 1), (1, 2/3), (1, 0.4), starting at (0, 1)
    assert r.area_under_pr == pytest.approx(0.5 * 1 + 0.5 * (1 + 2 / 3) / 2 + 0)


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def test_pagerank_forms_differ_on_a_chain(spark):
    chain = _edges(spark, [(1, 2), (2, 3)])
    simple = {r.id: r.rank for r in graph.pagerank_simple_of(chain, 2).collect()}
    assert simple == pytest.approx({3: 1.0})
    full = {r.id: r.rank for r in graph.pagerank_of(chain, 2).collect()}
    assert full == pytest.approx({1: 0.15, 2: 0.2775, 3: 1.0})


def test_article_pagerank_forms_on_a_chain(spark):
    def body(t):
        return f"<article><links><link><target>{t}</target></link></links></article>" if t else "<article/>"

    dump = spark.createDataFrame([("1", body("2")), ("2", body("3")), ("3", body(None))], "title string, body string")
    links = articles.article_links(dump)
    ranks = {r.title: r.rank for r in articles.article_ranks(links, 3, rounds=2).collect()}
    assert ranks == pytest.approx({"2": 1 / 3, "3": 1 / 3})
    steps = {r.title: r.rank for r in articles.superstep_ranks(links, 2).collect()}
    assert steps == pytest.approx({"1": 1 / 3, "2": 1 / 3, "3": 1 / 3})


def test_ranks_do_not_pass_through_the_driver(spark):
    edges = _edges(spark, [(1, 2), (2, 3)])
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        settled = {r.id: r.rank for r in graph.pagerank_of(edges, tolerance=0.001).collect()}
        simple = graph.pagerank_simple_of(edges, 2).count()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert simple == 1 and settled == pytest.approx({1: 0.15, 2: 0.2775, 3: 0.385875})


def test_components_triangles_and_closure(spark):
    e = _edges(spark, [(1, 2), (2, 3), (3, 1), (4, 5), (4, 5), (5, 5)])
    comps = {r.id: r.component for r in graph.components_of(e).collect()}
    assert comps == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4}
    tri = {r.id: r.triangles for r in graph.triangles_of(e).collect()}
    assert tri == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0}
    closure = {(r.src, r.dst) for r in graph.closure_of(e).collect()}
    assert len(closure) == 11 and {(1, 1), (2, 2), (3, 3), (5, 5), (4, 5)} <= closure


def test_closure_unfolds_components(spark):
    ring = [(i, (i + 1) % 9) for i in range(9)]
    links = [*ring, (5, 2), (4, 20), (20, 21), (21, 20), (12, 2), (12, 71), (71, 72), (72, 72), (72, 72)]
    after = {v: {b for a, b in links if a == v} for v in {v for link in links for v in link}}
    reached = {}
    for v in after:
        reached[v], ahead = set(), set(after[v])
        while ahead:
            reached[v] |= ahead
            ahead = {b for a in ahead for b in after[a]} - reached[v]
    components = {r.id: r.component for r in graph.strong_components_of(_edges(spark, links)).collect()}
    assert components == {v: min([v, *(w for w in reached[v] if v in reached[w])]) for v in after}
    pairs = [(r.src, r.dst) for r in graph.closure_of(_edges(spark, links), block=4).collect()]
    assert sorted(pairs) == sorted((v, w) for v in after for w in reached[v])


def test_link_extraction_tolerates_bad_xml():
    from cartwheel.functions.xml import link_targets

    good = "<a><link><target>x &amp; y</target></link><target>no</target><link><target>z</target></link></a>"
    assert link_targets(good) == ["x & y", "z"]
    assert link_targets("<a><link><target>x</target>") == []
    assert link_targets("\\N") == [] and link_targets(None) == []
