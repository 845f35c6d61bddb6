"""Rules of the shopping and visit jobs on small made-up logs."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from itertools import permutations
from pathlib import Path

import numpy as np

from cartwheel.plans import shopping, traffic
from cartwheel.sources.tables import SCHEMAS
from tables import write_tables

T0 = dt.datetime(2014, 12, 1)


def test_large_baskets_are_split_without_losing_a_pair(spark):
    draw = np.random.default_rng(4)
    baskets = {u: sorted(draw.choice(40, size, replace=False).tolist()) for u, size in enumerate([40, 25, 1, 3, 3, 9])}
    rows = [(str(u), f"p{p:02}") for u, basket in baskets.items() for p in basket]
    both = Counter(pair for basket in baskets.values() for pair in permutations(basket, 2))
    owners = Counter(p for basket in baskets.values() for p in basket)
    expected = set()
    for a in owners:
        others = sorted((-n, b) for (x, b), n in both.items() if x == a)[:4]
        expected |= {(f"p{a:02}", rank, f"p{b:02}", -n, -n / owners[a]) for rank, (n, b) in enumerate(others, 1)}
    frame = spark.createDataFrame(rows, "user_id string, prod_id string")
    for block in (3, 500):
        assert set(map(tuple, shopping.bought_together(frame, 4, block).collect())) == expected


def test_delays_from_cart_to_purchase(spark, tmp_path):
    # (user, item, action, hour)
    log = [(1, 1, 3, 5), (1, 1, 3, 5), (1, 1, 4, 5), (1, 1, 4, 5), (1, 1, 3, 6), (1, 1, 4, 30), (2, 1, 4, 1), (2, 1, 3, 2), (2, 2, 4, 3), (2, 1, 1, 9)]
    rows = [(u, i, a, None, 1, f"2014-12-0{1 + h // 24} {h % 24}", T0) for u, i, a, h in log]
    found = shopping.cart_purchase_delay(spark, write_tables(spark, str(tmp_path), user_actions=rows)).collect()
    assert set(map(tuple, found)) == {(0, 2, 0.5), (24, 1, 0.25), (None, 1, 0.25)}


def test_visits_end_after_more_than_the_gap(spark):
    minutes = [0, 30, 60, 60, 91, 121, 151.5]
    views = [(url, 200, 1, user, T0 + dt.timedelta(minutes=m)) for user in (1, None) for m, url in zip(minutes, "bcdaeff")]
    found = traffic.visits_of(spark.createDataFrame(views, SCHEMAS["web_views"])).where("user_id = 1").orderBy("visit_start").collect()
    at = lambda m: T0 + dt.timedelta(minutes=m)
    assert [tuple(r)[1:] for r in found] == [(at(0), at(60), 4, 4, "b", "a"), (at(91), at(121), 2, 2, "e", "f"), (at(151.5), at(151.5), 1, 1, "f", "f")]
    assert traffic.visits_of(spark.createDataFrame(views, SCHEMAS["web_views"])).count() == 6


def test_a_funnel_takes_its_steps_in_order(spark):
    draw = np.random.default_rng(8)
    # one visit per user; many views share their time
    visits = {u: [("abcx"[draw.integers(4)], int(draw.integers(6))) for _ in range(draw.integers(1, 7))] for u in range(150)}
    views = [(url, 200, 1, u, T0 + dt.timedelta(minutes=minute)) for u, visit in visits.items() for url, minute in visit for _ in range(2)]
    in_order = lambda visit, path: any(
        "".join(url for url, _ in chosen) == path and all(x[1] <= y[1] for x, y in zip(chosen, chosen[1:])) for chosen in permutations(visit, len(path))
    )
    n = [150] + [sum(in_order(visit, "cab"[:k]) for visit in visits.values()) for k in (1, 2, 3)]
    frame = spark.createDataFrame(views, SCHEMAS["web_views"])
    found = traffic.funnel_of(frame, ["c", "a", "b"]).orderBy("step").collect()
    assert n[3] > 0 and [tuple(r) for r in found] == [(k, "cab"[k - 1], n[k], n[k] / 150, n[k] / n[k - 1]) for k in (1, 2, 3)]
    # the second step is only reached within the same visit
    apart = [("a", 200, 1, 1, T0), ("b", 200, 1, 1, T0 + dt.timedelta(minutes=31))]
    assert [r["n_visits"] for r in traffic.funnel_of(spark.createDataFrame(apart, SCHEMAS["web_views"]), "ab").orderBy("step").collect()] == [1, 0]
    empty = traffic.funnel_of(frame.limit(0), ["a", "b"]).orderBy("step").collect()
    assert [tuple(r) for r in empty] == [(1, "a", 0, None, None), (2, "b", 0, None, None)]


def test_the_forecast_uses_nothing_of_the_day_it_forecasts(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    top = shopping.next_day_purchases(spark, sf001, out=out).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 1001)) and len({(r["user_id"], r["item_id"]) for r in top}) == 1000
    scores = [r["score"] for r in top]
    assert all(map(math.isfinite, scores)) and scores == sorted(scores, reverse=True)
    report = json.loads("".join(f.read_text() for f in Path(out, "report").glob("part-*")))
    assert report["hits"] == sum(r["bought"] for r in top) and report["candidates"] > 1000
    # without the rows of the day itself the list is the same, but nothing is bought
    table = spark.read.parquet(f"{sf001}/user_actions.parquet")
    table.where("time IS NULL OR NOT contains(time, '2014-12-18')").write.parquet(f"{tmp_path}/user_actions.parquet")
    spark.read.parquet(f"{sf001}/catalog_items.parquet").write.parquet(f"{tmp_path}/catalog_items.parquet")
    again = shopping.next_day_purchases(spark, str(tmp_path)).orderBy("rank").collect()
    pairs = lambda rows: {(r["user_id"], r["item_id"]) for r in rows}
    assert pairs(again) == pairs(top) and not any(r["bought"] for r in again)


def test_a_forecast_without_history_is_empty(spark, tmp_path):
    assert shopping.next_day_purchases(spark, write_tables(spark, str(tmp_path), user_actions=[], catalog_items=[])).count() == 0
