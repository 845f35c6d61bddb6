"""The link audit against a plain search over a made-up article dump."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pytest

from cartwheel.functions.xml import link_targets
from cartwheel.plans import articles
from tables import write_tables


def _body(targets) -> str:
    return "<a>" + "".join(f"<link><target>{t}</target></link>" for t in targets) + "</a>"


@pytest.mark.parametrize("start", [None, ["t3", "t30", "no article"], []])
def test_link_audit(spark, tmp_path, start):
    draw = np.random.default_rng(6)
    # a chain of 14 articles hangs off t0; targets from t40 on are no articles
    links = {f"t{i}": [f"t{int(t)}" for t in draw.integers(0, 50, draw.integers(0, 4))] for i in range(40)}
    links["t0"] = ["c0", "c0", "t0"]
    links |= {f"c{i}": [f"c{i + 1}"] for i in range(14)}
    rows = [(title, _body(targets)) for title, targets in links.items()] + [("t1", None), ("t1", _body(["t2"])), ("t2", "<a><link>"), (None, _body(["t9"]))]
    links["t1"] = links["t1"] + ["t2"]

    linked = {t: sum(t in targets for title, targets in links.items() if title != t) for t in links}
    ahead = sorted(links, key=lambda t: (-linked[t], t))[:10] if start is None else [t for t in start if t in links]
    depth = dict.fromkeys(ahead, 0)
    while ahead:
        title = ahead.pop(0)
        for target in links[title]:
            if target in links and target not in depth:
                depth[target] = depth[title] + 1
                ahead.append(target)
    want = {(t, len(set(to)), len(set(to) - links.keys()), linked[t], depth.get(t)) for t, to in links.items()}

    out = str(tmp_path / "out")
    found = articles.audit_article_links(spark, write_tables(spark, str(tmp_path), article_dump=rows), start, out).collect()
    assert len(found) == len(links) and set(map(tuple, found)) == want
    dead = [tuple(r) for r in spark.read.parquet(f"{out}/dead_links").collect()]
    assert sorted(dead) == sorted({(title, t) for title, to in links.items() for t in to if t not in links})
    (report,) = [json.loads(f.read_text()) for f in Path(out, "report").glob("part-*") if f.stat().st_size]
    assert report == {"dead_links": len(dead), "never_linked": sum(not n for n in linked.values()), "unreachable": len(links) - len(depth)}


def test_links_of_deeply_nested_bodies():
    deep = 5000
    body = "<a>" * deep + "<link><target>x<b>y</b></target><c><target>z</target></c></link><target>no</target>" + "</a>" * deep
    assert link_targets(body) == ["xy", "z"]
