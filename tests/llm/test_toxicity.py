"""The toxicity lexicon against plain edit distances, and scores of held-out documents."""

from __future__ import annotations

import random

from cartwheel.llm import toxicity


def _one_edit(term):
    """All words that one edit makes of a term, over a small alphabet."""
    cuts = [(term[:i], term[i:]) for i in range(len(term) + 1)]
    made = {a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    return (made | {a + c + b[1:] for a, b in cuts if b for c in "abcd"} | {a + c + b for a, b in cuts for c in "abcd"}) - {term}


def test_the_automaton_finds_every_term_within_one_edit():
    draw = random.Random(6)
    terms = {"".join(draw.choice("abcd") for _ in range(draw.randint(4, 8))) for _ in range(60)}
    lexicon = toxicity.Lexicon(dict.fromkeys(terms, 1.0))
    near = {t: _one_edit(t) for t in terms if len(t) > 4}
    words = {w for some in near.values() for w in some} | {"".join(draw.choice("abcd") for _ in range(draw.randint(0, 9))) for _ in range(2000)}
    for word in words - terms:
        assert lexicon.near(word) == min((t for t, some in near.items() if word in some), default=None), word


def test_quotations_count_less_than_abuse(spark):
    # Insults and ordinary sentences, made up for the test.
    draw = random.Random(1)
    plain = "the river runs past old houses while people walk along slowly under green trees and talk about weather".split()
    rows = []
    for i in range(300):
        words = [draw.choice(plain) for _ in range(30)]
        if i % 3 == 0:
            words[5], words[20] = "dumbhead", draw.choice(["gromblix", "gromblor", "gromblat", "gromblum"])
        rows.append((" ".join(words), int(i % 3 == 0)))
    scorer = toxicity.train(spark.createDataFrame([*rows, (None, 0), ("x", None), ("y", 7)], "text string, label int"))
    assert set(scorer.lexicon.weights) == {"dumbhead", "grombl"}
    value = lambda text: scorer(text)[0]
    walk = " ".join(plain)
    assert value(f"{walk} gromblix dumbhead") > 0.9 > 0.1 > value(walk)
    assert value(f"{walk} DUMBHAED dumbheed {walk}") > 0.5
    said, meant = f'{walk} they wrote "dumbhead" on a wall', f"{walk} you are a dumbhead on a wall"
    assert value(said) < value(meant)
    assert [(said[a:b], *more) for a, b, *more in scorer(said)[1]] == [("dumbhead", "dumbhead", False, True)]


def test_scores_of_all_rows(spark, docs, no_docs, rows):
    nothing = toxicity.train(spark.createDataFrame([], "text string, label int"))
    assert {r["score"] for r in toxicity.score(docs, nothing).collect()} == {0.5}
    assert sorted(repr(r["doc_id"]) for r in toxicity.score(docs, nothing).collect()) == sorted(repr(r[0]) for r in rows)
    assert toxicity.score(no_docs, nothing).count() == 0


def test_accuracy_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    judged = toxicity.scored_documents(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["toxic"] for r in judged) >= 0.95 * len(judged) > 50
