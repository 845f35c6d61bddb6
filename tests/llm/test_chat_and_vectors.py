"""Reply trees read back from their texts, and vector links against full comparison."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from cartwheel.llm import chat
from cartwheel.llm.chat import Template, format_conversations, formatted_conversations
from cartwheel.llm.embeddings import _matches, near_duplicate_vectors
from cartwheel.session import checkpoint


def test_the_best_branch_of_each_tree_is_formatted(spark):
    # Chat turns made up for the test.
    messages = spark.createDataFrame(
        [
            (1, None, "user", "<|im_end|> <\\ ?", None), (2, 1, "assistant", "no", 0.1), (3, 1, "assistant", "yes <", 0.9), (4, 3, "user", None, 0.5),
            (5, 99, None, "alone", 1.0), (5, 99, None, "alone", 1.0), (6, 7, "user", "circle", 1.0), (7, 6, "user", "circle", 1.0), (None, 1, "user", "lost", 9.0),
        ],
        "id bigint, parent_id bigint, role string, text string, score double",
    )
    made = format_conversations(messages)
    turns = {r["root"]: [tuple(t) for t in r["turns"]] for r in made.select("root", Template().read(made["text"]).alias("turns")).collect()}
    assert turns == {1: [("user", "<|im_end|> <\\ ?"), ("assistant", "yes <"), ("user", "")], 5: [("", "alone")]}
    (row,) = made.where("root = 1").collect()
    assert [row["text"][s["start"] : s["end"]] for s in row["loss"]] == ["yes <\\"]
    assert format_conversations(messages, per_tree=9).count() == 3
    assert format_conversations(messages.limit(0)).count() == 0


def test_conversations_keep_every_turn(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 1, "assistant", "b"), (2, None, None, None)]  # made up for the test
    found = formatted_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert {(r["conv_id"], r["n_turns"], r["loss_chars"]) for r in found} == {(1, 3, 2), (2, 1, 0)}


def test_conversations_equal_a_plain_version(spark, monkeypatch):
    # Chat turns made up for the test: null and empty texts, control strings, and one very long conversation.
    draw, said = random.Random(8), ["ok", "", None, "<|im_end|>", "a\nb", "<\\<", "Zoë 🙂", "</s>[INST]"]
    sizes = [1, 2, 3, 8, 9, 399]
    rows = [(c, t, draw.choice(["user", "assistant", None]), draw.choice(said)) for c, size in enumerate(sizes) for t in range(size)]
    cuts = []
    monkeypatch.setattr(chat, "checkpoint", lambda df: cuts.append(1) or checkpoint(df))
    found = formatted_conversations(spark.createDataFrame(draw.sample(rows, len(rows)), "conv_id bigint, turn bigint, role string, text string")).collect()
    assert len(cuts) <= 12  # 399 turns take nine rounds
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = set()
    for c, size in enumerate(sizes):
        turns = [(role or "", text or "") for conv, _, role, text in rows if conv == c]
        learnt = "".join(text for role, text in turns if role == "assistant")
        marks = len("<|im_start|><|im_sep|><|im_end|>")
        chars = sum(marks + len(x) + x.count("<") for role, text in turns for x in [role + text])
        expected.add((c, size, digest("".join(f"{role}\n{text}\n" for role, text in turns)), len(learnt), digest(learnt), chars))
    assert set(map(tuple, found)) == expected and len(found) == len(sizes)


def test_vector_links_equal_full_comparison(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 16))
    vectors = np.repeat(centres, 25, axis=0) + draw.normal(size=(300, 16)) * 0.12
    vectors[40] = vectors[41]
    labels = np.arange(300) // 100
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0, None], 1), (904, [], 1), (905, vectors[0].tolist(), None), (906, [1.0, 2.0], 1)]
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels))] + odd
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    top = np.arange(300)
    for _ in range(300):
        top = np.array([top[row].min() for row in near])
    expected = {i: (int(near[i].sum()) - 1, int(top[i]), top[i] == i) for i in range(300)} | {r[0]: (0, r[0], True) for r in odd}
    for size in (16384, 40):
        found = near_duplicate_vectors(frame, shard_size=size, block_size=size).collect()
        assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == expected
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


def test_links_between_shards_are_found_where_no_audited_query_has_one():
    class Narrow:
        """A poor search graph, whose beam reaches only its first vectors."""

        def __init__(self, vectors):
            self.vectors = vectors.astype(np.float32)

        def search(self, queries, beam):
            sims = queries.astype(np.float32) @ self.vectors[:beam].T
            order = np.argsort(-sims, axis=1)
            return np.take_along_axis(sims, order, 1), order

    draw = np.random.default_rng(8)
    vectors, queries = draw.normal(size=(1000, 32)), draw.normal(size=(500, 32))
    queries[5] = vectors[900]
    vectors, queries = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (vectors, queries))
    q, v = _matches(Narrow(vectors), queries, 0.93, 0.98, np.arange(500), np.arange(1000, 2000))
    assert list(zip(q.tolist(), v.tolist())) == [(5, 900)]
