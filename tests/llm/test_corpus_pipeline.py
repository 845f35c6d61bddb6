"""Stages of the corpus pipeline on rows whose doc_id is missing or repeated."""

from __future__ import annotations

import random

import corpus_pipeline
from cartwheel.llm import bpe, pieces

SCHEMA = "doc_id bigint, text string"


def _kept(docs):
    return sorted(map(tuple, docs.collect()), key=repr)


def test_one_row_of_each_group_stays(spark):
    first, second, third = (" ".join(f"{word}{i}" for i in range(40)) for word in ("apple", "stone", "river"))
    rows = [(3, first), (3, first), (5, first), (None, first), (3, second), (9, second), (None, third), (None, third)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert _kept(corpus_pipeline.keep_one_of_each_group(spark, docs, "")) == _kept(spark.createDataFrame([(3, first), (3, second), (None, third)], SCHEMA))


def test_exactly_the_rows_with_benchmark_passages_go(spark, tmp_path):
    item = " ".join(f"question{i}" for i in range(15))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(1, "a clean text"), (2, "another"), (2, "another"), (None, "one without an id"), (4, None)]
    docs = spark.createDataFrame([*clean, (1, f"see {item}"), (None, f"{item} again")], SCHEMA)
    assert _kept(corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))) == _kept(spark.createDataFrame(clean, SCHEMA))


def test_short_benchmark_items_do_not_drop_clean_documents(spark, tmp_path):
    items = [(1, "of the"), (2, "What is the name of it?"), (3, "Which river runs through the old-town of Zürich?")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(1, "the end of the road"), (2, "what is the name of it"), (3, "a river runs through the old town of Zürich")]
    docs = spark.createDataFrame([*clean, (4, "so: which river runs through the old town of Zürich")], SCHEMA)
    assert _kept(corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))) == _kept(spark.createDataFrame(clean, SCHEMA))


def test_all_stages_on_odd_rows(spark, tmp_path):
    draw = random.Random(12)
    prose = lambda n: " ".join("".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(2, 9))) for _ in range(n))
    item, notice, copied = " ".join(f"question{i}" for i in range(15)), "All rights belong to the makers of this page.", prose(60)
    good = [(i, f"{prose(50)}\n{notice}") for i in range(60)]
    junk = [(100 + i, "%%% !!! " * 30 + draw.choice("abc")) for i in range(40)]
    odd = [(200, None), (None, None), (201, ""), (202, copied), (203, copied), (203, copied), (None, copied), (204, f"{prose(30)} {item} {prose(30)}"), (205, prose(20_000))]
    rows = [(i, text, "en", f"site{n % 20}", None, "more") for n, (i, text) in enumerate(good + junk + odd)]
    frames = {
        "documents": spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string"),
        "labels": spark.createDataFrame([(i, int(i < 100)) for i, _ in good + junk], "doc_id bigint, quality int"),
        "benchmark": spark.createDataFrame([(1, item), (None, None)], "item_id bigint, text string"),
    }
    for name, frame in frames.items():
        frame.write.parquet(f"{tmp_path}/{name}.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = [r["doc_id"] for r in found if r["doc_id"] is not None]
    assert set(range(60)) | {202, 205} <= set(kept) and not set(kept) & {*range(100, 140), 203, 204} and len(set(kept)) == len(kept)
    ids = {r["doc_id"]: bytes(r["ids"]) for r in found}
    pairs = bpe.BytePairs((pieces.tokenizer_folder() / "byte_bpe_50k.tiktoken").read_bytes())
    texts = {i: text for i, text in good + odd}
    (first,) = pairs.decode([ids[202]])
    assert first.decode() == texts[202]
    with_notice = [i for i in range(60) if notice.encode() in next(pairs.decode([ids[i]]))]
    assert with_notice == [0]  # a line that twenty sites share stays in the first document only
    spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    for name in ("labels", "benchmark"):
        frames[name].limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
