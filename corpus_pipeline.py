"""Prepares documents as training data: from raw text to token ids, stage by stage.

Each stage takes (spark, docs, sf_dir), where ``docs`` holds what the stage
before it kept and ``sf_dir`` is the folder of tables, and returns a DataFrame
that is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import boilerplate, bpe, decontaminate, pieces, quality, simhash
from cartwheel.session import output_dir
from cartwheel.sources.tables import table_path

#: A word as the search for benchmark passages counts them, and the words that an item needs to speak against a document.
_WORD = r"[^\x00-/:-@\[-`{-\x7F]+"
_FEWEST_WORDS = 8


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely of low than of good quality; null and empty texts are judged as empty."""
    scored = quality.score(docs, quality.fit_documents(spark, sf_dir))
    return scored.where(F.col("score") >= 0.5).select(docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that ten or more sites share from all documents but the first that has them; every document stays."""
    cleaned = boilerplate.remove_shared_lines(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the documents with a number ``_row`` for each row, and read them again.

    A doc_id may be missing or stand in several rows, so what is found out
    about a row is joined back by its number, which must not change between reads.
    """
    path = output_dir(spark, "numbered_documents")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near-duplicates: that with the smallest doc_id, or any if none has one."""
    rows = _numbered(spark, docs)
    found = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), words=3, radius=3)
    groups = found.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = groups.groupBy("component_id").agg(best.alias("best")).select("best._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or the whole of an item of eight or nine words.

    Shorter items do not count: their few words also stand in texts that have
    nothing to do with the benchmark, and would take clean documents with them.
    """
    rows = _numbered(spark, docs)
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    telling = benchmark.where(F.regexp_count("text", F.lit(_WORD)) >= _FEWEST_WORDS)
    found = decontaminate.find_benchmark_passages(rows.select(F.col("_row").alias("doc_id"), "text"), telling)
    return rows.join(found.where("n_hit > 0").select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text to token ids (little-endian 32-bit numbers), with digests of the ids and of what they decode to."""
    return bpe.digests(bpe.round_trip(docs, pieces.tokenizer_folder() / "byte_bpe_50k.tiktoken"), "ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_boilerplate),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take all documents through the stages; each stage's result is written to the shared folder and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    out = output_dir(spark, "corpus_pipeline")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{n}")
        docs = spark.read.parquet(f"{out}/{n}")
    return docs
