"""Word counts over post texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.text import space_words
from cartwheel.operators.ranking import top_k
from cartwheel.sources.tables import read_table


def count_words(texts: DataFrame, column: str = "text") -> DataFrame:
    """Occurrences of each word; null text gives nothing, repeated rows count again."""
    return (
        texts.select(F.explode(space_words(F.col(column))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_words(read_table(spark, data_dir, "posts"))


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent words; ties by word descending in code-point order."""
    top = top_k(word_count(spark, data_dir), k, [F.col("n").desc(), F.col("word").desc()])
    return top.select(F.col("rank").cast("int").alias("rank"), "word", "n")


WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(text, ' ')) AS word FROM posts WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word"""

TOP_WORDS_SQL = """
WITH c AS (SELECT word, count(*) AS n FROM (SELECT unnest(string_split(text, ' ')) AS word FROM posts WHERE text IS NOT NULL)
           WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word DESC) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word DESC LIMIT 10"""
