"""Score texts for abuse with a learned lexicon, misspellings and quotations included.

The lexicon holds words and stems that labelled abusive texts use and others do
not.  It is a trie; a Levenshtein automaton that runs along it finds terms within
one edit of a word.  The words and quotation marks around a term tell whether it
is said or only quoted; quoted terms count less.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from math import exp, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import checkpoint, ship_package
from cartwheel.sources.tables import table_path

_WORD = re.compile(r"[^\W_]+")
_SHORTEST, _LONGEST = 4, 24  # letters of a term; longer words count by their beginning
_QUOTES = re.compile("[\"“”„«»]")
#: Words that report speech, and words that address a reader, in English, German, French and Spanish.
_REPORTS = frozenset("said says called calls wrote writes quote quoted word term sagte nannte schrieb wort zitat dit appelé écrit mot dijo llamó escribió palabra".split())
_ADDRESSES = frozenset("you your youre u du dich dir ihr euch tu toi te vous tú ti usted eres".split())


class _Node:
    """A place in the trie: the places behind it by their letter, those two letters on by the second, and the terms that end here or a letter on."""

    __slots__ = ("next", "skip", "term", "ends")

    def __init__(self):
        self.next: dict[str, _Node] = {}
        self.skip: dict[str, list[_Node]] = {}
        self.term: str | None = None
        self.ends: list[str] = []

    def add(self, term: str) -> None:
        path = [self]
        for letter in term:
            if letter not in path[-1].next:
                path[-1].next[letter] = _Node()
                if len(path) > 1:
                    path[-2].skip.setdefault(letter, []).append(path[-1].next[letter])
            path.append(path[-1].next[letter])
        path[-1].term = term
        path[-2].ends.append(term)

    def follow(self, letters: str) -> str | None:
        """The term that ends after exactly these letters."""
        node = self
        for letter in letters:
            node = node.next.get(letter)
            if node is None:
                return None
        return node.term


@dataclass
class Lexicon:
    """Terms with the log odds of abuse of a text that holds them; ``misspelt`` has what one edit leaves of that."""

    weights: Mapping[str, float]
    misspelt: Mapping[str, float] = field(default_factory=dict)

    @cached_property
    def _trie(self) -> _Node:
        root = _Node()
        for term in self.weights:
            root.add(term)
        return root

    def stem(self, word: str) -> str | None:
        """The shortest term that ``word`` begins with."""
        node = self._trie
        for letter in word:
            node = node.next.get(letter)
            if node is None or node.term:
                break
        return node.term if node else None

    def near(self, word: str) -> str | None:
        """A term of five letters or more that one edit turns into ``word``: a letter more, less or other, or two swapped.

        The automaton follows the letters of the word and may spend its edit at
        each of them; from there on the trie must spell the rest.  Of several
        terms the first in code-point order counts.
        """
        node, found = self._trie, []
        for i in range(len(word) + 1):
            here, then, rest = word[i : i + 1], word[i + 1 : i + 2], word[i + 1 :]
            if len(rest) == 0:
                found += node.ends
            if here:
                found.append(node.follow(rest))
                found += [other.follow(rest) for other in node.skip.get(here, ())]
            if then:
                found += [other.follow(rest[1:]) for other in node.skip.get(then, ())]
                if then in node.next and here in node.next[then].next:
                    found.append(node.next[then].next[here].follow(rest[1:]))
            node = node.next.get(here)
            if node is None:
                break
        return min((t for t in found if t and len(t) > _SHORTEST), default=None)

    def match(self, word: str) -> tuple[str, float, bool] | None:
        """The term that a lower-case word stands for, its weight, and whether the word misspells it."""
        term = self.stem(word)
        if term:
            return term, self.weights[term], False
        term = self.near(word) if _SHORTEST <= len(word) <= _LONGEST + 1 else None
        return (term, self.misspelt.get(term, self.weights[term]), True) if term else None


def quoted(text: str, start: int, end: int, around: int = 60) -> bool:
    """Whether the words around ``text[start:end]`` speak for a quotation.

    Quotation marks on both sides and a word that reports speech count for it, an address to the reader against it.
    """
    before, after = text[max(0, start - around) : start], text[end : end + around]
    near = {w.lower() for w in _WORD.findall(before) + _WORD.findall(after)}
    marked = len(_QUOTES.findall(before)) % 2 == 1 and _QUOTES.search(after) is not None
    return marked + bool(near & _REPORTS) - bool(near & _ADDRESSES) > 0


class Scorer:
    """Scores texts by a lexicon and the ``coefficients`` of a logistic model; about ``limit`` words are remembered."""

    def __init__(self, lexicon: Lexicon, coefficients: np.ndarray | None = None, quoted_share: float = 0.3, limit: int = 500_000):
        self.lexicon, self.coefficients, self._share, self._limit = lexicon, coefficients, quoted_share, limit
        self._known: set[str] = set()
        self._matches: dict[str, tuple[str, float, bool]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": set(), "_matches": {}}

    def _learn(self, words: set[str]) -> None:
        new = words.difference(self._known)
        if len(self._known) + len(new) > self._limit:
            self._known, self._matches, new = set(), {}, words
        self._known |= new
        self._matches |= {w: found for w in new if (found := self.lexicon.match(w.lower()))}

    def read(self, text: str) -> tuple[list[tuple], tuple[float, ...]]:
        """Terms of a text as (start, end, term, misspelt, quoted), and what the logistic model takes."""
        words, hits, total = _WORD.findall(text), [], 0.0
        self._learn(set(words))
        if not self._matches.keys().isdisjoint(words):
            for m in _WORD.finditer(text):
                if m[0] in self._matches:
                    term, weight, misspelt = self._matches[m[0]]
                    said = quoted(text, *m.span())
                    hits.append((*m.span(), term, misspelt, said))
                    total += weight * (self._share if said else 1)
        return hits, (1.0, log1p(total), min(total, 50.0) / 10, log1p(len(words)) / 10)

    def __call__(self, text: str) -> tuple[float, list[tuple]]:
        hits, features = self.read(text)
        odds = float(np.dot(features, self.coefficients))
        return 1 / (1 + exp(-max(-60.0, min(60.0, odds)))), hits

    def fit(self, texts: list[str], labels: list[int], penalty: float = 0.1, steps: int = 30) -> Scorer:
        """Fit the logistic model by Newton's method with a ridge penalty, which keeps it finite where labels separate."""
        x, y = np.array([self.read(t)[1] for t in texts]).reshape(-1, 4), np.array(labels, dtype=float)
        self.coefficients = np.zeros(4)
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ self.coefficients, -60, 60)))
            slope = x.T @ (p - y) + penalty * self.coefficients
            self.coefficients -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty * np.eye(4), slope)
        return self


def _words(texts: DataFrame) -> DataFrame:
    """Words of four letters or more, with the numbers of texts of either label that hold them."""
    words = F.array_distinct(F.transform(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0), lambda w: F.left(w, F.lit(_LONGEST))))
    each = texts.select(F.explode(words).alias("word"), "label").where(F.char_length("word") >= _SHORTEST)
    return each.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))


def learn_lexicon(texts: DataFrame, max_terms: int = 5000, min_uses: int = 5, min_odds: float = 3.0) -> Lexicon:
    """Learn terms from different texts: columns ``text`` and ``label`` (1: abusive, 0: not).

    A term is a beginning of words, used ``min_uses`` times or more in abusive
    texts, that raises the log odds of abuse by ``min_odds``: a whole word, or a
    stem behind which words differ.  The ``max_terms`` most used ones are kept,
    and of terms that begin with another one only that.
    """
    words = checkpoint(_words(texts))
    n = texts.agg(F.coalesce(F.sum("label"), F.lit(0)).alias("toxic"), F.count("*").alias("all")).first()
    odds = F.log(F.col("toxic") / (n["toxic"] + 1)) - F.log((F.col("clean") + 1) / (n["all"] - n["toxic"] + 1))
    # a beginning and the letter that follows it, or none
    cut = words.select("*", F.explode(F.sequence(F.lit(_SHORTEST), F.char_length("word"))).alias("k"))
    split = cut.groupBy(F.expr("left(word, k)").alias("term"), F.expr("substring(word, k + 1, 1)").alias("next")).agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    terms = split.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.max("toxic").alias("most"), F.sum(F.when(F.col("next") == "", F.col("toxic")).otherwise(0)).alias("whole")
    )
    telling = terms.where((F.col("toxic") >= min_uses) & ((F.col("most") < 0.9 * F.col("toxic")) | (F.col("whole") >= 0.9 * F.col("toxic"))))
    best = telling.withColumn("odds", odds).where(F.col("odds") > min_odds).orderBy(F.desc("toxic"), "term").limit(max_terms).collect()
    found = {r["term"]: r["odds"] for r in best}
    lexicon = Lexicon({t: w for t, w in found.items() if not any(t[:k] in found for k in range(_SHORTEST, len(t)))})
    return Lexicon(lexicon.weights, _misspelt(words, lexicon))


def _misspelt(words: DataFrame, lexicon: Lexicon) -> dict[str, float]:
    """Weights of misspelt terms: less where ordinary words of texts without abuse are one edit away."""
    ship_package(words.sparkSession)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = [lexicon.match(w) for w in batch["word"].to_pylist()]
            terms = pa.array([m[0] if m and m[2] else None for m in matches], pa.string())
            yield pa.record_batch([terms, batch["toxic"], batch["clean"]], ["term", "toxic", "clean"])

    found = words.mapInArrow(near, "term string, toxic bigint, clean bigint").where("term is not null")
    uses = found.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).collect()  # a row per term at most
    return {r["term"]: lexicon.weights[r["term"]] * (r["toxic"] + 1) / (r["toxic"] + r["clean"] + 1) for r in uses}


def train(labelled: DataFrame, max_rows: int = 20_000, max_fitted: int = 4000) -> Scorer:
    """Learn a lexicon and a logistic model on it from the columns ``text`` and ``label``.

    The lexicon comes from about ``max_rows`` labelled rows and the model from
    about ``max_fitted`` of them, whose texts must fit into the driver.  A hash
    of the text chooses them, so a rerun takes the same; copies of a text count
    once.  Other labels than 0 and 1 are ignored and null texts count as empty.
    Without labelled rows every text gets 0.5.
    """
    rows = labelled.where("label in (0, 1)")
    n, million = max(rows.count(), 1), 1_000_000
    drawn = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(million))
    texts = rows.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("label").cast("bigint").alias("label"))
    texts = checkpoint(texts.where(drawn < int(min(1, max_rows / n) * million)).distinct())
    scorer = Scorer(learn_lexicon(texts))
    sample = sorted(map(tuple, texts.where(drawn < int(min(1, max_fitted / n) * million)).collect()))
    return scorer.fit([t for t, _ in sample], [label for _, label in sample])


def score(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """Score every whole text: doc_id, score (the probability of abuse) and hits.

    ``hits`` lists the terms found, with their places in characters, and whether
    they are misspelt or quoted.  A null text counts as empty.  Each row of
    ``docs`` gives a row, whatever its doc_id; other columns are not used.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("term", pa.string()), ("misspelt", pa.bool_()), ("quoted", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value(text.as_py() or "") for text in batch["text"]]
            hits = pa.array([[dict(zip(("start", "end", "term", "misspelt", "quoted"), h)) for h in some] for _, some in found], kind)
            yield pa.record_batch([batch["doc_id"], pa.array([s for s, _ in found], pa.float64()), hits], ["doc_id", "score", "hits"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(
        run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double, hits array<struct<start: int, end: int, term: string, misspelt: boolean, quoted: boolean>>"
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document; ``held_out`` marks those that training never saw."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out(F.col("doc_id")))
    scorer = train(docs.join(labels.select("doc_id", F.col("toxic").alias("label")), "doc_id"))
    return score(docs, scorer).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("hits").alias("n_terms")
    )
