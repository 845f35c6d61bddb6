"""Small documents with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, source string, part string, n_words string"


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Invented texts with copies, shared passages and lines, null and empty texts, a null id, a repeated row and one long text."""
    draw = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "Ba de ko Li mu".split() for b in "n ra st é vo".split()]
    prose = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    shared = prose(30)
    texts = [prose(draw.randint(1, 80)) for _ in range(30)]
    texts += [f"{prose(9)}\n{shared}\n{prose(5)}" for _ in range(12)] + [texts[3], texts[3], None, "", "  \n\t ", prose(20_000), "x" * 5000]
    made = [(3 * i, t, f"site{i % 11}", "extra", None) for i, t in enumerate(texts)]
    return [*made, made[5], (None, texts[3], None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
